"""Sentence patterns and sentence sequence rules for licence detection."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive. Unknown licences rank high as they may forbid anything.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "unknown",
    "proprietary",
)

# Prefilter keywords. Every known sentence contains one, so other text can be skipped cheaply.
CUES = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "distribut",
    "released",
    "available",
    "provided",
    "published",
    "modify",
    "subject",
    "governed",
    "warrant",
    "endorse",
    "advertising",
    "domain",
)


class LicenseRule(NamedTuple):
    """A licence's SPDX identifier, its category and the sequence of sentence ids that matches it.

    A trailing `?` marks a sentence as optional, and `a|b` matches either sentence.
    """

    license: str
    category: str
    sentences: str


_PUBLISHER = r" as published by the free software foundation(?: either)?"
_VERSION = rf"(?: licenses?)?(?:{_PUBLISHER})?(?: version| v)? ?"
_LATER = r"(?: of the license)? or (?:at your option )?(?:any )?later"
_GPL = r"(?:gnu )?(?:general public license(?: gpl)?|gpl)v?"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)v?"
_AGPL = r"(?:gnu )?(?:affero general public license(?: agpl)?|agpl)v?"
_CC_BY = r"(?:cc by|creative commons (?:attribution|(?:cc )?by))"

# Creative Commons conditions as (SPDX suffix, pattern, category).
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_CC_CONDITIONS = (
    ("-NC-ND", _NC + _ND, "noncommercial"),
    ("-NC-SA", _NC + _SA, "noncommercial"),
    ("-NC", _NC, "noncommercial"),
    ("-ND", _ND, "no_derivatives"),
    ("-SA", _SA, "copyleft"),
    ("", "", "permissive"),
)


def _gnu_variants(
    family: str, name: str, category: str, *versions: str
) -> list[tuple[str, str, str]]:
    """Build a GNU licence's `-or-later` and `-only` entries per version, plus an unversioned one."""
    variants = []
    for version in versions:
        pattern = name + _VERSION + version.replace(".0", "(?: 0)?").replace(".", " ")
        variants.append((f"{family}-{version}-or-later", category, pattern + _LATER))
        variants.append((f"{family}-{version}-only", category, pattern))
    return [*variants, (family, category, name)]


# Patterns for licence names after a phrase such as "licensed under". The first match wins.
NAMES = (
    *_gnu_variants("AGPL", _AGPL, "copyleft", "3.0"),
    *_gnu_variants("LGPL", _LGPL, "weak_copyleft", "3.0", "2.1", "2.0"),
    *_gnu_variants("GPL", _GPL, "copyleft", "3.0", "2.0"),
    *[
        (f"CC-BY{suffix}{version}", category, _CC_BY + conditions + version_pattern)
        for suffix, conditions, category in _CC_CONDITIONS
        for version, version_pattern in (
            ("-4.0", _VERSION + "4 0"),
            ("-3.0", _VERSION + "3 0"),
            ("", ""),
        )
    ],
    ("CC0-1.0", "public_domain", r"(?:creative commons )?cc ?0|creative commons zero"),
    ("Apache-2.0", "permissive", rf"apache(?: software)?{_VERSION}2(?: 0)?"),
    ("MPL-2.0", "weak_copyleft", rf"(?:mozilla public|mpl){_VERSION}2(?: 0)?"),
    ("EPL-2.0", "weak_copyleft", rf"(?:eclipse public|epl){_VERSION}2(?: 0)?"),
    ("BSD-3-Clause", "permissive", r"bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ("BSD-2-Clause", "permissive", r"bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("BSD", "permissive", r"bsd"),
    ("MIT", "permissive", r"mit"),
    ("ISC", "permissive", r"isc"),
    ("Zlib", "permissive", r"zlib"),
    ("Unlicense", "public_domain", r"unlicense"),
)

# Patterns for the grant phrase before a licence name and the separator between two names.
_NOT_NEGATED = r"(?<!\bnot )(?<!\bnot be )(?<!\bnever )(?<!\bno longer )(?<!n t )"
_GRANTED = (
    r"(?:licensed|released|distributed|available|provided|published|modify it) under"
)
_TERMS = r"(?: the terms(?: and conditions)? of)?(?: either)?(?: the| an?)?"
GRANT = rf"{_NOT_NEGATED}\b(?:{_GRANTED}|subject to|governed by|spdx license identifier){_TERMS} "
ALTERNATIVE = r"(?: only| licenses?)* (?:or|and)(?: under)?(?: the)? "

# Distinctive phrases from the standard licence texts, keyed by sentence id. Patterns apply to
# lower-case text without punctuation, and the first match determines a sentence's id.
SENTENCES = {
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "above copyright notice and this permission notice .{0,40}shall be included",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd-permission": "redistribution and use in source and binary forms",
    "bsd-source": "redistributions of source code must retain",
    "bsd-binary": "redistributions in binary form must reproduce",
    "bsd-advertising": "all advertising materials mentioning features",
    "bsd-endorsement": "be used to endorse or promote products",
    "as-is": "software is provided .{0,80}as is",
    "no-warranty": "distributed in the hope that it will be useful but without any warranty",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "distributed under the license is distributed on an as is basis",
    "unencumbered": "free and unencumbered software released into the public domain",
    "public-domain": rf"{_NOT_NEGATED}\b(?:(?:released|dedicated|placed) (?:in|into|to)"
    r"|this \w+ is in) the public domain",
    "other-grant": rf"{_NOT_NEGATED}\b(?:licensed under .{{0,80}}license|spdx license identifier)",
    "no-copying": "may not be (?:copied|reproduced).{0,160} without .{0,60}permission",
    "all-rights": "all rights reserved",
    "copyright": r"\bcopyright (?:c )?\d{4}",
}

_BSD = "bsd-permission bsd-source? bsd-binary"
_ANY_GRANT = "other-grant|mit-permission|isc-permission|bsd-permission"

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd-advertising bsd-endorsement as-is?"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} bsd-endorsement as-is?"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} as-is?"),
    LicenseRule("MIT", "permissive", "mit-permission mit-condition as-is?"),
    LicenseRule("MIT-0", "permissive", "mit-permission as-is"),
    LicenseRule("ISC", "permissive", "isc-permission as-is"),
    LicenseRule("Unlicense", "public_domain", "unencumbered"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "Apache-2.0? apache-compliance apache-copy? apache-as-is",
    ),
    *[
        LicenseRule(name, category, f"{name} no-warranty|as-is?")
        for name, category, _ in NAMES
    ],
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public-domain"),
    LicenseRule("LicenseRef-Unknown", "unknown", _ANY_GRANT),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved", "proprietary", "all-rights|no-copying"
    ),
)

# Sentences treated as part of any licence that directly follows them.
PREAMBLE = "copyright|all-rights"
