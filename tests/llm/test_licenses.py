"""Test licence detection on sample statements. The copyright holders are fictitious."""

import pytest

from ordermill.llm import license_rules
from ordermill.llm.licenses import scan_licenses
from tests.compare import collect_sorted_rows
from tests.llm.corpora import TextGenerator, documents, edge_case_rows

NOTICE = "Copyright (c) 2020 Example Inc. and friends. All rights reserved.\n\n"
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
ADVERTISING = "3. All advertising materials mentioning features of it must name us.\n"
ENDORSEMENT = (
    "4. Neither name may be used to endorse or promote products derived from it.\n"
)
PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n"
CONDITION = "The above copyright notice and this permission notice shall be included in copies.\n"
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GPL_HEADER = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */"""

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("RELEASED!! UNDER!! THE!! MIT!! LICENCE.!! " * 2, ["MIT"], "permissive"),
    (
        NOTICE + "Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "noncommercial"),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GPL_HEADER, ["GPL-2.0-or-later"], "copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-only OR MIT",
        ["LGPL-2.1-only", "MIT"],
        "weak_copyleft",
    ),
    (NOTICE + BSD + AS_IS, ["BSD-2-Clause"], "permissive"),
    (NOTICE + BSD + ENDORSEMENT + AS_IS, ["BSD-3-Clause"], "permissive"),
    (BSD + ADVERTISING + "Thank you.\n" + ENDORSEMENT, ["BSD-4-Clause"], "permissive"),
    (NOTICE + PERMISSION + CONDITION + AS_IS, ["MIT"], "permissive"),
    (PERMISSION + AS_IS, ["MIT-0"], "permissive"),
    (CONDITION + PERMISSION, ["LicenseRef-Unknown"], "unknown"),
    (
        "Licensed under the Example Community License.",
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    (
        "This text is in the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    (NOTICE, ["LicenseRef-All-Rights-Reserved"], "proprietary"),
    (
        f"Released under CC0. {TextGenerator().text(50_000)}\nAll rights reserved.",
        ["CC0-1.0", "LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    ("They compared the MIT License with the GPL. Er kam mit uns.", [], "none"),
    ("It was released under mitigating circumstances.", [], "none"),
    ("This work is subject to CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "noncommercial"),
    ("Its use is governed by the MPL 2.0.", ["MPL-2.0"], "weak_copyleft"),
    (
        "You may modify it under the terms of the GNU GPL v2.",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    ("Prices are subject to change.", [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(n, text) for n, (text, _, _) in enumerate(CASES)] + edge_case_rows()
    return collect_sorted_rows(scan_licenses(documents(spark, rows)))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licenses_and_category(scanned, number):
    assert [row[1:3] for row in scanned if row[0] == number] == [CASES[number][1:]]


def test_cue_prefilter_does_not_change_results(spark, scanned, monkeypatch):
    monkeypatch.setattr(license_rules, "CUES", ("",))
    rows = [(n, text) for n, (text, _, _) in enumerate(CASES)]
    prefiltered_results = [row for row in scanned if row[0] in range(len(CASES))]
    assert (
        collect_sorted_rows(scan_licenses(documents(spark, rows)))
        == prefiltered_results
    )


def test_matched_sentences_are_listed_in_order(scanned):
    (sentences,) = [row[3] for row in scanned if row[0] == 12]
    assert sentences == [
        "copyright",
        "all-rights",
        "mit-permission",
        "mit-condition",
        "as-is",
    ]


def test_edge_case_rows_and_empty_input_have_no_license(spark, scanned):
    edge_case_results = [row[1:] for row in scanned if row[0] not in range(len(CASES))]
    assert edge_case_results == [([], "none", [])] * len(edge_case_rows())
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []


def test_attributes_any_number_of_copyright_notices_to_following_license(spark):
    bare_notice = "Copyright 2020 Example. "
    mit_text = PERMISSION + CONDITION
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    cases = [
        (NOTICE * 51 + BSD + AS_IS, ["BSD-2-Clause"], "permissive"),
        (NOTICE * 10_000 + mit_text, ["MIT"], "permissive"),
        (NOTICE + bare_notice * 10_000 + mit_text, ["MIT"], "permissive"),
        (mit_text + NOTICE * 51, [all_rights_reserved, "MIT"], "proprietary"),
        (
            bare_notice * 200 + NOTICE + bare_notice * 200,
            [all_rights_reserved],
            "proprietary",
        ),
        (bare_notice * 200, [], "none"),
    ]
    rows = [(n, text) for n, (text, _, _) in enumerate(cases)]
    results_by_id = {
        row[0]: row[1:3]
        for row in collect_sorted_rows(scan_licenses(documents(spark, rows)))
    }
    assert results_by_id == {n: case[1:] for n, case in enumerate(cases)}
