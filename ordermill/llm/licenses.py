"""Licence scanning by sentence rules (German, Manabe and Inoue, 2010), in native Spark expressions.

Text is split into sentences, each is normalised and mapped to the id of a known licence sentence,
and the id sequence is matched against ordered rules. Unrecognised sentences are skipped and do not
break a sequence. No shuffle is required.

Bare mentions of a licence and negated grants are not matches. A text that matches no rule,
including null or empty text, gets no licences and the category `none`. Detected licences are
deduplicated per document.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import license_rules as known

# A sentence ends at a blank line, or at a full stop that does not end an abbreviation.
_SENTENCE_END = (
    r"\.(?<!\bv\.)(?<!\bver\.)(?<!\binc\.)(?<!\bltd\.)(?=\s)|\n[^\p{L}\p{N}\n]*+\n"
)

_ANY_NAME = "(?:" + "|".join(pattern for _, _, pattern in known.NAMES) + r")\b"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, sorted `licenses`, strictest `category` and `sentence_ids`."""
    sentences = F.when(_has_cue(F.col("lowered")), F.split("lowered", _SENTENCE_END))
    candidates = F.transform(
        F.filter(F.coalesce(sentences, F.array()), _has_cue), _normalise_sentence
    )
    max_strictness = F.coalesce(F.array_max("matched.strictness"), F.lit(0))
    return (
        docs.select("doc_id", F.lower("text").alias("lowered"))
        .select(
            "doc_id",
            F.flatten(F.transform(candidates, _identify_sentence)).alias(
                "sentence_ids"
            ),
        )
        .withColumn("matched", _match_rules(F.col("sentence_ids")))
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("matched.license")).alias("licenses"),
            F.lit(["none", *known.CATEGORIES])[max_strictness].alias("category"),
            "sentence_ids",
        )
    )


def _has_cue(text: Column) -> Column:
    return reduce(or_, map(text.contains, known.CUES))


def _normalise_sentence(sentence: Column) -> Column:
    normalised = F.replace(sentence, F.lit("licenc"), F.lit("licens"))
    normalised = F.replace(normalised, F.lit("©"), F.lit(" copyright "))
    return F.trim(F.regexp_replace(normalised, r"[^\p{L}\p{N}]+", " "))


def _identify_sentence(sentence: Column) -> Column:
    """Return the licences a sentence grants by name, falling back to its sentence id, if any."""
    grant_pattern = rf"{known.GRANT}({_ANY_NAME}(?:{known.ALTERNATIVE}{_ANY_NAME})*+)"
    grant_text = F.array_join(
        F.regexp_extract_all(sentence, F.lit(grant_pattern), 1), " ; "
    )
    name_patterns = {name: f"^(?:{pattern})$" for name, _, pattern in known.NAMES}
    license_ids = F.transform(
        F.regexp_extract_all(grant_text, F.lit(rf"\b{_ANY_NAME}"), 0),
        lambda raw_name: _first_match(raw_name, name_patterns),
    )
    fallback_ids = F.array_compact(F.array(_first_match(sentence, known.SENTENCES)))
    return F.when(sentence.rlike(grant_pattern), license_ids).otherwise(fallback_ids)


def _first_match(text: Column, patterns: dict[str, str]) -> Column:
    return F.coalesce(
        *[F.when(text.rlike(pattern), name) for name, pattern in patterns.items()]
    )


def _match_rules(sentence_ids: Column) -> Column:
    """Return the `license` and `strictness` of each rule that matches unconsumed sentences."""
    rules = F.array(
        *[
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(known.CATEGORIES.index(rule.category) + 1).alias("strictness"),
                F.lit(_rule_to_regex(rule)).alias("pattern"),
            )
            for rule in known.RULES
        ]
    )
    no_matches = F.slice(rules, 1, 0)

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = F.struct(
            F.regexp_replace(state["left"], rule["pattern"], F.lit("<>")).alias("left"),
            F.concat(state["matched"], F.array(rule)).alias("matched"),
        )
        return F.when(
            F.regexp_like(state["left"], rule["pattern"]), next_state
        ).otherwise(state)

    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    initial_state = F.struct(
        _collapse_preamble(sequence).alias("left"), no_matches.alias("matched")
    )
    matched = F.aggregate(
        rules, initial_state, apply_rule, lambda state: state["matched"]
    )
    return F.when(F.size(sentence_ids) > 0, matched).otherwise(no_matches)


def _collapse_preamble(sequence: Column) -> Column:
    """Collapse each run of preamble sentences into one id, `all-rights` if the run contains it."""
    # Java matches possessive groups without recursion, so long runs cannot overflow the stack.
    sequence = F.regexp_replace(sequence, "(?:<copyright>)++", "<copyright>")
    all_rights_pattern = (
        f"(?:<copyright>)?<all-rights>{_step_to_regex(known.PREAMBLE)}*+"
    )
    return F.regexp_replace(sequence, all_rights_pattern, "<all-rights>")


def _rule_to_regex(rule: known.LicenseRule) -> str:
    """Convert a rule to a regex over a collapsed sequence of sentence ids in angle brackets."""
    steps = [f"{known.PREAMBLE}?", *rule.sentences.split()]
    return "".join(_step_to_regex(step) + "?" * step.endswith("?") for step in steps)


def _step_to_regex(step: str) -> str:
    return "(?:<(?:" + "|".join(map(re.escape, step.rstrip("?").split("|"))) + ")>)"
