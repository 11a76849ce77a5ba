"""Language identification for web pages by Bayesian fusion of text, markup, URL and host signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The last two factors are estimated from the crawl itself by aggregating text likelihoods as soft
counts, so a template that declares English on every page carries little weight. Priors are smoothed
hierarchically: host toward domain, domain toward top-level domain (TLD), and TLD toward the whole
crawl. Each level excludes the counts of the level below, down to the page, to avoid double counting.

A page missing its text, declaration or URL is classified from the remaining signals. Ties go to the
language that sorts first. A model with no languages labels every page `und`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.frames import with_group_aggregates
from ordermill.llm.language_model import LanguageModel
from ordermill.llm.main_text import main_text
from ordermill.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"

# Strength of the prior relative to a group's observed counts, as a pseudo-count of pages.
PRIOR_PAGES = 5.0

# Assumed accuracy of a declared language and of a country-code TLD, before observing the crawl.
DECLARATION_TRUST = 0.9
SUFFIX_TRUST = 0.7

# Country-code TLDs, keyed by their predominant language.
COUNTRY_SUFFIXES = {
    "ar": ("eg", "sa"),
    "cs": ("cz",),
    "de": ("at", "ch", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_REGISTERED_DOMAIN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
)

# HTML language declarations in priority order. Each pattern captures the code without its region.
_LANGUAGE_CODE = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_DECLARATIONS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE}",
    rf"(?i)<meta\b(?=[^<>]*(?:content-language|og:locale[\s\"']))[^<>]*?\scontent{_LANGUAGE_CODE}",
)


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each page's `page_id`, `url`, `lang` and its posterior probability, `confidence`.

    Also includes the input signals: `text_lang` (text-only prediction), `declared_lang` and `host`.
    """
    languages = model.languages or (UNDETERMINED,)
    text_likelihoods = (
        model.likelihoods(main_text("html")) if model.languages else F.array(F.lit(1.0))
    )
    declarations = [
        F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
        for pattern in _DECLARATIONS
    ]
    features = pages.select(
        "page_id",
        "url",
        F.coalesce(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host"),
        F.lower(F.coalesce(*declarations)).alias("declared_lang"),
        text_likelihoods.alias("by_text"),
    )
    # Texts with uniform likelihoods do not contribute to the soft counts.
    has_signal = F.array_max("by_text") > F.array_min("by_text")
    is_supported = F.col("declared_lang").isin(*languages)
    evidence = materialize(features).withColumns(
        {
            "own": F.transform(
                "by_text", lambda prob: prob * has_signal.cast("double")
            ),
            "declared": F.when(is_supported, F.col("declared_lang")).otherwise(""),
        }
    )
    prior = _smooth_counts(F.col("host_pages"), F.col("own"), F.col("host_prior"))
    posterior = _normalize_weights(
        _multiply_vectors(
            _multiply_vectors(F.col("by_text"), F.col("by_declaration")), prior
        )
    )

    def predict_language(probs_col: str) -> Column:
        position = F.array_position(probs_col, F.array_max(probs_col)).cast("int")
        return F.element_at(F.lit(list(languages)), position)

    return (
        evidence.join(
            F.broadcast(_declaration_likelihoods(evidence, languages)), "declared"
        )
        .join(_host_priors(evidence, languages), "host")
        .withColumn("posterior", posterior)
        .select(
            "page_id",
            "url",
            predict_language("posterior").alias("lang"),
            F.array_max("posterior").alias("confidence"),
            F.when(has_signal, predict_language("by_text")).alias("text_lang"),
            "declared_lang",
            F.nullif("host", F.lit("")).alias("host"),
        )
    )


def _declaration_likelihoods(
    evidence: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Estimate P(declared | language) per `declared` value. Uniform if nothing is declared."""
    counts = materialize(
        evidence.groupBy("declared").agg(_sum_vectors("own", languages).alias("own"))
    )
    has_declaration = F.col("declared") != ""
    declared_totals = (
        counts.filter(has_declaration).agg(_sum_vectors("own", languages)).first()[0]
    )
    error_prob = (1 - DECLARATION_TRUST) / max(len(languages) - 1, 1)
    likelihoods = []
    for index, language in enumerate(languages):
        prior = F.when(F.col("declared") == language, DECLARATION_TRUST).otherwise(
            error_prob
        )
        smoothed_count = F.col("own")[index] + PRIOR_PAGES * prior
        likelihood = smoothed_count / (declared_totals[index] + PRIOR_PAGES)
        likelihoods.append(F.when(has_declaration, likelihood).otherwise(1.0))
    return counts.select("declared", F.array(*likelihoods).alias("by_declaration"))


def _host_priors(evidence: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return each `host`, its `host_pages` per language and a `host_prior` from all other hosts."""
    page_counts = _sum_vectors("host_pages", languages)
    domain = F.nullif(F.regexp_extract("host", _REGISTERED_DOMAIN, 1), F.lit(""))
    hosts, metrics = materialize_with_metrics(
        evidence.groupBy("host")
        .agg(_sum_vectors("own", languages).alias("host_pages"))
        .withColumn("domain", F.coalesce(domain, "host"))
        .withColumn("suffix", F.substring_index("host", ".", -1)),
        pages=page_counts,
    )
    hosts = materialize(with_group_aggregates(hosts, "domain", in_domain=page_counts))
    hosts = with_group_aggregates(hosts, "suffix", in_suffix=page_counts)
    global_prior = [
        (count + 1) / (sum(metrics["pages"]) + len(languages))
        for count in metrics["pages"]
    ]
    suffix_matches = [
        F.col("suffix").isin(*COUNTRY_SUFFIXES.get(lang, ())) for lang in languages
    ]
    prior = _normalize_weights(
        F.array(
            *[
                is_match.cast("double") * SUFFIX_TRUST + prob * (1 - SUFFIX_TRUST)
                for is_match, prob in zip(suffix_matches, global_prior)
            ]
        )
    )
    return materialize(
        hosts.withColumn("prior", prior)
        .withColumn(
            "prior",
            _smooth_counts(F.col("in_suffix"), F.col("in_domain"), F.col("prior")),
        )
        .withColumn(
            "prior",
            _smooth_counts(F.col("in_domain"), F.col("host_pages"), F.col("prior")),
        )
        .select("host", "host_pages", F.col("prior").alias("host_prior"))
    )


def _sum_vectors(vector_col: str, languages: Sequence[str]) -> Column:
    """Aggregate arrays with one value per language into their element-wise sum."""
    sums = [F.sum(F.col(vector_col)[index]) for index in range(len(languages))]
    return F.array(*[F.coalesce(total, F.lit(0.0)) for total in sums])


def _smooth_counts(counts: Column, excluded: Column, prior: Column) -> Column:
    """Return the Dirichlet posterior mean for a group's language `counts` minus `excluded`."""
    remaining = F.zip_with(
        counts, excluded, lambda total, count: F.greatest(total - count, F.lit(0.0))
    )
    return _normalize_weights(
        F.zip_with(remaining, prior, lambda count, prob: count + PRIOR_PAGES * prob)
    )


def _multiply_vectors(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a * b)


def _normalize_weights(weights: Column) -> Column:
    """Divide weights by their sum, binding both to lambda variables so each is evaluated once."""

    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda total, value: total + value,
            lambda total: F.transform(values, lambda value: value / total),
        )

    return F.transform(F.array(weights), divide_by_sum)[0]
