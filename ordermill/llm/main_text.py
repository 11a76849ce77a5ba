"""Main text extraction from web pages using line-block text density (Chen, 2010).

Each page is stripped to text lines, and boundaries between layout elements become blank lines, so
minified and indented markup are treated the same. Density is the sum of text lengths over a sliding
window of lines. Main text starts where density rises sharply and ends where it drops to zero.

Null, empty and boilerplate-only pages yield an empty string. If several spans have the same weight,
the first is selected as the article.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.markup import Line, DomContext, extract_text_lines

WINDOW_LINES = 3

# One boundary (e.g. below a headline) leaves no window empty, but two (e.g. between siblings) do.
BLANK_LINES_PER_BOUNDARY = 2

# A span is dense if a window reaches this many characters, or half the page's peak density.
DENSITY_THRESHOLD_CHARS = 80

# Weight multiplier for text that the markup declares as article or main content.
DECLARED_WEIGHT = 4

# Lines with a lower fraction of non-link text are treated as navigation.
MIN_NON_LINK_RATIO = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` and `n_chars`, without a shuffle."""
    extracted = pages.select("page_id", "url", main_text("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: Column | str) -> Column:
    """Extract the article's text blocks in page order, separated by blank lines."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        sources = pages.cast(pa.binary()).fill_null(b"")
        texts = (
            extract_article(source.as_py().decode(errors="replace"))
            for source in sources
        )
        return pa.array(texts, pa.string(), size=len(pages))

    return extract(html)


def extract_article(html: str) -> str:
    """Extract the text of the highest-weighted dense span and the spans that continue it.

    A span continues the article if it is in the same container, or if it has the same layout and
    either is dense or lies between two dense spans with that layout.
    """
    lines = [line for line in extract_text_lines(html) if _content_length(line)]
    if not lines:
        return ""
    spans, weights, is_dense = _find_dense_spans(lines)
    contexts = [
        max(lines[start:end], key=_content_length).place for start, end in spans
    ]
    main_context = contexts[np.argmax(weights * is_dense)]
    same_layout = np.array(
        [context.layout == main_context.layout for context in contexts]
    )
    first, last = np.flatnonzero(same_layout & is_dense)[[0, -1]]

    container_indices = [
        i
        for i, line in enumerate(lines)
        if line.place.container == main_context.container
    ]
    selected = set(range(container_indices[0], container_indices[-1] + 1))
    selected.update(
        *[range(*spans[i]) for i in range(first, last + 1) if same_layout[i]]
    )
    body_indices = [
        i for i in sorted(selected) if not _is_edge_boilerplate(lines[i], main_context)
    ]
    return "\n\n".join(
        lines[i].text
        for i in sorted(selected)
        if body_indices[0] <= i <= body_indices[-1]
    )


def _find_dense_spans(lines: list[Line]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the [start, end) line range, weight and dense flag of each span of nonzero density."""
    positions = np.cumsum(
        [1 + BLANK_LINES_PER_BOUNDARY * line.borders for line in lines]
    )
    lengths = np.zeros(positions[-1] + WINDOW_LINES, np.int64)
    lengths[positions] = [_content_length(line) for line in lines]
    density = np.convolve(lengths, np.ones(WINDOW_LINES, np.int64))
    starts, ends = np.flatnonzero(np.diff(density > 0)).reshape(-1, 2).T + 1
    is_dense = np.maximum.reduceat(density, starts) >= min(
        DENSITY_THRESHOLD_CHARS, density.max() / 2
    )
    return (
        np.searchsorted(positions, [starts, ends]).T,
        np.add.reduceat(lengths, starts),
        is_dense,
    )


def _is_edge_boilerplate(line: Line, main_context: DomContext) -> bool:
    """Check whether a line at the start or end of the article should be trimmed as boilerplate."""
    if line.place.layout == main_context.layout or line.place.in_heading:
        return False
    return len(line.text) < DENSITY_THRESHOLD_CHARS or 0 in (
        line.place.depth,
        main_context.depth,
    )


def _content_length(line: Line) -> int:
    """Return a line's weighted content length, or 0 for a navigation line."""
    semantic_tag_count = line.place.in_article + line.place.in_main
    is_headline = line.place.in_heading and line.place.in_article
    length = len(line.text) if is_headline else line.unlinked
    return (
        length * DECLARED_WEIGHT**semantic_tag_count
        if length >= MIN_NON_LINK_RATIO * len(line.text)
        else 0
    )
