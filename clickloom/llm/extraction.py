"""Extract the main text of web pages as the maximum-scoring subsequence of words and tags.

Words have positive scores and tags negative scores, and a linear scan finds the span with the
highest sum. Weights are learned from labelled pages: those with a known main text or an
``<article>`` element. Spark counts how often each token kind occurs inside and outside the content,
and the resulting weights apply to both labelled and unlabelled pages. Scripts and explicitly marked
boilerplate (menus, ads, comments) count as markup without words, so an ad in the middle of an
article is skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import markup
from clickloom.llm.frames import text_column
from clickloom.llm.tasks import Batches, annotate, map_batches, text_slices

INLINE_TAG = "#inline"

# Prior probability that a token of each kind is part of the main content.
PRIOR_SHARES = {
    markup.WORD: 0.9,
    markup.BOX_WORD: 0.4,
    markup.LINK_WORD: 0.03,
    INLINE_TAG: 0.9,
    markup.FURNITURE: 0.9,
    markup.INNER_BOX: 0.8,
    markup.TEXT_BOX: 0.5,
    markup.MENU_ENTRY: 0.25,
    **dict.fromkeys(markup.TEXT_BLOCK_TAGS, 0.95),
    **dict.fromkeys(markup.CONTAINER_TAGS, 0.07),
    "section": 0.3,
    **dict.fromkeys(markup.LANDMARK_TAGS, 0.001),
}
# The prior's pseudocount and minimum weight. The minimum is needed because self-labelled pages
# have cleaner markup than the rest.
PRIOR_TOKENS = 20
MIN_PRIOR_WEIGHT = 0.25


def fit_token_weights(
    pages: DataFrame, html_col: str = "html", main_text: str | None = None
) -> dict[str, float]:
    """Fit a weight for each token kind from all labelled pages.

    The optional ``main_text`` column holds a page's ground-truth text, one block per line. Pages
    without it are labelled by their ``<article>`` element. A word's weight is its probability of
    being content; a tag's weight is the negated odds of not being content. Null pages and pages with
    no words labelled as content are skipped. If no pages are labelled, only the priors are used.
    """
    ground_truth = (text_column(main_text) if main_text else F.lit("")).alias("truth")
    partial_counts = map_batches(
        pages.select(text_column(html_col), ground_truth),
        _count_tokens,
        "kind string, inside long, total long",
    )
    counts = (
        partial_counts.groupBy("kind").agg(F.sum("inside"), F.sum("total")).collect()
    )
    content_probs = dict(PRIOR_SHARES)
    for kind, content_count, total_count in counts:
        data_weight = (
            (1 - MIN_PRIOR_WEIGHT) * total_count / (total_count + PRIOR_TOKENS)
        )
        content_probs[kind] += data_weight * (
            content_count / total_count - content_probs[kind]
        )
    return {
        kind: prob if kind in markup.WORDS else 1 - 1 / prob
        for kind, prob in content_probs.items()
    }


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float],
    html_col: str = "html",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``text`` column with the blocks of each page's top-scoring span, joined by blank lines.

    Character references are decoded and whitespace within a block is collapsed to one space. Null
    or empty pages, and pages with no positive-scoring span, yield an empty string. Ties go to the
    first span. Rows are processed independently, including duplicates. ``keep`` lists the input
    columns to retain (all by default).
    """
    inline_weight = weights[INLINE_TAG]

    def extract_page(page: str) -> str:
        items = markup.parse_page_items(page)
        span = find_max_subarray(
            sum(
                weights.get(kind, inline_weight) * count
                for kind, count in item.tokens.items()
            )
            for item in items
        )
        return "\n\n".join(item.text for item in items[span] if item.text)

    def extract_batch(texts: pa.Array) -> Sequence:
        return [[extract_page(page) for page in texts.to_pylist()]]

    return annotate(pages, html_col, extract_batch, "text string", keep)


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first slice with the highest positive sum, or an empty slice if there is none."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = index, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = slice(start, index + 1)
            best_sum = current_sum
    return best_span


def _align(items: Sequence[markup.Item], ground_truth: str) -> list[bool]:
    """Return a mask of the items in the span that best matches the ground-truth lines."""
    blocks = {" ".join(line.split()) for line in ground_truth.split("\n")}
    span = find_max_subarray(
        len(item.text) * (1 if item.text in blocks else -1) for item in items
    )
    return [span.start <= index < span.stop for index in range(len(items))]


def _count_tokens(batches: Batches) -> Iterator[Sequence]:
    content_counts = Counter()
    total_counts = Counter()
    for chunk in text_slices(batches):
        for page, ground_truth in zip(
            chunk["text"].to_pylist(), chunk["truth"].to_pylist()
        ):
            items = markup.parse_page_items(page)
            labels = (
                _align(items, ground_truth)
                if ground_truth
                else [item.in_article for item in items]
            )
            if not any(
                is_content and item.text for item, is_content in zip(items, labels)
            ):
                continue
            for item, is_content in zip(items, labels):
                for name, count in item.tokens.items():
                    kind = name if name in PRIOR_SHARES else INLINE_TAG
                    total_counts[kind] += count
                    content_counts[kind] += count * is_content
    yield list(total_counts), [content_counts[kind] for kind in total_counts], list(
        total_counts.values()
    )
