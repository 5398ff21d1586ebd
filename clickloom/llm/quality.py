"""Quality filtering by length, repetition and n-gram perplexity.

Unusually high perplexity for a language indicates garbled text; unusually low perplexity indicates
a list, a template or spam. Each text is scored by both the shape model and the word model, each
with its own lower and upper bounds. A language's bounds come from the median and median absolute
deviation of its documents that pass the basic rules, counting each duplicate group once. As a
result, a corpus without outliers loses no rows, and duplicated spam cannot skew the bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.copies import NearDuplicateGroups
from clickloom.llm.frames import (
    join_to_corpus,
    column,
    restore_input_columns,
    nest_input_columns,
    text_column,
)
from clickloom.llm.key_tables import SHARD_ENTRIES, LookupFn, annotate_from_table
from clickloom.llm.kneser_ney import HashedNgrams, KneserNeyModel, word_ngrams
from clickloom.llm.model_shards import sharded_entropies
from clickloom.llm.texts import (
    GOLDEN_RATIO_64,
    RaggedArray,
    Words,
    byte_set,
    factorize,
    concat_ranges,
    shingles,
    split_words,
)
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.sources.scratch import materialize_as_table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 5
# Column name prefixes for the shape model and the word model.
MODEL_PREFIXES = ("", "word_")

_SYMBOLS = byte_set(b"#*$%&|<>")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the basic rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated five-word windows. Otherwise its log perplexities
    must be at most ``lower_reach`` range widths below its language's baseline range, and at most
    ``upper_reach`` above it. That range is the median plus or minus the median absolute deviation,
    and its width is floored at ``min_range_bits``. Texts shorter than their language's median get
    wider bounds, as their perplexity is noisier. A language with fewer than ``min_band_documents``
    documents after deduplication has no bounds.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    lower_reach: float = 3.5
    upper_reach: float = 4.0
    min_range_bits: float = 0.25
    min_band_documents: int = 20


def evaluate_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    rules: QualityRules = QualityRules(),
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Return quality metrics and a keep/reject flag for each row.

    The columns are ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept``, the per-word
    ``perplexity``, its bounds ``lower_band`` and ``upper_band``, and the row's ``fingerprint``.
    The perplexity and bounds are the shape model's; the word model's are prefixed with ``word_``.

    Texts are scored in full. A model with up to ``shard_entries`` n-grams is broadcast; a larger
    one is split into shards of about that size, with the same result.

    A null text is treated as empty and therefore fails. Rows without a language share one pair of
    bounds, bounds are inclusive, and duplicate rows get the same result.
    """
    rows = documents.select(
        column(doc_id_col).alias("doc_id"),
        F.coalesce(column(language_col).cast("string"), F.lit("")).alias("language"),
        _fingerprint(doc_id_col, text_col, language_col).alias("fingerprint"),
        F.xxhash64(text_column(text_col)).alias("text_key"),
        text_column(text_col),
    )
    metrics = _compute_metrics(rows, model, shard_entries)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics = metrics.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
    )
    duplicates = model.copies
    if duplicates.documents is not documents or duplicates.text != text_col:
        duplicates = NearDuplicateGroups.find(documents, text_col)
    baselines = Lookup.build(
        _compute_baseline_ranges(metrics, duplicates, rules.min_band_documents),
        ["language"],
    )
    is_kept = ~F.col("base_failed")
    perplexity_cols = []
    for prefix in MODEL_PREFIXES:
        entropy, low, high = (
            F.col(prefix + name) for name in ("entropy", "low", "high")
        )
        width = F.greatest(high - low, F.lit(rules.min_range_bits))
        width *= F.expr("sqrt(greatest(1, usual_words / (n_words + 1)))")
        lower = low - rules.lower_reach * width
        upper = high + rules.upper_reach * width
        is_kept &= F.coalesce(entropy.between(lower, upper), F.lit(True))
        log2_values = {"perplexity": entropy, "lower_band": lower, "upper_band": upper}
        perplexity_cols += [
            F.pow(2.0, value).alias(prefix + name)
            for name, value in log2_values.items()
        ]
    return attach_lookups(metrics, baselines).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        is_kept.alias("kept"),
        *perplexity_cols,
        "fingerprint",
    )


def drop_low_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    rules: QualityRules = QualityRules(),
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Ids may be null or duplicated."""
    results = evaluate_quality(
        documents, model, rules, doc_id_col, text_col, language_col
    )
    rejected = materialize_as_table(
        results.filter("NOT kept").select("fingerprint", "kept").distinct()
    )
    rows = nest_input_columns(
        documents, _fingerprint(doc_id_col, text_col, language_col).alias("fingerprint")
    )
    return restore_input_columns(
        join_to_corpus(rows, rejected, "fingerprint").filter("kept IS NULL")
    )


def text_statistics(texts: pa.Array, words: Words | None = None) -> Sequence:
    """Compute the ``STATISTICS`` of each text, tokenizing it unless ``words`` is provided."""
    words = words or split_words(texts)
    data = words.data
    continuation_bytes = data.totals(data.values & 0xC0 == 0x80)
    return (
        words.hashes.sizes,
        words.hashes.totals(words.ends - words.starts) - continuation_bytes,
        data.totals(_SYMBOLS.take(data.values)),
        [_count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()],
        _count_repeated_words(words.hashes),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    windows = shingles(words, REPEAT_WINDOW)
    _, codes = factorize(
        windows.values + windows.owners.view(np.uint64) * GOLDEN_RATIO_64
    )
    repeat_starts = concat_ranges(words.bounds[:-1], windows.sizes)[
        np.bincount(codes)[codes] > 1
    ]
    covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return words.totals(covered)


def _fingerprint(doc_id_col: str, text_col: str, language_col: str) -> Column:
    """Return a 128-bit digest of the id, language and text, which identifies a row's result."""
    fields = F.struct(
        column(doc_id_col).alias("id"),
        column(language_col).alias("language"),
        F.xxhash64(column(text_col)),
    )
    return F.unhex(F.md5(F.to_json(fields)))


def _compute_metrics(
    rows: DataFrame, model: KneserNeyModel, shard_entries: int
) -> DataFrame:
    """Materialize the rows, replacing text with the ``STATISTICS`` and each model's ``entropy``."""
    arrays = model.arrays(shard_entries)
    broadcast_arrays = rows.sparkSession.sparkContext.broadcast(arrays)
    vocabulary = model.vocabulary
    order = model.order
    spelling = model.words.spelling

    def get_lookup_keys(texts: pa.Array) -> np.ndarray:
        return HashedNgrams.of_texts(texts, order, other_half=True).keys

    def score_batch(texts: pa.Array, lookup: LookupFn) -> Sequence:
        words = split_words(texts)
        hashed_ngrams = HashedNgrams.of_texts(words, order, other_half=True)
        batch_entropies = [hashed_ngrams.entropies(lookup, spelling.chances(words))]
        if broadcast_arrays.value is not None:
            ngrams = word_ngrams(words, vocabulary, order)
            batch_entropies.append(broadcast_arrays.value.bits(ngrams) / ngrams.sizes)
        return *text_statistics(texts, words), *batch_entropies

    keep_cols = rows.drop("text").columns
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    schema += ", word_entropy double" + ("" if arrays is None else ", entropy double")
    table = model.words.table
    metrics = materialize_as_table(
        annotate_from_table(
            rows,
            "text",
            table,
            get_lookup_keys,
            score_batch,
            schema,
            keep_cols,
            shard_entries,
        )
    )
    broadcast_arrays.destroy()
    if arrays is not None:
        return metrics
    entropies = Lookup.build(
        sharded_entropies(rows, model, shard_entries), ["fingerprint"]
    )
    return materialize_as_table(attach_lookups(metrics, entropies))


def _compute_baseline_ranges(
    metrics: DataFrame, duplicates: NearDuplicateGroups, min_documents: int
) -> DataFrame:
    """Compute each language's median length and per-model entropy range, ``low`` to ``high``.

    Entropy is in bits per word. Each duplicate group counts once, using its mean. Medians are
    computed from fine-grained histograms, whose size is independent of the number of documents.
    """
    variants = Lookup.from_stored(duplicates.variants, ["text_key"])
    bins = ", ".join(
        f"'{prefix}entropy', round(avg({prefix}entropy), 2)"
        for prefix in MODEL_PREFIXES
    )
    histograms = materialize_as_table(
        attach_lookups(metrics.filter("NOT base_failed"), variants)
        .groupBy("language", F.coalesce("original", "text_key"))
        .agg(F.expr(f"map({bins}, 'size', round(log2(avg(n_words) + 1), 1)) AS bins"))
        .selectExpr("language", "explode(bins) AS (figure, bin)")
        .groupBy("language", "figure", "bin")
        .count()
    )
    metric_window = Window.partitionBy("language", "figure")
    metric_stats = (
        histograms.withColumn(
            "median", F.percentile("bin", 0.5, F.col("count")).over(metric_window)
        )
        .groupBy("language", "figure", "median")
        .agg(
            F.expr("percentile(abs(bin - median), 0.5, count) spread"),
            F.expr("sum(count) texts"),
        )
        .filter(F.col("texts") >= min_documents)
    )
    bounds = (
        F.expr(
            f"max(IF(figure = '{prefix}entropy', median {sign} spread, NULL)) AS {prefix}{bound}"
        )
        for prefix in MODEL_PREFIXES
        for bound, sign in (("low", "-"), ("high", "+"))
    )
    median_length = F.expr(
        "max(IF(figure = 'size', pow(2, median), NULL)) AS usual_words"
    )
    return metric_stats.groupBy("language").agg(median_length, *bounds)
