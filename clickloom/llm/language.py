"""Language identification with bit-sliced Bloom filters of byte n-grams.

Spark counts the n-grams of all labelled texts. Each language's profile goes into a Bloom filter,
and all filters share their hash functions, so they can be stored slot by slot: a slot holds one
bit per language. ANDing an n-gram's slots gives the mask of all languages that contain it. A text
is assigned the language with the most set bits, after correcting for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.frames import column, text_column
from clickloom.llm.tasks import Batches, annotate, count_keys, map_batches
from clickloom.llm.texts import RaggedArray, byte_ngrams, factorize, mix64, text_bytes
from clickloom.sources.scratch import materialize_as_table

UNDETERMINED = "und"

NGRAM_ORDERS = (3, 5)
SLOT_BITS = 21
NUM_HASHES = 3
# At this limit the filters take 128 MB in every task.
MAX_LANGUAGES = 512

# Count keys pack the language ID into the bits above the n-gram.
_NGRAM_BITS = 48
_NORMALIZED_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8
)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """A filter per language: bit ``b`` of ``planes[p, slot]`` belongs to language ``8p + b``."""

    languages: Sequence[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language profile."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        total = np.zeros(len(texts))
        for ngrams in _letter_ngrams(texts):
            distinct, inverse = factorize(ngrams.values)
            slots = _slots(distinct)
            row_offsets = ngrams.owners * 256
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(plane[slots]).take(inverse)
                mask_counts = np.bincount(
                    row_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, plane_index] += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
            total += ngrams.sizes
        popcounts = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = popcounts / np.maximum(total, 1)[:, None]
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def fit_language_filters(
    labelled_df: DataFrame,
    text_col: str = "text",
    language_col: str = "lang",
    min_share: float = 2e-6,
    max_ratio: float = 4.0,
) -> LanguageFilters:
    """Fit one Bloom filter per language from the rows whose ``language_col`` is not null.

    A profile holds the n-grams with a relative frequency of at least ``min_share``, so it has at
    most ``1 / min_share`` entries. It excludes those over ``max_ratio`` times as frequent in
    another language, because in a large corpus every language contains quotes from the others.
    Null texts are treated as empty, rows are not deduplicated, and empty input gives no languages.
    """
    df = labelled_df.select(
        column(language_col).cast("string").alias("language"), text_column(text_col)
    )
    df = df.filter("language IS NOT NULL")
    language_counts = (
        df.groupBy("language").count().orderBy(F.desc("count"), "language")
    )
    languages = [row.language for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_col} names more than {MAX_LANGUAGES} languages"
        )

    def extract_keys(batch: pa.RecordBatch) -> np.ndarray:
        language_ids = (
            pc.index_in(batch["language"], pa.array(languages))
            .to_numpy()
            .astype(np.uint64)
        )
        tags = language_ids << _NGRAM_BITS
        ngrams_by_order = _letter_ngrams(batch["text"])
        return np.concatenate(
            [
                ngrams.values | np.repeat(tags, ngrams.sizes)
                for ngrams in ngrams_by_order
            ]
        )

    counts = count_keys(df, extract_keys).selectExpr(
        f"int(key >> {_NGRAM_BITS}) AS language",
        f"key % {2**_NGRAM_BITS} AS gram",
        "count",
    )
    profiles = _build_profiles(materialize_as_table(counts), min_share, max_ratio)

    planes = np.zeros((-(-len(languages) // 8), 2**SLOT_BITS), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    filters = map_batches(profiles, _build_bloom_filters, "language int, bits binary")
    for language_id, packed in filters.collect():
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        planes[language_id // 8] |= bits << language_id % 8
        false_positive_rates[language_id] = bits.mean() ** NUM_HASHES
    return LanguageFilters(languages, planes, false_positive_rates)


def identify_languages(
    documents: DataFrame,
    filters: LanguageFilters,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text covered by that language's profile.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if no
    language was fitted. Ties are broken by most training rows, then by name. Rows are scored
    independently, including duplicates. ``keep`` lists the columns to pass through, all by default.
    """
    filters_bc = documents.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pa.Array) -> Sequence:
        languages = filters_bc.value.languages
        if not languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        coverage = filters_bc.value.coverage(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        best = pa.array(languages).take(coverage.argmax(axis=1))
        return pc.if_else(has_letter, best, UNDETERMINED), pc.if_else(
            has_letter, coverage.max(1), 0.0
        )

    return annotate(
        documents, text_col, predict, "lang_pred string, score double", keep
    )


def _build_profiles(counts: DataFrame, min_share: float, max_ratio: float) -> DataFrame:
    """Return one row per language, with the list of n-grams in its profile."""
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    return (
        counts.join(F.broadcast(totals), "language")
        .withColumn("share", F.col("count") / F.col("total"))
        .filter(F.col("share") >= min_share)
        .withColumn("highest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") * max_ratio >= F.col("highest"))
        .groupBy("language")
        .agg(F.collect_list("gram").alias("grams"))
    )


def _build_bloom_filters(profiles: Batches) -> Iterator[Sequence]:
    for batch in profiles:
        for language_id, ngrams in zip(batch["language"].to_pylist(), batch["grams"]):
            bits = np.zeros(2**SLOT_BITS, bool)
            bits[_slots(ngrams.values.to_numpy().view(np.uint64))] = True
            yield [language_id], [np.packbits(bits).tobytes()]


def _letter_ngrams(texts: pa.Array) -> list[RaggedArray]:
    """Extract byte n-grams after lowercasing and collapsing ASCII non-letter runs to one space."""
    data = text_bytes(pc.utf8_lower(texts), b" ", b" ")
    normalized = _NORMALIZED_BYTES.take(data.values)
    keep_mask = normalized != ord(" ")
    keep_mask[1:] |= normalized[:-1] != ord(" ")
    keep_mask[data.bounds[:-1]] = True
    letters = RaggedArray.of_sizes(normalized[keep_mask], data.totals(keep_mask))
    return [byte_ngrams(letters, order) for order in NGRAM_ORDERS]


def _slots(ngrams: np.ndarray) -> np.ndarray:
    """Return the Bloom filter slots of the n-grams, with one row per hash function."""
    shifts = np.arange(NUM_HASHES, dtype=np.uint64)[:, None] * SLOT_BITS
    return (mix64(ngrams) >> shifts & 2**SLOT_BITS - 1).view(np.int64)
