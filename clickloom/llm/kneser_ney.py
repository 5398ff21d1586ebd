"""An interpolated modified Kneser-Ney model of word n-grams (Chen and Goodman, 1998).

Spark counts and smooths the n-grams; tasks score texts against sorted arrays of their hashes.
Two models are fitted per corpus. The *word model* covers all words, keyed by 64-bit hash, and grows
with the corpus; it distinguishes real words from garbled ones. The *shape model* keeps the most
frequent words and maps the rest to their shapes; it distinguishes prose from lists and word salad.
When they are too large for one task, ``key_tables`` and ``model_shards`` apply them in shards.

The model scores its own training corpus, so it must not memorize passages, or a good text with
many duplicates would look like spam. A hash of the surrounding words assigns each position to one
of two halves. These are modelled separately, and each position is predicted by the other half.
All duplicates of a passage get the same assignment, so none leaks into the score of another.

In the shape model an n-gram's key packs a leading 1 bit, its half and its word IDs, so a shift
gives its context key. In the word model it is the XOR of the keys of its context and its last word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.copies import NearDuplicateGroups
from clickloom.llm.frames import text_column
from clickloom.llm.key_tables import SUMS_SCHEMA, LookupFn, KeyTable
from clickloom.llm.parcels import Columns, group_sums, pack_sorted, sum_by_key
from clickloom.llm.spelling import SpellingModel, fit_spelling
from clickloom.llm.tasks import count_keys, limit_arrow_batch_size
from clickloom.llm.texts import GOLDEN_RATIO_64, RaggedArray, Words, factorize, mix64
from clickloom.llm.vocabulary import (
    SPARE_BIT,
    Vocabulary,
    count_words,
    build_vocabulary_from_counts,
    word_keys,
)
from clickloom.llm.window_counts import PivotShards, sum_windows, collect_totals
from clickloom.sources.folders import Folder
from clickloom.sources.scratch import (
    passing_scratch,
    eager_shuffle_cleanup,
    materialize_as_table,
    materialize_with_cleanup,
)

WORD_BITS = 15
BASE = 2**WORD_BITS
START, END = BASE - 2, BASE - 1
# Number of words on each side of a position that determine its half.
REACH = 3
# Discounts for counts of 1, 2 and 3+, used when the corpus is too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# With this many waves, counting word n-grams takes about as much disk space as the corpus.
COUNTING_WAVES = 3


class HashArray(NamedTuple):
    """A numeric lookup table, sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        hashes, first_indices = np.unique(
            mix64(keys.view(np.uint64)), return_index=True
        )
        return cls(hashes, values[first_indices])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        distinct, inverse = factorize(keys)
        queries = mix64(distinct.view(np.uint64))
        # Search in ascending order for better cache locality.
        order = np.argsort(queries)
        indices = np.empty(len(queries), np.int64)
        indices[order] = np.minimum(
            np.searchsorted(self.hashes, queries[order]), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == queries, self.values[indices], default
        ).take(inverse)


@dataclass(frozen=True)
class ModelArrays:
    """The in-memory form of a model or model shard, as used by a task."""

    order: int
    outcomes: int
    shares: HashArray
    backoffs: HashArray

    @classmethod
    def build(cls, entries: pa.Table, order: int, num_outcomes: int) -> ModelArrays:
        keys = entries["key"].to_numpy()
        shares = HashArray.build(keys, entries["share"].to_numpy())
        backoffs = HashArray.build(keys >> WORD_BITS, entries["backoff"].to_numpy())
        return cls(order, num_outcomes, shares, backoffs)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last word | context) for each n-gram, using the half encoded in its key."""
        halves = ngrams >> WORD_BITS * self.order
        probs = np.full(len(ngrams), 1 / self.outcomes)
        for length in range(1, self.order + 1):
            keys = ngrams & BASE**length - 1 | halves << WORD_BITS * length
            backoffs = self.backoffs.get(keys >> WORD_BITS, 1.0)
            probs = self.shares.get(keys, 0.0) + backoffs * probs
        return probs

    def bits(self, ngrams: RaggedArray) -> np.ndarray:
        """Sum the surprisal in bits of each text's ``word_ngrams``, scored by the other half."""
        return ngrams.totals(
            -np.log2(self.probabilities(ngrams.values ^ BASE**self.order))
        )


@dataclass(frozen=True)
class WordModel:
    """A ``table`` of n-grams and contexts by ``key``, which backs off to a ``spelling`` model.

    An n-gram's ``mass`` is its discounted count. A context's ``mass`` is the amount discounted
    from its ``total`` count.
    """

    table: KeyTable
    spelling: SpellingModel


class NgramStats(NamedTuple):
    """Additive per-shard statistics for the n-grams and contexts of a ``WordModel``.

    An n-gram has a raw count (``seen``) and an ``adjusted`` count. A context has the sum of its
    n-grams' counts, the pruned part of that sum (``dropped``), and the number of retained n-grams
    with counts of 1, 2 and 3+ (``once``, ``twice``, ``more``). ``group`` encodes the length and
    half. It is summed too, so divide it by ``parts``, the number of records merged.
    """

    key: np.ndarray
    seen: np.ndarray
    adjusted: np.ndarray
    dropped: np.ndarray
    once: np.ndarray
    twice: np.ndarray
    more: np.ndarray
    group: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, **fields: np.ndarray) -> NgramStats:
        zeros = np.zeros(len(key), np.int64)
        return cls(
            **{
                **dict.fromkeys(cls._fields, zeros),
                "key": key,
                "parts": zeros + 1,
                **fields,
            }
        )


class HashedNgrams(NamedTuple):
    """Keys for each word and end-of-text token, and for its ``contexts`` of 0, 1 and more words.

    A context's lowest bit is its half, and the next bit flags the start of a text.
    """

    words: RaggedArray
    contexts: list[np.ndarray]

    @classmethod
    def of_texts(
        cls, texts: pa.Array | Words, order: int, other_half: bool = False
    ) -> HashedNgrams:
        """Hash n-grams under their own half for counting, or the ``other_half`` for scoring."""
        tokens = _word_keys_with_eos(texts)
        words = _hash_words(tokens.values)
        padded, positions = RaggedArray(words, tokens.bounds).padded(order - 1, 0)
        history = [padded[positions - lag] for lag in range(1, order)]
        return cls(
            RaggedArray(words, tokens.bounds),
            _context_keys(_assign_halves(tokens) ^ other_half, history),
        )

    @property
    def keys(self) -> np.ndarray:
        """All keys that ``entropies`` looks up."""
        return np.concatenate(
            self.contexts + [keys ^ self.words.values for keys in self.contexts]
        )

    def entropies(self, lookup: LookupFn, spelling_probs: np.ndarray) -> np.ndarray:
        """Return each text's bits per word under a ``WordModel``, given spelling probabilities."""
        probs = spelling_probs.copy()
        for contexts in self.contexts:
            (ngram_mass, _), (backoff_mass, total) = lookup(
                contexts ^ self.words.values
            ), lookup(contexts)
            np.divide(
                ngram_mass + backoff_mass * probs, total, out=probs, where=total > 0
            )
        return self.words.totals(-np.log2(probs)) / self.words.sizes


@dataclass(frozen=True)
class KneserNeyModel:
    """The shape model, the word model (``words``) and the corpus's near-duplicates (``copies``).

    The ``table`` has each n-gram's ``key``, discounted ``share`` and its context's ``backoff``.
    """

    table: DataFrame
    vocabulary: Vocabulary
    order: int
    words: WordModel
    copies: NearDuplicateGroups

    @property
    def outcomes(self) -> int:
        """The number of possible next tokens: every word ID, plus end-of-text."""
        return len(self.vocabulary) + 1

    def arrays(self, max_entries: int) -> ModelArrays | None:
        """Collect the shape model, or return None if it has over ``max_entries`` n-grams."""
        if self.table.count() > max_entries:
            return None
        return ModelArrays.build(self.table.toArrow(), self.order, self.outcomes)


def fit_kneser_ney(
    documents: DataFrame,
    text_col: str = "text",
    order: int = 3,
    min_word_share: float = 2e-4,
    min_count: int = 2,
) -> KneserNeyModel:
    """Count every n-gram of every text, and smooth the counts. Null texts are treated as empty.

    An n-gram seen fewer than ``min_count`` times in its half is pruned, and all its mass goes to
    the shorter contexts. In the shape model only, words with a frequency below ``min_word_share``
    in either half are replaced by their shape. The word model uses one text per near-duplicate
    group: their edits would move positions to the other half, until both had memorized the text.
    """
    if not 2 <= order <= 4 or min_word_share < 1 / 32_000:
        raise ValueError(
            "The order must be 2, 3 or 4, and min_word_share at least 1 / 32000"
        )
    spark = documents.sparkSession
    with passing_scratch(spark), eager_shuffle_cleanup(spark), limit_arrow_batch_size(
        spark
    ):
        counts = count_words(documents, text_col, _keys_by_half)
        vocabulary = _build_shared_vocabulary(counts, min_word_share)
        untagged_counts = counts.withColumn("key", F.col("key").bitwiseAND(~SPARE_BIT))
        layout = PivotShards.plan(untagged_counts, COUNTING_WAVES)
    texts = documents.select(text_column(text_col))
    with limit_arrow_batch_size(spark):
        table = materialize_with_cleanup(
            spark, lambda: _build_shape_table(texts, vocabulary, order, min_count)
        )
        duplicates = NearDuplicateGroups.find(documents, text_col)
        word_model = _fit_word_model(
            duplicates.originals(), layout, order, max(min_count, 1)
        )
    return KneserNeyModel(table, vocabulary, order, word_model, duplicates)


def estimate_discounts(count_freqs: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts of one order from its counts of counts for 1 to 4."""
    if not all(count_freqs.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    scale = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
    discounts = tuple(
        k - (k + 1) * scale * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def word_ngrams(
    texts: pa.Array | Words, vocabulary: Vocabulary, order: int
) -> RaggedArray:
    """Return the key of the n-gram ending at each word and at each end-of-text token."""
    tokens = _word_keys_with_eos(texts)
    word_ids = vocabulary.number(tokens)
    word_ids.values[word_ids.bounds[1:] - 1] = END
    padded, positions = word_ids.padded(order - 1, START)
    keys = 2 + _assign_halves(tokens).astype(np.int64)
    for lag in reversed(range(order)):
        keys = keys << WORD_BITS | padded[positions - lag]
    return RaggedArray(keys, tokens.bounds)


def _build_shape_table(
    texts: DataFrame, vocabulary: Vocabulary, order: int, min_count: int
) -> DataFrame:
    top_counts = count_keys(
        texts, lambda batch: word_ngrams(batch["text"], vocabulary, order).values
    )
    counts = _adjusted_counts(top_counts, order)

    # Each half has its own discounts for each length.
    group = F.expr(f"int(2 * (length - 1) + (key >> {WORD_BITS} * length) % 2)")
    is_retained = F.col("seen") >= min_count
    discount = _discount(counts, group, is_retained, order)

    # A context has at most one row per word ID, so window partitions stay small in any corpus.
    context_window = Window.partitionBy("context")
    total = F.sum("adjusted").over(context_window)
    table = counts.withColumn("context", F.shiftright("key", WORD_BITS)).select(
        "key",
        "seen",
        ((F.col("adjusted") - discount) / total).cast("float").alias("share"),
        (F.sum(discount).over(context_window) / total).cast("float").alias("backoff"),
    )
    return table.filter(is_retained).drop("seen")


def _fit_word_model(
    texts: DataFrame, layout: PivotShards, order: int, min_count: int
) -> WordModel:
    """Count and smooth the n-grams of all words, with counts as in ``_adjusted_counts``."""
    spark = texts.sparkSession
    folder = Folder.scratch(texts.sparkSession)
    with passing_scratch(spark), eager_shuffle_cleanup(spark):
        aggregate = partial(
            _aggregate_shard, layout=layout, order=order, min_count=min_count
        )
        sums_df = sum_windows(texts, layout, partial(_windows, order=order), aggregate)

        # No shard has the full count of a split word, so these few are finalized on the driver.
        halves = np.repeat([0, 1], len(layout.split))
        split_keys = np.tile(_hash_words(layout.split), 2) ^ halves
        freq_keys = _count_of_counts_keys(*np.mgrid[: 2 * order, 1:5]).ravel()
        totals = collect_totals(
            sums_df, np.concatenate([split_keys, freq_keys]), width=2
        )
        (seen, adjusted), (_, count_freqs) = np.split(totals, [len(split_keys)], axis=1)
        halves, adjusted, is_retained = (
            col[seen > 0] for col in (halves, adjusted, seen >= min_count)
        )
        count_freqs = count_freqs.reshape(-1, 4)
        count_freqs[:2] += _counts_of_counts(halves, adjusted)
        split_stats = sum_by_key(
            [
                _context_stats(
                    1, halves, adjusted, is_retained, np.ones(len(is_retained), bool)
                )
            ]
        )
        packed_stats = pa.table(
            [[len(split_stats[0])], [pack_sorted(split_stats)]], sums_df.columns
        )

        by_group = np.array(
            [
                estimate_discounts(dict(enumerate(row, 1)))
                for row in count_freqs.tolist()
            ]
        )
        smooth = partial(_smooth_counts, by_group=by_group, min_count=min_count)
        sums_df = sums_df.union(spark.createDataFrame(packed_stats, SUMS_SCHEMA))
        table = KeyTable.build(sums_df, smooth, ["mass", "total"], folder)
        return WordModel(table, fit_spelling(texts))


def _windows(texts: pa.Array, order: int) -> Columns:
    """Return a window of 3+ words ending at each position, tagged with its half and the prior's."""
    tokens = _word_keys_with_eos(texts)
    width = max(order, 3)
    halves, (padded, positions) = _assign_halves(tokens), tokens.padded(width - 1, 0)
    history = (padded[positions - lag] for lag in range(1, width))
    return [halves + 2 * np.roll(halves, 1), tokens.values, *history]


def _aggregate_shard(
    windows: Columns, layout: PivotShards, order: int, min_count: int
) -> Iterator[NgramStats]:
    """Aggregate the counted ``_windows`` of one shard into partial model statistics."""
    counts, tags, raw_words, *raw_history = windows
    words = _hash_words(raw_words)
    history = [_hash_words(col) * (col != 0) for col in raw_history]
    contexts = _context_keys(tags & 1, history[: order - 1])
    is_split = layout.is_split(raw_history[0])

    rows, seen = np.arange(len(counts)), counts
    for length in range(order, 1, -1):
        rows, seen, continuations = _aggregate_by_key(
            contexts[length - 1] ^ words, rows, seen
        )
        context = contexts[length - 1][rows]
        adjusted = (
            seen if length == order else np.where(context & 2, seen, continuations)
        )
        yield from _ngram_stats_for_order(
            length, context, words[rows], seen, adjusted, is_split[rows], min_count
        )

    # A split word is counted where it ends a bigram, and any other word where it is the pivot.
    ends_in_split = layout.is_split(raw_words[rows])
    keys = contexts[0] ^ words
    rows, seen, continuations = _aggregate_by_key(
        keys, rows[ends_in_split], seen[ends_in_split]
    )
    yield NgramStats.of(
        keys[rows], seen=seen, adjusted=continuations, group=contexts[0][rows]
    )

    pivots, (halves, context) = history[0], _context_keys(tags >> 1, history[1:2])
    rows, seen, _ = _aggregate_by_key(
        context ^ pivots, np.flatnonzero(~is_split), counts[~is_split]
    )
    rows, seen, continuations = _aggregate_by_key(halves ^ pivots, rows, seen)
    is_shared = np.ones(len(rows), bool)
    yield from _ngram_stats_for_order(
        1, halves[rows], pivots[rows], seen, continuations, is_shared, min_count
    )


def _aggregate_by_key(keys: np.ndarray, rows: np.ndarray, seen: np.ndarray) -> Columns:
    """Group ``rows`` by key and return a representative row, the ``seen`` sum and the row count."""
    # Rehash first: a word's keys in the two halves differ only in the low bit, which sorts slowly.
    rehashed = keys[rows].view(np.uint64) * GOLDEN_RATIO_64
    indices, seen, row_counts = group_sums(rehashed, seen, np.ones(len(rows), np.uint8))
    return rows[indices], seen, row_counts


def _ngram_stats_for_order(
    length: int,
    contexts: np.ndarray,
    words: np.ndarray,
    seen: np.ndarray,
    adjusted: np.ndarray,
    is_shared: np.ndarray,
    min_count: int,
) -> Iterator[NgramStats]:
    """Yield stats for retained n-grams, their contexts, and the counts of counts before pruning.

    The input counts must be complete totals, not partial sums.
    """
    is_retained = seen >= min_count
    halves = contexts & 1
    base_group = 2 * (length - 1)
    keys = contexts[is_retained] ^ words[is_retained]
    groups = base_group + halves[is_retained]
    yield NgramStats.of(
        keys, seen=seen[is_retained], adjusted=adjusted[is_retained], group=groups
    )
    yield _context_stats(length, contexts, adjusted, is_retained, is_shared)
    freq_keys = _count_of_counts_keys(*np.mgrid[base_group : base_group + 2, 1:5])
    yield NgramStats.of(
        freq_keys.ravel(), adjusted=_counts_of_counts(halves, adjusted).ravel()
    )


def _context_stats(
    length: int,
    contexts: np.ndarray,
    adjusted: np.ndarray,
    is_retained: np.ndarray,
    is_shared: np.ndarray,
) -> NgramStats:
    """Aggregate the contexts that have a retained n-gram, or may have one in another shard."""
    buckets = np.minimum(adjusted, 3).astype(np.uint8) * is_retained
    values = (
        is_retained | is_shared,
        adjusted,
        adjusted * ~is_retained,
        buckets == 1,
        buckets == 2,
        buckets == 3,
    )
    indices, needed, *sums = group_sums(contexts, *values)
    needed = np.flatnonzero(needed)
    keys = contexts[indices[needed]]
    names = ("adjusted", "dropped", "once", "twice", "more")
    fields = {name: col[needed] for name, col in zip(names, sums)}
    return NgramStats.of(keys, group=2 * (length - 1) + (keys & 1), **fields)


def _counts_of_counts(halves: np.ndarray, adjusted: np.ndarray) -> np.ndarray:
    """Return the number of n-grams with each count from 1 to 4, per half."""
    return np.bincount(6 * halves + np.minimum(adjusted, 5), minlength=12).reshape(
        2, 6
    )[:, 1:5]


def _count_of_counts_keys(group: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Return small reserved keys starting at 2, since 0 and 1 identify the empty contexts."""
    return 1 + 4 * group + count


def _smooth_counts(totals: Columns, by_group: np.ndarray, min_count: int) -> Columns:
    """Return the ``key``, ``mass`` and ``total`` of the retained n-grams and their contexts."""
    stats = NgramStats(*totals)
    group = stats.group // stats.parts
    is_ngram = stats.seen >= min_count
    ngram_mass = stats.adjusted - by_group[group, stats.adjusted.clip(1, 3) - 1]
    bucket_counts = stats.once, stats.twice, stats.more
    backoff_mass = stats.dropped + sum(
        count * discounts[group] for count, discounts in zip(bucket_counts, by_group.T)
    )
    columns = (
        stats.key,
        np.where(is_ngram, ngram_mass, backoff_mass),
        np.where(is_ngram, 0, stats.adjusted),
    )
    is_retained = is_ngram | (sum(bucket_counts) > 0)
    return [col[is_retained] for col in columns]


def _hash_words(words: np.ndarray) -> np.ndarray:
    return mix64(words.view(np.uint64) + GOLDEN_RATIO_64).view(np.int64)


def _context_keys(halves: np.ndarray, history: Columns) -> list[np.ndarray]:
    """Build keys for contexts of increasing length from word hashes, left-padded with 0."""
    contexts = [halves.astype(np.uint64)]
    for words in history:
        flags = (words == 0) * np.uint64(2) | contexts[0]
        contexts.append(
            mix64((contexts[-1] + 1) * GOLDEN_RATIO_64 + words.view(np.uint64)) << 2
            | flags
        )
    return [keys.view(np.int64) for keys in contexts]


def _discount(
    counts: DataFrame, group: Column, is_retained: Column, order: int
) -> Column:
    """Return each n-gram's ``group`` discount, or its full adjusted count if it is pruned."""
    count_freqs = [{} for _ in range(2 * order)]
    count_freqs_df = counts.filter("adjusted <= 4").groupBy(group, "adjusted").count()
    for group_id, adjusted, num_ngrams in count_freqs_df.collect():
        count_freqs[group_id][adjusted] = num_ngrams
    by_group = F.array(
        *(F.lit(list(estimate_discounts(freqs))) for freqs in count_freqs)
    )
    discount = by_group[group][F.expr("int(least(adjusted, 3)) - 1")]
    return F.when(is_retained, discount).otherwise(F.col("adjusted"))


def _word_keys_with_eos(texts: pa.Array | Words) -> RaggedArray:
    """Return the ``word_keys``, with a 0 appended to mark the end of each text."""
    words = word_keys(texts)
    return RaggedArray.of_sizes(
        np.insert(words.values, words.bounds[1:], 0), words.sizes + 1
    )


def _assign_halves(words: RaggedArray) -> np.ndarray:
    """Assign each word to half 0 or 1 by XORing one hash bit of every word within ``REACH``."""
    hash_bytes, positions = RaggedArray(
        (words.values >> 8).astype(np.uint8), words.bounds
    ).padded(REACH, 0)
    bits = [
        np.roll(hash_bytes, offset) >> offset + REACH
        for offset in range(-REACH, REACH + 1)
    ]
    return np.bitwise_xor.reduce(bits)[positions] & 1


def _keys_by_half(texts: pa.Array) -> RaggedArray:
    words = word_keys(texts)
    return RaggedArray(words.values | _assign_halves(words) * SPARE_BIT, words.bounds)


def _build_shared_vocabulary(counts: DataFrame, min_share: float) -> Vocabulary:
    """Select words frequent in both halves, excluding those inflated by one duplicated passage."""
    keys = build_vocabulary_from_counts(counts, min_share / 2).keys
    return Vocabulary(keys[(keys & SPARE_BIT == 0) & np.isin(keys | SPARE_BIT, keys)])


def _adjusted_counts(top_counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every ``length`` with their raw (``seen``) and ``adjusted`` counts.

    Below the top order, the adjusted count is the continuation count (the number of distinct
    preceding words), unless the n-gram starts a text.
    """
    top_level = top_counts.selectExpr(
        f"{order} AS length", "key", "count AS seen", "count AS adjusted"
    )
    levels = [materialize_as_table(top_level)]
    for length in reversed(range(1, order)):
        half = f"(key >> {WORD_BITS * (length + 1)})"
        suffix = F.expr(f"{half} * {BASE**length}L + key % {BASE**length}").alias("key")
        starts_text = f"(key >> {WORD_BITS * (length - 1)}) % {BASE} = {START}"
        suffix_counts = (
            levels[-1]
            .groupBy(suffix)
            .agg(F.expr("sum(seen) seen"), F.expr("count(*) n"))
        )
        adjusted = f"IF({starts_text}, seen, n) AS adjusted"
        level = suffix_counts.selectExpr(f"{length} AS length", "key", "seen", adjusted)
        levels.append(materialize_as_table(level))
    return reduce(DataFrame.union, levels)
