"""Exact counts of all short word windows (n-grams) with low disk usage.

Most windows occur only once, so a full count table would be several times the size of the corpus
and is never materialized. Instead, windows are sharded by their *pivot*, the second-to-last word.
Each shard counts the contexts of its pivots and reduces them to the aggregates a model needs. To
limit skew, the windows of a hot pivot are *split* across shards by their last word. Pivots are
processed in sequential waves; each rescans the texts and frees its disk space before the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.key_tables import SUMS_SCHEMA
from clickloom.llm.keys import KeyIndex, sort_keys
from clickloom.llm.parcels import (
    Columns,
    iter_rows,
    group_sums,
    joined,
    narrowed,
    serialize_arrays,
    pack_sorted,
    sum_by_key_in_slices,
    deserialize_arrays,
    unpack_sorted,
)
from clickloom.llm.tasks import (
    MOST_HELD_KEYS,
    Batches,
    map_batches,
    run_bounds,
    text_slices,
)
from clickloom.llm.texts import GOLDEN_RATIO_64, mix64
from clickloom.sources.scratch import materialize_with_cleanup

SHARD_WINDOWS = 600_000
LEAST_WAVE_WINDOWS = 8_000_000
# The most frequent words are dictionary-encoded for the shuffle, using two bytes instead of eight.
# The last code marks all other words.
RARE = 2**16 - 1
# Number of leading pivot bits used to divide a shard into slices for aggregation.
SLICE_BITS = 3


@dataclass(frozen=True)
class PivotShards:
    """A partitioning plan with ``waves`` passes of ``shards`` shards each.

    ``split`` lists the hot pivots and ``pieces`` the number of splits for each. Words are
    ``word_keys`` hashes. Key 0 marks a text boundary and is split across all shards.
    """

    waves: int
    shards: int
    split: np.ndarray
    pieces: np.ndarray
    common: np.ndarray

    @classmethod
    def plan(cls, counts: DataFrame, most_waves: int) -> PivotShards:
        """Plan the shards from ``key`` and ``count`` rows. Each word may have one row or a few."""
        [(total,)] = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).collect()
        num_waves = min(most_waves, total // LEAST_WAVE_WINDOWS + 1)
        parallelism = counts.sparkSession.sparkContext.defaultParallelism
        num_shards = max(parallelism, total // (num_waves * SHARD_WINDOWS) + 1)
        split_size = SHARD_WINDOWS // 4
        hot_words = (
            counts.filter(F.col("count") > split_size)
            .groupBy("key")
            .sum("count")
            .toArrow()
        )
        hot_keys, hot_counts = (column.to_numpy() for column in hot_words.columns)
        common_keys = (
            counts.orderBy(F.desc("count"), "key")
            .limit(RARE - 1)
            .toArrow()["key"]
            .to_numpy()
        )
        num_splits = np.append(num_shards, -(-hot_counts // split_size))
        return cls(
            num_waves,
            num_shards,
            np.append(0, hot_keys),
            num_splits,
            np.unique(np.append(0, common_keys)),
        )

    def is_split(self, words: np.ndarray) -> np.ndarray:
        return self._split.places(words, -1) >= 0

    def wave_of(self, pivots: np.ndarray) -> np.ndarray:
        return (pivots >> 16 & 0xFFFF) * self.waves >> 16

    def shard_of(self, words: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        num_splits = np.append(self.pieces, 1)[self._split.places(pivots, -1)]
        return (
            (pivots >> 32) + ((words >> 16 & 0xFFFFFF) * num_splits >> 24)
        ) % self.shards

    def ranks(self, windows: Columns) -> np.ndarray:
        """Return sort keys that order windows by shard, then by pivot, and group duplicates."""
        _, words, pivots, *_ = windows
        secondary_keys = (
            pivots >> 32 & 0xFFF00000
            | _hash_windows(windows).view(np.int64) >> 44 & 0xFFFFF
        )
        return (
            self.shard_of(words, pivots) << 32 | secondary_keys
        ) << 31 - self.shards.bit_length()

    def deal(self, buffer: list[Columns]) -> tuple[np.ndarray, list[bytes]]:
        """Drain a buffer of ``ranks`` and windows into serialized window counts for each shard."""
        columns = _drain_columns(buffer)
        order, ranks = sort_keys(next(columns))
        windows = [column.take(order) for column in columns]
        run_offsets = run_bounds(*windows)
        shard_ids = ranks.take(run_offsets[:-1]) >> 63 - self.shards.bit_length()
        counts = np.diff(run_offsets)
        del order, ranks
        shard_offsets = run_bounds(shard_ids)
        payloads = []
        for shard_slice in (slice(*bounds) for bounds in pairwise(shard_offsets)):
            tags, *words = (column.take(run_offsets[shard_slice]) for column in windows)
            words = np.concatenate(words)
            codes = self._common.places(words, RARE).astype(np.uint16)
            payloads.append(
                serialize_arrays(
                    [counts[shard_slice], tags, codes, words.compress(codes == RARE)]
                )
            )
        return shard_ids[shard_offsets[:-1]], payloads

    def open(self, payload: bytes) -> Columns:
        counts, tags, codes, rare_words = deserialize_arrays(payload)
        words = self.common.take(codes, mode="clip")
        words[np.flatnonzero(codes == RARE)] = rare_words
        return [counts, tags, *words.reshape(-1, len(counts))]

    @cached_property
    def _split(self) -> KeyIndex:
        return KeyIndex.of(self.split)

    @cached_property
    def _common(self) -> KeyIndex:
        return KeyIndex.of(self.common)


def sum_windows(
    texts: DataFrame,
    layout: PivotShards,
    window_fn: Callable[[pa.Array], Columns],
    aggregate_fn: Callable[[Columns], Iterable[Columns]],
) -> DataFrame:
    """Aggregate each shard's windows and materialize the serialized partial sums.

    ``window_fn`` returns a small tag for each window, followed by its words in reverse order.
    ``aggregate_fn`` receives the window counts followed by those columns; a window may appear more
    than once. Each call receives all of a shard's windows for the pivots it covers, and yields
    keys with integer columns that are summed across calls.
    """

    def extract_wave_windows(batch: pa.RecordBatch, wave: int) -> Columns:
        windows = window_fn(batch["text"])
        if layout.waves > 1:
            indices = np.flatnonzero(layout.wave_of(windows[2]) == wave)
            windows = [column.take(indices) for column in windows]
        return [layout.ranks(windows), *windows]

    def partition_windows(wave: int, batches: Batches) -> Iterator[Sequence]:
        buffer, size = [], 0
        for batch in text_slices(batches):
            buffer.append(extract_wave_windows(batch, wave))
            size += len(buffer[-1][0])
            if size > MOST_HELD_KEYS:
                yield layout.deal(buffer)
                size = 0
        if size:
            yield layout.deal(buffer)

    def aggregate_shards(batches: Batches) -> Iterator[Sequence]:
        for _, shard_rows in groupby(iter_rows(batches), itemgetter(0)):
            buffer, size, capacity = [], 0, MOST_HELD_KEYS
            for _, payload in shard_rows:
                buffer.append(layout.open(payload))
                size += len(buffer[-1][0])
                if size > capacity:
                    buffer = [_distinct(buffer)]
                    size = len(buffer[0][0])
                    capacity = max(capacity, 2 * size)
            partial_sums = chain.from_iterable(
                map(aggregate_fn, _slice_by_pivot(buffer))
            )
            sums = joined(map(narrowed, sum_by_key_in_slices(partial_sums)))
            yield [len(sums[0])], [pack_sorted(sums)]

    def aggregate_wave(wave: int) -> DataFrame:
        payloads = map_batches(
            texts, partial(partition_windows, wave), "shard int, data binary"
        )
        shuffled = payloads.repartitionById(
            layout.shards, "shard"
        ).sortWithinPartitions("shard")
        return map_batches(shuffled, aggregate_shards, SUMS_SCHEMA)

    wave_builders = (partial(aggregate_wave, wave) for wave in range(layout.waves))
    return reduce(
        DataFrame.union,
        [
            materialize_with_cleanup(texts.sparkSession, build)
            for build in wave_builders
        ],
    )


def collect_totals(sums: DataFrame, keys: np.ndarray, width: int) -> np.ndarray:
    """Total the first ``width`` columns of ``sum_windows`` for a small set of distinct ``keys``."""

    def filter_by_keys(batches: Batches) -> Iterator[Sequence]:
        for (payload,) in iter_rows(batches):
            shard_keys, *values = unpack_sorted(payload)
            indices = _places(shard_keys, keys, -1)
            yield [
                column[indices >= 0].astype(np.int64)
                for column in (indices, *values[:width])
            ]

    value_cols = [f"amount_{i}" for i in range(width)]
    schema = ", ".join(f"{name} long" for name in ("place", *value_cols))
    aggregated = (
        map_batches(sums.select("data"), filter_by_keys, schema)
        .groupBy("place")
        .sum(*value_cols)
        .toArrow()
    )
    indices, *values = (column.to_numpy() for column in aggregated.columns)
    totals = np.zeros((width, len(keys)), np.int64)
    totals[:, indices] = values
    return totals


def _drain_columns(parts: list[Columns]) -> Iterator[np.ndarray]:
    """Drain ``parts`` into concatenated columns, duplicating one column in memory at a time."""
    columns = list(zip(*parts))
    parts.clear()
    while columns:
        yield np.concatenate(columns.pop(0))


def _slice_by_pivot(parts: list[Columns]) -> Iterator[Columns]:
    """Drain a list of window counts into slices partitioned by pivot."""
    _, _, _, pivots, *_ = windows = list(_drain_columns(parts))
    slice_ids = (pivots.view(np.uint64) >> 64 - SLICE_BITS).astype(np.uint8)
    for slice_id in range(2**SLICE_BITS):
        if len(rows := np.flatnonzero(slice_ids == slice_id)):
            yield [column.take(rows) for column in windows]


def _distinct(parts: list[Columns]) -> Columns:
    """Deduplicate windows and sum their counts. Clears ``parts`` to avoid holding two copies."""
    counts, *windows = _drain_columns(parts)
    indices, counts = group_sums(_hash_windows(windows), counts)
    return [counts, *(column[indices] for column in windows)]


def _hash_windows(windows: Columns) -> np.ndarray:
    tags, *words = windows
    hashes = tags.astype(np.uint64)
    for column in words:
        hashes = mix64(hashes + GOLDEN_RATIO_64) + column.view(np.uint64)
    return hashes


def _places(words: np.ndarray, lookup_keys: np.ndarray, default: int) -> np.ndarray:
    return pc.index_in(words, pa.array(lookup_keys)).fill_null(default).to_numpy()
