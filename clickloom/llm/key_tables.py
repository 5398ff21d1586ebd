"""Score texts against a stored lookup table of any size, whose ``key`` is a 64-bit hash.

Tables are range-partitioned into shards. A small table is broadcast. For a large one, the texts
are split into blocks. Each block deduplicates its lookup keys, so frequent words cause no shard
skew, and is scored once the responses arrive. Requests contain only key prefixes, and return every
matching entry. A task holds one shard or one block at a time, and the table is never shuffled.
Texts are processed in sequential waves, each of which frees its disk space before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clickloom.llm.frames import column, non_conflicting_columns, text_column
from clickloom.llm.parcels import (
    SLICE_KEYS,
    Columns,
    iter_rows,
    joined,
    serialize_batch,
    pack_sorted,
    sum_by_key_in_slices,
    deserialize_batch,
    unpack_sorted,
)
from clickloom.llm.tasks import (
    Batches,
    annotate,
    map_batches,
    run_bounds,
    limit_arrow_batch_size,
    text_slices,
)
from clickloom.operators.ordering import ROW_OFFSET_BITS
from clickloom.sources.folders import BucketSpec, Folder
from clickloom.sources.scratch import (
    eager_shuffle_cleanup,
    materialize_as_table,
    materialize_with_cleanup,
)

# Returns one array per value column of a table, with 0 for missing keys.
LookupFn = Callable[[np.ndarray], np.ndarray]

SHARD_ENTRIES = 3_000_000
# Approximate number of partial sums aggregated in memory per stored shard.
SHARD_SUMS = 1_200_000
ADDING_WAVES = 4
# Number of leading key bits that determine the shard.
RANGE_BITS = 20
# Prefix bits beyond those needed to index the entries, which keep false positives rare.
SPARE_BITS = 3
BLOCK_BYTES = 4 << 20
# A task fetches all its blocks and their lookup responses at once, into off-heap memory.
BLOCKS_PER_TASK = 2
# Target number of waves, adjusted if a wave would have too few bytes, or too many per shard.
WAVES = 10
LEAST_WAVE_BYTES = 32 << 20
MOST_WAVE_BYTES_PER_SHARD = 32 << 20

SUMS_SCHEMA = "entries long, data binary"
_MAIL_SCHEMA = "block long, shard long, data binary"
# SQL expressions for a block's source partition ID and its offset within that partition.
_SOURCE = f"(block >> {ROW_OFFSET_BITS})"
_PLACE = f"(block % {2**ROW_OFFSET_BITS})"


@dataclass(frozen=True)
class KeyArrays:
    """All or part of a table in memory, as sorted ``keys`` and a row of ``values`` per key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, entries: pa.Table) -> KeyArrays:
        order = np.argsort(entries["key"].to_numpy())
        return cls.of_sorted([col.to_numpy()[order] for col in entries.columns])

    @classmethod
    def of_sorted(cls, columns: Columns) -> KeyArrays:
        return cls(columns[0], np.stack(columns[1:], axis=1))

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros((self.values.shape[1], len(keys)))
        indices = self._nearest(keys)
        is_match = self.keys.take(indices) == keys
        values = self.values.take(indices, axis=0).T.astype(float, order="C")
        values *= is_match
        return values

    def starting_with(self, prefixes: np.ndarray, shift: int) -> Columns:
        """Return the entries whose ``key >> shift`` is in ``prefixes``, which must be distinct."""
        indices = self._nearest(prefixes << shift)
        matches = []
        while len(indices):
            indices = indices.compress(self.keys.take(indices) >> shift == prefixes)
            matches.append(indices)
            indices = indices[indices + 1 < len(self.keys)]
            indices, prefixes = indices + 1, self.keys.take(indices) >> shift
        indices = np.sort(np.concatenate(matches), kind="stable")
        return [self.keys.take(indices), *self.values.take(indices, axis=0).T.copy()]

    @cached_property
    def _slots(self) -> tuple[int, np.ndarray]:
        """The prefix shift and the start offset per prefix. Assumes uniformly distributed keys."""
        span = int(self.keys[-1]) - int(self.keys[0])
        shift = max(0, span.bit_length() - len(self.keys).bit_length() - 1)
        min_prefix, max_prefix = self.keys[[0, -1]] >> shift
        sizes = np.zeros(max_prefix - min_prefix + 2, np.int32)
        for start in range(0, len(self.keys), SLICE_KEYS):
            slots = (self.keys[start : start + SLICE_KEYS] >> shift) - min_prefix
            np.add.at(sizes[1:], slots, np.int32(1))
        return shift, np.cumsum(sizes, dtype=np.int32, out=sizes)

    def _nearest(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of the first entry >= each key, or the last index if there is none."""
        (shift, offsets), keys = self._slots, keys.clip(self.keys[0], self.keys[-1])
        indices = offsets.take((keys >> shift) - (self.keys[0] >> shift)).astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys.take(indices) < keys)
        while len(pending):
            indices[pending] = next_indices = indices.take(pending) + 1
            pending = pending.compress(
                self.keys.take(next_indices) < keys.take(pending)
            )
        return indices


@dataclass(frozen=True)
class KeyTable:
    """A table of ``entries`` distinct keys and float columns ``names``, with one blob per shard."""

    parcels: DataFrame
    names: Sequence[str]
    shards: int
    entries: int

    @classmethod
    def build(
        cls,
        sums_df: DataFrame,
        finalize: Callable[[Columns], Columns],
        names: Sequence[str],
        folder: Folder,
    ) -> KeyTable:
        """Aggregate materialized partial sums by key, apply ``finalize`` and save the result.

        ``sums_df`` must match ``SUMS_SCHEMA``. ``finalize`` may drop keys, but must preserve their
        order. Shards are processed in waves, so only part of the sums is on disk twice at a time.
        """
        [(num_sums,)] = sums_df.agg(F.sum("entries")).collect()
        cores = folder.spark.sparkContext.defaultParallelism
        shards = max(cores, -(-(num_sums or 0) // SHARD_SUMS))
        step = cores * -(-shards // (cores * ADDING_WAVES))

        def route_sums(wave: range, batches: Batches) -> Iterator[Sequence]:
            for (data,) in iter_rows(batches):
                columns = unpack_sorted(data)
                wave_slice = slice(
                    *_shard_ids(columns[0], shards).searchsorted(
                        [wave.start, wave.stop]
                    )
                )
                yield _deal([col[wave_slice] for col in columns], shards)

        def merge_sums(batches: Batches) -> Iterator[Sequence]:
            for shard, shard_rows in groupby(iter_rows(batches), itemgetter(0)):
                totals = sum_by_key_in_slices(
                    unpack_sorted(data) for _, data in shard_rows
                )
                columns = joined(
                    [keys, *np.float32(values)]
                    for keys, *values in map(finalize, totals)
                )
                if len(columns[0]):
                    yield [shard], [len(columns[0])], [pack_sorted(columns)]

        def aggregate_wave(wave: range) -> DataFrame:
            routed_df = map_batches(
                sums_df.select("data"),
                partial(route_sums, wave),
                "shard long, data binary",
            )
            partitioned_df = routed_df.repartitionById(
                len(wave), F.expr(f"int(shard - {wave.start})")
            )
            sorted_df = partitioned_df.sortWithinPartitions("shard")
            return map_batches(sorted_df, merge_sums, f"shard long, {SUMS_SCHEMA}")

        waves = [
            aggregate_wave(range(shards)[start : start + step])
            for start in range(0, shards, step)
        ]
        with eager_shuffle_cleanup(folder.spark):
            folder.save_bucketed(
                "shards", lambda: waves, BucketSpec("shard", shards), in_place=True
            )
        shards_df = folder.read("shards")
        [(num_entries,)] = shards_df.agg(F.sum("entries")).collect()
        return cls(shards_df.drop("entries"), names, shards, num_entries or 0)

    @property
    def nothing(self) -> Columns:
        return [np.empty(0, np.int64), *np.empty((len(self.names), 0), np.float32)]

    def count(self) -> int:
        return self.entries

    def toArrow(self) -> pa.Table:
        """Collect all entries to the driver, like ``DataFrame.toArrow``."""
        parts = [unpack_sorted(data) for _, data in sorted(self.parcels.collect())]
        return pa.table(joined([self.nothing, *parts]), ["key", *self.names])


def annotate_from_table(
    rows: DataFrame,
    text_col: str,
    table: KeyTable,
    key_fn: Callable[[pa.Array], np.ndarray],
    score_fn: Callable[[pa.Array, LookupFn], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    shard_entries: int = SHARD_ENTRIES,
    store_texts: bool = False,
) -> DataFrame:
    """Like ``annotate``, for a ``score_fn`` that looks up the keys from ``key_fn`` in ``table``.

    Above ``shard_entries`` entries, a sharded lookup replaces the broadcast, with the same result.
    ``rows`` is then scanned once per wave, so it must be deterministic. ``store_texts`` avoids
    these rescans at the cost of a compressed copy on disk.
    """
    spark = rows.sparkSession
    sc = rows.sparkSession.sparkContext
    if table.entries <= shard_entries:
        table_bc = sc.broadcast(KeyArrays.build(table.toArrow()))
        return annotate(
            rows,
            text_col,
            lambda texts: score_fn(texts, table_bc.value.find),
            schema,
            keep,
        )

    score_schema = StructType.fromDDL(schema)
    keep_cols = non_conflicting_columns(
        rows.columns if keep is None else keep, score_schema.names
    )
    aliased_cols = [column(name).alias(f"_{i}") for i, name in enumerate(keep_cols)]
    input_df = rows.select(*aliased_cols, text_column(text_col))
    fields = [
        StructField(field.name, field.dataType) for field in input_df.schema.fields[:-1]
    ]
    empty_columns = table.nothing
    raw_text = column(text_col).cast("string")
    [(total_bytes,)] = rows.agg(
        F.coalesce(F.sum(F.octet_length(raw_text)), F.lit(0))
    ).collect()
    min_waves = total_bytes // (MOST_WAVE_BYTES_PER_SHARD * table.shards) + 1
    num_waves = max(min_waves, min(WAVES, total_bytes // LEAST_WAVE_BYTES + 1))
    waves_per_scan = num_waves if store_texts else 1

    def split_into_blocks(batches: Batches) -> Iterator[Sequence]:
        for batch in text_slices(batches, BLOCK_BYTES):
            yield [[serialize_batch(batch)]]

    def score_block(blobs: Iterator[bytes]) -> Iterator[Sequence]:
        block = next(blobs)
        arrays = KeyArrays.of_sorted(
            joined([empty_columns, *map(unpack_sorted, blobs)])
        )
        for batch in text_slices([deserialize_batch(block)]):
            yield *batch.columns[:-1], *score_fn(batch["text"], arrays.find)

    def score_partition(batches: Batches) -> Iterator[Sequence]:
        for _, block_rows in groupby(iter_rows(batches), itemgetter(0)):
            yield from score_block(map(itemgetter(2), block_rows))

    def score_wave(blocks: DataFrame) -> DataFrame:
        num_partitions = max(
            sc.defaultParallelism,
            total_bytes // (num_waves * BLOCK_BYTES * BLOCKS_PER_TASK),
        )
        # Hash partitioning would be skewed with so few blocks.
        partition_id = F.expr(
            f"int(({_SOURCE} + {_PLACE} DIV {waves_per_scan}) % {num_partitions})"
        )
        blocks_with_entries_df = (
            _lookup_block_entries(blocks, table, key_fn)
            .unionByName(blocks, allowMissingColumns=True)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("block", "shard")
        )
        return map_batches(
            blocks_with_entries_df,
            score_partition,
            StructType(fields + score_schema.fields),
        )

    def score_in_waves(df: DataFrame) -> DataFrame:
        blocks = map_batches(
            df.select(*aliased_cols, text_column(text_col)),
            split_into_blocks,
            "data binary",
        )
        *earlier_waves, last_wave = _assign_waves(blocks, waves_per_scan)
        results = [
            materialize_with_cleanup(spark, partial(score_wave, wave))
            for wave in earlier_waves
        ]
        return reduce(DataFrame.union, [*results, score_wave(last_wave)])

    wave_id = F.pmod(F.xxhash64(raw_text), F.lit(num_waves))
    scans = (
        [rows] if store_texts else [rows.filter(wave_id == i) for i in range(num_waves)]
    )
    with limit_arrow_batch_size(spark):
        results = [
            materialize_with_cleanup(spark, partial(score_in_waves, df)) for df in scans
        ]
    return reduce(DataFrame.union, results).toDF(*keep_cols, *score_schema.names)


def _assign_waves(blocks: DataFrame, num_waves: int) -> list[DataFrame]:
    """Materialize blocks with unique IDs, spreading each partition's blocks evenly across waves."""
    wave_id = F.expr(f"int(({_SOURCE} + {_PLACE}) % {num_waves})")
    indexed_df = blocks.select(F.monotonically_increasing_id().alias("block"), "data")
    stored_df = materialize_as_table(
        indexed_df.withColumn("wave", wave_id), partition_by="wave"
    )
    return [stored_df.filter(F.col("wave") == i).drop("wave") for i in range(num_waves)]


def _lookup_block_entries(
    blocks: DataFrame, table: KeyTable, key_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the matching entries per ``block`` and ``shard``, including a few false positives."""
    shards = table.shards
    shift = 64 - max(RANGE_BITS, table.entries.bit_length() + SPARE_BITS)

    def build_requests(batches: Batches) -> Iterator[Sequence]:
        for block_id, data in iter_rows(batches):
            parts = [
                key_fn(batch["text"]) >> shift
                for batch in text_slices([deserialize_batch(data)])
            ]
            # 32-bit integers sort twice as fast.
            prefixes = np.sort(
                np.concatenate(parts, dtype=np.int32 if shift >= 32 else np.int64)
            )
            distinct = prefixes[run_bounds(prefixes)[:-1]].astype(np.int64)
            shard_ids, requests = _deal([distinct], shards, shift)
            yield [block_id] * len(shard_ids), shard_ids, requests

    def lookup_in_shard(shard: pa.Table, requests: pa.Table) -> pa.Table:
        if not len(shard) or not len(requests):
            return requests[:0]
        arrays = KeyArrays.of_sorted(unpack_sorted(shard["data"][0].as_py()))
        requested = (unpack_sorted(data.as_py())[0] for data in requests["data"])
        responses = [
            pack_sorted(arrays.starting_with(prefixes, shift)) for prefixes in requested
        ]
        return requests.drop_columns("data").append_column("data", pa.array(responses))

    requests = map_batches(blocks, build_requests, _MAIL_SCHEMA).groupBy("shard")
    return (
        table.parcels.groupBy("shard")
        .cogroup(requests)
        .applyInArrow(lookup_in_shard, _MAIL_SCHEMA)
    )


def _deal(
    columns: Columns, shards: int, shift: int = 0
) -> tuple[np.ndarray, list[bytes]]:
    """Split key-sorted columns into shard IDs and blobs. Keys come right-shifted by ``shift``."""
    shard_ids = _shard_ids(columns[0], shards, shift)
    bounds = run_bounds(shard_ids)
    chunks = ([col[start:stop] for col in columns] for start, stop in pairwise(bounds))
    return shard_ids[bounds[:-1]], list(map(pack_sorted, chunks))


def _shard_ids(keys: np.ndarray, shards: int, shift: int = 0) -> np.ndarray:
    high_bits = (keys >> 64 - RANGE_BITS - shift) + 2 ** (RANGE_BITS - 1)
    return high_bits * shards >> RANGE_BITS
