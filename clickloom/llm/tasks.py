"""Run NumPy code over Arrow batches inside Spark tasks with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from clickloom.llm.frames import column, non_conflicting_columns, text_column
from clickloom.session import setting
from clickloom.sources.shipping import ship_package
from clickloom.workers import exclude_imports_from_gc

Batches = Iterator[pa.RecordBatch]
Group = dict[str, np.ndarray]

# Process text in slices of about this size to keep intermediate arrays small.
SLICE_BYTES = 1 << 19
MIN_ROW_BYTES = 256
# A task flushes its partial counts to the shuffle once it exceeds this many distinct keys.
MOST_HELD_KEYS = 1 << 20
BATCH_BYTES = 4 << 20
# Reallocating released memory is slow, so a task releases it only after this much input.
MEMORY_RELEASE_BYTES = 32 << 20


def map_batches(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain sequences of columns."""
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def iter_with_memory_release(batches: Batches) -> Batches:
        bytes_since_release = 0
        for batch in batches:
            yield batch
            bytes_since_release += batch.nbytes
            if bytes_since_release > MEMORY_RELEASE_BYTES:
                bytes_since_release = 0
                _release_unused_memory()

    def process_partition(batches: Batches) -> Batches:
        exclude_imports_from_gc()
        for columns in func(iter_with_memory_release(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to ``BATCH_BYTES`` for queries executed within this context.

    A task holds several off-heap copies of each batch, in the JVM and in its Python worker.
    """
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def annotate(
    rows: DataFrame,
    text: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus those ``func`` computes from ``text``."""
    added = StructType.fromDDL(schema)
    keep_cols = non_conflicting_columns(
        rows.columns if keep is None else keep, added.names
    )
    passthrough_cols = [
        column(name).alias(f"_{index}") for index, name in enumerate(keep_cols)
    ]
    inputs = rows.select(*passthrough_cols, text_column(text))
    fields = [
        StructField(field.name, field.dataType) for field in inputs.schema.fields[:-1]
    ]

    def add_columns(batches: Batches) -> Iterator[Sequence]:
        for batch in text_slices(batches):
            yield *batch.columns[:-1], *func(batch["text"])

    return map_batches(inputs, add_columns, StructType(fields + added.fields)).toDF(
        *keep_cols, *added.names
    )


def text_slices(batches: Batches, size: int = SLICE_BYTES) -> Batches:
    """Split batches on row boundaries into slices of at most ``size`` text bytes plus one row."""
    for batch in batches:
        lengths = np.maximum(pc.binary_length(batch["text"]).to_numpy(), MIN_ROW_BYTES)
        for start, stop in pairwise(run_bounds((np.cumsum(lengths) - lengths) // size)):
            yield batch.slice(start, stop - start)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    func: Callable[[Group], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Group rows by the integer ``keys`` and apply ``func`` to each group, sorted by ``order``.

    The caller must bound the group size. Many small groups share one Arrow batch, which makes
    this much cheaper than ``applyInArrow``.
    """

    def apply_func(batches: Batches) -> Iterator[Sequence]:
        pending = None
        for batch in batches:
            table = {name: batch[name].to_numpy(False) for name in batch.schema.names}
            if pending:
                table = {
                    name: np.concatenate([pending[name], table[name]]) for name in table
                }
            *complete_groups, pending = (
                {name: values[start:stop] for name, values in table.items()}
                for start, stop in pairwise(run_bounds(*(table[key] for key in keys)))
            )
            if complete_groups:
                yield [
                    np.concatenate(parts) for parts in zip(*map(func, complete_groups))
                ]
        if pending:
            yield func(pending)

    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order), apply_func, schema
    )


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the last run's end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def count_keys(
    rows: DataFrame, key_func: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` that ``key_func`` extracts from the text slices.

    Counts are pre-aggregated map-side, so a frequent key is shuffled once per task.
    """

    def merge_counts(
        parts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*parts))
        order = np.argsort(keys, kind="stable")
        starts = run_bounds(keys[order])[:-1]
        return keys[order[starts]], np.add.reduceat(counts[order], starts)

    def count_partition(batches: Batches) -> Iterator[Sequence]:
        parts = []
        for batch in text_slices(batches):
            parts.append(np.unique(key_func(batch).view(np.int64), return_counts=True))
            if sum(len(keys) for keys, _ in parts) > 1.5 * MOST_HELD_KEYS:
                parts = [merge_counts(parts)]
                if len(parts[0][0]) > MOST_HELD_KEYS:
                    yield parts.pop()
        if parts:
            yield merge_counts(parts)

    partial_counts = map_batches(rows, count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _release_unused_memory() -> None:
    """Release unused Arrow pool memory, which reused Python workers would otherwise retain."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
