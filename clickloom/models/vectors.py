"""Convert feature tables to feature vectors for MLlib tree models.

MLlib trees store one bin index per row and vector position, including zeros, so one-hot features
cannot be passed to them directly. The indicators are packed losslessly instead. Indicators of one
categorical column are mutually exclusive, so a position stores the index of the active one. Other
indicators are bit-packed. In both cases a position has no more distinct values than the trees
have bins, so every value can get its own bin and leaf.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from clickloom.functions.quoting import identifier
from clickloom.operators.lookups import combine_blocks
from clickloom.schema import ROW_ID
from clickloom.sources.folders import BucketSpec
from clickloom.sources.shipping import ship_package

FEATURES = "features"
MAX_BINS = 425
# Number of vectors to unpack at a time, small enough to keep their values in the CPU cache.
SLICE_ROWS = 2_500


class FeatureRange(NamedTuple):
    """Contiguous ``features`` packed ``each`` per vector position, starting at ``position``."""

    features: range
    exclusive: bool
    position: int
    each: int

    @property
    def next_position(self) -> int:
        return self.position + len(self.features[:: self.each])


class SparseEntries(NamedTuple):
    """Entries in coordinate (COO) format for a vector segment spanning ``width`` positions."""

    rows: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    width: int


@dataclass(frozen=True)
class SparseBlock:
    """Sparse features in array columns: sorted ``indices`` below ``width``, and ``counts``.

    Without counts the features are binary indicators, and a row has at most one active in each
    ``exclusive`` range. With counts, every feature keeps its own vector position.
    """

    indices: str
    width: int
    counts: str | None = None
    exclusive: Sequence[range] = ()

    def runs(self, bins: int) -> list[FeatureRange]:
        """Compute the packed layout, allowing at most ``bins`` distinct values per position."""
        bounds = sorted(
            {0, self.width}.union(*((run.start, run.stop) for run in self.exclusive))
        )
        runs: list[FeatureRange] = []
        for features in map(range, bounds, bounds[1:]):
            exclusive = features in self.exclusive
            pack_size = (
                1 if self.counts else bins - 1 if exclusive else bins.bit_length() - 1
            )
            runs.append(
                FeatureRange(
                    features,
                    exclusive,
                    runs[-1].next_position if runs else 0,
                    pack_size,
                )
            )
        return runs

    def packed(self, batch: pa.RecordBatch, bins: int) -> SparseEntries:
        """Return this block's packed entries for every row in ``batch``."""
        runs = self.runs(bins)
        indices = batch[self.indices]
        layout = np.array([(run.features.start, *run[1:]) for run in runs], np.int32)
        features = indices.flatten().to_numpy()
        run_ids = layout[:, 0].searchsorted(features, "right") - 1
        run_start, exclusive, base_position, pack_size = layout.take(run_ids, axis=0).T
        offsets, slots = np.divmod(features - run_start, pack_size)
        values = np.where(exclusive, 1 + slots, 1 << slots)
        values = batch[self.counts].flatten().to_numpy() if self.counts else values
        rows = pc.list_parent_indices(indices).to_numpy()
        positions = base_position + offsets
        # The indices are sorted, so entries that share a position are contiguous.
        starts = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(positions, prepend=-1)
        )
        sums = np.add.reduceat(values, starts, dtype=float)
        return SparseEntries(
            rows.take(starts), positions.take(starts), sums, runs[-1].next_position
        )

    def append_to_features(
        self, rows: DataFrame, width: int, bins: int = MAX_BINS
    ) -> DataFrame:
        """Append the packed block to ``features`` (of size ``width``) and drop its columns."""
        keep_cols = [
            name
            for name in rows.columns
            if name not in (FEATURES, self.indices, self.counts)
        ]
        rows = rows.withColumn(FEATURES, F.struct(*vector_fields(FEATURES)))
        return _with_sparse_vector(
            rows, keep_cols, [], [VectorBlock(FEATURES, width), self], FEATURES, bins
        )


class VectorBlock(SparseBlock):
    """An already packed block whose ``indices`` column is a struct of ``vector_fields``."""

    def packed(self, batch: pa.RecordBatch, bins: int) -> SparseEntries:
        fields = pa.RecordBatch.from_struct_array(batch[self.indices])
        return SparseEntries(*flatten_vectors(fields), self.width)


@dataclass(frozen=True)
class FeatureSet:
    """A dataset for training and scoring. Non-feature columns are passed through with the scores.

    ``main`` holds the IDs and the label. Features can be in ``main`` or in ``others``, which are
    joined to it on ``row_id``. The join is deferred so that steps needing only a few columns do
    not shuffle the whole feature matrix. Saved tables may share one bucket spec, ``buckets``.
    """

    main: DataFrame
    numeric: Sequence[str]
    sparse: Sequence[SparseBlock] = ()
    others: Sequence[DataFrame] = ()
    buckets: BucketSpec | None = None

    @cached_property
    def rows(self) -> DataFrame:
        return combine_blocks([self.main, *self.others], [ROW_ID])

    @property
    def carried(self) -> list[str]:
        array_cols = [
            name for block in self.sparse for name in (block.indices, block.counts)
        ]
        return [
            name
            for name in self.main.columns
            if name not in {*self.numeric, *array_cols}
        ]

    def vectors(self, bins: int = MAX_BINS) -> DataFrame:
        """Return the passthrough columns and a ``features`` vector.

        The vector holds the numeric features (-1 if missing), followed by the packed blocks.
        """
        numeric_exprs = {
            name: F.expr(f"coalesce(nanvl(double({identifier(name)}), NULL), -1D)")
            for name in self.numeric
        }
        rows = self.rows.withColumns(numeric_exprs)
        if blocks := [block for block in self.sparse if block.width]:
            return _with_sparse_vector(
                rows, self.carried, list(numeric_exprs), blocks, FEATURES, bins
            )
        return assemble_vector(rows, list(numeric_exprs)).select(
            *self.carried, FEATURES
        )


def assemble_vector(rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Replace the numeric and vector ``input_cols`` with a single ``features`` vector."""
    assembled_df = VectorAssembler(
        inputCols=list(input_cols), outputCol="_joined"
    ).transform(rows)
    # Clear the assembler's per-feature metadata, which would be sent with every training task.
    return (
        assembled_df.drop(*input_cols)
        .withColumnRenamed("_joined", FEATURES)
        .withMetadata(FEATURES, {})
    )


def vector_fields(vector_col: str) -> list[Column]:
    """Extract a vector column's ``indices`` and ``values``. Dense vectors get empty indices.

    Nulls are avoided because writing consecutive null arrays to Arrow takes quadratic time.
    """
    fields = F.unwrap_udt(vector_col)
    indices = F.coalesce(fields["indices"], F.array().cast("array<int>"))
    return [indices.alias("indices"), fields["values"].alias("values")]


def flatten_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a batch of ``vector_fields`` into arrays of row indices, positions and values."""
    indices = batch["indices"]
    sizes = np.diff(batch["values"].offsets)
    row_indices = np.arange(len(batch)).repeat(sizes)
    positions = indices.flatten().to_numpy()
    if len(positions) < len(row_indices):
        sparse_positions = positions
        positions = np.arange(len(row_indices)) - (sizes.cumsum() - sizes)[row_indices]
        positions[(np.diff(indices.offsets) > 0).repeat(sizes)] = sparse_positions
    return row_indices, positions, batch["values"].flatten().to_numpy()


def _with_sparse_vector(
    rows: DataFrame,
    keep_cols: Sequence[str],
    numeric_cols: Sequence[str],
    blocks: Sequence[SparseBlock],
    output_col: str,
    bins: int,
) -> DataFrame:
    """Return ``keep_cols`` and one sparse vector of ``numeric_cols`` and the packed ``blocks``."""
    array_cols = [
        column for block in blocks for column in (block.indices, block.counts) if column
    ]
    input_df = rows.select(
        *map(identifier, dict.fromkeys([*keep_cols, *numeric_cols, *array_cols]))
    )
    schema = StructType(
        [
            *input_df.schema.fields[: len(keep_cols)],
            StructField(output_col, VectorUDT()),
        ]
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                chunk = batch.slice(start, SLICE_ROWS)
                entries = [
                    _numeric_entries(chunk, numeric_cols),
                    *(block.packed(chunk, bins) for block in blocks),
                ]
                yield chunk.select(keep_cols).append_column(
                    output_col, _build_sparse_vectors(entries, len(chunk))
                )

    ship_package(rows.sparkSession)
    return input_df.mapInArrow(pack_batches, schema)


def _numeric_entries(batch: pa.RecordBatch, columns: Sequence[str]) -> SparseEntries:
    matrix = np.empty((len(batch), len(columns)))
    for position, name in enumerate(columns):
        matrix[:, position] = batch[name].to_numpy()
    nonzero_mask = matrix != 0
    return SparseEntries(*nonzero_mask.nonzero(), matrix[nonzero_mask], len(columns))


def _build_sparse_vectors(
    segments: Sequence[SparseEntries], rows: int
) -> pa.StructArray:
    """Concatenate ``segments`` into sparse vectors in Spark's ``VectorUDT`` storage format."""
    sizes = [np.bincount(segment.rows, minlength=rows) for segment in segments]
    offsets = np.append(0, sum(sizes).cumsum())
    indices = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1])
    width, ends = 0, offsets[:-1]
    for segment, row_sizes in zip(segments, sizes):
        ends = ends + row_sizes
        dest_idx = (ends - row_sizes.cumsum()).repeat(row_sizes) + np.arange(
            len(segment.rows)
        )
        indices[dest_idx], values[dest_idx] = width + segment.positions, segment.values
        width += segment.width
    list_arrays = (
        pa.ListArray.from_arrays(offsets.astype(np.int32), array)
        for array in (indices, values)
    )
    fields = [np.zeros(rows, np.int8), np.full(rows, width, np.int32), *list_arrays]
    sql_type = VectorUDT.sqlType()
    return pa.StructArray.from_arrays(fields, sql_type.names).cast(
        to_arrow_type(sql_type)
    )
