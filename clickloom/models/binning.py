"""Bin training features into row blocks whose size scales with the number of nonzero values."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.models.vectors import (
    FEATURES,
    SLICE_ROWS,
    flatten_vectors,
    vector_fields,
)

# Row indices within a block must fit in two bytes.
BLOCK_ROWS = 2**16
# Maximum range of bin edges for which a column gets an integer-to-bin lookup table.
LOOKUP_SPAN = 2**17
MIN_SAMPLE_ROWS = 10_000
# Dense storage is smaller than sparse once a feature is nonzero in this fraction of rows.
DENSE_COLUMN_SHARE = 0.2


class Question(NamedTuple):
    """Tests whether feature ``position`` has a bin above ``last_left``. Zero is in ``zero_bin``."""

    position: int
    last_left: int
    zero_bin: int


class BinLayout(NamedTuple):
    """The encoding of *cells*: a feature index followed by a bin index in ``bin_bits`` bits.

    ``columns`` maps each dense feature to its start offset in ``column_cells``.
    """

    bin_bits: int
    zero_bins: np.ndarray
    columns: dict[int, int]
    column_cells: np.ndarray

    @property
    def cell_bits(self) -> int:
        return len(self.zero_bins).bit_length() + self.bin_bits

    def positions(self, keys: np.ndarray) -> np.ndarray:
        return (keys & 2**self.cell_bits - 1) >> self.bin_bits

    def bins(self, keys: np.ndarray) -> np.ndarray:
        return keys & 2**self.bin_bits - 1

    def outside_zero(self, keys: np.ndarray) -> np.ndarray:
        return self.bins(keys) != self.zero_bins.take(self.positions(keys))


class BinnedRows(NamedTuple):
    """A slice of a ``Block``, with unsorted sparse ``cells`` and their row indices (``owners``)."""

    labels: np.ndarray
    columns: dict[int, np.ndarray]
    cells: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class Block:
    """A block of binned rows, with dense features stored in ``columns``.

    For sparse features, ``cells`` holds the sorted distinct cells, excluding zero bins. The row
    indices for cell ``i`` are ``owners[bounds[i]:bounds[i + 1]]``.
    """

    labels: np.ndarray
    columns: dict[int, np.ndarray]
    cells: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    bin_bits: int

    @classmethod
    def joined(cls, parts: list[BinnedRows], layout: BinLayout) -> Block:
        row_offsets = np.cumsum([0, *(len(part.labels) for part in parts)])
        entries = np.concatenate(
            [
                part.cells * BLOCK_ROWS + part.owners + offset
                for part, offset in zip(parts, row_offsets)
            ]
        )
        entries.sort()
        cells = entries // BLOCK_ROWS
        bounds = run_bounds(cells)
        return cls(
            np.concatenate([part.labels for part in parts]),
            {
                feature: np.concatenate([part.columns[feature] for part in parts])
                for feature in parts[0].columns
            },
            cells.take(bounds[:-1]).astype(np.min_scalar_type(2**layout.cell_bits)),
            bounds.astype(np.min_scalar_type(-1 - len(entries))),
            (entries - cells * BLOCK_ROWS).astype(np.uint16),
            layout.bin_bits,
        )

    def answers(self, rows: np.ndarray, condition: Question) -> np.ndarray:
        feature, last_left, zero_bin = condition
        if feature in self.columns:
            return self.columns[feature].take(rows) > last_left
        cell_bounds = (feature << self.bin_bits) + np.array(
            [0, last_left + 1, 2**self.bin_bits]
        )
        start, middle, stop = self.bounds[
            self.cells.searchsorted(cell_bounds.astype(self.cells.dtype))
        ]
        goes_right = np.full(len(self.labels), zero_bin > last_left)
        goes_right[self.owners[start:middle]], goes_right[self.owners[middle:stop]] = (
            False,
            True,
        )
        return goes_right.take(rows)

    def by_leaf(
        self, rows: np.ndarray, questions: dict[int, Question]
    ) -> dict[int, np.ndarray]:
        """Partition ``rows`` by leaf. The root is node 1, and node n has children 2n and 2n + 1."""
        rows_by_node = {1: rows}
        for node in sorted(questions):
            rows = rows_by_node.pop(node)
            goes_right = self.answers(rows, questions[node])
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows.compress(
                ~goes_right
            ), rows.compress(goes_right)
        return rows_by_node


class ColumnBins(NamedTuple):
    """One feature's bin ``edges``, with a lookup table (``listed``) for integers from ``first``."""

    edges: np.ndarray
    first: float
    listed: np.ndarray

    @classmethod
    def between(cls, edges: np.ndarray) -> ColumnBins:
        first, last = np.floor([edges.min(initial=0), edges.max(initial=0) + 1])
        integers = np.arange(first, last + 1) if last - first <= LOOKUP_SPAN else []
        return cls(
            edges,
            first,
            edges.searchsorted(integers).astype(np.min_scalar_type(len(edges))),
        )

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value.

        Most features are codes or counts, where a lookup table is much faster than binary search.
        """
        if len(self.listed) and (np.floor(values) == values).all():
            indices = np.minimum(
                np.maximum(values - self.first, 0), len(self.listed) - 1
            )
            return self.listed.take(indices.astype(np.intp))
        return self.edges.searchsorted(values).astype(self.listed.dtype)


@dataclass(frozen=True)
class Bins:
    """The bin ``edges`` of all features, with each feature's offset in ``starts``.

    Each edge is stored as ``complex(feature, value)``, so a single binary search covers both.
    """

    edges: np.ndarray
    starts: np.ndarray
    layout: BinLayout

    @classmethod
    def fit(
        cls, vectors: DataFrame, rows: int, num_features: int, bins: int, seed: int
    ) -> Bins:
        """Fit quantile bins for each feature from a sample of ``bins**2`` rows, as in MLlib."""
        fraction = min(1.0, max(bins**2, MIN_SAMPLE_ROWS) / rows)
        value_counts = (
            _select_vector_fields(vectors.sample(fraction, seed))
            .mapInArrow(_value_counts, "position int, value double, count long")
            .groupBy("position", "value")
            .agg(F.sum("count").alias("count"))
            .groupBy("position")
            .agg(F.expr("sort_array(collect_list(struct(value, count))) AS seen"))
            .select("position", "seen.value", "seen.count")
        )
        compute_edges = partial(
            _compute_bin_edges, rows=round(fraction * rows), bins=min(bins, rows)
        )
        edges_df = value_counts.mapInArrow(
            compute_edges, "position int, common boolean, edges array<double>"
        )
        table = edges_df.toArrow().sort_by("position")
        features = table["position"].to_numpy()
        feature_edges = table["edges"].combine_chunks()
        edges = _pairs(
            features.repeat(np.diff(feature_edges.offsets)),
            feature_edges.flatten().to_numpy(),
        )
        starts = edges.real.searchsorted(np.arange(num_features + 1))
        zero_bins = edges.searchsorted(np.arange(num_features)) - starts[:-1]

        bin_bits = (bins - 1).bit_length()
        column_offsets = {}
        cells = []
        for feature in features[table["common"].to_numpy()].tolist():
            column_offsets[feature], first_cell = len(cells), feature << bin_bits
            cells += range(
                first_cell, first_cell + starts[feature + 1] - starts[feature] + 1
            )
        zero_bins = zero_bins.astype(np.min_scalar_type(bins))
        return cls(
            edges,
            starts,
            BinLayout(bin_bits, zero_bins, column_offsets, np.array(cells, np.int64)),
        )

    def threshold(self, condition: Question) -> float:
        """Return the largest feature value routed to the left child."""
        return float(
            self.edges[self.starts[condition.position] + condition.last_left].imag
        )

    def binned(self, batch: pa.RecordBatch) -> BinnedRows:
        layout, (row_indices, features, values) = self.layout, flatten_vectors(batch)
        column_indices = np.full(len(self.starts), len(layout.columns))
        column_indices[list(layout.columns)] = range(len(layout.columns))
        column_indices = column_indices.take(features)
        dense_values = np.zeros((len(layout.columns) + 1, len(batch)))
        dense_values[column_indices, row_indices] = values
        columns = {
            feature: bins.of(values)
            for (feature, bins), values in zip(self._columns.items(), dense_values)
        }

        sparse_indices = np.flatnonzero(column_indices == len(layout.columns))
        row_indices = row_indices.take(sparse_indices)
        features = features.take(sparse_indices).astype(np.int64)
        bins = self.edges.searchsorted(_pairs(features, values.take(sparse_indices)))
        bins -= self.starts.take(features)
        cells = features << layout.bin_bits | bins
        stored_indices = np.flatnonzero(bins != layout.zero_bins.take(features))
        labels = batch["label"].to_numpy(zero_copy_only=False)
        if not np.isin(labels, (0, 1)).all() or not np.isfinite(values).all():
            raise ValueError("Labels must be 0 or 1, and features finite")
        return BinnedRows(
            labels == 1,
            columns,
            cells.take(stored_indices),
            row_indices.take(stored_indices),
        )

    @cached_property
    def _columns(self) -> dict[int, ColumnBins]:
        return {
            feature: ColumnBins.between(
                self.edges[self.starts[feature] : self.starts[feature + 1]].imag.copy()
            )
            for feature in self.layout.columns
        }


def binned_blocks(
    vectors: DataFrame, label_col: str, bins: Broadcast[Bins]
) -> RDD[Block]:
    """Convert ``vectors`` to binned blocks, preserving partitioning and row order."""
    entries = _select_vector_fields(
        vectors, F.col(label_col).cast("double").alias("label")
    )
    serialized = entries.mapInArrow(
        partial(_serialize_blocks, bins=bins), "block binary"
    )
    return serialized.rdd.map(lambda row: pickle.loads(row.block))


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def _select_vector_fields(vectors: DataFrame, *extra_cols: Column) -> DataFrame:
    return vectors.select(*vector_fields(FEATURES), *extra_cols)


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], bins: Broadcast[Bins]
) -> Iterator[pa.RecordBatch]:
    def serialize_block(parts: list[BinnedRows]) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [pickle.dumps(Block.joined(parts, bins.value.layout))]}
        )

    buffer, num_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            chunk = batch.slice(start, SLICE_ROWS)
            if num_rows + len(chunk) > BLOCK_ROWS:
                yield serialize_block(buffer)
                buffer, num_rows = [], 0
            buffer.append(bins.value.binned(chunk))
            num_rows += len(chunk)
    if buffer:
        yield serialize_block(buffer)


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield counts of each feature's nonzero values per batch of ``_select_vector_fields``."""
    for batch in batches:
        _, features, values = flatten_vectors(batch)
        encoded = pa.array(values).dictionary_encode()
        keys = (features.astype(np.int64) << 32 | encoded.indices.to_numpy())[
            values != 0
        ]
        keys.sort()
        bounds = run_bounds(keys)
        features, codes = np.divmod(keys.take(bounds[:-1]), 2**32)
        columns = (
            features.astype(np.int32),
            encoded.dictionary.take(codes),
            np.diff(bounds),
        )
        yield pa.record_batch(list(columns), ["position", "value", "count"])


def _compute_bin_edges(
    batches: Iterator[pa.RecordBatch], rows: int, bins: int
) -> Iterator[pa.RecordBatch]:
    """Compute each feature's bin edges from its sorted nonzero values and their counts."""
    for batch in batches:
        is_dense, edges = [], []
        for value_counts in zip(batch["value"], batch["count"]):
            values, counts = (field.values.to_numpy() for field in value_counts)
            num_nonzero = counts.sum()
            if num_nonzero < rows:
                zero_index = values.searchsorted(0)
                values = np.insert(values, zero_index, 0)
                counts = np.insert(counts, zero_index, rows - num_nonzero)
            is_dense.append(num_nonzero >= DENSE_COLUMN_SHARE * rows)
            edges.append(_quantile_edges(values, counts, bins))
        columns = [
            pa.array(is_dense, pa.bool_()),
            pa.array(edges, pa.list_(pa.float64())),
        ]
        yield pa.record_batch(
            [batch["position"], *columns], ["position", "common", "edges"]
        )


def _quantile_edges(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Return all midpoints between values if they fit, else the next unused one per quantile."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    steps = np.arange(bins - 1)
    midranks = (counts.cumsum() - counts / 2)[1:]
    nearest = midranks.searchsorted(
        np.full(bins - 1, counts.sum() / bins).cumsum(), "right"
    )
    indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]


def _pairs(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    pairs = features.astype(complex)
    pairs.imag = values
    return pairs
