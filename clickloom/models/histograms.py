"""Row counts and residual sums by tree node, feature and bin, built per task and merged per shard.

Only non-empty cells are stored. Zero bins are omitted, since they equal the node total minus the
other bins. Residuals are quantized to integers, so sums are exact regardless of shuffle order.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from typing import NamedTuple

import numpy as np

from clickloom.models.binning import BLOCK_ROWS, Block, BinLayout, Question, run_bounds

# Fixed-point scale: the number of quantization steps in a residual of 1.
RESIDUAL_STEPS = 2**19
# Tasks pack the row count into the low bits of the residual sum, so one addition updates both.
ROW_BITS = 22
BLOCKS_PER_HISTOGRAM = 2 ** (ROW_BITS - 1) // BLOCK_ROWS
# Up to this many sums per entry, a dense accumulator is faster than sort-based aggregation.
SUMS_PER_ENTRY = 3


class BlockSample(NamedTuple):
    """A block, the ``rows`` sampled to train a tree, and the ``residuals`` of the whole block."""

    block: Block
    rows: np.ndarray
    residuals: np.ndarray


class PackedHistogram(NamedTuple):
    """Row counts and residual sums packed into one integer per (node slot, cell) key."""

    keys: np.ndarray
    amounts: np.ndarray


class Histogram(NamedTuple):
    """Row counts (``rows``) and residual sums (``residuals``), sorted by key."""

    keys: np.ndarray
    rows: np.ndarray
    residuals: np.ndarray


class TreeLevel(NamedTuple):
    """The ``nodes`` to split, with their row counts and residual sums, indexed by slot.

    Histograms are built only for the smaller of two siblings; these nodes occupy the first
    ``counted`` slots. The larger sibling's histogram is derived by subtraction from the parent's.
    ``heirs`` maps each parent's slot in the previous level to the slot of its larger child.
    """

    nodes: Sequence[int]
    rows: np.ndarray
    residuals: np.ndarray
    counted: int
    heirs: np.ndarray | None = None


class SplitConstraints(NamedTuple):
    """The minimum leaf size, and the fraction and seed for per-node feature subsampling."""

    min_leaf_rows: int
    column_share: float = 1.0
    seed: tuple[int, ...] = ()


class Offer(NamedTuple):
    """A split that reduces a node's squared error by ``gain``, with its left child's totals."""

    gain: float
    slot: int
    question: Question
    rows: int
    residuals: int


def build_packed_histograms(
    samples: Iterable[BlockSample],
    questions: dict[int, Question],
    level: TreeLevel,
    layout: BinLayout,
) -> Iterator[PackedHistogram]:
    """Aggregate a task's rows into partial histograms for the first ``level.counted`` nodes."""
    slots = np.arange(level.counted)
    cells = layout.column_cells
    for batch in batch_blocks(samples):
        dense_sums = np.zeros((len(slots), len(cells)), np.int64)
        sparse_sums = []
        for block, sampled_rows, residuals in batch:
            rows_by_node = block.by_leaf(sampled_rows.astype(np.intp), questions)
            row_groups = [rows_by_node[node] for node in level.nodes[: level.counted]]
            rows = np.concatenate(row_groups)
            row_slots = slots.repeat([len(group) for group in row_groups])
            packed_stats = residuals.astype(np.int64) << ROW_BITS | 1
            slot_offsets = row_slots * len(cells)
            row_stats = packed_stats.take(rows)
            for feature, offset in layout.columns.items():
                np.add.at(
                    dense_sums.ravel()[offset:],
                    slot_offsets + block.columns[feature].take(rows),
                    row_stats,
                )
            sparse_sums.append(
                _aggregate_sparse_entries(block, rows, row_slots, packed_stats, layout)
            )
        mask = (dense_sums != 0) & layout.outside_zero(cells)
        keys = (slots[:, None] << layout.cell_bits | cells)[mask]
        yield PackedHistogram(
            *map(np.concatenate, zip((keys, dense_sums[mask]), sum_by_key(sparse_sums)))
        )


def batch_blocks(blocks: Iterable) -> Iterator[Iterator]:
    """Yield batches of blocks small enough not to overflow a packed histogram's row counts."""
    blocks = iter(blocks)
    for first in blocks:
        yield chain([first], islice(blocks, BLOCKS_PER_HISTOGRAM - 1))


def sum_by_key(parts: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Group ``parts`` by their first column and sum the others. The result is sorted by key."""
    columns = [np.concatenate(column) for column in zip(*parts)]
    order = np.argsort(columns[0], kind="stable")
    return _run_sums(*(column.take(order) for column in columns))


def partition_histogram(
    histogram: PackedHistogram, layout: BinLayout, num_shards: int
) -> Iterator[tuple[int, PackedHistogram]]:
    """Partition a histogram by feature, so that all bins of a feature go to the same shard."""
    shard_ids = (np.arange(len(layout.zero_bins)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    shard_ids = shard_ids.take(layout.positions(histogram.keys))
    end_offsets = np.bincount(shard_ids, minlength=num_shards).cumsum()
    keys = histogram.keys.astype(np.min_scalar_type(histogram.keys.max(initial=0)))
    for shard, indices in enumerate(
        np.split(np.argsort(shard_ids, kind="stable"), end_offsets[:-1])
    ):
        yield shard, PackedHistogram(
            keys.take(indices), histogram.amounts.take(indices)
        )


def merge_histograms(
    parts: Iterable[PackedHistogram | Histogram], level: TreeLevel, layout: BinLayout
) -> Histogram:
    """Merge a level's partial histograms, deriving larger siblings by subtraction from parents."""
    parent_hist = None
    unpacked = []
    cell_bits = layout.cell_bits
    for part in parts:
        if isinstance(part, Histogram):
            parent_hist = part
        else:
            keys, packed_stats = part
            unpacked.append(
                (
                    keys.astype(np.int64),
                    packed_stats & 2**ROW_BITS - 1,
                    packed_stats >> ROW_BITS,
                )
            )
    smaller_hist = Histogram(*sum_by_key(unpacked))
    if parent_hist is None:
        return smaller_hist

    larger_slots = level.heirs.take(parent_hist.keys >> cell_bits)
    parent_indices = np.flatnonzero(larger_slots >= 0)
    keys = (larger_slots << cell_bits | parent_hist.keys & 2**cell_bits - 1).take(
        parent_indices
    )
    larger_hist = Histogram(
        keys,
        parent_hist.rows.take(parent_indices),
        parent_hist.residuals.take(parent_indices),
    )
    sibling_indices = keys.searchsorted(
        smaller_hist.keys + (level.counted << cell_bits)
    )
    larger_hist.rows[sibling_indices] -= smaller_hist.rows
    larger_hist.residuals[sibling_indices] -= smaller_hist.residuals
    nonempty = np.flatnonzero(larger_hist.rows)
    return Histogram(
        *(
            np.append(smaller, larger.take(nonempty))
            for smaller, larger in zip(smaller_hist, larger_hist)
        )
    )


def find_best_splits(
    histogram: Histogram,
    level: TreeLevel,
    layout: BinLayout,
    constraints: SplitConstraints,
) -> list[Offer]:
    """Return each node's best split among the histogram's features, taking the first on ties."""
    keys, counts, residuals = _filter_sampled_features(
        histogram, level, layout, constraints
    )
    if not len(keys):
        return []
    bounds = run_bounds(keys >> layout.bin_bits)
    slots = keys >> layout.cell_bits
    bins = layout.bins(keys)
    zero_bins = layout.zero_bins.take(layout.positions(keys))
    below_zero = np.flatnonzero(bins < zero_bins)
    feature_starts = bounds.take(bounds.searchsorted(below_zero, "right") - 1)

    def compute_left_sums(values: np.ndarray, node_totals: np.ndarray) -> np.ndarray:
        """Return the left-child sums for a split at each bin's edge nearest the zero bin."""
        prefix_sums = np.cumulative_sum(values, include_initial=True)
        left_sums = (
            node_totals
            - prefix_sums.take(bounds[1:]).repeat(np.diff(bounds))
            + prefix_sums[:-1]
        )
        left_sums[below_zero] = prefix_sums.take(below_zero + 1) - prefix_sums.take(
            feature_starts
        )
        return left_sums

    node_counts = level.rows.take(slots)
    counts = compute_left_sums(counts, node_counts)
    residuals = compute_left_sums(residuals, level.residuals.take(slots))
    centered_sums = residuals - counts * (level.residuals / level.rows).take(slots)
    right_counts = node_counts - counts
    gains = (
        centered_sums
        * centered_sums
        * node_counts
        / np.maximum(counts * right_counts, 1)
    )
    gains *= np.minimum(counts, right_counts) >= max(constraints.min_leaf_rows, 1)

    candidates = []
    slot_bounds = run_bounds(slots).tolist()
    for start, stop in zip(slot_bounds, slot_bounds[1:]):
        best = start + int(gains[start:stop].argmax())
        if gains[best] > 0:
            feature = int(layout.positions(keys[best]))
            zero_bin = int(zero_bins[best])
            has_previous_bin = (
                best > start and layout.positions(keys[best - 1]) == feature
            )
            last_left = min(
                bins[best], max(zero_bin, bins[best - 1] if has_previous_bin else 0)
            )
            condition = Question(feature, int(last_left), zero_bin)
            left_totals = int(counts[best]), int(residuals[best])
            candidates.append(
                Offer(float(gains[best]), int(slots[best]), condition, *left_totals)
            )
    return candidates


def _filter_sampled_features(
    histogram: Histogram,
    level: TreeLevel,
    layout: BinLayout,
    constraints: SplitConstraints,
) -> Histogram:
    """Keep the cells of each node's sampled features, a circular slice of a shared permutation."""
    if constraints.column_share >= 1:
        return histogram
    num_features = len(layout.zero_bins)
    rng = np.random.default_rng(constraints.seed)
    permutation = rng.permutation(num_features)
    offsets = rng.integers(num_features, size=len(level.nodes))
    sample_mask = np.tile(
        np.arange(num_features) < math.ceil(constraints.column_share * num_features), 2
    )
    mask_indices = permutation.take(layout.positions(histogram.keys)) + offsets.take(
        histogram.keys >> layout.cell_bits
    )
    sampled_indices = np.flatnonzero(sample_mask.take(mask_indices))
    return Histogram(*(column.take(sampled_indices) for column in histogram))


def _aggregate_sparse_entries(
    block: Block,
    rows: np.ndarray,
    slots: np.ndarray,
    packed_stats: np.ndarray,
    layout: BinLayout,
) -> list[np.ndarray]:
    """Return histogram keys and sums for the sparse cells of ``rows``, given their node ``slots``."""
    num_slots = slots.max(initial=0) + 1
    cells = block.cells.astype(np.int64)
    if num_slots == 1:
        masked_stats = np.zeros_like(packed_stats)
        masked_stats[rows] = packed_stats.take(rows)
        sums = np.add.reduceat(masked_stats.take(block.owners), block.bounds[:-1])
        return [cells[sums != 0], sums[sums != 0]]

    slot_markers = np.zeros(len(packed_stats), np.min_scalar_type(num_slots))
    slot_markers[rows] = slots + 1
    entry_indices = np.flatnonzero((slot_markers > 0).take(block.owners))
    row_indices = block.owners.take(entry_indices).astype(np.intp)
    cell_counts = np.diff(entry_indices.searchsorted(block.bounds))
    entry_slots = slot_markers.take(row_indices) - 1
    if num_slots * len(cells) > SUMS_PER_ENTRY * len(entry_indices):
        order = np.argsort(entry_slots, kind="stable")
        keys = entry_slots.astype(np.int64) << layout.cell_bits | cells.repeat(
            cell_counts
        )
        return _run_sums(keys.take(order), packed_stats.take(row_indices.take(order)))

    sums = np.zeros(num_slots * len(cells), np.int64)
    flat_indices = entry_slots * np.intp(len(cells)) + np.arange(len(cells)).repeat(
        cell_counts
    )
    np.add.at(sums, flat_indices, packed_stats.take(row_indices))
    nonempty = np.flatnonzero(sums != 0)
    keys = np.arange(num_slots)[:, None] << layout.cell_bits | cells
    return [keys.take(nonempty), sums.take(nonempty)]


def _run_sums(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    # The cumulative sum may overflow, but the wraparound cancels out when taking differences.
    last_indices = run_bounds(keys)[1:] - 1
    return [
        keys.take(last_indices),
        *(np.diff(column.cumsum().take(last_indices), prepend=0) for column in values),
    ]
