"""Random forest training on sparse blocks, following MLlib's ``RandomForestRegressor``.

Each tree weights rows by its own bootstrap sample, and each node samples sqrt(n) of the n features.
Histograms cover only the sampled features, so one Spark job handles a level of all trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame

from clickloom.models.binning import Bins, Block, BinLayout, Question, binned_blocks
from clickloom.models.histograms import (
    RESIDUAL_STEPS,
    ROW_BITS,
    TreeLevel,
    SplitConstraints,
    PackedHistogram,
    sum_by_key,
    batch_blocks,
)
from clickloom.models.split_search import SplitSearch, cached
from clickloom.models.trees import Tree, to_mllib_model
from clickloom.sources.scratch import get_checkpoint_folder, drop_checkpoint
from clickloom.sources.shipping import ship_package

if TYPE_CHECKING:
    from clickloom.models.learners import Forest


class BaggedBlock(NamedTuple):
    """A block and the bootstrap ``weights`` of its rows for each tree."""

    block: Block
    weights: np.ndarray


class TreeGrowthState(NamedTuple):
    """A tree's current split conditions and the histogram ``slots`` of its splittable leaves."""

    questions: dict[int, Question]
    slots: dict[int, int]


def train_random_forest(
    learner: Forest, train: DataFrame, label: str, shape: tuple[int, int]
) -> RandomForestRegressionModel:
    """Train a random forest. ``shape`` is the (row count, feature count) of ``train``."""
    spark = train.sparkSession
    seed = learner.seed % 2**64
    tree_count = learner.tree_count
    ship_package(spark)
    bins = Bins.fit(train, *shape, learner.bins, learner.seed)
    constraints = SplitConstraints(learner.min_leaf_rows)
    cells_per_node = math.ceil(len(bins.edges) / math.sqrt(shape[1]))

    def bootstrap_partition(
        partition_id: int, blocks: Iterable[Block]
    ) -> Iterator[BaggedBlock]:
        rng = np.random.default_rng((seed, 1, partition_id))
        for block in blocks:
            yield BaggedBlock(
                block,
                rng.poisson(size=(tree_count, len(block.labels))).astype(np.uint8),
            )

    with ExitStack() as stack:
        bins_bc, layout_bc = map(spark.sparkContext.broadcast, (bins, bins.layout))
        bagged = cached(
            binned_blocks(train, label, bins_bc).mapPartitionsWithIndex(
                bootstrap_partition
            )
        )
        get_checkpoint_folder(spark)
        bagged.checkpoint()
        stack.callback(drop_checkpoint, spark, bagged)
        for cleanup in (bins_bc.destroy, layout_bc.destroy, bagged.unpersist):
            stack.callback(cleanup)
        root_sums = bagged.map(_compute_root_sums).reduce(np.add).tolist()
        trees = [Tree(1, 1.0, {1: tuple(sums)}) for sums in root_sums]
        num_partitions = bagged.getNumPartitions()
        nodes = [(tree_id, 1) for tree_id in range(tree_count)] if learner.depth else []
        while nodes:
            growth_states = [TreeGrowthState(tree.questions, {}) for tree in trees]
            for slot, (tree_id, node) in enumerate(nodes):
                growth_states[tree_id].slots[node] = slot
            sums = np.array([trees[tree_id].sums[node] for tree_id, node in nodes])
            level = TreeLevel([node for _, node in nodes], *sums.T, len(nodes))
            build_histograms = partial(
                _compute_histograms, growths=growth_states, layout=layout_bc, seed=seed
            )
            with closing(
                SplitSearch(layout_bc, num_partitions, len(nodes) * cells_per_node)
            ) as search:
                best_splits = search.offers(
                    bagged.mapPartitions(build_histograms),
                    level,
                    constraints,
                    last=True,
                )
            parents, nodes = nodes, []
            for split in best_splits:
                tree_id, parent = parents[split.slot]
                for node in trees[tree_id].split(parent, split):
                    row_count, _ = trees[tree_id].sums[node]
                    if (
                        node < 2**learner.depth
                        and row_count >= 2 * learner.min_leaf_rows
                    ):
                        nodes.append((tree_id, node))
    return to_mllib_model(
        spark, RandomForestRegressionModel, trees, bins, numTrees=tree_count
    )


def _compute_root_sums(bagged: BaggedBlock) -> np.ndarray:
    """Return each tree's weighted row and click counts, with clicks scaled by ``RESIDUAL_STEPS``."""
    block, weights = bagged
    sums = [
        subset.sum(axis=1, dtype=np.int64)
        for subset in (weights, weights[:, block.labels])
    ]
    return np.column_stack(sums) * (1, RESIDUAL_STEPS)


def _compute_histograms(
    blocks: Iterable[BaggedBlock],
    growths: Sequence[TreeGrowthState],
    layout: Broadcast[BinLayout],
    seed: int,
) -> Iterator[PackedHistogram]:
    num_features = len(layout.value.zero_bins)
    cell_bits = layout.value.cell_bits
    sampled_features = {}
    for tree_id, state in enumerate(growths):
        for node, slot in state.slots.items():
            rng = np.random.default_rng((seed, 2, tree_id, node))
            sampled_features[slot] = np.sort(
                rng.choice(
                    num_features, math.ceil(math.sqrt(num_features)), replace=False
                )
            )

    def compute_block_histograms(
        block: Block, weights: np.ndarray
    ) -> Iterator[PackedHistogram]:
        packed_stats = block.labels * RESIDUAL_STEPS << ROW_BITS | 1
        for (conditions, slots), row_weights in zip(growths, weights):
            rows_by_leaf = block.by_leaf(np.flatnonzero(row_weights > 0), conditions)
            weighted_stats = row_weights * packed_stats
            for node, slot in slots.items():
                for cells, sums in _compute_node_histograms(
                    block, rows_by_leaf[node], weighted_stats, sampled_features[slot]
                ):
                    yield PackedHistogram(slot << cell_bits | cells, sums)

    for batch in batch_blocks(blocks):
        histogram = np.empty((2, 0), np.int64)
        for bagged in batch:
            histogram = sum_by_key([histogram, *compute_block_histograms(*bagged)])
        yield PackedHistogram(
            *np.compress(layout.value.outside_zero(histogram[0]), histogram, axis=1)
        )


def _compute_node_histograms(
    block: Block, rows: np.ndarray, row_stats: np.ndarray, feature_indices: np.ndarray
) -> Iterator[Sequence[np.ndarray]]:
    """Sum ``row_stats`` over ``rows`` by histogram cell, for the ascending ``feature_indices``."""
    node_stats = row_stats.take(rows)
    for feature_index in block.columns.keys() & feature_indices.tolist():
        sums = np.zeros(2**block.bin_bits, np.int64)
        np.add.at(
            sums, block.columns[feature_index].take(rows).astype(np.intp), node_stats
        )
        bins = np.flatnonzero(sums)
        yield feature_index << block.bin_bits | bins, sums.take(bins)

    cell_ranges = (
        np.array([feature_indices, feature_indices + 1], block.cells.dtype)
        << block.bin_bits
    )
    cell_indices = _concat_ranges(*block.cells.searchsorted(cell_ranges))
    starts, stops = block.bounds.take([cell_indices, cell_indices + 1])
    row_indices = block.owners.take(_concat_ranges(starts, stops))
    node_mask = np.zeros(len(row_stats), bool)
    node_mask[rows] = True
    entry_indices = np.flatnonzero(node_mask.take(row_indices))
    cells = (
        block.cells.take(cell_indices)
        .repeat(stops - starts)
        .take(entry_indices)
        .astype(np.int64)
    )
    yield sum_by_key([(cells, row_stats.take(row_indices.take(entry_indices)))])


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    sizes = stops - starts
    return (stops - sizes.cumsum()).repeat(sizes) + np.arange(sizes.sum())
