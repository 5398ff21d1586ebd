"""Sparse gradient boosting whose cost scales with nonzero values rather than vector size.

Binning, loss, gains and leaf values match MLlib's ``GBTClassifier``, and the result is an MLlib
model. Only the random row and feature sampling differs. Rows stay cached in their partitions.
Each tree level runs as one Spark job, which aggregates histograms by feature and returns the best
splits. Trees are added incrementally, so none is retrained or trained past early stopping.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from functools import partial
from operator import attrgetter
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.ml.classification import GBTClassificationModel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

from clickloom.models.binning import Bins, Block, BinLayout, Question, binned_blocks
from clickloom.models.histograms import (
    RESIDUAL_STEPS,
    BlockSample,
    TreeLevel,
    SplitConstraints,
    PackedHistogram,
    build_packed_histograms,
)
from clickloom.models.split_search import SplitSearch, cached
from clickloom.models.trees import Tree, to_mllib_model
from clickloom.sources.scratch import get_checkpoint_folder, drop_checkpoint
from clickloom.sources.shipping import ship_package
from clickloom.workers import exclude_imports_from_gc

if TYPE_CHECKING:
    from clickloom.models.learners import Boosting

# RDD lineage is serialized with every task, so checkpoint at the start and then at this interval.
CHECKPOINT_ROUNDS = 32


class RoundTotals(NamedTuple):
    """Row count and residual sum of the next tree's sample, plus totals for each full dataset."""

    rows: int = 0
    residuals: int = 0
    valid_rows: int = 0
    valid_loss: float = 0.0
    train_loss: float = 0.0
    train_clicks: int = 0
    train_score: float = 0.0


class BlockScores(NamedTuple):
    """A block's current ``log_odds`` and ``residuals``, and the next tree's sampled ``rows``."""

    name: tuple[int, int]
    log_odds: np.ndarray
    rows: np.ndarray
    residuals: np.ndarray
    totals: RoundTotals


ScoredBlock = tuple[Block, BlockScores]


class Calibration(NamedTuple):
    """The training set's row count, click count and mean predicted score."""

    rows: int
    clicks: int
    mean_score: float


class BoostingResult(NamedTuple):
    """All trained ``trees`` and the metrics recorded after each boosting round."""

    trees: GBTClassificationModel
    valid_losses: Sequence[float] = ()
    train_losses: Sequence[float] = ()
    calibrations: Sequence[Calibration] = ()


def train_boosted_trees(
    learner: Boosting,
    train: DataFrame,
    label: str,
    valid: DataFrame | None,
    shape: tuple[int, int],
    should_stop: Callable[[Sequence[float]], object],
    measure_train: bool = False,
) -> BoostingResult:
    """Train trees until the round limit, or until the losses on ``valid`` satisfy ``should_stop``.

    ``shape`` is the (row count, feature count) of ``train``. Training losses are also recorded if
    ``measure_train`` is set.
    """
    spark = train.sparkSession
    seed = learner.seed % 2**64
    ship_package(spark)
    bins = Bins.fit(train, *shape, learner.bins, learner.seed)
    row_count = shape[0]
    trees = []
    valid_losses = []
    train_losses = []
    calibrations = []
    with ExitStack() as stack:
        bins_bc, layout_bc = map(spark.sparkContext.broadcast, (bins, bins.layout))
        stack.callback(bins_bc.destroy)
        stack.callback(layout_bc.destroy)
        datasets = [
            stack.enter_context(
                closing(
                    _BoostingDataset(
                        spark, binned_blocks(df, label, bins_bc), *dataset_args
                    )
                )
            )
            for df, *dataset_args in [
                (train, learner.row_share, seed, measure_train),
                (valid, 0, seed),
            ]
            if df is not None
        ]
        max_cells = len(bins.edges) * 2 ** max(learner.depth - 2, 0)
        create_search = partial(
            SplitSearch, layout_bc, datasets[0].blocks.getNumPartitions(), max_cells
        )
        materialize_round = partial(
            _settle, datasets, None if create_search().shuffled else layout_bc
        )
        totals, root_histograms = materialize_round()
        while len(trees) < learner.round_limit and not should_stop(valid_losses):
            tree = Tree.stump(len(trees), learner.rate, totals.rows, totals.residuals)
            with closing(create_search()) as search:
                _grow(
                    tree,
                    datasets[0].paired,
                    root_histograms,
                    search,
                    learner,
                    (seed, len(trees)),
                )
            trees.append(tree)
            for dataset in datasets:
                dataset.add(tree, len(trees))
            totals, root_histograms = materialize_round()
            if totals.valid_rows:
                valid_losses.append(totals.valid_loss / totals.valid_rows)
            if measure_train:
                train_losses.append(totals.train_loss / row_count)
            calibrations.append(
                Calibration(
                    row_count, totals.train_clicks, totals.train_score / row_count
                )
            )
    model = to_mllib_model(spark, GBTClassificationModel, trees, bins, labelCol=label)
    return BoostingResult(model, valid_losses, train_losses, calibrations)


class _BoostingDataset:
    """Cached ``blocks``, subsampled for each tree at the rate ``share`` (0 for validation data).

    The blocks are immutable. Each round replaces only their ``scores``, which are much smaller.
    """

    def __init__(
        self,
        spark: SparkSession,
        blocks: RDD[Block],
        share: float,
        seed: int,
        loss: bool = True,
    ) -> None:
        self.score = score = partial(_score_block, share=share, loss=loss)

        def init_scores(
            partition_id: int, own: Iterable[Block]
        ) -> Iterator[BlockScores]:
            for block_index, block in enumerate(own):
                yield score(
                    (partition_id, block_index),
                    block,
                    np.zeros(len(block.labels)),
                    (seed, 0),
                )

        self.spark = spark
        self.share = share
        self.seed = seed
        self.outdated: list[RDD] = []
        self.checkpoints: list[RDD] = []
        get_checkpoint_folder(spark)
        self.blocks = cached(_with_fixed_batch_size(blocks))
        self.blocks.checkpoint()
        self._keep(self.blocks.mapPartitionsWithIndex(init_scores), stored=False)

    def add(self, tree: Tree, completed_rounds: int) -> None:
        """Lazily add the output of ``tree`` to every row's log-odds."""
        conditions = tree.questions
        leaf_deltas = tree.steps()
        score = self.score
        seed = self.seed

        def update_scores(scored_block: ScoredBlock) -> BlockScores:
            block, scores = scored_block
            log_odds = scores.log_odds.copy()
            for leaf, rows in block.by_leaf(
                np.arange(len(log_odds)), conditions
            ).items():
                log_odds[rows] += leaf_deltas[leaf]
            return score(scores.name, block, log_odds, (seed, completed_rounds))

        self.outdated.append(self.scores)
        self._keep(
            self.paired.map(update_scores),
            stored=completed_rounds % CHECKPOINT_ROUNDS == 0,
        )

    def free_outdated(self) -> None:
        while self.outdated:
            self.outdated.pop().unpersist()
        while len(self.checkpoints) > 1:
            drop_checkpoint(self.spark, self.checkpoints.pop(0))

    def close(self) -> None:
        for rdd in (*self.outdated, self.scores, self.blocks):
            rdd.unpersist()
        for rdd in (*self.checkpoints, self.blocks):
            drop_checkpoint(self.spark, rdd)

    def _keep(self, scores: RDD[BlockScores], stored: bool) -> None:
        self.scores = cached(_with_fixed_batch_size(scores))
        if stored:
            self.scores.checkpoint()
            self.checkpoints.append(self.scores)
        self.paired = self.blocks.zip(self.scores)


def _with_fixed_batch_size(rdd: RDD) -> RDD:
    """Use a fixed batch size so that ``zip`` does not reserialize both RDDs in every job."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def _grow(
    tree: Tree,
    blocks: RDD[ScoredBlock],
    root: list[PackedHistogram],
    search: SplitSearch,
    learner: Boosting,
    seed: tuple[int, int],
) -> None:
    nodes, num_scanned_nodes, larger_child_slots = [1], 1, None
    for depth in range(learner.depth):
        level = TreeLevel(
            nodes,
            *np.array([tree.sums[node] for node in nodes]).T,
            num_scanned_nodes,
            larger_child_slots,
        )
        constraints = SplitConstraints(
            learner.min_leaf_rows, learner.column_share, (*seed, 0, depth)
        )
        build_histograms = partial(
            _compute_histograms,
            questions=tree.questions,
            level=level,
            layout=search.layout,
        )
        histograms, children_by_slot = (
            root if root and not depth else blocks.mapPartitions(build_histograms)
        ), {}
        for split in search.offers(
            histograms, level, constraints, last=depth + 1 == learner.depth
        ):
            children = sorted(tree.split(nodes[split.slot], split), key=tree.sums.get)
            if tree.sums[children[1]][0] >= 2 * learner.min_leaf_rows:
                children_by_slot[split.slot] = children
        if not children_by_slot:
            return
        num_scanned_nodes = len(children_by_slot)
        larger_child_slots = np.full(len(nodes), -1)
        larger_child_slots[list(children_by_slot)] = range(
            num_scanned_nodes, 2 * num_scanned_nodes
        )
        nodes = [
            node
            for child_group in zip(*children_by_slot.values())
            for node in child_group
        ]


def _compute_histograms(
    own: Iterable[ScoredBlock],
    questions: dict[int, Question],
    level: TreeLevel,
    layout: Broadcast[BinLayout],
) -> Iterator[PackedHistogram]:
    exclude_imports_from_gc()
    samples = (
        BlockSample(block, scores.rows, scores.residuals) for block, scores in own
    )
    return build_packed_histograms(samples, questions, level, layout.value)


def _settle(
    sets: Sequence[_BoostingDataset], layout: Broadcast[BinLayout] | None
) -> tuple[RoundTotals, list[PackedHistogram]]:
    """Materialize pending score updates and aggregate the totals for the round.

    If ``layout`` is given, the same job also computes the next tree's root histograms.
    """
    rdds = [
        (
            dataset.paired.mapPartitions(
                partial(_compute_root_histograms_and_totals, layout=layout)
            )
            if layout and dataset.share
            else dataset.scores.map(attrgetter("totals"))
        )
        for dataset in sets
    ]
    results = rdds[0].context.union(rdds).collect()
    for dataset in sets:
        dataset.free_outdated()
    field_values = zip(
        RoundTotals(),
        *(result for result in results if isinstance(result, RoundTotals)),
    )
    sums = (
        math.fsum(values) if isinstance(values[0], float) else sum(values)
        for values in field_values
    )
    return RoundTotals(*sums), [
        result for result in results if isinstance(result, PackedHistogram)
    ]


def _compute_root_histograms_and_totals(
    own: Iterable[ScoredBlock], layout: Broadcast[BinLayout]
) -> list[PackedHistogram | RoundTotals]:
    totals = []

    def record_totals(scored_block: ScoredBlock) -> ScoredBlock:
        totals.append(scored_block[1].totals)
        return scored_block

    root_level = TreeLevel([1], np.zeros(1), np.zeros(1), counted=1)
    return (
        list(_compute_histograms(map(record_totals, own), {}, root_level, layout))
        + totals
    )


def _score_block(
    name: tuple[int, int],
    block: Block,
    log_odds: np.ndarray,
    seed: tuple[int, int],
    share: float,
    loss: bool,
) -> BlockScores:
    exclude_imports_from_gc()
    if not share:
        totals = RoundTotals(
            valid_rows=len(log_odds), valid_loss=_total_log_loss(block, log_odds)
        )
        return BlockScores(
            name, log_odds, np.empty(0, np.uint16), np.empty(0, np.int32), totals
        )
    random_values = np.random.default_rng((*seed, 1, *name)).random(len(log_odds))
    probabilities = (1 + np.tanh(log_odds / 2)) / 2
    residuals = np.rint((block.labels - probabilities) * RESIDUAL_STEPS).astype(
        np.int32
    )
    sampled_rows = np.flatnonzero(random_values < share)
    totals = RoundTotals(
        len(sampled_rows),
        int(residuals.take(sampled_rows).sum()),
        train_loss=_total_log_loss(block, log_odds) if loss else 0.0,
        train_clicks=int(np.count_nonzero(block.labels)),
        train_score=float(probabilities.sum()),
    )
    return BlockScores(
        name, log_odds, sampled_rows.astype(np.uint16), residuals, totals
    )


def _total_log_loss(block: Block, log_odds: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(block.labels, -log_odds, log_odds)).sum())
