"""Tree ensembles that predict a click probability from a ``features`` vector."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import accumulate
from typing import Protocol

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.models.sparse_boosting import (
    Calibration,
    BoostingResult,
    train_boosted_trees,
)
from clickloom.models.sparse_forest import train_random_forest
from clickloom.models.vectors import MAX_BINS, FEATURES, SparseBlock
from clickloom.sources.folders import Folder
from clickloom.sources.scratch import get_checkpoint_folder

# Each fit caches a binned copy of its training data, so larger datasets are downsampled.
FIT_ROWS = 20_000_000
# MLlib processes every feature for every row and node, including zeros. Above this many rows or
# (node, feature) histograms, the trees are trained on sparse blocks instead.
DENSE_ROWS = 20_000
DENSE_HISTOGRAMS = 10_000_000

PATIENCE, ROUND_LIMIT = "patience", "round_limit"
FIT_FILE = "fit.json"


class Model(Protocol):
    @property
    def record(self) -> dict[str, object]:
        """Training summary for reporting."""

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's click probability as the column ``name``."""

    def save(self, path: str) -> None:
        """Write the model to a new folder."""


class Learner(Protocol):
    bins: int

    def fit(
        self, train: DataFrame, label: str, valid: DataFrame | None = None
    ) -> Model:
        """Fit a model on ``train``, optionally using ``valid`` for early stopping."""

    def informed_by(self, model: Model) -> Learner:
        """Return a learner that uses hints from a similar fit to get the same results faster."""

    def load(self, path: str) -> Model:
        """Load a saved model of this learner's type."""


@dataclass(frozen=True)
class BoostedModel:
    """Fitted gradient-boosted trees whose predicted click odds are scaled by ``odds_factor``."""

    trees: GBTClassificationModel
    valid_losses: Sequence[float] = ()
    stopped_by: str = ROUND_LIMIT
    odds_factor: float = 1.0

    @classmethod
    def load(cls, path: str) -> BoostedModel:
        fit_metadata = Folder(SparkSession.active(), path).read_json(FIT_FILE)
        return cls(GBTClassificationModel.load(path), **fit_metadata)

    def save(self, path: str) -> None:
        self.trees.save(path)
        Folder(SparkSession.active(), path).json(FIT_FILE, self._fit)

    @property
    def tree_count(self) -> int:
        return self.trees.getNumTrees

    @property
    def record(self) -> dict[str, object]:
        return {"best_round": self.tree_count, **self._fit()}

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        scored_df = self._transform(rows, probability=name).withColumn(
            name, vector_to_array(name)[1]
        )
        scaled_prob = self.odds_factor * F.col(name)
        return scored_df.withColumn(
            name, scaled_prob / (scaled_prob + (1 - F.col(name)))
        )

    def calibration(self, train: DataFrame, label: str) -> Calibration:
        scored_df = self.score(train, "_score")
        return Calibration(
            *scored_df.agg(F.count("*"), F.sum(label), F.avg("_score")).first()
        )

    def levelled(self, calibration: Calibration) -> BoostedModel:
        """Calibrate the odds so that the mean score approximates the training click rate.

        MLlib initializes boosting at even odds instead of the base rate. When clicks are rare, a
        model stopped by the round limit therefore overpredicts on all rows.
        """
        row_count, clicks, mean_score = calibration
        target_odds = (clicks + 0.5) / (row_count - clicks + 0.5)
        return replace(
            self,
            odds_factor=self.odds_factor * target_odds * (1 - mean_score) / mean_score,
        )

    def leaves(self, rows: DataFrame, name: str) -> DataFrame:
        """Add an array column with the row's 0-based leaf index in each tree."""
        leaf_indices = vector_to_array(name).cast("array<int>")
        return self._transform(rows, leaf=name).withColumn(name, leaf_indices)

    def append_leaf_indicators(self, rows: DataFrame) -> DataFrame:
        """Append each tree's one-hot encoded leaf index to the ``features`` vector."""
        leaf_counts = [(tree.numNodes + 1) // 2 for tree in self.trees.trees]
        *offsets, total_leaves = accumulate(leaf_counts, initial=0)
        indices = F.zip_with(
            "_leaves", F.lit(offsets), lambda leaf, offset: leaf + offset
        )
        ones = F.array_repeat(F.lit(1), len(offsets))
        indexed_df = self.leaves(rows, "_leaves").withColumns(
            {"_leaves": indices, "_ones": ones}
        )
        leaf_block = SparseBlock("_leaves", total_leaves, "_ones")
        return leaf_block.append_to_features(indexed_df, self.trees.numFeatures)

    def _fit(self) -> dict[str, object]:
        return {name: value for name, value in vars(self).items() if name != "trees"}

    def _transform(
        self, rows: DataFrame, probability: str = "_unused", leaf: str = ""
    ) -> DataFrame:
        self.trees.setRawPredictionCol("").setPredictionCol("")
        self.trees.setProbabilityCol(probability).setLeafCol(leaf)
        return self.trees.transform(rows).drop("_unused")


@dataclass(frozen=True)
class LearningCurve:
    """The log loss after each boosting round, and the model from the best round."""

    train_losses: Sequence[float]
    valid_losses: Sequence[float]
    model: BoostedModel


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with early stopping.

    Training stops at ``round_limit`` trees, or when the validation loss has not improved for
    ``patience`` consecutive rounds. The model keeps the trees up to and including the best round.
    Training sets larger than ``fit_rows`` are downsampled to about that size with a fixed seed.

    Small fits use MLlib. Larger ones use ``sparse_boosting``, which implements the same algorithm
    with its own random sampling.
    """

    depth: int
    rate: float = 0.05
    min_leaf_rows: int = 10
    row_share: float = 0.8
    column_share: float = 1.0
    round_limit: int = 3000
    patience: int = 100
    bins: int = MAX_BINS
    fit_rows: int = FIT_ROWS
    seed: int = 1000
    expected_rounds: int = field(default=0, repr=False)

    def __post_init__(self) -> None:
        if min(self.round_limit, self.patience, self.fit_rows, self.bins - 1) < 1:
            raise ValueError(
                "round_limit, patience and fit_rows must be at least 1, and bins 2"
            )
        if not all(
            0 < fraction <= 1
            for fraction in (self.rate, self.row_share, self.column_share)
        ):
            raise ValueError(
                "rate, row_share and column_share must be above 0 and at most 1"
            )

    def fit(
        self, train: DataFrame, label: str, valid: DataFrame | None = None
    ) -> BoostedModel:
        """Fit a model. Without ``valid``, all ``round_limit`` trees are trained and kept."""
        train = _downsample(train, self.fit_rows, self.seed)
        result, model = self._boost(train, label, valid)
        if model.stopped_by != ROUND_LIMIT:
            return model
        if result.calibrations:
            return model.levelled(result.calibrations[model.tree_count - 1])
        return model.levelled(model.calibration(train, label))

    def informed_by(self, model: BoostedModel) -> Boosting:
        return replace(
            self, expected_rounds=max(self.expected_rounds, len(model.valid_losses))
        )

    def load(self, path: str) -> BoostedModel:
        return BoostedModel.load(path)

    def learning_curve(
        self, train: DataFrame, label: str, valid: DataFrame
    ) -> LearningCurve:
        """Train with early stopping and record the training and validation loss per round."""
        sample_df = _downsample(train, self.fit_rows, self.seed)
        result, best_model = self._boost(
            sample_df, label, valid, measure_train=sample_df is train
        )
        train_losses = (
            result.train_losses
            or _losses(result.trees, train)[: len(best_model.valid_losses)]
        )
        return LearningCurve(train_losses, best_model.valid_losses, best_model)

    def _boost(
        self,
        train: DataFrame,
        label: str,
        valid: DataFrame | None,
        measure_train: bool = False,
    ) -> tuple[BoostingResult, BoostedModel]:
        """Return the full boosting result and the model truncated to the best round."""
        if _is_large(shape := _shape(train), self.round_limit, self.depth):
            should_stop = partial(stalled_after, patience=self.patience)
            result = train_boosted_trees(
                self, train, label, valid, shape, should_stop, measure_train
            )
        elif valid is None:
            result = BoostingResult(self._grow(train, label, self.round_limit))
        else:
            result = BoostingResult(*self._grow_until_stalled(train, label, valid))
        trees, losses = result.trees, result.valid_losses
        if not losses:
            return result, BoostedModel(trees)
        stop_reason = PATIENCE if stalled_after(losses, self.patience) else ROUND_LIMIT
        return result, BoostedModel(
            _truncate_to_best_round(train.sparkSession, trees, losses),
            losses,
            stop_reason,
        )

    def _grow(
        self, train: DataFrame, label: str, tree_count: int
    ) -> GBTClassificationModel:
        # MLlib truncates its lineage every ten trees, but only if a checkpoint directory is set.
        get_checkpoint_folder(train.sparkSession)
        return GBTClassifier(
            featuresCol=FEATURES,
            labelCol=label,
            maxIter=tree_count,
            maxDepth=self.depth,
            maxBins=self.bins,
            stepSize=self.rate,
            minInstancesPerNode=self.min_leaf_rows,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            seed=self.seed,
        ).fit(train)

    def _grow_until_stalled(
        self, train: DataFrame, label: str, valid: DataFrame
    ) -> tuple[GBTClassificationModel, list[float]]:
        """Return all trained trees and the validation losses up to the early stopping round.

        MLlib has no patience parameter and cannot resume training, so each retry starts over. The
        first attempt trains 25% more trees than expected, and each retry trains at least twice as
        many as the best round so far.
        """
        tree_count = math.ceil(1.25 * self.expected_rounds) or 3 * self.patience
        while True:
            # Round up to the limit when close: stopping short saves little and risks a retry.
            tree_count = (
                self.round_limit if 1.5 * tree_count >= self.round_limit else tree_count
            )
            trees = self._grow(train, label, tree_count)
            losses = _losses(trees, valid)
            stop_round = stalled_after(losses, self.patience)
            if stop_round or tree_count == self.round_limit:
                return trees, losses[:stop_round]
            best_round = losses.index(min(losses)) + 1
            tree_count = max(
                2 * best_round, math.ceil(1.25 * (best_round + self.patience))
            )


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest."""

    trees: RandomForestRegressionModel

    @property
    def record(self) -> dict[str, object]:
        return {"trees": self.trees.getNumTrees}

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        return self.trees.setPredictionCol(name).transform(rows)

    def save(self, path: str) -> None:
        self.trees.save(path)


@dataclass(frozen=True)
class Forest:
    """A random forest that predicts click probability by regressing on the 0/1 label."""

    depth: int = 8
    tree_count: int = 40
    min_leaf_rows: int = 10
    bins: int = MAX_BINS
    fit_rows: int = FIT_ROWS
    seed: int = 1000

    def fit(
        self, train: DataFrame, label: str, valid: DataFrame | None = None
    ) -> ForestModel:
        train = _downsample(train, self.fit_rows, self.seed)
        if _is_large(shape := _shape(train), self.tree_count, self.depth):
            return ForestModel(train_random_forest(self, train, label, shape))
        forest = RandomForestRegressor(
            featuresCol=FEATURES,
            labelCol=label,
            numTrees=self.tree_count,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
        )
        return ForestModel(forest.fit(train))

    def informed_by(self, model: ForestModel) -> Forest:
        return self

    def load(self, path: str) -> ForestModel:
        return ForestModel(RandomForestRegressionModel.load(path))


# MLlib grows trees level by level, so depth 5 is the deepest that stays within 48 leaves.
STANDARD_TREES = Boosting(depth=5)
DEEP_TREES = Boosting(depth=8, column_share=0.6)
LEAF_TREES = Boosting(depth=7, rate=0.3, column_share=0.8, round_limit=10)


def stalled_after(losses: Sequence[float], patience: int) -> int | None:
    """Return the first round (1-based) with no improvement for ``patience`` rounds, or None."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        if index - best_index == patience:
            return index + 1
    return None


def _downsample(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    row_count = rows.count()
    return rows if row_count <= limit else rows.sample(limit / row_count, seed)


def _shape(df: DataFrame) -> tuple[int, int]:
    """Return the number of rows and the number of features."""
    row_count = df.count()
    return row_count, len(df.select(FEATURES).first()[0]) if row_count else 0


def _is_large(shape: tuple[int, int], tree_count: int, depth: int) -> bool:
    row_count, num_features = shape
    return (
        row_count > DENSE_ROWS
        or tree_count * 2**depth * num_features > DENSE_HISTOGRAMS
    )


def _losses(trees: GBTClassificationModel, rows: DataFrame) -> list[float]:
    # MLlib reports the deviance, which is twice the log loss.
    return [deviance / 2 for deviance in trees.evaluateEachIteration(rows)]


def _truncate_to_best_round(
    spark: SparkSession, trees: GBTClassificationModel, losses: Sequence[float]
) -> GBTClassificationModel:
    """Keep the trees up to the first round with the lowest loss, using a JVM-only constructor."""
    best_round = losses.index(min(losses)) + 1
    if best_round == trees.getNumTrees:
        return trees
    gateway = spark.sparkContext._gateway
    java_model = trees._java_obj
    ml = gateway.jvm.org.apache.spark.ml
    java_trees = gateway.new_array(
        ml.regression.DecisionTreeRegressionModel, best_round
    )
    weights = gateway.new_array(gateway.jvm.double, best_round)
    gateway.jvm.System.arraycopy(java_model.trees(), 0, java_trees, 0, best_round)
    gateway.jvm.System.arraycopy(java_model.treeWeights(), 0, weights, 0, best_round)
    truncated_model = ml.classification.GBTClassificationModel(
        trees.uid, java_trees, weights
    )
    return GBTClassificationModel(truncated_model)
