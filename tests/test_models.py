from __future__ import annotations

import time
from dataclasses import dataclass

import pytest
from pyspark.sql import functions as F

from clickloom.models.learners import (
    STANDARD_TREES,
    BoostedModel,
    Boosting,
    Forest,
    stalled_after,
)
from clickloom.models.validation import attach_fold_scores, fit_folds, fit_holdout
from clickloom.models.vectors import FeatureSet, SparseBlock
from clickloom.plans.features import assemble_matrix, load_features
from clickloom.plans.scoring import holdout_job
from clickloom.queries import models
from clickloom.queries.common import read_labelled_logs
from clickloom.queries.features import materialize_features
from tests.support import assert_rows, mean_log_loss, physical_plan, tuples


@pytest.fixture(scope="module")
def noisy(spark):
    """Return a small dataset with a weak signal, on which boosting overfits quickly."""
    df = spark.range(0, 600, 1, 1).selectExpr(
        "id", "rand(1) a", "rand(2) b", "rand(3) luck"
    )
    labelled = df.selectExpr("id", "a", "b", "int(luck < (a + b) / 2) AS y")
    return FeatureSet(labelled, ["a", "b"]).vectors().cache()


def _dense(vectors) -> list[list[float]]:
    return [row.features.toArray().tolist() for row in vectors.orderBy("id").collect()]


def test_vectors_preserve_narrow_block_and_impute_missing_values_with_minus_one(spark):
    rows = [(0, None, [0, 2], [1, 3]), (1, float("nan"), [], []), (2, 2.5, [1], [2])]
    df = spark.createDataFrame(
        rows, "id int, x double, places array<int>, times array<int>"
    )
    vectors = FeatureSet(df, ["x"], [SparseBlock("places", 3, "times")]).vectors()
    assert vectors.columns == ["id", "features"]
    assert _dense(vectors) == [[-1, 1, 0, 3], [-1, 0, 0, 0], [2.5, 0, 2, 0]]


def test_packs_one_hot_features_as_ordinals_and_other_indicators_as_bitmasks(spark):
    rows = [(0, [0, 5, 6, 7]), (1, [2, 6]), (2, [4]), (3, [])]
    df = spark.createDataFrame(rows, "id int, places array<int>")
    block = SparseBlock("places", 8, exclusive=[range(5)])
    packed = _dense(FeatureSet(df, [], [block]).vectors(bins=4))
    assert packed == [[1, 0, 3, 1], [3, 0, 2, 0], [0, 2, 0, 0], [0, 0, 0, 0]]


def test_packing_wide_row_is_not_quadratic(spark):
    df = spark.range(1).selectExpr("id", "sequence(int(id), 159999) AS places")
    start_time = time.monotonic()
    packed = _dense(
        FeatureSet(df, [], [SparseBlock("places", 160_000)]).vectors(bins=4)
    )
    assert packed == [[3] * 80_000] and time.monotonic() - start_time < 30


def test_concatenates_packed_blocks_without_json_serialization(spark):
    df = spark.range(0, 6000, 1, 1).selectExpr(
        "id",
        "id % 3 AS x",
        "array(int(id % 2)) AS bits",
        "array(1) AS places",
        "array(1 + id) n",
    )
    blocks = [SparseBlock("bits", 2), SparseBlock("places", 2, "n")]
    vectors = FeatureSet(df, ["x"], blocks).vectors()
    assert "json" not in physical_plan(vectors).lower()
    assert _dense(vectors) == [
        [key % 3, 1 + key % 2, 0, 1 + key] for key in range(6000)
    ]


def test_decoded_training_vectors_match_assembled_matrix(spark, small_dir):
    features = load_features(materialize_features(spark, small_dir))
    [block], n_numeric = features.sparse, len(features.numeric)
    decoded = []
    for row_id, vector in (
        features.vectors(bins=32).select("row_id", "features").collect()
    ):
        values, entries = vector.toArray().tolist(), {}
        for run in block.runs(32):
            for start, value in zip(
                run.features[:: run.each], values[n_numeric + run.position :]
            ):
                assert value < 32
                for offset in range(run.each):
                    if (
                        value == offset + 1
                        if run.exclusive
                        else int(value) >> offset & 1
                    ):
                        entries[start + offset] = 1.0
        entries |= {
            block.width + i: value
            for i, value in enumerate(values[:n_numeric])
            if value
        }
        decoded.append((row_id, list(entries), list(entries.values())))
    matrix = assemble_matrix(features).select(
        "row_id", "feature_indices", "feature_values"
    )
    assert_rows(matrix, decoded)


@pytest.mark.parametrize(
    ("losses", "stop"),
    [([3, 2, 1], None), ([3, 2, 2, 2, 0], 4), ([1, 2, 0, 2], None), ([1, 2, 3], 3)],
)
def test_patience_counts_from_first_minimum_loss(losses, stop):
    assert stalled_after(losses, patience=2) == stop


def test_boosting_stops_early_and_keeps_best_model(noisy, out):
    train = noisy.where("id < 400")
    valid = noisy.where("id >= 400")
    learner = Boosting(depth=2, rate=0.3, round_limit=500, patience=3)
    curve = learner.learning_curve(train, "y", valid)
    best_round = curve.valid_losses.index(min(curve.valid_losses)) + 1
    assert 1 < best_round == curve.model.tree_count
    assert len(curve.train_losses) == len(curve.valid_losses) == best_round + 3
    assert curve.train_losses[-1] < curve.train_losses[0]

    curve.model.save(out.path)
    scored = BoostedModel.load(out.path).score(valid, "p").select("y", "p")
    assert mean_log_loss(*zip(*tuples(scored))) == pytest.approx(
        min(curve.valid_losses)
    )


def test_refit_estimates_round_count_from_previous_early_stop(noisy, monkeypatch):
    calls, grow = [], Boosting._grow
    monkeypatch.setattr(
        Boosting, "_grow", lambda *args: calls.append(args[-1]) or grow(*args)
    )
    fit_args = noisy.where("id < 400"), "y", noisy.where("id >= 400")
    learner = Boosting(depth=1, rate=0.2, round_limit=500, patience=1)
    first_model = learner.fit(*fit_args)
    initial_call_count = len(calls)
    second_model = learner.informed_by(first_model).fit(*fit_args)
    assert initial_call_count > 1 and len(calls) == initial_call_count + 1
    assert (
        second_model.record == first_model.record
        and first_model.stopped_by == "patience"
    )


def test_large_training_set_is_downsampled(noisy):
    model = Boosting(depth=3, round_limit=1, min_leaf_rows=100, fit_rows=150).fit(
        noisy, "y"
    )
    assert model.trees.totalNumNodes == 1
    assert model.score(noisy, "p").where("p IS NOT NULL").count() == 600


def test_standard_learner_beats_constant_baseline_when_clicks_are_rare(
    spark, large_dir, out
):
    predicate = "click = 0 OR click = 1 AND pmod(xxhash64(instance_id), 12) = 0"
    columns = models.LEARNING_CURVE_FEATURES[:-1]
    df = (
        read_labelled_logs(spark, large_dir)
        .where(predicate)
        .select("instance_id", "click", *columns)
    )
    scores = holdout_job(FeatureSet(df, columns), out, models.trees(STANDARD_TREES, {}))
    valid = scores.where("row_set = 'valid'").toPandas()
    assert 0.015 < valid.click.mean() < 0.025
    baseline_loss = mean_log_loss(valid.click, valid.click.mean())
    assert mean_log_loss(valid.click, valid.predicted_score) < baseline_loss


def test_each_tree_sets_exactly_one_leaf_indicator(noisy):
    model = Boosting(depth=2, round_limit=3).fit(noisy, "y")
    indicators = [vector[2:] for vector in _dense(model.append_leaf_indicators(noisy))]
    assert all(sum(row) == 3 and max(row) == 1 for row in indicators)
    assert all(any(column) for column in zip(*indicators))


@pytest.mark.parametrize(
    "learner", [Boosting(depth=2, round_limit=2), Forest(2, tree_count=2)]
)
def test_fits_single_class_training_set(noisy, learner):
    model = learner.fit(noisy.where("y = 0"), "y", noisy)
    assert all(
        0 <= score < 0.5 for (score,) in tuples(model.score(noisy, "p").select("p"))
    )


@dataclass(frozen=True)
class MemorisingLearner:
    """Fake learner and model that scores 1 for IDs seen in training and 0 otherwise."""

    ids: tuple[int, ...] = ()

    def fit(self, train, label, valid=None):
        return MemorisingLearner(tuple(key for (key,) in train.select("id").collect()))

    def informed_by(self, model):
        return self

    def score(self, rows, name):
        return rows.withColumn(name, F.col("id").isin(*self.ids).cast("double"))


def test_training_rows_are_scored_out_of_fold(spark):
    rows = [(0, 0), (1, 1), (2, 2), (3, 0), (1, None), (9, None)]
    df = spark.createDataFrame(rows, "id int, fold int")
    fitted = fit_folds(df, "y", {"p": MemorisingLearner()}, folds=4)["p"]
    assert_rows(
        attach_fold_scores(df, fitted, "p"),
        [(*row, None, None, None, None, 0.0) for row in rows[:4]]
        + [(1, None, 1.0, 0.0, 1.0, 1.0, 0.75), (9, None, 0.0, 0.0, 0.0, 0.0, 0.0)],
    )


def test_restart_fits_only_missing_fold_models(noisy, out, stop_before, monkeypatch):
    df = noisy.withColumn("fold", F.col("id") % 2)
    learners = {
        "boosted": Boosting(depth=2, round_limit=3),
        "forest": Forest(2, tree_count=2),
    }
    baseline = fit_folds(df, "y", learners, 2)
    with stop_before("forest_fold_1"):
        fit_folds(df, "y", learners, 2, saved_in=out)
    assert out.entries() == ["boosted_fold_0", "boosted_fold_1", "forest_fold_0"]

    monkeypatch.setattr(Boosting, "fit", lambda *args: pytest.fail("fitted again"))
    for name, fitted in fit_folds(df, "y", learners, 2, saved_in=out).items():
        resumed, expected = (
            attach_fold_scores(df, fit, "p") for fit in (fitted, baseline[name])
        )
        assert_rows(resumed.select("id", "p"), expected.select("id", "p"))


def test_rejects_training_without_labels(spark):
    df = spark.createDataFrame([(1, None, "score")], "id int, fold int, row_set string")
    with pytest.raises(ValueError, match="labelled"):
        fit_folds(df, "y", {"p": MemorisingLearner()}, folds=2)
    with pytest.raises(ValueError, match="labelled"):
        fit_holdout(df, "y", MemorisingLearner())
