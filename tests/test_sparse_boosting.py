"""Test gradient-boosted trees trained on sparse blocks, using MLlib as the reference."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors

from clickloom.models import binning, learners, sparse_boosting, split_search
from clickloom.models.learners import BoostedModel, Boosting
from tests.support import mean_log_loss, physical_plan, scratch_files, tuples

WIDTH = 12


@pytest.fixture(scope="module")
def mixed(spark):
    """Return dense and sparse vectors with common and rare features and mixed-sign values."""
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(3000, WIDTH)).round(2)
    matrix *= rng.random(matrix.shape) < np.linspace(1, 0.3, WIDTH) ** 2
    matrix[:, 1] = np.rint(10 * matrix[:, 1])
    odds = np.exp(
        matrix[:, :2] @ (0.5, 0.1) + 2 * matrix[:, -1] - 2 * (matrix[:, -2] < -0.3)
    )
    labels = rng.random(len(matrix)) < odds / (1 + odds)

    def to_vector(key, row):
        indices = np.flatnonzero(row)
        return (
            Vectors.sparse(WIDTH, indices, row[indices])
            if key % 3
            else Vectors.dense(row)
        )

    rows = [
        (key, int(labels[key]), to_vector(key, row)) for key, row in enumerate(matrix)
    ]
    return spark.createDataFrame(rows, ["id", "y", "features"]).coalesce(3).cache()


@pytest.fixture
def from_blocks(monkeypatch):
    monkeypatch.setattr(learners, "DENSE_ROWS", 0)


def _scores(model, rows) -> list[float]:
    return [
        score for _, score in sorted(tuples(model.score(rows, "p").select("id", "p")))
    ]


def _shuffle_all_histograms(monkeypatch) -> None:
    monkeypatch.setattr(split_search, "COLLECTED_CELLS", 0)
    monkeypatch.setattr(split_search, "SHARD_CELLS", 1)


def test_no_tree_is_trained_twice_or_after_early_stop(spark, mixed, out, monkeypatch):
    calls, grow = [], sparse_boosting._grow
    monkeypatch.setattr(
        sparse_boosting, "_grow", lambda *args: calls.append(1) or grow(*args)
    )
    monkeypatch.setattr(sparse_boosting, "CHECKPOINT_ROUNDS", 2)
    train = mixed.filter("id < 600")
    valid = mixed.filter("id >= 600")
    sparse_boosting.ship_package(spark)
    files_before = scratch_files(spark)
    learner = Boosting(depth=3, rate=0.4, round_limit=10**6, patience=3)
    curve = learner.learning_curve(train, "y", valid)
    assert len(calls) == len(curve.train_losses) == curve.model.tree_count + 3
    assert scratch_files(spark) <= files_before

    curve.model.save(out.path)
    scored = BoostedModel.load(out.path).score(valid, "p").select("y", "p")
    assert mean_log_loss(*zip(*tuples(scored))) == pytest.approx(
        min(curve.valid_losses)
    )


def test_feature_subsampling_depends_on_seed_but_not_sharding(
    mixed, from_blocks, monkeypatch
):
    learner = Boosting(depth=3, column_share=0.5, round_limit=2)
    baseline = _scores(learner.fit(mixed, "y"), mixed)
    assert _scores(replace(learner, seed=7).fit(mixed, "y"), mixed) != pytest.approx(
        baseline
    )
    _shuffle_all_histograms(monkeypatch)
    assert _scores(learner.fit(mixed, "y"), mixed) == pytest.approx(baseline)


def test_single_class_or_empty_vectors_produce_trees_without_splits(
    spark, mixed, from_blocks
):
    rows = [(key % 2, Vectors.sparse(3, [], [])) for key in range(40)]
    for train in (
        mixed.filter("y = 0"),
        spark.createDataFrame(rows, ["y", "features"]),
    ):
        assert Boosting(depth=2, round_limit=2).fit(train, "y").trees.totalNumNodes == 2


def test_rejects_non_binary_labels(mixed, from_blocks):
    with pytest.raises(Exception, match="Labels must be 0 or 1"):
        Boosting(depth=1, round_limit=1).fit(mixed, "id")


def test_wide_sparse_vectors_are_not_densified(spark):
    # These rows would take 100 GB if stored densely.
    width = 1_000_000
    indices = ([key, width - 1] if key % 10 == 0 else [key] for key in range(25_000))
    rows = [
        (idx[0], len(idx) - 1, Vectors.sparse(width, idx, [1.0] * len(idx)))
        for idx in indices
    ]
    train = spark.createDataFrame(rows, ["id", "y", "features"])
    scores = _scores(Boosting(depth=2, round_limit=2).fit(train, "y"), train)
    assert min(scores[::10]) > max(
        score for key, score in enumerate(scores) if key % 10
    )


def test_each_round_caches_scores_without_copying_features(
    spark, from_blocks, monkeypatch
):
    matrix = np.random.default_rng(3).integers(1, 9, size=(1000, 200))
    train = spark.createDataFrame(
        [(int(row[0] > 4), Vectors.dense(row)) for row in matrix]
    )
    sizes = []
    original_settle = sparse_boosting._settle
    seen_ids = set()

    def record_cache_size(*args):
        totals = original_settle(*args)
        rdd_sizes = {
            info.id(): info.memSize() for info in spark._jsc.sc().getRDDStorageInfo()
        }
        sizes.append(
            sum(size for rdd_id, size in rdd_sizes.items() if rdd_id not in seen_ids)
        )
        seen_ids.update(rdd_sizes)
        return totals

    monkeypatch.setattr(sparse_boosting, "_settle", record_cache_size)
    Boosting(depth=1, round_limit=4).fit(train.toDF("y", "features").coalesce(1), "y")
    assert sum(sizes) > matrix.size > 4 * max(sizes[2:])


def test_tree_with_few_features_runs_one_job_per_level(mixed, from_blocks, monkeypatch):
    jobs, collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", lambda rdd: jobs.append(1) or collect(rdd))
    Boosting(depth=2, round_limit=3).fit(mixed, "y")
    assert len(jobs) == 2 * 3 + 1


def test_training_losses_are_computed_without_rescoring(
    mixed, from_blocks, monkeypatch
):
    train = mixed.filter("id % 5 > 0")
    valid = mixed.filter("id % 5 = 0")
    loss_fn = learners._losses
    monkeypatch.setattr(
        learners, "_losses", lambda *args: pytest.fail("scored once more")
    )
    curve = Boosting(depth=2, round_limit=3).learning_curve(train, "y", valid)
    assert curve.train_losses == pytest.approx(
        loss_fn(curve.model.trees, train), abs=1e-12
    )


def test_best_round_is_calibrated_without_rescoring(mixed, from_blocks):
    train = mixed.filter("y = 0 OR id % 3 = 0")
    valid = mixed.selectExpr("1 - y AS y", "features")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            BoostedModel, "score", lambda *args: pytest.fail("scored once more")
        )
        model = Boosting(depth=2, round_limit=3).fit(train, "y", valid)
    uncalibrated = BoostedModel(model.trees)
    expected = uncalibrated.levelled(uncalibrated.calibration(train, "y")).odds_factor
    assert model.tree_count == 1 and model.odds_factor == pytest.approx(
        expected, abs=1e-12
    )


def test_dense_vectors_convert_to_arrow_without_null_arrays(mixed):
    arrow_table = binning._select_vector_fields(mixed.filter("id % 3 = 0")).toArrow()
    assert arrow_table["indices"].to_pylist() == [[]] * 1000


def test_appends_leaf_indicators_to_dense_and_sparse_vectors_in_one_step(
    mixed, from_blocks
):
    model = Boosting(depth=1, round_limit=2).fit(mixed, "y")
    extended = model.append_leaf_indicators(mixed)
    assert "UDF" not in physical_plan(extended).partition("MapInArrow")[0]
    expected = {
        key: [
            *vector.toArray(),
            *(float(leaf == index) for leaf in leaves for index in (0, 1)),
        ]
        for key, _, vector, leaves in model.leaves(mixed, "leaves").collect()
    }
    assert {
        key: list(vector.toArray()) for key, _, vector in extended.collect()
    } == expected


def test_last_level_histograms_are_not_cached(mixed, from_blocks, monkeypatch):
    calls, cached = [], split_search.cached
    monkeypatch.setattr(
        split_search, "cached", lambda rdd: calls.append(1) or cached(rdd)
    )
    _shuffle_all_histograms(monkeypatch)
    [tree] = Boosting(depth=3, round_limit=1).fit(mixed, "y").trees.trees
    assert (tree.depth, len(calls)) == (3, 2)
