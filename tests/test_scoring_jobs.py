"""Test the held-out accuracy and output files of the model queries."""

from __future__ import annotations

import numpy as np
import pytest

from clickloom.models.learners import BoostedModel, Boosting
from clickloom.plans import scoring
from clickloom.plans.features import build_features, load_features
from clickloom.queries import models
from clickloom.queries.common import ALL_LOGS_CTE, read_all_logs
from clickloom.queries.ingestion import LOG_INGEST_SQL
from clickloom.sources.folders import Folder
from clickloom.sources.tables import read_table
from tests.support import (
    assert_predictive,
    assert_rows,
    mean_log_loss,
    pairwise_auc,
    read_csv_folder,
    run_sql,
)

ALL_ROWS_SQL = f"{ALL_LOGS_CTE} SELECT instance_id, click FROM base"
FEW_ROUNDS = 5
TINY_TREES = Boosting(depth=2, round_limit=2)
PROBS = [f"prob_{fold}" for fold in range(5)]
PREDS = ["pred_1", "pred_2", "pred_3"]


def _records(pdf, *columns) -> list[tuple]:
    return list(pdf[list(columns)].itertuples(index=False, name=None))


def _assert_outputs_written(scores, out: Folder) -> dict:
    assert scores.predicted_score.between(0, 1).all()
    unlabelled = scores[scores.click == -1]
    submission = read_csv_folder((out / "submission").path)
    assert list(submission[0]) == ["instance_id", "predicted_score"]
    assert_rows(
        [
            (int(row["instance_id"]), float(row["predicted_score"]))
            for row in submission
        ],
        _records(unlabelled, "instance_id", "predicted_score"),
    )
    report = out.read_json("report.json")
    assert report["mean_predicted_score"] == pytest.approx(
        unlabelled.predicted_score.mean()
    )
    return report


@pytest.mark.parametrize("query", [models.scoring_job, models.kfold_score])
def test_kfold_jobs(spark, medium_dir, out, query):
    scores = query(spark, medium_dir, out.path, round_limit=FEW_ROUNDS).toPandas()
    assert_rows(
        _records(scores, "instance_id", "click"), run_sql(medium_dir, ALL_ROWS_SQL)[1]
    )
    labelled = scores[scores.click >= 0]
    unlabelled = scores[scores.click < 0]
    assert labelled[PROBS].isna().all(axis=None) and unlabelled.fold.isna().all()
    assert np.allclose(
        unlabelled[PROBS].mean(axis=1, skipna=False), unlabelled.predicted_score
    )
    assert labelled.groupby("instance_id").fold.nunique().eq(1).all()
    assert_predictive(labelled.click, labelled.predicted_score)

    report = _assert_outputs_written(scores, out)
    folds = [fold for _, fold in labelled.groupby("fold")]
    losses = [mean_log_loss(fold.click, fold.predicted_score) for fold in folds]
    assert report["log_loss"] == pytest.approx(dict(zip("01234", losses, strict=True)))
    assert report["mean_log_loss"] == pytest.approx(np.mean(losses))
    for model, column in zip(report["models"], PROBS, strict=True):
        assert model["mean_score"] == pytest.approx(unlabelled[column].mean())
        assert model["best_round"] == np.argmin(model["valid_losses"]) + 1
        assert (len(model["valid_losses"]), model["stopped_by"]) == (
            FEW_ROUNDS,
            "round_limit",
        )


@pytest.mark.parametrize(
    "query",
    [
        models.holdout_score_table,
        models.holdout_score_vectors,
        models.leaf_feature_scoring,
    ],
)
def test_holdout_jobs(spark, medium_dir, out, query):
    scores = query(spark, medium_dir, out.path, round_limit=FEW_ROUNDS).toPandas()
    assert_rows(
        _records(scores, "instance_id", "click"), run_sql(medium_dir, ALL_ROWS_SQL)[1]
    )
    assert ((scores.row_set == "score") == (scores.click == -1)).all()
    valid = scores[scores.row_set == "valid"]
    assert_predictive(valid.click, valid.predicted_score)
    loss = mean_log_loss(valid.click, valid.predicted_score)
    report = _assert_outputs_written(scores, out)
    assert report["log_loss"] == pytest.approx({"valid": loss})
    if query is models.leaf_feature_scoring:
        assert 0.65 < report["leaf_roc_auc"]["valid"] < report["leaf_roc_auc"]["train"]


def test_recipe_scoring_excludes_first_day(spark, medium_dir, out):
    scores = models.recipe_scoring(
        spark, medium_dir, out.path, round_limit=FEW_ROUNDS
    ).toPandas()
    expected = run_sql(medium_dir, f"{ALL_ROWS_SQL} QUALIFY day > min(day) OVER ()")[1]
    assert_rows(_records(scores, "instance_id", "click"), expected)
    labelled = scores[scores.click >= 0]
    assert_predictive(labelled.click, labelled.predicted_score)
    _assert_outputs_written(scores, out)


def test_stacking_combines_three_distinct_base_models(spark, medium_dir, out):
    scores = models.stacking_job(
        spark, medium_dir, out.path, round_limit=FEW_ROUNDS
    ).toPandas()
    saved = (
        (out / "base_level").read("predictions").select("instance_id", "click", *PREDS)
    )
    assert_rows(saved, _records(scores, "instance_id", "click", *PREDS))
    labelled = scores[scores.click >= 0]
    for column in (*PREDS, "predicted_score"):
        assert_predictive(labelled.click, labelled[column])
    assert len({tuple(labelled[column]) for column in PREDS}) == 3
    assert len(_assert_outputs_written(scores, out)["log_loss"]) == 5


def test_base_models_score_all_edge_case_rows(spark, awkward_dir):
    scores = models.stack_base_models(spark, awkward_dir, round_limit=2).toPandas()
    assert_rows(
        _records(scores, "instance_id", "click"), run_sql(awkward_dir, ALL_ROWS_SQL)[1]
    )
    assert all(scores[column].between(0, 1).all() for column in PREDS)
    assert (scores.fold.isna() == (scores.click == -1)).all()


def test_meta_model_scores_rows_with_missing_predictions(spark, medium_dir, out):
    scores = models.stack_meta_model(
        spark, medium_dir, out.path, round_limit=FEW_ROUNDS
    ).toPandas()
    sql = """SELECT 'valid', instance_id, click FROM past_holdout_scores
             UNION SELECT 'score', instance_id, -1 FROM past_fold_scores"""
    assert_rows(
        _records(scores, "row_set", "instance_id", "click"), run_sql(medium_dir, sql)[1]
    )
    valid = scores[scores.row_set == "valid"]
    assert_predictive(valid.click, valid.predicted_score)
    _assert_outputs_written(scores, out)


def test_leaf_features_group_rows_by_click_rate(spark, medium_dir):
    leaves = models.leaf_features(spark, medium_dir).toPandas()
    assert_rows(
        _records(leaves, "instance_id", "click"), run_sql(medium_dir, ALL_ROWS_SQL)[1]
    )
    assert all(leaves[f"leaf_{tree}"].between(0, 127).all() for tree in range(10))
    assert len(leaves.groupby(["leaf_0", "leaf_1"])) > leaves.leaf_0.nunique()
    labelled = leaves[leaves.click >= 0]
    click_rates = labelled.groupby("leaf_0").click.transform("mean")
    assert 0.65 <= pairwise_auc(labelled.click, click_rates) <= 0.95


def test_early_stopping_returns_learning_curve_and_saves_best_model(
    spark, medium_dir, out
):
    curve = models.boost_early_stop(spark, medium_dir, out.path, patience=3).toPandas()
    assert list(curve.round_no) == list(range(1, curve.valid_loss.idxmin() + 5))
    assert set(curve.round_limit) == {3000}
    assert list(curve.index[curve.is_best]) == [curve.valid_loss.idxmin()]
    assert curve.train_loss.is_monotonic_decreasing and curve.valid_loss.min() < 0.48
    model = BoostedModel.load((out / "fit" / "model").path)
    assert (model.tree_count, model.stopped_by) == (
        curve.valid_loss.idxmin() + 1,
        "patience",
    )


def test_ablation_compares_each_feature_block_with_baseline(spark, medium_dir):
    results = models.feature_block_ablation(spark, medium_dir, round_limit=FEW_ROUNDS)
    results = results.toPandas().set_index("variant")
    assert results.feature_count.to_dict() == {
        "base": 30,
        "exposure": 82,
        "frequency": 39,
        "flag_statistics": 120,
        "hour_bands": 35,
        "crosses": 54,
    }
    labels = [label for _, label in run_sql(medium_dir, ALL_ROWS_SQL)[1] if label >= 0]
    assert set(results.labelled_rows) == {len(labels)}
    assert np.allclose(results.gain, results.valid_loss["base"] - results.valid_loss)
    assert (results.valid_loss < mean_log_loss(labels, np.mean(labels))).all()


def test_multi_seed_job_averages_eight_seeds(spark, medium_dir, out):
    scores = models.multi_seed_scoring_job(
        spark, medium_dir, out.path, round_limit=1
    ).toPandas()
    assert_rows(
        _records(scores, "instance_id", "click"), run_sql(medium_dir, ALL_ROWS_SQL)[1]
    )
    labelled = scores[scores.click >= 0]
    assert_predictive(labelled.click, labelled.predicted_score)
    seed_scores = scores.filter(like="predicted_score_")
    assert len({tuple(seed_scores[column]) for column in seed_scores}) == 8
    assert np.allclose(seed_scores.mean(axis=1, skipna=False), scores.predicted_score)
    report = _assert_outputs_written(scores, out)
    assert [len(run["log_loss"]) for run in report["seeds"].values()] == [10] * 8


def test_restart_skips_completed_seeds(
    spark, medium_dir, out, stop_before, monkeypatch
):
    saved = build_features(
        read_all_logs(spark, medium_dir), out / "features", ["codes"]
    )

    def run_job():
        features = load_features(saved, ["codes"])
        learner = Boosting(depth=5, round_limit=2)
        return scoring.multi_seed_job(
            features, out / "run", learner, folds=2, seeds=[1, 2]
        )

    with stop_before("seed_2/scores"):
        run_job()
    calls, fit_folds = [], scoring.fit_folds
    monkeypatch.setattr(
        scoring, "fit_folds", lambda *args: calls.append(args) or fit_folds(*args)
    )
    scores = run_job().toPandas()
    assert len(calls) == 1

    labelled = scores[scores.click >= 0]
    assert_predictive(labelled.click, labelled.predicted_score)
    for seed in (1, 2):
        seed_scores = scores.assign(predicted_score=scores[f"predicted_score_{seed}"])
        _assert_outputs_written(seed_scores, out / "run" / f"seed_{seed}")


def test_raw_log_lines_are_scored_end_to_end(spark, large_dir, out):
    scores = models.raw_log_scoring_job(
        spark, large_dir, out.path, round_limit=FEW_ROUNDS
    )
    scores = scores.toPandas()
    expected = run_sql(
        large_dir, f"SELECT line_id, instance_id FROM ({LOG_INGEST_SQL})"
    )[1]
    assert_rows(_records(scores, "line_id", "instance_id"), expected)
    labelled = scores[scores.click >= 0]
    assert_predictive(labelled.click, labelled.predicted_score)
    _assert_outputs_written(scores, out)


def test_raw_log_job_resumes_from_saved_stages(
    spark, awkward_dir, out, stop_before, monkeypatch
):
    def run_job():
        lines = read_table(spark, awkward_dir, "log_lines")
        return scoring.raw_log_job(lines, out, TINY_TREES, folds=2)

    with stop_before("submission"):
        run_job()
    assert out.entries() == ["features", "ingest", "scores"]
    monkeypatch.setattr(
        scoring, "fit_folds", lambda *args: pytest.fail("trained again")
    )
    run_job()
    _assert_outputs_written(run_job().toPandas(), out)
