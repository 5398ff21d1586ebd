"""Tests for model reports, the daily backtest and batch scoring of new data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom import cli
from clickloom.models.learners import Boosting
from clickloom.plans.backtest import backtest_job
from clickloom.plans.features import assemble_matrix, load_features
from clickloom.queries.common import read_all_logs, read_labelled_logs
from clickloom.queries.features import materialize_features
from clickloom.schema import IMPRESSION_SCHEMA
from clickloom.sources.folders import Folder
from tests.made_up import DAY, JULY_27
from tests.support import (
    assert_rows,
    pairwise_auc,
    read_csv_folder,
    run_sql,
    table,
    tuples,
)

TREES = Boosting(depth=3, rate=0.3, round_limit=3)


@pytest.fixture(scope="module")
def saved(spark, awkward_dir) -> Folder:
    return materialize_features(spark, awkward_dir)


@pytest.fixture(scope="module")
def matrix(saved):
    return assemble_matrix(load_features(saved)).toPandas()


def _dense(rows) -> np.ndarray:
    dense_matrix = np.zeros((len(rows), rows.feature_count.iloc[0]))
    for row, indices, values in zip(
        dense_matrix, rows.feature_indices, rows.feature_values
    ):
        row[indices] = values
    return dense_matrix


def test_batch_scoring_reproduces_training_features(
    spark, awkward_dir, saved, matrix, out, tmp_path
):
    columns = IMPRESSION_SCHEMA.names
    log_rows = (
        read_all_logs(spark, awkward_dir)
        .where("instance_id < 250")
        .select(columns)
        .collect()
    )
    # The TSV format cannot distinguish an empty string from a null.
    known_rows = [row.asDict() for row in log_rows if "" not in tuple(row)]
    unlabelled_row = known_rows[0] | {"instance_id": 5000, "click": None}
    unseen_row = unlabelled_row | {
        "instance_id": 5001,
        "adid": 123_456,
        "model": "made up",
    }
    lines = [
        columns,
        *(row.values() for row in [*known_rows, unlabelled_row, unseen_row]),
        ["cut off"],
    ]
    text = "\n".join(
        "\t".join("" if v is None else str(v) for v in line) for line in lines
    )
    (tmp_path / "new.tsv").write_text(text)
    model_dir = str(tmp_path / "fitted")
    cli.main(
        ["fit-delivery", saved.path, model_dir, "--folds", "2", "--round-limit", "2"],
        spark,
    )
    cli.main(["score-delivery", model_dir, str(tmp_path / "new.tsv"), out.path], spark)

    scores = out.read("scores").toPandas().set_index("instance_id")
    ids = [row["instance_id"] for row in known_rows]
    assert np.array_equal(
        _dense(scores.loc[ids]), _dense(matrix.set_index("instance_id").loc[ids])
    )
    assert scores.predicted_score[5000] == scores.predicted_score[ids[0]]
    numeric_columns = load_features(saved).numeric
    known_vector, unseen_vector = _dense(scores.loc[[5000, 5001]])
    numeric_features = dict(
        zip(numeric_columns, unseen_vector[-len(numeric_columns) :])
    )
    assert numeric_features["adid"] == numeric_features["model"] == -1
    assert (
        numeric_features["adid_count_num"] == numeric_features["city_adid_count"] == 0
    )
    assert (
        numeric_features["adid_model_count"] == 0 < numeric_features["adid_city_count"]
    )
    assert (unseen_vector <= known_vector)[: -len(numeric_columns)].all()
    assert len(read_csv_folder((out / "submission").path)) == (scores.click == -1).sum()
    assert (out / "ingest").read("log").where("outcome = 'quarantined'").count() == 1


def test_backtest_trains_only_on_earlier_local_days(spark, awkward_dir, out):
    log_df = read_labelled_logs(spark, awkward_dir)
    scores_df = backtest_job(log_df, out / "all", TREES, "Asia/Shanghai")
    sql = """
        WITH local AS (
            SELECT instance_id, click, coalesce(inner_slot_id, '-1') AS slot,
                   make_timestamp((time + 8 * 3600) * 1000000) AS shown,
                   day(shown) + IF(day(shown) < 27, 31, 0) AS period
            FROM (FROM early_impressions UNION ALL FROM impressions) WHERE click IN (0, 1))
        SELECT instance_id, period, hour(shown), click,
               coalesce((SELECT avg(click) FROM local WHERE period < r.period AND slot = r.slot), 0),
               (SELECT avg(click) FROM local WHERE period < r.period)
        FROM local r WHERE period > (SELECT min(period) FROM local)"""
    assert_rows(scores_df.drop("predicted_score"), run_sql(awkward_dir, sql)[1])

    july_29 = JULY_27 + 2 * DAY - 8 * 3600
    flipped_label = F.when(F.col("time") >= july_29, 1 - F.col("click")).otherwise(
        F.col("click")
    )
    modified_df = log_df.where(F.col("time") < july_29 + DAY).withColumn(
        "click", flipped_label
    )
    rescored_df = backtest_job(modified_df, out / "changed", TREES, "Asia/Shanghai")
    assert_rows(
        rescored_df.drop("click"), scores_df.where("period <= 29").drop("click")
    )
    day_pdf = scores_df.where("period = 28").toPandas()
    report = (out / "all").read_json("report.json")
    assert report[0]["roc_auc"] == pytest.approx(
        pairwise_auc(day_pdf.click, day_pdf.predicted_score)
    )


def test_backtest_of_empty_log_returns_no_rows(spark, empty_dir, out):
    assert backtest_job(read_labelled_logs(spark, empty_dir), out, TREES).isEmpty()
