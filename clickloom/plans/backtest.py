"""Walk-forward backtest of daily retraining: each day is scored by a model of the earlier days.

Random folds leak future data into training, so they overestimate next-day performance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import is_labelled, label_counts, row_log_loss
from clickloom.models.learners import STANDARD_TREES, Boosting
from clickloom.models.validation import (
    MOST_FITS_AT_ONCE,
    MOST_ROWS_PER_TASK,
    ROWS_PER_TASK,
    cached_for_training,
    choose_fit_parallelism,
    split_train_valid,
)
from clickloom.models.vectors import FeatureSet
from clickloom.operators.metrics import roc_auc
from clickloom.operators.rates import PERIOD, attach_expanding_rates
from clickloom.operators.sampling import ROW_SET, attach_holdout
from clickloom.plans.base_table import base_table
from clickloom.plans.features import BASE_FEATURES
from clickloom.plans.recipes import MEDIA_RATE_COLUMNS, RATE_COLUMNS, with_periods
from clickloom.plans.scoring import REPORT, SCORE, SCORES
from clickloom.schema import ID, LABEL
from clickloom.session import map_concurrently
from clickloom.sources.folders import Folder

BASELINE_SCORE = "baseline_score"
RATE_KEY_COLUMNS = RATE_COLUMNS + MEDIA_RATE_COLUMNS
BACKTEST_FEATURES = (*BASE_FEATURES, *(f"{name}_rate" for name in RATE_KEY_COLUMNS))
OUTPUT_COLUMNS = (ID, PERIOD, "hour", LABEL, "inner_slot_id_rate")
BEST_ROUND_FILE = "best_round.json"


def backtest_job(
    log: DataFrame,
    out: Folder,
    learner: Boosting = STANDARD_TREES,
    time_zone: str = "UTC",
) -> DataFrame:
    """Score the labelled rows of each day after the first with a model trained on earlier days.

    Days follow ``time_zone`` unless the log has a ``period`` column. ``baseline_score`` is the
    click rate of the earlier days. It is also the fallback score, with best round 0, if they have
    too few rows for a holdout. Each day is saved under ``periods`` and skipped on restart. The
    report lists each day's log losses, ROC AUC, mean score and best round.
    """
    out.claim(log, job="backtest", learner=learner, zone=time_zone)
    vectors = out.table(
        "vectors", lambda: _build_feature_vectors(log, time_zone), partition_by=PERIOD
    )
    periods = sorted(
        period for (period,) in vectors.select(PERIOD).distinct().collect()
    )[1:]

    def backtest_period(period: int) -> Folder:
        return (out / "periods").publish(
            str(period),
            lambda staging_folder: _score_period(
                vectors, period, learner, staging_folder
            ),
        )

    # Start the periods with the most training data first to avoid stragglers.
    folders = map_concurrently(
        out.spark, backtest_period, periods[::-1], _choose_backtest_parallelism(vectors)
    )[::-1]
    score_paths = [f"periods/{period}/{SCORES}" for period in periods]
    empty_scores = _select_output_columns(
        vectors.limit(0).withColumn(SCORE, F.lit(0.0)), 0.0
    )
    scores = out.read(*score_paths) if score_paths else empty_scores
    best_rounds = {
        period: folder.read_json(BEST_ROUND_FILE)
        for period, folder in zip(periods, folders)
    }
    out.json(REPORT, lambda: _build_daily_report(scores, best_rounds))
    return scores


def _build_feature_vectors(log: DataFrame, time_zone: str) -> DataFrame:
    rows = with_periods(
        base_table(log.filter(is_labelled(LABEL)), time_zone), time_zone
    )
    rows = rows.select(
        *dict.fromkeys([ID, PERIOD, LABEL, *BASE_FEATURES, *RATE_KEY_COLUMNS])
    )
    rows_with_rates = attach_expanding_rates(
        rows, RATE_KEY_COLUMNS, LABEL, first_period_from_itself=False
    )
    features_df = attach_holdout(rows_with_rates, ID, LABEL).select(
        PERIOD,
        LABEL,
        ROW_SET,
        F.struct(*OUTPUT_COLUMNS).alias("shown"),
        # Training rows are ordered by content hash, so later days cannot affect row subsampling.
        F.xxhash64(ID, LABEL, *BACKTEST_FEATURES).alias("content"),
        *BACKTEST_FEATURES,
    )
    return FeatureSet(features_df, BACKTEST_FEATURES).vectors()


def _choose_backtest_parallelism(vectors: DataFrame) -> int:
    """Return the number of models to fit concurrently.

    These fits have few features and mostly idle between short jobs, so run as many as the cores
    can cache training data for.
    """
    num_rows = max(vectors.count(), 1)
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    min_parallelism = choose_fit_parallelism(
        vectors.coalesce(math.ceil(num_rows / ROWS_PER_TASK))
    )
    # On average, a period's training history contains half of the rows.
    return max(
        min_parallelism,
        min(2 * num_cores * MOST_ROWS_PER_TASK // num_rows, MOST_FITS_AT_ONCE),
    )


def _score_period(
    vectors: DataFrame, period: int, learner: Boosting, out: Folder
) -> None:
    history_df = vectors.filter(F.col(PERIOD) < period)
    current_df = vectors.filter(F.col(PERIOD) == period)
    split_counts = history_df.groupBy(ROW_SET).agg(*label_counts(LABEL)).collect()
    num_rows = sum(split.labelled_rows for split in split_counts)
    baseline = sum(split.clicks for split in split_counts) / num_rows
    scored_df, best_round = current_df.withColumn(SCORE, F.lit(baseline)), 0
    if len(split_counts) == 2:
        with cached_for_training(
            history_df.drop("shown"), "content", num_rows
        ) as cached:
            train, valid = split_train_valid(cached)
            model = learner.fit(train, LABEL, valid)
        scored_df, best_round = model.score(current_df, SCORE), model.tree_count
    out.save(SCORES, lambda: _select_output_columns(scored_df, baseline))
    out.json(BEST_ROUND_FILE, lambda: best_round)


def _select_output_columns(scored_df: DataFrame, baseline: float) -> DataFrame:
    return scored_df.select("shown.*", F.lit(baseline).alias(BASELINE_SCORE), SCORE)


def _build_daily_report(
    scores: DataFrame, best_rounds: dict[int, int]
) -> list[dict[str, object]]:
    auc_by_period = dict(
        roc_auc(scores, LABEL, [SCORE], by=[PERIOD]).select(PERIOD, "roc_auc").collect()
    )
    daily_metrics = scores.groupBy(PERIOD).agg(
        F.avg(row_log_loss(LABEL, SCORE)).alias("log_loss"),
        F.avg(row_log_loss(LABEL, BASELINE_SCORE)).alias("baseline_log_loss"),
        F.avg(SCORE).alias("mean_score"),
    )
    return [
        {
            **row.asDict(),
            "roc_auc": auc_by_period[row[PERIOD]],
            "best_round": best_rounds[row[PERIOD]],
        }
        for row in sorted(daily_metrics.collect())
    ]
