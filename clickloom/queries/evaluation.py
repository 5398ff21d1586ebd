"""Evaluation queries: train/validation splits, metrics and score blending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.labels import is_labelled
from clickloom.operators import metrics, sampling
from clickloom.operators.sampling import FOLD, SPLIT_SEED
from clickloom.plans.scoring import SCORE, SUBMISSION
from clickloom.plans.stacking import blend_job
from clickloom.queries.common import each, read_main_log
from clickloom.schema import ID, LABEL, LEARNER_SCORES
from clickloom.sources.folders import Folder
from clickloom.sources.tables import read_table

_USABLE_SQL = "NOT isnan($) AND $ BETWEEN 0 AND 1"


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split the labelled impressions 85/15 into training and validation sets."""
    labelled_df = (
        read_main_log(spark, data_dir)
        .filter(is_labelled(LABEL))
        .select(ID, LABEL)
        .distinct()
    )
    return sampling.attach_holdout(labelled_df, ID, LABEL, seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign the labelled impressions to five folds, stratified by label."""
    return sampling.stratified_folds(
        read_main_log(spark, data_dir), ID, LABEL, 5, {FOLD: seed}
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss per fold and its unweighted mean for each of three models."""
    scores = read_table(spark, data_dir, "past_holdout_scores")
    return metrics.log_loss(scores, LABEL, LEARNER_SCORES, FOLD)


_FOLD_LOSS_SQL = f"""
    SELECT '$' AS learner, fold, count(*) AS scored_rows,
           avg(-ln(greatest(CASE click WHEN 1 THEN $ ELSE 1 - $ END, 1e-15))) AS log_loss
    FROM past_holdout_scores WHERE click IN (0, 1) AND {_USABLE_SQL} GROUP BY fold"""
LOG_LOSS_SQL = f"""
    SELECT *, avg(log_loss) OVER (PARTITION BY learner) AS mean_log_loss
    FROM ({each(_FOLD_LOSS_SQL, LEARNER_SCORES, " UNION ALL ")})"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each of three models."""
    scores = read_table(spark, data_dir, "past_holdout_scores")
    return metrics.roc_auc(scores, LABEL, LEARNER_SCORES)


_RANK_SUM_SQL = f"""
    SELECT '$' AS learner, count(*) FILTER (click = 1) AS positives,
           count(*) FILTER (click = 0) AS negatives,
           (sum(click * mid_rank) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_auc
    FROM (SELECT click,
                 rank() OVER (ORDER BY $) + (count(*) OVER (PARTITION BY $) - 1) / 2 AS mid_rank
          FROM past_holdout_scores WHERE click IN (0, 1) AND {_USABLE_SQL})"""
ROC_AUC_SQL = each(_RANK_SUM_SQL, LEARNER_SCORES, " UNION ALL ")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC per fold for each of three models, in a single pass without sorting."""
    scores = read_table(spark, data_dir, "past_holdout_scores")
    return metrics.estimate_roc_auc(scores, LABEL, LEARNER_SCORES, by=[FOLD])


def average_scores(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Average saved scores across folds and then across runs, and write a score file per model."""
    return blend_job(
        read_table(spark, data_dir, "past_fold_scores"), Folder.at(spark, out)
    )


_BLEND_SQL = f"""
    SELECT instance_id, '$' AS learner, count(*) AS runs, avg(run_mean) AS predicted_score
    FROM (SELECT instance_id, avg($) AS run_mean
          FROM (SELECT DISTINCT * FROM past_fold_scores) WHERE {_USABLE_SQL}
          GROUP BY instance_id, run_no)
    GROUP BY instance_id"""
AVERAGE_SCORES_SQL = each(_BLEND_SQL, LEARNER_SCORES, " UNION ALL ")


def score_sink(
    spark: SparkSession, data_dir: str, learner: str = "pred_1", out: str | None = None
) -> DataFrame:
    """Write one model's blended scores to CSV and read them back as a downstream consumer would."""
    folder = Folder.at(spark, out)
    blend_job(read_table(spark, data_dir, "past_fold_scores"), folder, [learner])
    csv_path = (folder / SUBMISSION / learner).path
    return spark.read.csv(
        csv_path, f"{ID} bigint, {SCORE} double", header=True, enforceSchema=False
    )


SCORE_SINK_SQL = (
    f"SELECT instance_id, predicted_score FROM ({each(_BLEND_SQL, ['pred_1'])})"
)
