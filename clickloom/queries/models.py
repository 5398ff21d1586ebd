"""End-to-end training and scoring queries that read logs and write score files.

Every query trains on all features and scores every row. It writes to ``out`` and accepts
``Boosting`` limits as keyword arguments: ``round_limit``, ``patience``, ``bins`` and ``fit_rows``.
Defaults match the CLI, except for the round limit. MLlib runs one Spark job per level of each
tree, so queries use a lower limit to finish within minutes; pass ``round_limit=3000`` to train
until the loss plateaus. ``report.json`` records each model's stop reason.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.times import hour_of_day
from clickloom.models.learners import DEEP_TREES, LEAF_TREES, STANDARD_TREES, Boosting
from clickloom.models.validation import fold_score_columns
from clickloom.models.vectors import FeatureSet
from clickloom.operators.blending import blend_fold_scores
from clickloom.operators.cleaning import TrainScoreSplit
from clickloom.operators.rates import PERIOD
from clickloom.operators.sampling import FOLD, ROW_SET
from clickloom.plans import diagnostics, model_reports, scoring, stacking
from clickloom.plans.backtest import backtest_job
from clickloom.plans.blocks import BLOCKS
from clickloom.plans.delivery_scoring import delivery_scoring_job, fit_delivery_scorer
from clickloom.plans.features import (
    MODEL_STAGES,
    NUMERIC_STAGES,
    build_category_and_tag_features,
    load_features,
    build_recipe_features,
)
from clickloom.plans.scoring import SCORE
from clickloom.queries.common import read_all_logs, read_labelled_logs, read_main_log
from clickloom.queries.features import materialize_features
from clickloom.schema import ID, LABEL, LEARNER_SCORES, ROW_ID, TIME
from clickloom.sources.folders import Folder
from clickloom.sources.tables import read_table

ROUND_LIMIT = 30
# The default for the queries that fit 15 to 80 models.
ENSEMBLE_ROUND_LIMIT = 10

# Local time zone of the users who saw the logged ads.
AUDIENCE_ZONE = "Asia/Shanghai"

LEARNING_CURVE_FEATURES = (
    "creative_width",
    "creative_height",
    "creative_type",
    "advert_id",
    "app_cate_id",
    "app_id",
    "nnt",
    "os",
    "hour",
)

HOLDOUT_COLUMNS = (ID, LABEL, ROW_SET, SCORE)
FOLD_COLUMNS = (ID, LABEL, FOLD, *fold_score_columns(5), SCORE)


def trees(
    preset: Boosting, limits: Mapping[str, int], round_limit: int = ROUND_LIMIT
) -> Boosting:
    """Return a copy of ``preset`` with the caller's ``limits`` applied as overrides."""
    return replace(preset, **{"round_limit": round_limit, **limits})


def make_early_stopping_learner(
    preset: Boosting, limits: Mapping[str, int]
) -> Boosting:
    """Build an early-stopping learner with ``expected_rounds`` set to 1.5 times its patience."""
    learner = replace(preset, **limits)
    return replace(learner, expected_rounds=3 * learner.patience // 2)


def scoring_job(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train 5-fold deep-tree models on the saved features and write their averaged scores."""
    features, output_folder = _prepare_feature_set_and_output(spark, data_dir, out)
    return scoring.fold_job(features, output_folder, trees(DEEP_TREES, limits)).select(
        *FOLD_COLUMNS
    )


def multi_seed_scoring_job(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train 10-fold models for each of eight fold seeds; return per-seed scores and their mean."""
    features, output_folder = _prepare_feature_set_and_output(spark, data_dir, out)
    learner = trees(STANDARD_TREES, limits, ENSEMBLE_ROUND_LIMIT)
    return scoring.multi_seed_job(features, output_folder, learner).drop(ROW_ID)


def raw_log_scoring_job(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Run the full pipeline from the raw TSV files to the score file."""
    lines_df = read_table(spark, data_dir, "log_lines")
    scores_df = scoring.raw_log_job(
        lines_df, Folder.at(spark, out), trees(DEEP_TREES, limits)
    )
    return scores_df.select("line_id", ID, LABEL, SCORE)


def holdout_score_table(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train a quick baseline model on the 96 numeric features, with a 15% holdout."""
    features, output_folder = _prepare_feature_set_and_output(
        spark, data_dir, out, NUMERIC_STAGES
    )
    scores_df = scoring.holdout_job(
        features, output_folder, trees(STANDARD_TREES, limits)
    )
    return scores_df.select(*HOLDOUT_COLUMNS)


def holdout_score_vectors(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train one model on the sparse and numeric features, with a 15% holdout."""
    features, output_folder = _prepare_feature_set_and_output(spark, data_dir, out)
    scores_df = scoring.holdout_job(
        features, output_folder, trees(STANDARD_TREES, limits)
    )
    return scores_df.select(*HOLDOUT_COLUMNS)


def kfold_score(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train 5-fold models on one-hot categories, numeric columns and selected tag counts."""
    features = build_category_and_tag_features(read_all_logs(spark, data_dir))
    scores_df = scoring.fold_job(
        features, Folder.at(spark, out), trees(STANDARD_TREES, limits)
    )
    return scores_df.select(*FOLD_COLUMNS)


def recipe_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train 5-fold models on the ad, media and context recipes, ad diversity and click rates."""
    features = build_recipe_features(read_all_logs(spark, data_dir))
    scores_df = scoring.fold_job(
        features, Folder.at(spark, out), trees(STANDARD_TREES, limits)
    )
    return scores_df.select(ID, PERIOD, LABEL, SCORE)


def leaf_features(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Return each impression's leaf index in each of ten boosted trees."""
    features, _ = _prepare_feature_set_and_output(spark, data_dir, out)
    return stacking.tree_leaves(features, replace(LEAF_TREES, **limits)).drop(ROW_ID)


def leaf_feature_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train a second model on the standard features and one-hot leaves of ten boosted trees."""
    features, output_folder = _prepare_feature_set_and_output(spark, data_dir, out)
    scores_df = stacking.leaf_scoring_job(
        features, output_folder, trees(STANDARD_TREES, limits)
    )
    return scores_df.select(*HOLDOUT_COLUMNS)


def stack_base_models(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train three base learners on shared folds; save out-of-fold and fold-averaged predictions."""
    features, output_folder = _prepare_feature_set_and_output(spark, data_dir, out)
    learners = stacking.base_learners(
        trees(STANDARD_TREES, limits, ENSEMBLE_ROUND_LIMIT)
    )
    predictions = stacking.base_level(features, output_folder, learners)
    return predictions.together().select(ID, LABEL, FOLD, *LEARNER_SCORES)


def stacking_job(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train both levels of the stacked ensemble from the logs and write the score file."""
    features, output_folder = _prepare_feature_set_and_output(spark, data_dir, out)
    learner = trees(STANDARD_TREES, limits, ENSEMBLE_ROUND_LIMIT)
    scores_df = stacking.stacking_job(
        features, output_folder, stacking.base_learners(learner), learner
    )
    return scores_df.select(ID, LABEL, *LEARNER_SCORES, SCORE)


def stack_meta_model(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train a meta-model on the saved predictions of three external models."""
    fold_scores_df = read_table(spark, data_dir, "past_fold_scores")
    predictions = TrainScoreSplit(
        read_table(spark, data_dir, "past_holdout_scores"),
        blend_fold_scores(fold_scores_df, ID, "run_no", FOLD, LEARNER_SCORES),
    )
    scores_df = stacking.meta_level(
        predictions, Folder.at(spark, out), trees(STANDARD_TREES, limits)
    )
    return scores_df.selectExpr(
        f"IF({FOLD} IS NULL, 'score', 'valid') AS {ROW_SET}", ID, LABEL, SCORE
    )


def boost_early_stop(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Return the early-stopping learning curve on nine basic features and save the best model."""
    df = read_main_log(spark, data_dir).withColumn("hour", hour_of_day(TIME))
    features = FeatureSet(
        df.select(ID, LABEL, *LEARNING_CURVE_FEATURES), LEARNING_CURVE_FEATURES
    )
    learner = replace(STANDARD_TREES, **limits)
    return diagnostics.learning_curve_job(features, Folder.at(spark, out), learner)


def feature_block_ablation(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Compare the validation log loss with and without each feature block."""
    feature_folder = materialize_features(spark, data_dir, list(BLOCKS), out)
    return diagnostics.block_ablation(feature_folder, trees(STANDARD_TREES, limits))


def new_delivery_scoring_job(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Fit features and fold models on all three logs, then score a new batch of raw log lines."""
    feature_folder, output_folder = _prepare_feature_and_output_folders(
        spark, data_dir, out
    )
    scorer = fit_delivery_scorer(
        feature_folder, output_folder / "fitted", trees(DEEP_TREES, limits)
    )
    return delivery_scoring_job(
        scorer, read_table(spark, data_dir, "log_lines"), output_folder
    )


def next_day_backtest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    zone: str = AUDIENCE_ZONE,
    **limits: int,
) -> DataFrame:
    """Score each local day using click rates and an early-stopped model fitted on earlier days."""
    learner = make_early_stopping_learner(STANDARD_TREES, limits)
    return backtest_job(
        read_labelled_logs(spark, data_dir), Folder.at(spark, out), learner, zone
    )


def fold_training_record(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Return per-round losses for the five deep-tree fold models, trained with early stopping."""
    features, output_folder = _prepare_feature_set_and_output(spark, data_dir, out)
    return model_reports.training_record_job(
        features, output_folder, make_early_stopping_learner(DEEP_TREES, limits)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Return each training feature's metadata and gain importance across the fold models."""
    feature_folder, output_folder = _prepare_feature_and_output_folders(
        spark, data_dir, out
    )
    return model_reports.importance_job(
        feature_folder, output_folder, trees(DEEP_TREES, limits)
    )


def leaf_model_report(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Report per-leaf row counts, clicks and values for ten trees, plus their training ROC AUC."""
    features, output_folder = _prepare_feature_set_and_output(spark, data_dir, out)
    return model_reports.leaf_report_job(
        features, output_folder, replace(LEAF_TREES, **limits)
    )


def _prepare_feature_set_and_output(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    stages: tuple[str, ...] = MODEL_STAGES,
) -> tuple[FeatureSet, Folder]:
    feature_folder, output_folder = _prepare_feature_and_output_folders(
        spark, data_dir, out, stages
    )
    return load_features(feature_folder, stages), output_folder


def _prepare_feature_and_output_folders(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    stages: tuple[str, ...] = MODEL_STAGES,
) -> tuple[Folder, Folder]:
    output_folder = Folder.at(spark, out)
    return (
        materialize_features(
            spark, data_dir, stages, (output_folder / "features").path
        ),
        output_folder,
    )
