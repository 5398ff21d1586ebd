"""Batch scoring of new log deliveries with a training run's full feature set and fold models.

Fitting saves all scoring artifacts in one folder, so training logs and features are never reread.
New rows do not update encodings or counts, so each row is scored independently.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.models.learners import DEEP_TREES, BoostedModel, Boosting
from clickloom.models.validation import fold_score_columns
from clickloom.models.vectors import FeatureSet
from clickloom.operators.blending import mean_of
from clickloom.operators.categories import group_by_categories
from clickloom.operators.cleaning import fill_missing
from clickloom.operators.encoding import encode, fit_lexical
from clickloom.operators.exposure import attach_exposure, compute_exposure_totals
from clickloom.operators.sparse import (
    INDICES,
    VALUES,
    WIDTH,
    DesignMatrix,
    VectorSegment,
    concat_segments,
)
from clickloom.operators.statistics import attach_frequencies
from clickloom.plans.base_table import base_table
from clickloom.plans.blocks import (
    CODED_COLUMNS,
    EXPOSURE_COLUMNS,
    FREQUENCY_COLUMNS,
    hour_band_block,
)
from clickloom.plans.designs import attach_baseline_design
from clickloom.plans.features import (
    BASE_STAGE,
    DESIGN_STAGE,
    build_indicator_block,
    load_design,
    load_features,
)
from clickloom.plans.ingest import ingest_lines
from clickloom.plans.scoring import (
    SCORE,
    SCORES,
    write_submission_and_report,
    save_fold_models,
    list_saved_models,
)
from clickloom.schema import ID, LABEL
from clickloom.session import map_concurrently
from clickloom.sources.folders import SETTINGS_FILE, Folder
from clickloom.sources.scratch import materialize_as_table

# Written last, so it also serves as the folder's completion marker.
SCORER_FILE = "scorer.json"
PASSTHROUGH_COLUMNS = ("line_id", ID, LABEL)


def fit_delivery_scorer(
    feature_folder: Folder,
    out: Folder,
    learner: Boosting = DEEP_TREES,
    num_folds: int = 5,
) -> Folder:
    """Save encodings, counts, selected sparse features and fold models for a feature job's output."""
    features = load_features(feature_folder)
    base = fill_missing(feature_folder.read(BASE_STAGE))
    save_fold_models(features, out, learner, num_folds)
    table_builders: dict[str, Callable[[], DataFrame]] = {
        "codes": lambda: fit_lexical(base, CODED_COLUMNS),
        "exposure": lambda: compute_exposure_totals(base, "adid", EXPOSURE_COLUMNS),
        "frequency": lambda: group_by_categories(base, FREQUENCY_COLUMNS).count(),
        DESIGN_STAGE: lambda: load_design(feature_folder).features,
    }
    map_concurrently(
        out.spark, lambda name: out.save(name, table_builders[name]), table_builders
    )
    time_zone = feature_folder.read_json(SETTINGS_FILE)["zone"]
    out.json(
        SCORER_FILE,
        lambda: {"zone": time_zone, "bins": learner.bins, "numeric": features.numeric},
    )
    return out


def delivery_scoring_job(
    scorer_folder: Folder, lines: DataFrame, out: Folder
) -> DataFrame:
    """Compute the sparse feature vector and mean fold-model score for each accepted line.

    Values unseen during fitting set no indicator and get code -1 and counts of 0. Rejected lines
    are quarantined under ``ingest``. The remaining outputs are the same as for any scoring job.
    """
    config = scorer_folder.read_json(SCORER_FILE)
    out.claim(lines, job="delivery", fitted=scorer_folder.read_json(SETTINGS_FILE))
    accepted_df = ingest_lines(lines, out / "ingest").accepted

    def compute_scores() -> DataFrame:
        base = fill_missing(base_table(accepted_df, config["zone"]))
        rows = _build_scoring_features(base, scorer_folder, config["numeric"]).vectors(
            config["bins"]
        )
        model_folders = list_saved_models(scorer_folder)
        score_cols = fold_score_columns(len(model_folders))
        for model_folder, score_col in zip(model_folders, score_cols):
            rows = BoostedModel.load(model_folder.path).score(rows, score_col)
        return rows.select(
            *PASSTHROUGH_COLUMNS, "matrix.*", mean_of(score_cols).alias(SCORE)
        )

    out.save(SCORES, compute_scores)
    return write_submission_and_report(out)


def _build_scoring_features(
    base: DataFrame, scorer_folder: Folder, numeric_cols: list[str]
) -> FeatureSet:
    """Build features from the fitted artifacts, keeping each row's unpacked vector in ``matrix``."""
    selected_features = scorer_folder.read(DESIGN_STAGE)
    rows = attach_baseline_design(
        hour_band_block(base, base.columns), selected_features
    )
    rows = attach_exposure(
        rows, "adid", EXPOSURE_COLUMNS, scorer_folder.read("exposure")
    )
    # Large lookups scan their input for hot keys, so materialize it to avoid rerunning upstream joins.
    rows = attach_frequencies(
        materialize_as_table(rows), FREQUENCY_COLUMNS, scorer_folder.read("frequency")
    )
    rows = encode(rows, scorer_folder.read("codes"), CODED_COLUMNS).fillna(
        -1, list(CODED_COLUMNS)
    )
    rows = materialize_as_table(
        rows.fillna(0, numeric_cols).select(
            *PASSTHROUGH_COLUMNS, INDICES, *numeric_cols
        )
    )

    block = build_indicator_block(
        DesignMatrix(rows, selected_features, selected_features.count())
    )
    segments = [
        VectorSegment.sparse(block.width, "_indicators"),
        VectorSegment.numeric(numeric_cols),
    ]
    features_df = concat_segments(
        rows.withColumnRenamed(INDICES, "_indicators"), segments
    ).select(
        *PASSTHROUGH_COLUMNS,
        F.struct(WIDTH, INDICES, VALUES).alias("matrix"),
        F.col("_indicators").alias(INDICES),
        *numeric_cols,
    )
    return FeatureSet(features_df, numeric_cols, [block])
