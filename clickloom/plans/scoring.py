"""Scoring jobs: train on the labelled rows of a feature set and score all of its rows.

Each job writes three artifacts to its output folder:

- ``scores``: a Parquet table with a score for every row (a held-out score for labelled rows);
- ``submission``: CSV files of ``instance_id,predicted_score`` for the unlabelled rows;
- ``report.json``: the held-out log losses, the mean score of the unlabelled rows, and each
  model's per-round losses, best round, stopping reason and mean score.

A job restarted on the same folder resumes after its last completed step. With ``keep_models``,
each fold's model is also saved under ``models`` and reused on restart.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, MutableMapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import is_labelled, row_log_loss
from clickloom.models.learners import DEEP_TREES, STANDARD_TREES, Learner, Model
from clickloom.models.validation import (
    attach_fold_scores,
    cached_for_training,
    fit_folds,
    fit_holdout,
    choose_fit_parallelism,
    fold_score_columns,
)
from clickloom.models.vectors import FEATURES, FeatureSet
from clickloom.operators.blending import mean_of
from clickloom.operators.cleaning import union_logs
from clickloom.operators.lookups import combine_blocks
from clickloom.operators.sampling import (
    FOLD,
    ROW_SET,
    SPLIT_SEED,
    attach_folds,
    attach_holdout,
)
from clickloom.plans.features import (
    MODEL_STAGES,
    build_features,
    load_features,
    materialize_with_row_ids,
)
from clickloom.plans.ingest import ingest_lines
from clickloom.schema import ID, LABEL, ROW_ID
from clickloom.session import map_concurrently
from clickloom.sources.folders import Folder

logger = logging.getLogger(__name__)

SCORE = "predicted_score"
SCORES = "scores"
SUBMISSION = "submission"
REPORT = "report.json"
MODELS = "models"
TRAINING = "_training.json"

# Fold assignment seeds for the multi-seed job.
FOLD_SEEDS = (1000, 2018, 3036, 4096, 5000, 6666, 7096, 8888)

SplitAssigner = Callable[[DataFrame], DataFrame]


def make_holdout_assigner(seed: int = SPLIT_SEED) -> SplitAssigner:
    """Return a transform that assigns rows to 'train', 'valid' or 'score'."""
    return lambda df: attach_holdout(df, ID, LABEL, seed)


def make_fold_assigner(folds: int, seeds: Mapping[str, int]) -> SplitAssigner:
    """Return a transform that assigns labelled rows to folds, one column per ``seeds`` entry."""
    return lambda df: attach_folds(df, ID, LABEL, folds, seeds)


@contextmanager
def training_vectors(
    features: FeatureSet,
    bins: int,
    assign: SplitAssigner = lambda df: df,
    fits: int = 1,
) -> Iterator[DataFrame]:
    """Yield cached feature vectors with the holdout or fold columns added by ``assign``."""
    main_df = (
        features.main
        if ROW_ID in features.main.columns
        else materialize_with_row_ids(features.main)
    )
    vectors = replace(features, main=assign(main_df)).vectors(bins)
    # Sort-merge joins with the other tables leave the rows sorted by row id.
    is_sorted = bool(features.others)
    buckets = features.buckets
    with cached_for_training(
        vectors, ROW_ID, main_df.count(), fits, is_sorted, buckets
    ) as cached_df:
        yield cached_df


def holdout_job(
    features: FeatureSet,
    out: Folder,
    learner: Learner = STANDARD_TREES,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Fit one model on 85% of labelled ids, with early stopping on the rest, and score all rows."""
    out.claim(features.rows, job="holdout", learner=learner, seed=seed)
    if not out.has(SCORES):
        with training_vectors(
            features, learner.bins, make_holdout_assigner(seed)
        ) as vectors:
            model = fit_holdout(vectors, LABEL, learner)
            save_scores(out, model.score(vectors, SCORE), {SCORE: model})
    return write_submission_and_report(out, held_out_by=ROW_SET)


def fold_job(
    features: FeatureSet,
    out: Folder,
    learner: Learner = STANDARD_TREES,
    folds: int = 5,
    seed: int = SPLIT_SEED,
    keep_models: bool = False,
) -> DataFrame:
    """Fit a model per fold. Labelled rows get out-of-fold scores, the rest the mean over folds."""
    out.claim(features.rows, job="folds", learner=learner, folds=folds, seed=seed)
    if not out.has(SCORES):
        assign_folds = make_fold_assigner(folds, {FOLD: seed})
        with training_vectors(features, learner.bins, assign_folds, folds) as vectors:
            _score_by_folds(vectors, out, {SCORE: learner}, folds, keep_models)
    return write_submission_and_report(out, held_out_by=FOLD)


def multi_seed_job(
    features: FeatureSet,
    out: Folder,
    learner: Learner = STANDARD_TREES,
    folds: int = 10,
    seeds: Sequence[int] = FOLD_SEEDS,
    keep_models: bool = False,
) -> DataFrame:
    """Repeat ``fold_job`` on saved features with new folds per seed, and average the scores.

    Each seed's outputs are written to the subfolder ``seed_{seed}`` and reused on restart.
    """
    if not seeds or ROW_ID not in features.rows.columns:
        raise ValueError(
            "The multi-seed job needs at least one seed, and features with a row_id"
        )
    out.claim(features.rows, job="seeds", learner=learner, folds=folds, seeds=seeds)
    runs = {seed: out / f"seed_{seed}" for seed in seeds}
    learners = {SCORE: learner}
    pending_seeds = {
        f"{FOLD}_{seed}": seed for seed, run in runs.items() if not run.has(SCORES)
    }

    def score_seed(vectors: DataFrame, fold_col: str) -> None:
        run = runs[pending_seeds[fold_col]]
        seed_vectors = vectors.withColumnRenamed(fold_col, FOLD).drop(*pending_seeds)
        _score_by_folds(seed_vectors, run, learners, folds, keep_models)
        write_submission_and_report(run, held_out_by=FOLD)

    if pending_seeds:
        with training_vectors(
            features, learner.bins, make_fold_assigner(folds, pending_seeds), folds
        ) as vectors:
            # If there are enough cores, train one seed while another is being scored and written.
            parallelism = min(2, choose_fit_parallelism(vectors))
            map_concurrently(
                out.spark,
                lambda fold_col: score_seed(vectors, fold_col),
                pending_seeds,
                parallelism,
            )

    score_dfs = map_concurrently(
        out.spark,
        lambda run: write_submission_and_report(run, held_out_by=FOLD),
        runs.values(),
    )
    score_columns = [f"{SCORE}_{seed}" for seed in runs]
    blocks = [
        df.selectExpr(ROW_ID, f"{SCORE} AS `{name}`")
        for df, name in zip(score_dfs, score_columns)
    ]
    passthrough_df = score_dfs[0].drop(FOLD, SCORE, *fold_score_columns(folds))
    joined_df = combine_blocks([passthrough_df, *blocks], [ROW_ID])
    out.save(SCORES, lambda: joined_df.withColumn(SCORE, mean_of(score_columns)))
    return write_submission_and_report(
        out, seeds={seed: run.read_json(REPORT) for seed, run in runs.items()}
    )


def raw_log_job(
    lines: DataFrame,
    out: Folder,
    learner: Learner = DEEP_TREES,
    folds: int = 5,
    keep_models: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Run the ingest, feature and k-fold scoring jobs end to end on a table of raw TSV lines."""
    log_df = union_logs({"ingested": ingest_lines(lines, out / "ingest").accepted})
    features_folder = build_features(log_df, out / "features", MODEL_STAGES, zone)
    features = load_features(features_folder, carry=["line_id"])
    return fold_job(features, out, learner, folds, keep_models=keep_models)


def save_fold_models(
    features: FeatureSet,
    out: Folder,
    learner: Learner,
    folds: int = 5,
    seed: int = SPLIT_SEED,
) -> list[Folder]:
    """Fit and save the ``fold_job`` models without scoring, reusing any saved in ``out``."""
    out.claim(features.rows, job="folds", learner=learner, folds=folds, seed=seed)
    if len(list_saved_models(out)) < folds:
        assign_folds = make_fold_assigner(folds, {FOLD: seed})
        with training_vectors(features, learner.bins, assign_folds, folds) as vectors:
            fit_folds(vectors, LABEL, {SCORE: learner}, folds, out / MODELS)
    return list_saved_models(out)


def list_saved_models(out: Folder) -> list[Folder]:
    """Return the folders of the completed models saved in ``out``."""
    return [out / MODELS / name for name in (out / MODELS).entries()]


def save_scores(out: Folder, scored_df: DataFrame, models: Mapping[str, Model]) -> None:
    """Save the ``scores`` table and the training record of each score column's model to ``out``."""
    out.json(
        TRAINING, lambda: {column: model.record for column, model in models.items()}
    )
    out.save(SCORES, lambda: scored_df.drop(FEATURES))


def write_submission_and_report(
    out: Folder, held_out_by: str | None = None, **details: object
) -> DataFrame:
    """Write the submission and report for the ``scores`` table in ``out``, and return the table."""
    scores = out.read(SCORES)
    out.csv(SUBMISSION, scores.filter(~is_labelled(LABEL)).select(ID, SCORE))
    training_records = out.read_json(TRAINING) if out.has(TRAINING) else {}
    report = out.json(
        REPORT,
        lambda: {**_summarize_scores(scores, held_out_by, training_records), **details},
    )
    logger.info(
        "Scores in %s have a held-out log loss of %s", out.path, report["mean_log_loss"]
    )
    return scores


def _score_by_folds(
    vectors: DataFrame,
    out: Folder,
    learners: MutableMapping[str, Learner],
    folds: int,
    keep_models: bool,
) -> None:
    models_folder = out / MODELS if keep_models else None
    models = fit_folds(vectors, LABEL, learners, folds, models_folder)[SCORE]
    scored_df = attach_fold_scores(vectors, models, SCORE)
    save_scores(out, scored_df, dict(zip(fold_score_columns(folds), models)))


def _summarize_scores(
    scores: DataFrame, held_out_by: str | None, training_records: Mapping[str, dict]
) -> dict[str, object]:
    """Compute log loss per held-out split, its unweighted mean, and the mean unlabelled scores."""
    split = F.when(is_labelled(LABEL), F.col(held_out_by) if held_out_by else "all")
    score_columns = [SCORE, *training_records]
    metrics = [row_log_loss(LABEL, SCORE), *score_columns]
    split_metrics = scores.groupBy(split).agg(*map(F.avg, metrics)).collect()
    losses = {
        name: loss for name, loss, *_ in split_metrics if name not in (None, "train")
    }
    mean_scores = next(
        (
            dict(zip(score_columns, means))
            for name, _, *means in split_metrics
            if name is None
        ),
        {},
    )
    return {
        "log_loss": dict(sorted(losses.items())),
        "mean_log_loss": fmean(losses.values()) if losses else None,
        "mean_predicted_score": mean_scores.get(SCORE),
        "models": [
            {"mean_score": mean_scores.get(name), **record}
            for name, record in training_records.items()
        ],
    }
