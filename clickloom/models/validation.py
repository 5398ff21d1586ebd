"""Holdout and cross-validation utilities for out-of-sample scoring.

The same validation rows are used for early stopping and for evaluation, so the reported loss
is slightly optimistic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, MutableMapping, Sequence
from contextlib import contextmanager
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier
from clickloom.models.learners import Learner, Model
from clickloom.operators.blending import mean_of
from clickloom.operators.sampling import FOLD, ROW_SET
from clickloom.session import map_concurrently, get_shuffle_partitions
from clickloom.sources.folders import BucketSpec, Folder, passing_buckets

# Tree training makes one pass per level, and below this many rows a task is mostly overhead.
ROWS_PER_TASK = 20_000
# Each task shuffles one histogram per tree node regardless of its row count. Use one task per
# core, and add more only when tasks would otherwise exceed this many rows.
MOST_ROWS_PER_TASK = 500_000
MOST_FITS_AT_ONCE = 10


@contextmanager
def cached_for_training(
    vectors: DataFrame,
    key: str,
    row_count: int,
    fits: int = 1,
    ordered: bool = False,
    buckets: BucketSpec | None = None,
) -> Iterator[DataFrame]:
    """Cache the vectors in balanced partitions while ``fits`` models train on them.

    Concurrent fits each need fewer partitions. Rows are sorted by their unique ``key`` within
    each partition, so that seeded row sampling is deterministic across task retries. A large
    dataset already partitioned and ``ordered`` by that key is not reshuffled. If it also has
    ``buckets`` and is used by a single model, which scans it only a few times, it is stored as
    Parquet: the cache does not compress vectors and would spill many times as much data.
    """
    concurrent_fits = min(fits, MOST_FITS_AT_ONCE)
    max_partitions = math.ceil(row_count / (ROWS_PER_TASK * concurrent_fits))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    cores_per_fit = min(cores, math.ceil(2 * cores / concurrent_fits))
    target_partitions = cores_per_fit * math.ceil(
        row_count / (cores_per_fit * MOST_ROWS_PER_TASK)
    )
    num_partitions = max(
        1,
        min(
            max_partitions,
            target_partitions,
            get_shuffle_partitions(vectors.sparkSession),
        ),
    )
    if ordered and num_partitions >= cores and row_count > MOST_ROWS_PER_TASK:
        if buckets and fits == 1:
            with passing_buckets(vectors, buckets) as bucketed_df:
                yield bucketed_df.coalesce(num_partitions)
            return
        cached_df = vectors.coalesce(num_partitions).persist()
    else:
        cached_df = (
            vectors.repartition(num_partitions, key).sortWithinPartitions(key).persist()
        )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def choose_fit_parallelism(vectors: DataFrame) -> int:
    """Return the number of concurrent fits needed to keep the cores busy between passes.

    Each fit caches its own binned copy of the rows, so fits on large datasets run sequentially.
    """
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return min(
        math.ceil(2 * cores / max(vectors.rdd.getNumPartitions(), 1)), MOST_FITS_AT_ONCE
    )


def split_train_valid(vectors: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split by ``row_set`` into training and validation sets; the latter is None if empty."""
    row_sets = _collect_distinct_values(vectors, ROW_SET)
    if "train" not in row_sets:
        raise ValueError("There are no labelled rows to train on")
    valid = vectors.filter(f"{ROW_SET} = 'valid'") if "valid" in row_sets else None
    return vectors.filter(f"{ROW_SET} = 'train'"), valid


def fit_holdout(vectors: DataFrame, label: str, learner: Learner) -> Model:
    """Fit one model on the 'train' rows, using the 'valid' rows for early stopping."""
    train, valid = split_train_valid(vectors)
    return learner.fit(train, label, valid)


def fit_folds(
    vectors: DataFrame,
    label: str,
    learners: MutableMapping[str, Learner],
    folds: int,
    saved_in: Folder | None = None,
    fold: str = FOLD,
) -> dict[str, list[Model]]:
    """Fit one model per learner and fold, using the held-out fold for early stopping.

    If ``saved_in`` is set, fitted models are saved there and reused instead of refitted.
    ``learners`` is updated in place after each fit, so later fits know how many rounds to expect.
    """
    nonempty_folds = _collect_distinct_values(vectors, fold) - {None}
    if len(nonempty_folds) < 2:
        raise ValueError("There are too few labelled rows to fill two folds")

    def fit_fold(name: str, fold_id: int) -> Model:
        train = vectors.filter(f"{identifier(fold)} != {fold_id}")
        valid = (
            vectors.filter(f"{identifier(fold)} = {fold_id}")
            if fold_id in nonempty_folds
            else None
        )
        model = learners[name].fit(train, label, valid)
        learners[name] = learners[name].informed_by(model)
        return model

    def fit_or_load(task: tuple[str, int]) -> Model:
        name, fold_id = task
        if saved_in is None:
            return fit_fold(name, fold_id)
        model_folder = saved_in.publish(
            f"{name}_fold_{fold_id}",
            lambda staging_folder: fit_fold(name, fold_id).save(staging_folder.path),
        )
        return learners[name].load(model_folder.path)

    tasks = product(learners, range(folds))
    models = map_concurrently(
        vectors.sparkSession, fit_or_load, tasks, choose_fit_parallelism(vectors)
    )
    return {
        name: models[i * folds : (i + 1) * folds] for i, name in enumerate(learners)
    }


def attach_fold_scores(
    vectors: DataFrame, models: Sequence[Model], name: str, fold: str = FOLD
) -> DataFrame:
    """Add column ``name``: the out-of-fold score, or the mean of all models for rows with no fold.

    Rows with no fold also get the individual model scores as ``prob_0``, ``prob_1`` and so on.
    """
    score_cols = fold_score_columns(len(models))
    scored_df = vectors.drop(*score_cols)
    for model, score_col in zip(models, score_cols):
        scored_df = model.score(scored_df, score_col)
    # Each labelled row needs only one model, and this condition lets Spark skip the others.
    masked_scores = {
        score_col: F.expr(
            f"IF(coalesce({identifier(fold)}, {fold_id}) = {fold_id}, {score_col}, NULL)"
        )
        for fold_id, score_col in enumerate(score_cols)
    }
    output_scores = {
        score_col: F.expr(f"IF({identifier(fold)} IS NULL, {score_col}, NULL)")
        for score_col in score_cols
    }
    return scored_df.withColumns(masked_scores).withColumns(
        {**output_scores, name: F.coalesce(mean_of(score_cols), *score_cols)}
    )


def fold_score_columns(folds: int) -> list[str]:
    return [f"prob_{fold_id}" for fold_id in range(folds)]


def _collect_distinct_values(vectors: DataFrame, column: str) -> set:
    return {value for (value,) in vectors.select(column).distinct().collect()}
