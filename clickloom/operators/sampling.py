"""Deterministic holdout splits and cross-validation folds.

Assignment is based on a hash of the seed and the row's id. Rows with the same id therefore stay
together, and the result is independent of row order, partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import is_labelled
from clickloom.functions.quoting import identifier
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.operators.ordering import add_row_numbers

ROW_SET = "row_set"
FOLD = "fold"

SPLIT_SEED = 2018
VALID_FRACTION = 0.15

HASH_RANGE = 2**32


def attach_holdout(
    rows: DataFrame,
    key: str,
    label: str,
    seed: int = SPLIT_SEED,
    valid_share: float = VALID_FRACTION,
) -> DataFrame:
    """Add ``row_set``: 'score' if unlabelled, 'valid' for a fraction of ids, otherwise 'train'."""
    if not 0 < valid_share < 1:
        raise ValueError("valid_share must lie between 0 and 1")
    is_holdout = (
        F.pmod(_seeded_hash(F.lit(seed), key), HASH_RANGE) < valid_share * HASH_RANGE
    )
    row_set = (
        F.when(~is_labelled(label), "score")
        .when(is_holdout, "valid")
        .otherwise("train")
    )
    return rows.withColumn(ROW_SET, row_set)


def stratified_folds(
    rows: DataFrame, key: str, label: str, num_folds: int, seeds: Mapping[str, int]
) -> DataFrame:
    """Return one row per labelled id, with its label and a fold column per entry in ``seeds``.

    ``seeds`` maps column names to seeds. Each class is randomly ordered and assigned round-robin,
    so its fold sizes differ by at most one id. An id logged with both labels counts as a click.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    strata = (
        rows.filter(is_labelled(label))
        .groupBy(key)
        .agg(F.max(label).alias(label))
        .select("*", F.posexplode(F.lit(list(seeds.values()))).alias("_deal", "_seed"))
        .selectExpr("*", f"2 * _deal + int({identifier(label)}) AS _deck")
    )
    numbered_df = add_row_numbers(
        strata, [_seeded_hash(F.col("_seed"), key), key], "_card", within="_deck"
    ).rows
    fold_sql = f"int(_card % {num_folds})"
    if len(seeds) == 1:
        return numbered_df.select(key, label, F.expr(fold_sql).alias(*seeds))
    return numbered_df.groupBy(key, label).agg(
        *[
            F.expr(
                f"max(IF(_deal = {seed_index}, {fold_sql}, NULL)) AS {identifier(name)}"
            )
            for seed_index, name in enumerate(seeds)
        ]
    )


def attach_folds(
    rows: DataFrame, key: str, label: str, num_folds: int, seeds: Mapping[str, int]
) -> DataFrame:
    """Add the columns of ``stratified_folds`` to every row; they are null for unlabelled rows."""
    assignments = stratified_folds(rows, key, label, num_folds, seeds).drop(label)
    joined_df = attach_lookups(rows, Lookup.build(assignments, [key]))
    return joined_df.withColumns(
        {name: F.when(is_labelled(label), F.col(name)) for name in seeds}
    )


def _seeded_hash(seed: Column, key: str) -> Column:
    return F.xxhash64(seed.cast("bigint"), key)
