"""Chi-squared feature selection on feature counts.

The input is a table of *candidates* with one row per feature: ``labelled_rows`` is the feature's
total over the labelled rows, and ``clicks`` is its total over the clicked rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import label_or_null
from clickloom.operators.ordering import add_row_numbers

CHI2 = "chi2"

# Scores are compared at this precision, so that floating-point noise cannot break a tie.
SCORE_DECIMALS = 6


def overall_click_rate(rows: DataFrame, label: str) -> Column:
    """Return the click rate of the labelled rows as a scalar subquery."""
    return rows.agg(F.avg(label_or_null(label))).scalar()


def attach_chi2(candidates: DataFrame, share: Column | float) -> DataFrame:
    """Add ``chi2``, comparing observed clicks to those expected at overall click rate ``share``.

    It is null if the feature has no labelled rows or only one class occurs. This tests feature
    counts, whereas MLlib's selector tests a contingency table and ranks features differently.
    """
    expected = "labelled_rows * _share"
    score = F.expr(
        f"try_divide(pow(clicks - {expected}, 2), {expected} * (1 - _share))"
    )
    return (
        candidates.withColumn("_share", F.lit(share))
        .withColumn(CHI2, score)
        .drop("_share")
    )


def chi2_sort_key() -> Column:
    """Return a sort key that ranks features by descending rounded score, with nulls last."""
    return F.desc_nulls_last(F.round(CHI2, SCORE_DECIMALS))


def select_top_features(
    scored_df: DataFrame, top_k: int, order: Sequence[Column | str]
) -> DataFrame:
    """Return up to ``top_k`` highest-scoring features, breaking ties by descending ``order``."""
    return scored_df.orderBy(chi2_sort_key(), *map(F.desc, order)).limit(top_k)


def select_top_percent(
    scored_df: DataFrame, percent: int, order: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``percent`` of features, rounded down, breaking ties by ``order``.

    The result can be most of a very large table, so the ranking is distributed.
    """
    ranked_df, total = add_row_numbers(scored_df, [chi2_sort_key(), *order], "_rank")
    return ranked_df.filter(f"_rank < {total * percent // 100}").drop("_rank")
