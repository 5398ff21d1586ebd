"""Distinct counts and row counts between a subject, such as an ad, and other columns.

Names follow ``{counted}_{key}_{statistic}``: ``city_adid_nunique`` is the number of cities per
ad, and ``adid_city_nunique`` the number of ads per city. Fill nulls first so that they are counted
as a regular value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier, text_literal
from clickloom.operators.categories import (
    CATEGORY,
    COLUMN,
    attach_categories,
    group_by_categories,
)
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.sources.folders import BucketSpec
from clickloom.sources.scratch import pin


def attach_diversity(
    rows: DataFrame, subject: str, columns: Sequence[str]
) -> DataFrame:
    """Add the distinct subject count and row count for the row's value in each of ``columns``.

    All ``{subject}_{column}_nunique`` columns come first, then all ``{subject}_{column}_count``.
    """
    pair_counts_df = group_by_categories(rows, columns, also_by=[subject]).count()
    per_category_df = pin(
        pair_counts_df.groupBy(COLUMN, CATEGORY).agg(*_pair_count_aggregates())
    )
    output_cols = [
        f"{subject}_{column}_{stat}"
        for stat in ("nunique", "count")
        for column in columns
    ]
    enriched_df = _attach_totals(rows, per_category_df, subject, columns)
    return enriched_df.selectExpr(*map(identifier, [*rows.columns, *output_cols]))


def compute_exposure_totals(
    rows: DataFrame, subject: str, columns: Sequence[str]
) -> DataFrame:
    """Compute totals for ``attach_exposure``, per (column, category) and per (column, subject).

    Both grouping sets are roll-ups of the distinct (subject, value) pairs, which are counted once.
    """
    pair_counts_df = group_by_categories(rows, columns, also_by=[subject]).count()
    grouping_sets = [[COLUMN, CATEGORY], [COLUMN, subject]]
    return pair_counts_df.groupingSets(grouping_sets, COLUMN, CATEGORY, subject).agg(
        *_pair_count_aggregates()
    )


def attach_exposure(
    rows: DataFrame,
    subject: str,
    columns: Sequence[str],
    totals_df: DataFrame | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Add four features per column: distinct and row counts per subject, then per column value.

    Counts are computed from ``rows``, or looked up in a saved ``totals_df`` if one is given.
    Values missing from ``totals_df`` get nulls.
    """
    totals_df = (
        pin(compute_exposure_totals(rows, subject, columns))
        if totals_df is None
        else totals_df
    )
    per_category_df = totals_df.filter(f"{CATEGORY} IS NOT NULL")
    per_subject_df = (
        totals_df.filter(f"{identifier(subject)} IS NOT NULL")
        .groupBy(subject)
        .agg(
            F.expr("max(_rows) AS _subject_rows"),
            *reach_aggregates(subject, columns, "_pairs"),
        )
    )
    subject_lookup = Lookup.build(per_subject_df, [subject])
    if buckets:
        # Join on the subject first: Spark loses track of bucketing after many broadcast joins.
        joined_df = attach_lookups(rows, subject_lookup, buckets=buckets)
        enriched_df = _attach_totals(
            joined_df, per_category_df, subject, columns, buckets
        )
    else:
        enriched_df = attach_lookups(
            _attach_totals(rows, per_category_df, subject, columns), subject_lookup
        )
    feature_exprs = [
        expr
        for column in columns
        for expr in (
            identifier(f"{column}_{subject}_nunique"),
            "_subject_rows AS " + identifier(f"{column}_{subject}_count"),
            identifier(f"{subject}_{column}_nunique"),
            identifier(f"{subject}_{column}_count"),
        )
    ]
    return enriched_df.selectExpr(*map(identifier, rows.columns), *feature_exprs)


def reach_aggregates(
    subject: str, columns: Sequence[str], pair_count_col: str
) -> list[Column]:
    """Return aggregates that pivot ``pair_count_col`` into ``{column}_{subject}_nunique``."""
    return [
        F.expr(
            f"sum(IF({COLUMN} = {text_literal(column)}, {identifier(pair_count_col)}, 0))"
            f" AS {identifier(f'{column}_{subject}_nunique')}"
        )
        for column in columns
    ]


def _pair_count_aggregates() -> list[Column]:
    return [F.expr("count(*) AS _pairs"), F.expr("sum(`count`) AS _rows")]


def _attach_totals(
    rows: DataFrame,
    totals_df: DataFrame,
    subject: str,
    columns: Sequence[str],
    buckets: BucketSpec | None = None,
) -> DataFrame:
    output_patterns = {
        "_pairs": f"{subject}_{{}}_nunique",
        "_rows": f"{subject}_{{}}_count",
    }
    return attach_categories(rows, totals_df, columns, output_patterns, buckets=buckets)
