"""Co-occurrence features listing the other items in a row's group, such as an app's other ads.

All counts are derived from the distinct (group, item) edges, so no pairwise self-join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import label_counts
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.operators.selection import (
    attach_chi2,
    overall_click_rate,
    select_top_features,
)
from clickloom.sources.scratch import pin

_COUNT_COLUMNS = ("row_count", "labelled_rows", "clicks")


def attach_cooccurring_items(
    rows: DataFrame, group_col: str, item_col: str, output_col: str
) -> DataFrame:
    """Add a sorted array of the distinct items in each row's group, excluding the row's own item.

    The array is empty for a null group. Its length grows with the number of items in the group,
    so use ``attach_selected_items`` when item cardinality is unbounded.
    """
    return _attach_item_lists(
        rows,
        rows.select(group_col, item_col).dropna().distinct(),
        group_col,
        item_col,
        output_col,
    )


def attach_selected_items(
    rows: DataFrame,
    group_col: str,
    item_col: str,
    label_col: str,
    output_col: str,
    min_rows: int = 1000,
    keep_all_up_to: int = 200,
    keep_best: int = 100,
) -> tuple[DataFrame, list]:
    """Like ``attach_cooccurring_items``, with feature selection; also returns the selected items.

    Candidates are items that appear in the arrays of at least ``min_rows`` rows. If there are more
    than ``keep_all_up_to``, the top ``keep_best`` by chi-square are selected, with ties broken in
    descending lexicographic order.

    An item co-occurs with every row in its groups except its own rows. It can therefore be scored
    from group totals minus edge totals, and arrays are built only for the selected items.
    """
    edges_df = pin(
        rows.dropna(subset=[group_col])
        .groupBy(group_col, item_col)
        .agg(F.expr("count(*) AS row_count"), *label_counts(label_col))
    )
    totals_df = edges_df.groupBy(group_col).agg(
        *[F.expr(f"sum({c}) AS group_{c}") for c in _COUNT_COLUMNS]
    )
    candidates_df = (
        attach_lookups(
            edges_df.dropna(subset=[item_col]), Lookup.build(totals_df, [group_col])
        )
        .groupBy(item_col)
        .agg(*[F.expr(f"sum(group_{c} - {c}) AS {c}") for c in _COUNT_COLUMNS])
        .filter(f"row_count >= {min_rows}")
    )
    scored_df = attach_chi2(candidates_df, overall_click_rate(rows, label_col))
    top_df = select_top_features(
        scored_df, max(keep_all_up_to + 1, keep_best), [F.col(item_col).cast("string")]
    )
    selected = [row[item_col] for row in top_df.collect()]
    if len(selected) > keep_all_up_to:
        selected = selected[:keep_best]
    return _attach_item_lists(
        rows,
        edges_df.filter(F.col(item_col).isin(selected)),
        group_col,
        item_col,
        output_col,
    ), sorted(selected)


def _attach_item_lists(
    rows: DataFrame, edges_df: DataFrame, group_col: str, item_col: str, output_col: str
) -> DataFrame:
    group_items_df = edges_df.groupBy(group_col).agg(
        F.sort_array(F.collect_list(item_col)).alias(output_col)
    )
    other_items = F.coalesce(
        F.array_remove(output_col, F.col(item_col)), output_col, F.array()
    )
    return attach_lookups(rows, Lookup.build(group_items_df, [group_col])).withColumn(
        output_col, other_items
    )
