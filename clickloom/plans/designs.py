"""Sparse design matrices for the base table: one-hot categories and tags, selected by chi-square.

Candidate features come from all rows, but chi-square scores use only the labelled rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.categories import CATEGORY, COLUMN, column_position
from clickloom.operators.cleaning import append, fill_missing
from clickloom.operators.encoding import FIRST_SEEN, aggregate_first_seen
from clickloom.operators.ordering import NumberedRows
from clickloom.operators.profiling import count_categories
from clickloom.operators.selection import (
    CHI2,
    attach_chi2,
    overall_click_rate,
    select_top_percent,
    select_top_features,
)
from clickloom.operators.sparse import (
    INDEX,
    INDICES,
    DesignMatrix,
    attach_indicators,
    index_features,
)
from clickloom.operators.tokens import (
    TOKEN,
    TOKEN_COUNTS,
    TOKEN_INDEX,
    TOKEN_INDICES,
    attach_token_counts,
    build_vocabulary,
    find_frequent_tokens,
)
from clickloom.plans.base_table import ARRIVAL_ORDER, BASE_ROLES
from clickloom.schema import INDUSTRY, INDUSTRY_FIRST, LABEL, TAGS
from clickloom.sources.folders import BucketSpec
from clickloom.sources.scratch import pin

# Columns that the baseline design matrix one-hot encodes, in feature index order.
BASELINE_COLUMNS = (
    "adid",
    "advert_id",
    "orderid",
    INDUSTRY_FIRST,
    INDUSTRY,
    "advert_name",
    "campaign_id",
    "creative_id",
    "creative_type",
    "creative_tp_dnf",
    "creative_has_deeplink",
    "creative_is_jump",
    "creative_is_download",
    "app_cate_id",
    "f_channel",
    "app_id",
    "inner_slot_id",
    "city",
    "carrier",
    "province",
    "nnt",
    "devtype",
    "osv",
    "os",
    "make",
    "model",
)
BASELINE_INPUTS = (*BASELINE_COLUMNS, TAGS, LABEL, *ARRIVAL_ORDER)

MIN_TAG_ROWS = 20
TOP_FEATURE_PERCENT = 95
TOP_TAG_COUNT = 500


def build_baseline_design(
    base_df: DataFrame,
    min_tag_rows: int = MIN_TAG_ROWS,
    percent: int = TOP_FEATURE_PERCENT,
    buckets: BucketSpec | None = None,
) -> DesignMatrix:
    """Add ``feature_indices`` for the top ``percent`` of one-hot (26 columns) and tag indicators.

    Each column's values are indexed in first-seen order. Tag tokens come last, in lexical order.
    """
    categories = aggregate_first_seen(base_df, BASELINE_COLUMNS, ARRIVAL_ORDER, LABEL)
    tags = find_frequent_tokens(base_df, TAGS, min_tag_rows, LABEL).selectExpr(
        f"'{TAGS}' AS {COLUMN}", f"{TOKEN} AS {CATEGORY}", "labelled_rows", "clicks"
    )
    features, width = _select_features(
        base_df, append([categories, tags]), [*BASELINE_COLUMNS, TAGS], percent
    )
    return DesignMatrix(
        attach_baseline_design(base_df, features, buckets), features, width
    )


def attach_baseline_design(
    base_df: DataFrame, features: DataFrame, buckets: BucketSpec | None = None
) -> DataFrame:
    """Add ``feature_indices`` using the saved ``features`` table of a baseline design matrix."""
    vocabulary = features.filter(f"{COLUMN} = '{TAGS}'").withColumnsRenamed(
        {CATEGORY: TOKEN, INDEX: TOKEN_INDEX}
    )
    # Encode tags first to avoid shuffling their long strings in joins on high-cardinality columns.
    return (
        attach_token_counts(base_df, TAGS, vocabulary, buckets)
        .drop(TOKEN_COUNTS)
        .transform(attach_indicators, features, BASELINE_COLUMNS, buckets=buckets)
        .withColumn(INDICES, F.concat(INDICES, TOKEN_INDICES))
        .drop(TOKEN_INDICES)
    )


def build_category_design(
    base_df: DataFrame, percent: int = TOP_FEATURE_PERCENT
) -> DesignMatrix:
    """One-hot encode all 25 categorical columns and add the top ``percent`` as ``feature_indices``.

    Columns are indexed by ascending cardinality, and their values in first-seen order.
    """
    filled_df = fill_missing(base_df)
    columns = BASE_ROLES.categorical
    categories = pin(aggregate_first_seen(filled_df, columns, ARRIVAL_ORDER, LABEL))
    profile = count_categories(categories, columns).select("sort_position", COLUMN)
    columns_by_cardinality = [name for _, name in sorted(profile.collect())]
    features, width = _select_features(
        filled_df, categories, columns_by_cardinality, percent
    )
    return DesignMatrix(
        attach_indicators(filled_df, features, columns_by_cardinality), features, width
    )


def build_tag_design(
    base_df: DataFrame, min_rows: int = MIN_TAG_ROWS, top_k: int = TOP_TAG_COUNT
) -> DesignMatrix:
    """Add ``token_indices`` and ``token_counts`` for the ``top_k`` tags by chi-square score."""
    candidates = find_frequent_tokens(base_df, TAGS, min_rows, LABEL, repeats=True)
    top_tags = select_top_features(
        attach_chi2(candidates, overall_click_rate(base_df, LABEL)), top_k, [TOKEN]
    )
    vocabulary, width = build_vocabulary(top_tags)
    return DesignMatrix(
        attach_token_counts(base_df, TAGS, vocabulary), vocabulary, width
    )


def _select_features(
    base_df: DataFrame, candidates: DataFrame, columns: list[str], percent: int
) -> NumberedRows:
    order_by = ["_column_no", FIRST_SEEN, CATEGORY]
    with_positions = candidates.selectExpr(
        "*", f"{column_position(columns)} AS _column_no"
    )
    selected_df = select_top_percent(
        attach_chi2(with_positions, overall_click_rate(base_df, LABEL)),
        percent,
        order_by,
    )
    features, width = index_features(selected_df, order_by)
    return NumberedRows(features.select(INDEX, COLUMN, CATEGORY, CHI2), width)
