"""Sparse feature encoding and selection: one-hot categories, tag tokens and co-occurring ads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.labels import label_counts
from clickloom.operators import tokens
from clickloom.operators.categories import CATEGORY, COLUMN, group_by_categories
from clickloom.operators.cleaning import fill_missing
from clickloom.operators.cooccurrence import (
    attach_cooccurring_items,
    attach_selected_items,
)
from clickloom.operators.ordering import NumberedRows
from clickloom.operators.sampling import ROW_SET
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
    VALUES,
    WIDTH,
    VectorSegment,
    concat_segments,
    index_features,
    indicator_sort_keys,
    one_hot_encode,
)
from clickloom.operators.tokens import TOKEN, TOKEN_COUNTS, TOKEN_INDEX, TOKEN_INDICES
from clickloom.plans.base_table import BASE_ROLES, save_split
from clickloom.plans.designs import (
    BASELINE_COLUMNS,
    TOP_FEATURE_PERCENT,
    MIN_TAG_ROWS,
    build_category_design,
    build_tag_design,
)
from clickloom.plans.features import save_design
from clickloom.queries.common import (
    ALL_LOGS_CTE,
    read_all_logs,
    load_base_table,
    each,
    read_main_log,
)
from clickloom.schema import ID, LABEL, TAGS
from clickloom.sources.folders import Folder

ONE_HOT_COLUMNS = (
    "adid",
    "creative_id",
    "app_id",
    "inner_slot_id",
    "city",
    "nnt",
    "make",
    "model",
)
TOP_K_COLUMNS = ("adid", "inner_slot_id", "city", "model")
PERCENTILE_COLUMNS = ("creative_id", "app_id", "model", TAGS)
DESIGN_NUMERIC_COLUMNS = (
    "creative_width",
    "creative_height",
    "hour",
    "day",
    "area",
    "user_tags_length",
)
ORIGINAL_INDEX = "original_index"

_TOKENS_CTE = rf"""{ALL_LOGS_CTE},
    numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY source_no, time, instance_id) AS row_no FROM filled),
    tokens AS (
        SELECT row_no, instance_id, click,
               unnest(regexp_extract_all(lower(user_tags), '[\pL\pN_]{{2,}}')) AS token
        FROM numbered),
    frequent AS (
        FROM tokens QUALIFY count(DISTINCT row_no) OVER (PARTITION BY token) >= 20)"""
_SHARE_SQL = "(SELECT avg(nullif(click, -1)) FROM base)"
_CHI2_SQL = f"""pow(count_if(click = 1) - count_if(click >= 0) * {_SHARE_SQL}, 2)
    / nullif(count_if(click >= 0) * {_SHARE_SQL} * (1 - {_SHARE_SQL}), 0)"""
_BEST_FIRST_SQL = "round(chi2, 6) DESC NULLS LAST"


def _unpivot_sql(columns: Sequence[str], sort_key: str) -> str:
    """Build SQL that unpivots ``columns``. Categories are ordered by their minimum ``sort_key``."""
    select_template = f"""
        SELECT row_no, click, list_position({list(columns)}, '$') AS column_no,
               '$' AS column_name, $::VARCHAR AS category, {sort_key} AS place
        FROM numbered"""
    return each(select_template, columns, " UNION ALL ")


def _build_indicators_cte(unpivot_query: str, column_order: str = "column_no") -> str:
    return f"""{_TOKENS_CTE},
    cells AS ({unpivot_query}),
    categories AS (
        SELECT column_no, column_name, category, min(place) AS place, {_CHI2_SQL} AS chi2,
               count(*) OVER (PARTITION BY column_name) AS cardinality
        FROM cells GROUP BY column_no, column_name, category),
    indicators AS (
        SELECT row_number() OVER (ORDER BY {column_order}, place, category)::INT - 1
                   AS original_index,
               column_name, category, chi2
        FROM categories),
    best_percent AS (
        SELECT row_number() OVER (ORDER BY original_index)::INT - 1 AS feature_index, *
        FROM (FROM indicators
              QUALIFY row_number() OVER (ORDER BY {_BEST_FIRST_SQL}, original_index)
                      <= count(*) OVER () * 95 // 100))"""


_SORTED_PLACE_SQL = "dense_rank() OVER (ORDER BY $)"


def one_hot_sparse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """One-hot encode eight columns as a sparse vector per impression; save the feature metadata."""
    df = fill_missing(read_all_logs(spark, data_dir).select(ID, *ONE_HOT_COLUMNS))
    design = one_hot_encode(df, ONE_HOT_COLUMNS)
    Folder.at(spark, out).save("features", lambda: design.features)
    return design.rows.selectExpr(ID, f"{design.width} AS {WIDTH}", INDICES)


ONE_HOT_SPARSE_SQL = f"""{_build_indicators_cte(_unpivot_sql(ONE_HOT_COLUMNS, _SORTED_PLACE_SQL))}
    SELECT instance_id, (SELECT count(*)::INT FROM indicators) AS feature_count,
           list(original_index ORDER BY original_index) AS feature_indices
    FROM cells JOIN indicators USING (column_name, category) JOIN numbered USING (row_no)
    GROUP BY row_no, instance_id"""


def _build_tag_vocabulary(rows: DataFrame) -> NumberedRows:
    return tokens.build_vocabulary(
        tokens.find_frequent_tokens(rows, TAGS, MIN_TAG_ROWS)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of frequent tag tokens, returning one row per impression and token."""
    df = read_all_logs(spark, data_dir).select(ID, TAGS)
    counts_df = tokens.explode_token_counts(df, TAGS, _build_tag_vocabulary(df).rows)
    return counts_df.selectExpr(
        ID, TOKEN, TOKEN_INDEX, "bigint(token_count) AS token_count"
    )


TOKEN_COUNTS_SQL = f"""{_TOKENS_CTE}
    SELECT instance_id, token, dense_rank() OVER (ORDER BY token)::INT - 1 AS token_index,
           count(*) AS token_count
    FROM frequent GROUP BY row_no, instance_id, token"""


def token_presence(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the vocabulary of frequent tag tokens and return each impression's token indices."""
    df = read_all_logs(spark, data_dir).select(ID, TAGS)
    vocabulary_df, vocabulary_size = _build_tag_vocabulary(df)
    saved_vocabulary_df = Folder.at(spark, out).table(
        "vocabulary", lambda: vocabulary_df
    )
    encoded_df = tokens.attach_token_counts(df, TAGS, saved_vocabulary_df)
    return encoded_df.selectExpr(
        ID, f"{vocabulary_size} AS vocabulary_size", TOKEN_INDICES
    )


TOKEN_PRESENCE_SQL = f"""{_TOKENS_CTE},
    bags AS (
        SELECT row_no, list(DISTINCT place ORDER BY place) AS places
        FROM (SELECT row_no, dense_rank() OVER (ORDER BY token)::INT - 1 AS place FROM frequent)
        GROUP BY row_no)
    SELECT instance_id, (SELECT count(DISTINCT token)::INT FROM frequent) AS vocabulary_size,
           coalesce(places, []) AS token_indices
    FROM numbered LEFT JOIN bags USING (row_no)"""


def chi2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frequent tag token's chi-square statistic against the click label."""
    df = read_all_logs(spark, data_dir).select(TAGS, LABEL)
    candidates_df = tokens.find_frequent_tokens(
        df, TAGS, MIN_TAG_ROWS, LABEL, repeats=True
    )
    return attach_chi2(candidates_df, overall_click_rate(df, LABEL)).selectExpr(
        TOKEN, "labelled_rows AS labelled_total", "clicks AS clicked_total", CHI2
    )


CHI2_SCORES_SQL = f"""{_TOKENS_CTE}
    SELECT token, count_if(click >= 0) AS labelled_total, count_if(click = 1) AS clicked_total,
           {_CHI2_SQL} AS chi2
    FROM frequent GROUP BY token"""


def _score_indicators(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    df = fill_missing(read_all_logs(spark, data_dir).select(LABEL, *columns))
    counts_df = group_by_categories(df, columns, using=[LABEL]).agg(
        *label_counts(LABEL)
    )
    candidates_df = index_features(
        counts_df, indicator_sort_keys(df, columns), ORIGINAL_INDEX
    ).rows
    return attach_chi2(candidates_df, overall_click_rate(df, LABEL))


def _reindex_features(selected_df: DataFrame) -> DataFrame:
    indexed_df = index_features(selected_df, [ORIGINAL_INDEX]).rows
    return indexed_df.select(INDEX, ORIGINAL_INDEX, COLUMN, CATEGORY, CHI2)


def select_top_k(spark: SparkSession, data_dir: str, count: int = 1000) -> DataFrame:
    """Select the top ``count`` one-hot features by chi-square, keeping their original order."""
    scored_df = _score_indicators(spark, data_dir, TOP_K_COLUMNS)
    return _reindex_features(select_top_features(scored_df, count, [ORIGINAL_INDEX]))


SELECT_TOP_K_SQL = f"""{_build_indicators_cte(_unpivot_sql(TOP_K_COLUMNS, _SORTED_PLACE_SQL))}
    SELECT row_number() OVER (ORDER BY original_index)::INT - 1 AS feature_index, *
    FROM (FROM indicators ORDER BY {_BEST_FIRST_SQL}, original_index DESC LIMIT 1000)"""


def select_percentile(
    spark: SparkSession, data_dir: str, percent: int = TOP_FEATURE_PERCENT
) -> DataFrame:
    """Select the top ``percent`` of a large one-hot feature set by chi-square, preserving order."""
    scored_df = _score_indicators(spark, data_dir, PERCENTILE_COLUMNS)
    return _reindex_features(select_top_percent(scored_df, percent, [ORIGINAL_INDEX]))


SELECT_PERCENTILE_SQL = f"""{_build_indicators_cte(_unpivot_sql(PERCENTILE_COLUMNS, _SORTED_PLACE_SQL))}
    SELECT * FROM best_percent"""


def tag_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save and return the training and scoring matrices of the top 500 tag tokens by chi-square."""
    df = build_tag_design(load_base_table(spark, data_dir).select(ID, LABEL, TAGS)).rows
    matrix_df = df.selectExpr(ID, LABEL, f"{TOKEN_INDICES} AS {INDICES}", TOKEN_COUNTS)
    return (
        save_split(Folder.at(spark, out), "matrix", matrix_df).together().drop(ROW_SET)
    )


TAG_FEATURES_SQL = f"""{_TOKENS_CTE},
    kept AS (
        SELECT token, row_number() OVER (ORDER BY token)::INT - 1 AS place
        FROM (FROM (SELECT token, {_CHI2_SQL} AS chi2 FROM frequent GROUP BY token)
              ORDER BY {_BEST_FIRST_SQL}, token DESC LIMIT 500)),
    bags AS (
        SELECT row_no, list(place ORDER BY place) AS places, list(n ORDER BY place) AS counts
        FROM (SELECT row_no, place, count(*)::INT AS n
              FROM frequent JOIN kept USING (token) GROUP BY row_no, place)
        GROUP BY row_no)
    SELECT instance_id, click, coalesce(places, []) AS feature_indices,
           coalesce(counts, []) AS token_counts
    FROM numbered LEFT JOIN bags USING (row_no)"""


def one_hot_design(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save and return the training and scoring matrices of numeric and one-hot features.

    Each has six numeric features and the top 95% of one-hot features from 25 categorical columns.
    """
    design = build_category_design(load_base_table(spark, data_dir))
    segments = [
        VectorSegment.numeric(DESIGN_NUMERIC_COLUMNS),
        VectorSegment.sparse(design.width),
    ]
    matrix_df = concat_segments(design.rows, segments).select(
        ID, LABEL, INDICES, VALUES
    )
    return (
        save_split(Folder.at(spark, out), "matrix", matrix_df).together().drop(ROW_SET)
    )


ONE_HOT_DESIGN_SQL = f"""
    {_build_indicators_cte(_unpivot_sql(BASE_ROLES.categorical, "row_no"), "cardinality, column_name")},
    entries AS (
        SELECT row_no, unnest(range(6))::INT AS place,
               unnest([{each("$", DESIGN_NUMERIC_COLUMNS)}])::DOUBLE AS amount
        FROM numbered
        UNION ALL
        SELECT row_no, feature_index + 6, 1
        FROM cells JOIN best_percent USING (column_name, category))
    SELECT instance_id, click, list(place ORDER BY place) AS feature_indices,
           list(amount ORDER BY place) AS feature_values
    FROM numbered JOIN entries USING (row_no) WHERE amount != 0
    GROUP BY row_no, instance_id, click"""


def baseline_design(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the sparse design matrix of one-hot categories and tag presence, and read it back."""
    design = save_design(
        load_base_table(spark, data_dir), Folder.at(spark, out), [ID, LABEL]
    )
    return design.rows.selectExpr(ID, LABEL, f"{design.width} AS {WIDTH}", INDICES)


_BASELINE_CELLS_SQL = f"""{_unpivot_sql(BASELINE_COLUMNS, "row_no")}
    UNION ALL
    SELECT DISTINCT row_no, click, {len(BASELINE_COLUMNS) + 1}, 'user_tags', token, 0
    FROM frequent"""
BASELINE_DESIGN_SQL = f"""{_build_indicators_cte(_BASELINE_CELLS_SQL)},
    bags AS (
        SELECT row_no, list(feature_index ORDER BY feature_index) AS places
        FROM cells JOIN best_percent USING (column_name, category) GROUP BY row_no)
    SELECT instance_id, click, (SELECT count(*)::INT FROM best_percent) AS feature_count,
           coalesce(places, []) AS feature_indices
    FROM numbered LEFT JOIN bags USING (row_no)"""


def matrix_store(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the sparse design matrix and return each feature's metadata and non-zero row count."""
    design = save_design(load_base_table(spark, data_dir), Folder.at(spark, out), [ID])
    row_counts_df = (
        design.rows.select(F.explode(INDICES).alias(INDEX)).groupBy(INDEX).count()
    )
    return design.features.join(row_counts_df, INDEX).withColumnRenamed(
        "count", "row_count"
    )


MATRIX_STORE_SQL = f"""{_build_indicators_cte(_BASELINE_CELLS_SQL)}
    SELECT feature_index, column_name, category, chi2, count(*) AS row_count
    FROM cells JOIN best_percent USING (column_name, category) GROUP BY ALL"""


def cooccurrence_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the other advertisers shown in each impression's slot."""
    df = read_main_log(spark, data_dir).select(ID, "inner_slot_id", "advert_id")
    return attach_cooccurring_items(
        df, "inner_slot_id", "advert_id", "other_advert_ids"
    )


COOCCURRENCE_LISTS_SQL = """
    SELECT instance_id, inner_slot_id, advert_id,
           (SELECT coalesce(list(DISTINCT other.advert_id ORDER BY other.advert_id), [])
            FROM impressions AS other
            WHERE other.inner_slot_id = own.inner_slot_id AND other.advert_id IS NOT NULL
              AND other.advert_id IS DISTINCT FROM own.advert_id) AS other_advert_ids
    FROM impressions AS own"""


def cooccurrence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the other ads shown in each impression's app, filtered by frequency and chi-square."""
    df = read_all_logs(spark, data_dir).select(ID, "app_id", "adid", LABEL)
    features_df, selected_ads = attach_selected_items(
        df, "app_id", "adid", LABEL, "other_adids"
    )
    return features_df.selectExpr(ID, f"{len(selected_ads)} AS {WIDTH}", "other_adids")


COOCCURRENCE_FEATURES_SQL = f"""{ALL_LOGS_CTE},
    listed AS (
        SELECT instance_id, CASE WHEN click IN (0, 1) THEN click ELSE -1 END AS click,
               list_filter(coalesce(ads, []), lambda ad: ad IS DISTINCT FROM adid) AS others
        FROM logs LEFT JOIN (SELECT app_id, list_distinct(list(adid)) AS ads
                             FROM logs GROUP BY app_id) USING (app_id)),
    kept AS (
        SELECT ad
        FROM (SELECT ad, {_CHI2_SQL} AS chi2
              FROM (SELECT click, unnest(others) AS ad FROM listed)
              GROUP BY ad HAVING count(*) >= 1000)
        QUALIFY count(*) OVER () <= 200
             OR row_number() OVER (ORDER BY {_BEST_FIRST_SQL}, ad::VARCHAR DESC) <= 100)
    SELECT instance_id, (SELECT count(*)::INT FROM kept) AS feature_count,
           list_sort(list_intersect(others, (SELECT coalesce(list(ad), []) FROM kept)))
               AS other_adids
    FROM listed"""
