"""Categorical encoding queries: label encoding, feature crosses and one-hot encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import encoding
from clickloom.operators.cleaning import fill_missing
from clickloom.plans import blocks, recipes
from clickloom.plans.base_table import ARRIVAL_ORDER
from clickloom.plans.incremental import DICTIONARY_COLUMNS, merge_dictionary
from clickloom.queries.common import (
    ALL_LOGS_CTE,
    read_all_logs,
    load_base_table,
    each,
    read_main_log,
)
from clickloom.schema import ID, TAGS
from clickloom.sources.folders import Folder
from clickloom.sources.tables import ALL_LOGS, read_logs

SORTED_COLUMNS = ("creative_id", "app_id", "inner_slot_id", TAGS)
FIRST_SEEN_COLUMNS = ("adid", "inner_slot_id", "model", TAGS)
CROSS_CONTEXT_COLUMNS = ("province", "carrier", "os", "make", "nnt")
CROSS_MEDIA_COLUMNS = ("app_id", "inner_slot_id")

_SORTED_CODE_SQL = "dense_rank() OVER (ORDER BY $) - 1 AS $"
_TEXT_CODE_SQL = "dense_rank() OVER (ORDER BY $::VARCHAR) - 1 AS $"


def _crosses_sql(left_columns: Sequence[str], right_columns: Sequence[str]) -> str:
    return ", ".join(
        each(
            f"dense_rank() OVER (ORDER BY {name} || '_' || $) - 1 AS {name}_$",
            right_columns,
        )
        for name in left_columns
    )


def encode_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode four high-cardinality columns, each in its native sort order."""
    df = fill_missing(read_all_logs(spark, data_dir).select(ID, *SORTED_COLUMNS))
    return encoding.encode(df, encoding.fit_sorted(df, SORTED_COLUMNS), SORTED_COLUMNS)


ENCODE_SORTED_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, {each(_SORTED_CODE_SQL, SORTED_COLUMNS)} FROM base"""


def encode_lexical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode 21 categorical columns in lexical order, treating each tag list as one value."""
    return blocks.code_block(load_base_table(spark, data_dir))


ENCODE_LEXICAL_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, {each(_TEXT_CODE_SQL, blocks.CODED_COLUMNS)} FROM filled"""


def encode_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode four high-cardinality columns in first-seen order."""
    df = fill_missing(
        read_all_logs(spark, data_dir).select(*ARRIVAL_ORDER, *FIRST_SEEN_COLUMNS)
    )
    dictionary = encoding.fit_first_seen_dictionary(
        df, FIRST_SEEN_COLUMNS, ARRIVAL_ORDER
    )
    return encoding.encode(
        df.select(ID, *FIRST_SEEN_COLUMNS), dictionary, FIRST_SEEN_COLUMNS
    )


ENCODE_FIRST_SEEN_SQL = f"""{ALL_LOGS_CTE},
    arrived AS (SELECT *, rank() OVER (ORDER BY source_no, time, instance_id) AS place FROM base),
    firsts AS (
        SELECT instance_id, {each("min(place) OVER (PARTITION BY $) AS $", FIRST_SEEN_COLUMNS)}
        FROM arrived)
    SELECT instance_id, {each(_SORTED_CODE_SQL, FIRST_SEEN_COLUMNS)} FROM firsts"""


def dictionary_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally merge the three logs into the stored first-seen dictionary and return it."""
    folder = Folder.at(spark, out)
    for name, log_df in read_logs(spark, data_dir).items():
        dictionary = merge_dictionary(log_df, name, folder)
    return dictionary.read()


_SIGHTING_SQL = """
    SELECT '$' AS column_name, $::VARCHAR AS category, min([source_no, time, instance_id]) AS seen
    FROM base GROUP BY $"""
DICTIONARY_MERGE_SQL = f"""{ALL_LOGS_CTE}
    SELECT column_name, category,
           row_number() OVER (PARTITION BY column_name ORDER BY seen) - 1 AS code,
           {list(ALL_LOGS)}[seen[1] + 1] AS first_log
    FROM ({each(_SIGHTING_SQL, DICTIONARY_COLUMNS, " UNION ALL ")})"""


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode 24 feature crosses of ad columns with media, location, device and hour."""
    return blocks.cross_block(load_base_table(spark, data_dir))


_CROSS_INPUT_COLUMNS = sorted(
    {*blocks.CROSS_AD_COLUMNS, *blocks.CROSS_SETTING_COLUMNS} - {"hour"}
)
CROSS_FEATURES_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, {_crosses_sql(blocks.CROSS_AD_COLUMNS, blocks.CROSS_SETTING_COLUMNS)}
    FROM (SELECT instance_id, hour, {each(_TEXT_CODE_SQL, _CROSS_INPUT_COLUMNS)} FROM base)"""


def context_media_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the crosses of five raw location and device columns with app and slot."""
    df = fill_missing(
        read_all_logs(spark, data_dir).select(
            ID, *CROSS_CONTEXT_COLUMNS, *CROSS_MEDIA_COLUMNS
        )
    )
    return blocks.select_added_columns(
        encoding.attach_crosses(df, CROSS_CONTEXT_COLUMNS, CROSS_MEDIA_COLUMNS), df
    )


CONTEXT_MEDIA_CROSSES_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, {_crosses_sql(CROSS_CONTEXT_COLUMNS, CROSS_MEDIA_COLUMNS)} FROM base"""


def dummy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the network type and return the indicator columns in long format."""
    return encoding.list_dummies(
        read_main_log(spark, data_dir).select(ID, "nnt"), "nnt"
    )


DUMMY_COLUMNS_SQL = """
    SELECT instance_id, 'nnt_' || value AS column_name, place::INT - 1 AS column_position,
           (nnt IS NOT DISTINCT FROM value)::INT AS indicator
    FROM (SELECT *, unnest(found) AS value, generate_subscripts(found, 1) AS place
          FROM (SELECT instance_id, nnt,
                       (SELECT list_sort(list_distinct(list(nnt))) FROM impressions) AS found
                FROM impressions))"""


def ad_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 ad features, 14 of which are categorical. See ``AD_ROLES``."""
    return recipes.ad_recipe(read_all_logs(spark, data_dir))


AD_FEATURES_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, {each(_SORTED_CODE_SQL, recipes.AD_CODED)}, creative_type,
           creative_is_jump, creative_is_download, creative_has_deeplink,
           creative_height, area AS creative_area, creative_width
    FROM (SELECT *, advert_industry_inner_first AS ad_industry_one,
                 advert_industry_inner_second AS ad_industry_two
          FROM filled)"""


def media_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded app, channel, slot and slot prefix, plus the hour. See ``MEDIA_ROLES``."""
    return recipes.media_recipe(read_all_logs(spark, data_dir))


MEDIA_FEATURES_SQL = f"""{ALL_LOGS_CTE},
    media AS (
        SELECT instance_id, time,
               coalesce(COLUMNS('app_cate_id|app_id|f_channel|app_paid|inner_slot_id'), '0')
        FROM logs)
    SELECT instance_id, {each(_SORTED_CODE_SQL, recipes.MEDIA_CODED)},
           hour(make_timestamp(time * 1000000))::INT AS time_hour
    FROM (SELECT *, string_split(inner_slot_id, '_')[1] AS inner_slot FROM media)"""


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten location and device features, six of them encoded. See ``CONTEXT_ROLES``."""
    return recipes.context_recipe(read_all_logs(spark, data_dir))


CONTEXT_FEATURES_SQL = f"""{ALL_LOGS_CTE}
    SELECT * REPLACE ({each(_SORTED_CODE_SQL, recipes.CONTEXT_CODED)})
    FROM (SELECT instance_id, {each("$", recipes.CONTEXT_ROLES.features)} FROM base)"""
