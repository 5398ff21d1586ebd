"""Per-key aggregates over the main log, as historical lookups for new rows, and as feature blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.labels import label_or_null
from clickloom.operators.statistics import (
    Statistic,
    attach_group_statistics,
    attach_history_statistics,
)
from clickloom.plans import blocks
from clickloom.plans.recipes import DIVERSITY_COLUMNS, diversity_recipe
from clickloom.queries.common import (
    ALL_LOGS_CTE,
    LABELLED_LOGS_CTE,
    read_all_logs,
    load_base_table,
    each,
    read_labelled_logs,
    read_main_log,
)
from clickloom.schema import FLAGS, ID, LABEL, TAGS, TIME
from clickloom.sources.tables import read_table


def _with_group_statistic(
    df: DataFrame, keys: Sequence[str], statistic: Statistic
) -> DataFrame:
    return attach_group_statistics(df, keys, statistic).select(
        ID, *keys, statistic.name
    )


def _group_statistic_sql(keys: Sequence[str], aggregate: str, alias: str) -> str:
    return f"""
        SELECT instance_id, {each("$", keys)},
               CASE WHEN {each("$ IS NOT NULL", keys, " AND ")}
                    THEN {aggregate} OVER (PARTITION BY {each("$", keys)}) END AS {alias}
        FROM impressions"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the count of non-null channel values for its ad."""
    statistic = Statistic("count", "f_channel", "channel_count")
    return _with_group_statistic(read_main_log(spark, data_dir), ["adid"], statistic)


GROUP_COUNT_SQL = _group_statistic_sql(["adid"], "count(f_channel)", "channel_count")


def group_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the distinct device model count by advertiser and province."""
    statistic = Statistic("nunique", "model", "model_nunique")
    return _with_group_statistic(
        read_main_log(spark, data_dir), ["advert_id", "province"], statistic
    )


GROUP_NUNIQUE_SQL = _group_statistic_sql(
    ["advert_id", "province"], "count(DISTINCT model)", "model_nunique"
)


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the exact median impression time for its ad."""
    return _with_group_statistic(
        read_main_log(spark, data_dir),
        ["adid"],
        Statistic("median", TIME, "time_median"),
    )


GROUP_MEDIAN_SQL = _group_statistic_sql(["adid"], "median(time)", "time_median")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the mean creative height for its slot."""
    statistic = Statistic("mean", "creative_height", "height_mean")
    return _with_group_statistic(
        read_main_log(spark, data_dir), ["inner_slot_id"], statistic
    )


GROUP_MEAN_SQL = _group_statistic_sql(
    ["inner_slot_id"], "avg(creative_height)", "height_mean"
)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the total creative area in pixels by ad and network type."""
    area = F.try_multiply("creative_width", "creative_height")
    df = read_main_log(spark, data_dir).withColumn("area", area)
    return _with_group_statistic(
        df, ["adid", "nnt"], Statistic("sum", "area", "area_sum")
    )


GROUP_SUM_SQL = _group_statistic_sql(
    ["adid", "nnt"], "sum(coalesce(creative_width * creative_height, 0))", "area_sum"
)


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the latest impression time for its user tag list."""
    return _with_group_statistic(
        read_main_log(spark, data_dir), [TAGS], Statistic("max", TIME, "time_max")
    )


GROUP_MAX_SQL = _group_statistic_sql([TAGS], "max(time)", "time_max")


def group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the minimum creative width by campaign and slot."""
    statistic = Statistic("min", "creative_width", "width_min")
    return _with_group_statistic(
        read_main_log(spark, data_dir), ["campaign_id", "inner_slot_id"], statistic
    )


GROUP_MIN_SQL = _group_statistic_sql(
    ["campaign_id", "inner_slot_id"], "min(creative_width)", "width_min"
)


def group_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the standard deviation of impression time for its creative."""
    return _with_group_statistic(
        read_main_log(spark, data_dir),
        ["creative_id"],
        Statistic("std", TIME, "time_std"),
    )


GROUP_STD_SQL = _group_statistic_sql(["creative_id"], "stddev_samp(time)", "time_std")


def _with_history_statistics(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    *statistics: Statistic,
    prefix: str = "",
) -> DataFrame:
    scoring_df = read_table(spark, data_dir, "score_impressions").select(ID, *keys)
    history_df = read_labelled_logs(spark, data_dir).withColumn(
        LABEL, label_or_null(LABEL)
    )
    return attach_history_statistics(
        scoring_df, history_df, keys, *statistics, prefix=prefix
    )


def _history_statistics_sql(keys: Sequence[str], **aggregates: str) -> str:
    from_clause = f"FROM logs WHERE {each('logs.$ = new_row.$', keys, ' AND ')}"
    columns = ", ".join(
        f"(SELECT {sql} {from_clause}) AS {alias}" for alias, sql in aggregates.items()
    )
    return f"""{LABELLED_LOGS_CTE}
        SELECT instance_id, {each("$", keys)}, {columns} FROM score_impressions AS new_row"""


def lookup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with its ad's count of tagged impressions in the labelled logs."""
    return _with_history_statistics(spark, data_dir, ["adid"], Statistic("count", TAGS))


LOOKUP_COUNT_SQL = _history_statistics_sql(
    ["adid"], user_tags_adid_count="count(user_tags)"
)


def lookup_nunique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with the historical distinct ad count by app and city."""
    return _with_history_statistics(
        spark, data_dir, ["app_id", "city"], Statistic("nunique", "adid")
    )


LOOKUP_NUNIQUE_SQL = _history_statistics_sql(
    ["app_id", "city"], adid_app_id_city_nunique="count(DISTINCT adid)"
)


def lookup_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with its slot's click-through rate in the labelled logs."""
    return _with_history_statistics(
        spark, data_dir, ["inner_slot_id"], Statistic("mean", LABEL)
    )


LOOKUP_MEAN_SQL = _history_statistics_sql(
    ["inner_slot_id"], click_inner_slot_id_mean="avg(click) FILTER (click IN (0, 1))"
)


def lookup_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with its app's historical standard deviation of creative width."""
    return _with_history_statistics(
        spark, data_dir, ["app_id"], Statistic("std", "creative_width")
    )


LOOKUP_STD_SQL = _history_statistics_sql(
    ["app_id"], creative_width_app_id_std="stddev_samp(creative_width)"
)


def lookup_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with the exact historical median creative height for its slot."""
    return _with_history_statistics(
        spark, data_dir, ["inner_slot_id"], Statistic("median", "creative_height")
    )


LOOKUP_MEDIAN_SQL = _history_statistics_sql(
    ["inner_slot_id"], creative_height_inner_slot_id_median="median(creative_height)"
)


def lookup_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with the last historical impression time by advertiser and tag list."""
    return _with_history_statistics(
        spark, data_dir, ["advert_id", TAGS], Statistic("max", TIME)
    )


LOOKUP_MAX_SQL = _history_statistics_sql(
    ["advert_id", TAGS], time_advert_id_user_tags_max="max(time)"
)


def lookup_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with the first historical impression time for its creative."""
    return _with_history_statistics(
        spark, data_dir, ["creative_id"], Statistic("min", TIME)
    )


LOOKUP_MIN_SQL = _history_statistics_sql(
    ["creative_id"], time_creative_id_min="min(time)"
)


def lookup_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with historical clicks by campaign and app, prefixed ``past_``."""
    keys = ["campaign_id", "app_id"]
    return _with_history_statistics(
        spark, data_dir, keys, Statistic("sum", LABEL), prefix="past_"
    )


LOOKUP_SUM_SQL = _history_statistics_sql(
    ["campaign_id", "app_id"],
    past_click_campaign_id_app_id_sum="count(*) FILTER (click = 1)",
)


def lookup_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with historical creative height variance by advertiser and channel."""
    keys = ["advert_id", "f_channel"]
    return _with_history_statistics(
        spark, data_dir, keys, Statistic("var", "creative_height")
    )


LOOKUP_VAR_SQL = _history_statistics_sql(
    ["advert_id", "f_channel"],
    creative_height_advert_id_f_channel_var="var_samp(creative_height)",
)


def attach_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row with several historical aggregates by ad and slot, in one lookup."""
    statistics = (
        Statistic("count", LABEL),
        Statistic("sum", LABEL),
        Statistic("max", TIME),
    )
    return _with_history_statistics(
        spark, data_dir, ["adid", "inner_slot_id"], *statistics
    )


ATTACH_LOOKUP_SQL = _history_statistics_sql(
    ["adid", "inner_slot_id"],
    click_adid_inner_slot_id_count="count(*) FILTER (click IN (0, 1))",
    click_adid_inner_slot_id_sum="count(*) FILTER (click = 1)",
    time_adid_inner_slot_id_max="max(time)",
)


def frequency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode nine categorical columns for each impression, using counts from all logs."""
    return blocks.frequency_block(load_base_table(spark, data_dir))


FREQUENCY_FEATURES_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id,
           {each("count(*) OVER (PARTITION BY $) AS $_count_num", blocks.FREQUENCY_COLUMNS)}
    FROM base"""


def exposure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with ad exposure features for 13 columns.

    These are the distinct values per ad, the distinct ads per value, and the row counts of both.
    """
    return blocks.exposure_block(load_base_table(spark, data_dir))


_REACH_SQL = """count(DISTINCT $) OVER (PARTITION BY adid) AS $_adid_nunique,
                count(*) OVER (PARTITION BY adid) AS $_adid_count"""
_ADS_SQL = "count(DISTINCT adid) OVER (PARTITION BY $) AS adid_$_nunique"
_ROWS_SQL = "count(*) OVER (PARTITION BY $) AS adid_$_count"
EXPOSURE_FEATURES_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, {each(f"{_REACH_SQL}, {_ADS_SQL}, {_ROWS_SQL}", blocks.EXPOSURE_COLUMNS)}
    FROM base"""


def ad_diversity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with distinct ad counts and row counts for 14 categorical columns."""
    return diversity_recipe(read_all_logs(spark, data_dir))


AD_DIVERSITY_FEATURES_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, {each(_ADS_SQL, DIVERSITY_COLUMNS)}, {each(_ROWS_SQL, DIVERSITY_COLUMNS)}
    FROM base"""


def flag_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the mean, variance and sum of three flags for ten ad columns."""
    return blocks.flag_block(load_base_table(spark, data_dir))


_FLAG_SQL = ", ".join(f"""avg({flag}) OVER (PARTITION BY $) AS {flag}_$_mean,
        coalesce(var_samp({flag}) OVER (PARTITION BY $), 0) AS {flag}_$_var,
        sum({flag}) OVER (PARTITION BY $) AS {flag}_$_sum""" for flag in FLAGS)
FLAG_STATISTICS_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, {each(_FLAG_SQL, blocks.FLAG_KEYS)} FROM filled"""
