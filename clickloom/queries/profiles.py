"""Data profiling queries: constant columns, cardinalities, and approximate reach and medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import profiling
from clickloom.operators.cleaning import SOURCE, SOURCE_NUMBER, fill_missing
from clickloom.plans.base_table import BASE_ROLES
from clickloom.queries.common import (
    ALL_LOGS_CTE,
    read_all_logs,
    load_base_table,
    each,
    read_main_log,
)
from clickloom.schema import ID, IMPRESSION_SCHEMA, LABEL, TIME
from clickloom.sources.folders import Folder
from clickloom.sources.scratch import pin
from clickloom.sources.tables import read_logs

ATTRIBUTE_COLUMNS = tuple(
    name for name in IMPRESSION_SCHEMA.names if name not in (ID, LABEL)
)
REACH_COLUMNS = ("user_tags", "model", "city", "app_id", "inner_slot_id")


def constant_columns(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report which columns are constant across all logs, and save the logs without them."""
    logs_df = read_all_logs(spark, data_dir).drop(SOURCE, SOURCE_NUMBER)
    profile_df = pin(profiling.constant_profile(logs_df, ATTRIBUTE_COLUMNS))
    Folder.at(spark, out).save(
        "logs", lambda: profiling.drop_constants(logs_df, profile_df)
    )
    return profile_df


_CONSTANT_COLUMN_SQL = """
    SELECT '$' AS column_name, count(*) <= 1 AS is_constant,
           CASE WHEN count(*) = 1 THEN min($)::VARCHAR END AS constant_value
    FROM (SELECT DISTINCT $ FROM logs)"""
CONSTANT_COLUMNS_SQL = ALL_LOGS_CTE + each(
    _CONSTANT_COLUMN_SQL, ATTRIBUTE_COLUMNS, " UNION ALL "
)


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the logs and drop the constant columns."""
    logs_df = read_all_logs(spark, data_dir).drop(SOURCE, SOURCE_NUMBER)
    return profiling.drop_constants(
        logs_df, profiling.constant_profile(logs_df, ATTRIBUTE_COLUMNS)
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count and cardinality rank of the 25 categorical columns."""
    df = fill_missing(load_base_table(spark, data_dir))
    return profiling.cardinality_profile(df, BASE_ROLES.categorical)


_CARDINALITY_SQL = (
    "SELECT '$' AS column_name, count(DISTINCT $) AS distinct_values FROM filled"
)
CARDINALITY_PROFILE_SQL = f"""{ALL_LOGS_CTE}
    SELECT *, (row_number() OVER (ORDER BY distinct_values, column_name) - 1)::INT AS sort_position
    FROM ({each(_CARDINALITY_SQL, BASE_ROLES.categorical, " UNION ALL ")})"""


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, per log and overall, for sizing dictionaries."""
    logs = {
        name: fill_missing(log_df)
        for name, log_df in read_logs(spark, data_dir).items()
    }
    return profiling.estimate_cardinalities(logs, [ID, *ATTRIBUTE_COLUMNS])


def approx_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad's reach in distinct tag lists, device models, cities, apps and slots."""
    return profiling.estimate_reach(
        fill_missing(read_all_logs(spark, data_dir)), "adid", REACH_COLUMNS
    )


def approx_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median impression time for each ad."""
    return profiling.estimate_medians(read_main_log(spark, data_dir), ["adid"], TIME)
