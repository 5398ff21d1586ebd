"""Shared query inputs, as DataFrames and as SQL CTEs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.cleaning import append, union_logs
from clickloom.plans.base_table import base_table
from clickloom.schema import CONSTANT_FLAGS, IMPRESSION_SCHEMA, LABEL
from clickloom.sources.tables import ALL_LOGS, LABELLED_LOGS, read_logs, read_table


def read_main_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def read_labelled_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return append(read_logs(spark, data_dir, LABELLED_LOGS).values())


def read_all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_logs(read_logs(spark, data_dir))


def load_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return base_table(read_all_logs(spark, data_dir))


def each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``$`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("$", str(name)) for name in names)


def _fill_missing_sql(column: str, data_type: str) -> str:
    if column == LABEL:
        return "CASE WHEN click IN (0, 1) THEN click ELSE -1 END AS click"
    args = {"string": f"{column}, '-1'", "boolean": f"{column}::INT, -1"}.get(
        data_type, f"{column}, -1"
    )
    return f"coalesce({args}) AS {column}"


def build_logs_cte(log_names: Sequence[str]) -> str:
    """Build a WITH clause for the unioned ``logs``, the ``base`` table and null-free ``filled``."""
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT *, '{name}' AS source_log, {source_no} AS source_no FROM {name}"
        for source_no, name in enumerate(log_names)
    )
    columns_sql = ", ".join(
        _fill_missing_sql(field.name, field.dataType.simpleString())
        for field in IMPRESSION_SCHEMA
        if field.name not in CONSTANT_FLAGS
    )
    return f"""
    WITH logs AS ({union_sql}),
    base AS (
        SELECT * EXCLUDE (shown),
               (day(shown) + CASE WHEN day(shown) < 27 THEN 31 ELSE 0 END)::INT AS day,
               hour(shown)::INT AS hour,
               string_split(advert_industry_inner, '_')[1] AS advert_industry_inner_first,
               string_split(advert_industry_inner, '_')[2] AS advert_industry_inner_second,
               creative_height * creative_width AS area,
               len(string_split(user_tags, ','))::INT AS user_tags_length
        FROM (SELECT {columns_sql}, source_no, make_timestamp(time * 1000000) AS shown FROM logs)),
    filled AS (
        SELECT * REPLACE (
            coalesce(advert_industry_inner_second, '-1') AS advert_industry_inner_second)
        FROM base)"""


ALL_LOGS_CTE = build_logs_cte(ALL_LOGS)
LABELLED_LOGS_CTE = build_logs_cte(LABELLED_LOGS)
MAIN_LOG_CTE = build_logs_cte(["impressions"])
