"""Historical and smoothed click rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.rates import attach_rate_rank, backtest_rates, smoothed_rates
from clickloom.plans import recipes
from clickloom.plans.incremental import merge_daily_counts
from clickloom.plans.recipes import MEDIA_RATE_COLUMNS, RATE_COLUMNS
from clickloom.queries.common import (
    ALL_LOGS_CTE,
    LABELLED_LOGS_CTE,
    read_all_logs,
    each,
    read_labelled_logs,
)
from clickloom.schema import ID, LABEL
from clickloom.sources.folders import Folder
from clickloom.sources.tables import LABELLED_LOGS, read_logs


def _rate_sql(day_condition: str) -> str:
    return f"""(SELECT coalesce(avg(past.click), 0) FROM base AS past
                WHERE past.$ = base.$ AND past.click >= 0 AND past.day {day_condition})"""


_PREVIOUS_SQL = _rate_sql("= base.day - 1")
EARLIER_RATE_SQL = _rate_sql("< base.day")
_EXPANDING_SQL = f"""
    CASE WHEN day = min(day) OVER () THEN {_rate_sql("= base.day")}
         ELSE {EARLIER_RATE_SQL} END AS $_rate"""


def previous_period_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute previous-day click rates for nine columns, per impression after the first day."""
    return recipes.previous_rate_recipe(read_all_logs(spark, data_dir))


PREVIOUS_PERIOD_RATE_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, day AS period, {each(_PREVIOUS_SQL + " AS $_rate", RATE_COLUMNS)}
    FROM base QUALIFY day > min(day) OVER ()"""


def expanding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's click rates for nine categorical columns over all earlier days."""
    return recipes.expanding_rate_recipe(read_all_logs(spark, data_dir))


EXPANDING_RATE_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, day AS period, {each(_EXPANDING_SQL, RATE_COLUMNS)} FROM base"""


def expanding_rate_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each impression's app, slot and device model click rates over all earlier days."""
    return recipes.media_rate_recipe(read_all_logs(spark, data_dir))


EXPANDING_RATE_MEDIA_SQL = f"""{ALL_LOGS_CTE}
    SELECT instance_id, day AS period, {each(_EXPANDING_SQL, MEDIA_RATE_COLUMNS)} FROM base"""


def smoothed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slot's click rate, shrunk towards zero for slots with few impressions."""
    return smoothed_rates(read_all_logs(spark, data_dir), "inner_slot_id", LABEL)


SMOOTHED_RATE_SQL = f"""{ALL_LOGS_CTE}
    SELECT inner_slot_id,
           count(*) FILTER (click IN (0, 1)) AS labelled_rows,
           count(*) FILTER (click = 1) AS clicks,
           CASE WHEN labelled_rows > 0 THEN clicks / (labelled_rows + 1000) END AS smoothed_rate
    FROM logs WHERE inner_slot_id IS NOT NULL GROUP BY inner_slot_id"""


def rate_rank_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-encode each impression's ad by smoothed click rate."""
    df = read_all_logs(spark, data_dir).select(ID, "adid", LABEL)
    return attach_rate_rank(df, "adid", LABEL).drop(LABEL)


RATE_RANK_ENCODE_SQL = f"""{ALL_LOGS_CTE},
    ranks AS (
        SELECT adid,
               row_number() OVER (ORDER BY sum(click) / (count(*) + 1000) DESC, adid) AS place
        FROM logs WHERE adid IS NOT NULL AND click IN (0, 1) GROUP BY adid)
    SELECT instance_id, adid, place - 1 AS adid_rank FROM logs LEFT JOIN ranks USING (adid)"""


def rate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily log loss and ROC AUC of twelve historical click rates used as scores."""
    df = recipes.with_periods(read_labelled_logs(spark, data_dir))
    return backtest_rates(df, RATE_COLUMNS + MEDIA_RATE_COLUMNS, LABEL)


_SCORED_SQL = f"""
    SELECT '$' AS key_column, day AS period, click, {EARLIER_RATE_SQL} AS score
    FROM base WHERE click >= 0 QUALIFY day > min(day) OVER ()"""
RATE_BACKTEST_SQL = f"""{LABELLED_LOGS_CTE},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY key_column, period ORDER BY score)
                  + (count(*) OVER (PARTITION BY key_column, period, score) - 1) / 2 AS mid_rank
        FROM ({each(_SCORED_SQL, RATE_COLUMNS + MEDIA_RATE_COLUMNS, " UNION ALL ")}))
    SELECT key_column, period, count(*) AS labelled_rows,
           avg(-ln(greatest(CASE click WHEN 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss,
           (sum(click * mid_rank) - sum(click) * (sum(click) + 1) / 2)
               / nullif(sum(click) * sum(1 - click), 0) AS roc_auc
    FROM ranked GROUP BY key_column, period"""


def daily_counts_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally merge the two batches and return the stored daily counts and rates per ad."""
    output_folder = Folder.at(spark, out)
    for name, log_df in read_logs(spark, data_dir, LABELLED_LOGS).items():
        daily_counts = merge_daily_counts(log_df, name, output_folder)
    return daily_counts.read()


DAILY_COUNTS_MERGE_SQL = f"""{LABELLED_LOGS_CTE}
    SELECT adid, day AS period, count(*) AS labelled_rows, sum(click) AS clicks,
           min(rate) AS earlier_rate
    FROM (SELECT *, {each(EARLIER_RATE_SQL, ["adid"])} AS rate FROM base WHERE click >= 0)
    GROUP BY adid, day"""
