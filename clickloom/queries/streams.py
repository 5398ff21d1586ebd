"""Streaming queries that process all available input and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.learners import STANDARD_TREES
from clickloom.plans.blocks import EXPOSURE_COLUMNS
from clickloom.plans.recipes import RATE_COLUMNS
from clickloom.plans.serving import Enricher, Scorer
from clickloom.queries.common import (
    LABELLED_LOGS_CTE,
    MAIN_LOG_CTE,
    each,
    read_labelled_logs,
)
from clickloom.queries.ingestion import LOG_INGEST_SQL
from clickloom.queries.models import trees
from clickloom.queries.rates import EARLIER_RATE_SQL
from clickloom.sources.folders import Folder
from clickloom.sources.tables import read_table, stream_table
from clickloom.streaming import jobs


def stream_log_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Ingest tab-separated files as they arrive; return the typed rows."""
    lines_df = stream_table(spark, data_dir, "log_lines")
    return (
        jobs.ingest_line_stream(lines_df, Folder.at(spark, out))
        .finish()
        .drop("line_id")
    )


STREAM_LOG_INGEST_SQL = f"SELECT * EXCLUDE (line_id) FROM ({LOG_INGEST_SQL})"


def stream_preprocess(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the base table from a stream of impressions."""
    stream_df = stream_table(spark, data_dir, "impressions")
    return jobs.base_table_stream(stream_df, Folder.at(spark, out)).finish()


STREAM_PREPROCESS_SQL = f"{MAIN_LOG_CTE} SELECT * EXCLUDE (source_no) FROM base"


def stream_daily_rates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update daily counts and historical CTR for nine categorical columns."""
    stream_df = stream_table(spark, data_dir, "impressions")
    return jobs.daily_rate_stream(stream_df, Folder.at(spark, out)).finish()


_DAILY_SQL = f"""
    SELECT '$' AS key_column, $::VARCHAR AS key_value, day AS period, count(*) AS row_count,
           count_if(click >= 0) AS labelled_rows, count_if(click = 1) AS clicks,
           min(rate) AS earlier_rate
    FROM (SELECT *, {EARLIER_RATE_SQL} AS rate FROM base) GROUP BY $, day"""
STREAM_DAILY_RATES_SQL = MAIN_LOG_CTE + each(_DAILY_SQL, RATE_COLUMNS, " UNION ALL ")


def stream_ad_exposure(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each ad's impression count and exact distinct counts of 13 columns."""
    stream_df = stream_table(spark, data_dir, "impressions")
    return jobs.ad_exposure_stream(stream_df, Folder.at(spark, out)).finish()


STREAM_AD_EXPOSURE_SQL = f"""{MAIN_LOG_CTE}
    SELECT adid, count(*) AS row_count,
           {each("count(DISTINCT $) AS $_adid_nunique", EXPOSURE_COLUMNS)}
    FROM base GROUP BY adid"""


def stream_feature_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrich a stream of scoring rows using lookup tables built from the labelled logs."""
    folder = Folder.at(spark, out)
    Enricher.fit(read_labelled_logs(spark, data_dir), folder / "lookups")
    stream_df = stream_table(spark, data_dir, "score_impressions")
    return jobs.enrich_stream(
        stream_df, folder / "lookups", folder / "enriched"
    ).finish()


STREAM_FEATURE_LOOKUP_SQL = f"""{LABELLED_LOGS_CTE}
    SELECT instance_id, model_code, coalesce(ad_rows, 0) AS adid_count_num, slot_rate
    FROM (SELECT coalesce(COLUMNS('instance_id|model|adid|inner_slot_id'), '-1')
          FROM score_impressions)
    LEFT JOIN (SELECT model, row_number() OVER (ORDER BY model) - 1 AS model_code
               FROM base GROUP BY model) USING (model)
    LEFT JOIN (SELECT adid, count(*) AS ad_rows FROM base GROUP BY adid) USING (adid)
    LEFT JOIN (SELECT inner_slot_id, sum(click) / (count(*) + 1000) AS slot_rate
               FROM base WHERE click >= 0 GROUP BY inner_slot_id) USING (inner_slot_id)"""


def stream_scoring(
    spark: SparkSession, data_dir: str, out: str | None = None, **limits: int
) -> DataFrame:
    """Train and save a model on ``early_impressions``, then score the impression stream."""
    folder = Folder.at(spark, out)
    history_df = read_table(spark, data_dir, "early_impressions")
    Scorer.fit(history_df, folder / "scorer", trees(STANDARD_TREES, limits))
    stream_df = stream_table(spark, data_dir, "impressions")
    return jobs.score_stream(stream_df, folder / "scorer", folder / "scores").finish()
