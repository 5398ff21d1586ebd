"""Batch and streaming readers for the standard tables, each stored as ``{name}.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clickloom.schema import (
    FOLD_SCORE_SCHEMA,
    HOLDOUT_SCORE_SCHEMA,
    IMPRESSION_SCHEMA,
    LINE_SCHEMA,
)

LABELLED_LOGS = ("early_impressions", "impressions")
ALL_LOGS = (*LABELLED_LOGS, "score_impressions")

SCHEMAS = {
    **dict.fromkeys(ALL_LOGS, IMPRESSION_SCHEMA),
    "log_lines": LINE_SCHEMA,
    "past_holdout_scores": HOLDOUT_SCORE_SCHEMA,
    "past_fold_scores": FOLD_SCORE_SCHEMA,
}

FILES_PER_BATCH = 5000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns resolve by name; missing ones are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_logs(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ALL_LOGS
) -> dict[str, DataFrame]:
    """Return impression logs keyed by name, in arrival order by default."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet impression files under ``path`` as a stream."""
    return rate_limited_stream_reader(spark).schema(IMPRESSION_SCHEMA).parquet(path)


def rate_limited_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that caps files per micro-batch to limit reprocessing after a restart."""
    return spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return (
        rate_limited_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
