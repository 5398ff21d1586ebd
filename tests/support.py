"""Shared test helpers, assertions and plain-Python reference metrics."""

from __future__ import annotations

import csv
import math
import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources.scratch import get_checkpoint_folder
from clickloom.sources.tables import SCHEMAS

SINGLE_PARTITION_WINDOW_PATTERN = r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Like ``createDataFrame(rows, ddl)``, but no Python worker is needed to read the table."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.table(list(zip(*rows)) or [[]] * len(schema), schema=schema)
    )


def tuples(rows: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in rows.toArrow().columns)))


def assert_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with floats equal to nine digits."""
    actual, expected = (
        tuples(t) if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(rows: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert rows.columns == columns
    assert_rows(rows, expected)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def read_csv_folder(path: str) -> list[dict[str, str]]:
    part_files = sorted(Path(path.removeprefix("file:")).glob("*.csv"))
    return [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def mean_log_loss(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return float(
        -np.log(np.maximum(np.where(labels == 1, scores, 1 - scores), 1e-15)).mean()
    )


def assert_predictive(labels, scores) -> None:
    """Assert that holdout AUC is good without suggesting leakage, and log loss beats a constant."""
    assert 0.65 <= pairwise_auc(labels, scores) <= 0.95
    assert mean_log_loss(labels, scores) < mean_log_loss(labels, np.mean(labels))


def scratch_files(spark: SparkSession) -> set[Path]:
    return _files(get_checkpoint_folder(spark).removeprefix("file:"))


def shuffle_files(
    spark: SparkSession, once_down_to: set[Path] | None = None
) -> set[Path]:
    """Return a local session's shuffle files, optionally waiting for Spark's background cleanup."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    for _ in range(50):
        files = {
            file
            for folder in local_dirs
            for file in _files(folder)
            if "shuffle" in file.name
        }
        if once_down_to is None or files <= once_down_to:
            break
        time.sleep(0.1)
    return files


def _files(folder: str) -> set[Path]:
    return {parent / name for parent, _, names in Path(folder).walk() for name in names}
