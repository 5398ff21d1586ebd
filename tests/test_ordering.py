from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickloom.operators.ordering import add_row_numbers, attach_running_totals
from tests.support import assert_rows

SCHEMA = "grp string, value int, weight int"


def _rows() -> list[tuple]:
    rng = random.Random(3)
    values = rng.sample(range(-5000, 5000), 900)
    rows = [(rng.choice("aaaaaabcd"), value, rng.randrange(4)) for value in values]
    return [*rows, ("e", 9999, 1)]


def test_row_numbers_are_consecutive_across_partitions(spark, either_size):
    df = spark.createDataFrame(_rows(), SCHEMA)
    numbered, row_count = add_row_numbers(df, [F.desc("value")], "place")
    sorted_rows = sorted(_rows(), key=lambda row: -row[1])
    assert row_count == len(sorted_rows)
    assert_rows(
        numbered, [(*row, row_number) for row_number, row in enumerate(sorted_rows)]
    )


def test_row_numbers_restart_in_each_group(spark, either_size):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    numbered = add_row_numbers(df, ["value"], "place", within="grp").rows
    assert_rows(
        numbered,
        [(*row, sum(r[0] == row[0] and r < row for r in rows)) for row in rows],
    )


def test_large_group_is_sorted_across_multiple_partitions(spark, as_if_large):
    df = spark.range(40_000).selectExpr("'only' AS grp", "xxhash64(id) AS value")
    numbered = add_row_numbers(df, ["value"], "place", within="grp").rows
    assert (
        numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )


def test_running_totals_accumulate_across_partitions(spark, either_size):
    rows, expected = _rows(), []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        expected.append(
            (*row, sum(r[2] for r in group if r < row), sum(r[2] for r in group))
        )
    totals = attach_running_totals(
        spark.createDataFrame(rows, SCHEMA), ["grp"], ["value"], "weight"
    )
    assert_rows(
        totals.select("grp", "value", "weight", "weight_before", "weight_total"),
        expected,
    )
