from __future__ import annotations

import random
import statistics

import pytest

from clickloom.operators.statistics import (
    Statistic,
    attach_group_statistics,
    attach_history_statistics,
    compute_group_statistics,
)
from tests.support import assert_rows, tuples

KINDS = ("count", "nunique", "sum", "mean", "median", "min", "max", "var", "std")
ALL = [Statistic(kind, "x") for kind in KINDS]
ROWS = [
    ("a", 1.0),
    ("a", 1.0),
    ("a", 4.0),
    ("a", 6.0),
    ("a", float("nan")),
    ("b", 5.0),
    ("c", None),
    (None, 9.0),
]
EXPECTED = {
    "a": (4, 3, 12.0, 3.0, 2.5, 1.0, 6.0, 6.0, 6**0.5),
    "b": (1, 1, 5.0, 5.0, 5.0, 5.0, 5.0, None, None),
    "c": (0, 0, 0.0, None, None, None, None, None, None),
}


def test_attaches_group_statistics_to_each_row(spark, either_size):
    df = spark.createDataFrame(ROWS, "k string, x double")
    enriched = attach_group_statistics(df, ["k"], *ALL)
    assert_rows(
        enriched.drop("x"), [(key, *EXPECTED.get(key, [None] * 9)) for key, _ in ROWS]
    )


def test_rows_without_history_get_zero_counts_and_preserve_input_nulls(spark):
    keys = ["a", "b", "c", "new", None]
    df = spark.createDataFrame([(key, None) for key in keys], "k string, own int")
    history = spark.createDataFrame(ROWS, "k string, x double")
    enriched = attach_history_statistics(df, history, ["k"], *ALL, prefix="past_")
    assert enriched.columns == ["k", "own", *[f"past_x_k_{kind}" for kind in KINDS]]
    assert_rows(
        enriched, [(key, None, *EXPECTED.get(key, EXPECTED["c"])) for key in keys]
    )


def test_medians_are_exact_for_groups_spanning_partitions(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        key: [rng.randrange(500) for _ in range(key)]
        for key in [*range(1, 12), 3000, 3001]
    }
    df = spark.createDataFrame(
        [(k, x) for k, xs in groups.items() for x in xs], "k int, x int"
    )
    medians = compute_group_statistics(df, ["k"], Statistic("median", "x"))
    assert_rows(
        medians, [(key, float(statistics.median(xs))) for key, xs in groups.items()]
    )


def test_std_is_exactly_zero_for_identical_large_values(spark):
    df = spark.range(0, 4000, 1, 7).selectExpr(
        "id % 97 AS k", "1753574400123 + id % 97 AS x"
    )
    assert {
        std
        for _, std in tuples(compute_group_statistics(df, ["k"], Statistic("std", "x")))
    } == {0.0}


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="mode"):
        Statistic("mode", "x")
