from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickloom.operators import categories
from clickloom.operators.lookups import (
    Lookup,
    attach_lookups,
    combine_blocks,
    validate_matching_keys,
)
from clickloom.operators.statistics import attach_frequencies
from clickloom.session import get_broadcast_threshold
from tests.support import assert_rows, physical_plan, settings


def test_lookup_join_preserves_each_row_exactly_once(spark, either_size):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (2, None), (2**40, "a")]
    entries = [(1, "a", 10), (None, "a", 20), (2, None, 30)]
    lookup = Lookup.build(
        spark.createDataFrame(entries, "k int, s string, v int"), ["k", "s"]
    )
    joined_df = attach_lookups(
        spark.createDataFrame(rows, "k bigint, s string"), lookup
    )
    assert joined_df.columns == ["k", "s", "v"]
    assert_rows(joined_df, [(*row, 10 if row == (1, "a") else None) for row in rows])


def test_measured_lookup_size_determines_join_strategy(spark):
    df = spark.range(100)
    narrow_lookup = Lookup.build(df.selectExpr("id", "'x' AS text"), ["id"])
    wide_lookup = Lookup.build(df.selectExpr("id", "repeat('x', 5000) AS text"), ["id"])
    array_lookup = Lookup.build(
        df.selectExpr("id", "sequence(1, 1000) AS items"), ["id"]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin" in physical_plan(attach_lookups(df, narrow_lookup))
        assert "Broadcast" not in physical_plan(
            attach_lookups(df, wide_lookup, array_lookup)
        )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large, hot_key):
    df = spark.range(0, 60_000, 1, 32).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id) AS key"
    )
    lookup = Lookup.build(
        spark.range(60_000).selectExpr("id AS key", "id + 1 AS next"), ["key"]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = attach_lookups(df, lookup)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert joined_df.filter("NOT next <=> key + 1").count() == 0
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 6_000


def test_only_high_cardinality_column_uses_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(categories, "RESCAN_LIMIT", 0)
    df = spark.range(3000).selectExpr("id", "id % 2 AS few")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        frequencies_df = attach_frequencies(df, ["id", "few"])
        plan = physical_plan(frequencies_df)
        assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (1, 1)
        assert_rows(frequencies_df, [(n, n % 2, 1, 1500) for n in range(3000)])


def test_rejects_column_name_collision(spark):
    df = spark.range(1).selectExpr("id", "1 AS v")
    with pytest.raises(ValueError, match="clash"):
        attach_lookups(df, Lookup.build(df, ["id"]))


def test_blocks_are_joined_by_key_and_checked_for_coverage(spark):
    left_df = spark.range(5).selectExpr("id", "id * 2 AS a")
    right_df = spark.range(4, -1, -1).selectExpr("id", "id * 3 AS b")
    validate_matching_keys({"left": left_df, "right": right_df}, ["id"])
    assert_rows(
        combine_blocks([left_df, right_df], ["id"]),
        [(n, 2 * n, 3 * n) for n in range(5)],
    )
    for invalid_df in (
        right_df.filter("id > 0"),
        right_df.union(right_df),
        spark.range(1, 6),
    ):
        with pytest.raises(ValueError, match="broken"):
            validate_matching_keys({"left": left_df, "broken": invalid_df}, ["id"])


@pytest.mark.parametrize(
    ("text", "size"), [("-1", -1), ("512", 512), ("2b", 2), ("10MB", 10 << 20)]
)
def test_parses_broadcast_threshold_units(spark, text, size):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_broadcast_threshold(spark) == size


def test_keys_with_ambiguous_string_casts_match_exactly_once(spark, either_size):
    # 0.0 and -0.0 are numerically equal, and this hour repeats in the session time zone (DST).
    df = spark.range(2).selectExpr(
        "IF(id = 0, 0D, double('-0.0')) AS category",
        "timestamp_seconds(1743859800 + 3600 * id) AS shown",
    )
    frequencies_df = attach_frequencies(df, df.columns).drop(*df.columns)
    assert frequencies_df.count() == frequencies_df.dropna().count() == 2
