"""Test the scans, joins and shuffles in physical plans, which determine how queries scale."""

from __future__ import annotations

import re

import pytest

from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.plans.features import load_features
from clickloom.queries import (
    encoding,
    evaluation,
    preparation,
    rates,
    sparse,
    statistics,
)
from clickloom.queries.features import materialize_features
from clickloom.queries.ingestion import log_validation_report
from clickloom.session import BROADCAST_BUDGET, map_concurrently
from tests.support import SINGLE_PARTITION_WINDOW_PATTERN, physical_plan

SHUFFLE = r"(?<!Broadcast)(?<!Reused)Exchange "


@pytest.mark.parametrize("query", [preparation.preprocess, preparation.hour_bands])
def test_preprocessing_runs_in_single_pass(spark, small_dir, pinned_plans, query):
    assert not re.search(SHUFFLE, physical_plan(query(spark, small_dir)))
    assert not pinned_plans


@pytest.mark.parametrize(
    "query",
    [
        statistics.group_median,
        statistics.exposure_features,
        encoding.encode_lexical,
        rates.expanding_rate,
        sparse.token_presence,
    ],
)
def test_no_shuffle_when_lookups_fit_broadcast_budget(spark, small_dir, query):
    assert not re.search(SHUFFLE, physical_plan(query(spark, small_dir)))


def test_frequency_features_use_single_shuffle(spark, small_dir, pinned_plans):
    statistics.frequency_features(spark, small_dir)
    [plan] = pinned_plans
    assert len(re.findall(SHUFFLE, plan)) == 1 and "partial_count" in plan


def test_large_encoding_dictionaries_share_joins(spark, small_dir, as_if_large):
    assert physical_plan(encoding.encode_lexical(spark, small_dir)).count("Join") == 2


def test_materialized_features_are_joined_without_shuffle(spark, small_dir):
    plan = physical_plan(load_features(materialize_features(spark, small_dir)).rows)
    assert plan.count("SortMergeJoin") == 5 and "Exchange" not in plan
    assert not spark.catalog.listTables(pattern="clickloom*")


def test_large_feature_crosses_use_integer_join_keys(spark, small_dir, as_if_large):
    plan = physical_plan(encoding.cross_features(spark, small_dir))
    assert plan.count("Join") == 2 and "_pair" in plan
    assert "string" not in plan and "concat" not in plan


def test_header_detection_does_not_sort(spark, small_dir, pinned_plans):
    log_validation_report(spark, small_dir)
    assert pinned_plans and not any("Sort" in plan for plan in pinned_plans)


def test_broadcast_budget_is_shared_across_lookups_and_concurrent_steps(spark):
    megabyte, df = 2**20, spark.range(4)
    lookups = [
        Lookup(df.selectExpr("id", f"id AS v{n}"), ["id"], 9 * megabyte)
        for n in range(8)
    ]

    def count_broadcast_joins(_=None) -> int:
        return physical_plan(attach_lookups(df, *lookups)).count("BroadcastHashJoin")

    assert count_broadcast_joins() == 8
    spark.conf.set(BROADCAST_BUDGET, "60m")
    try:
        assert count_broadcast_joins() == 6
        assert map_concurrently(spark, count_broadcast_joins, range(3)) == [2, 2, 2]
    finally:
        spark.conf.unset(BROADCAST_BUDGET)


def test_scans_prune_unused_columns(spark, small_dir, pinned_plans):
    join_plan = physical_plan(statistics.group_count(spark, small_dir))
    assert "ReadSchema: struct<adid:bigint,f_channel:string>" in pinned_plans[0]
    assert "ReadSchema: struct<instance_id:bigint,adid:bigint>" in join_plan


def test_label_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "PushedFilters: []" not in physical_plan(
        evaluation.holdout_split(spark, small_dir)
    )


def test_pattern_detects_single_partition_window(spark):
    ranked = spark.range(0, 8, 1, 2).selectExpr("row_number() OVER (ORDER BY id)")
    assert re.search(SINGLE_PARTITION_WINDOW_PATTERN, physical_plan(ranked))
