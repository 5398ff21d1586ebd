from __future__ import annotations

import math

import pytest
from clickloom.queries import profiles
from clickloom.queries.common import ALL_LOGS_CTE, each
from clickloom.sources.tables import read_table
from tests.support import run_sql, tuples


def _assert_auc_close(estimated_df, exact_df) -> None:
    for actual, expected in zip(
        sorted(tuples(estimated_df)), sorted(tuples(exact_df)), strict=True
    ):
        assert actual[:-1] == expected[:-1] and abs(actual[-1] - expected[-1]) <= 0.0014


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_estimated_cardinalities_are_within_five_percent(spark, data_dir):
    sql_template = """
        SELECT coalesce(source_log, 'all'), '$', count(*),
               count(DISTINCT coalesce($::VARCHAR, '-1'))
        FROM logs GROUP BY ROLLUP (source_log)"""
    sql = ALL_LOGS_CTE + each(
        sql_template, ["instance_id", *profiles.ATTRIBUTE_COLUMNS], " UNION ALL "
    )
    estimates = sorted(tuples(profiles.approx_cardinality_profile(spark, data_dir)))
    for actual, expected in zip(
        estimates, sorted(run_sql(data_dir, sql)[1]), strict=True
    ):
        assert (
            actual[:3] == expected[:3]
            and abs(actual[3] - expected[3]) <= 0.05 * expected[3]
        )


def test_estimated_reach_is_within_ten_percent(spark, data_dir):
    count_exprs = each("count(DISTINCT $)", profiles.REACH_COLUMNS)
    sql = f"{ALL_LOGS_CTE} SELECT adid, count(*), {count_exprs} FROM base GROUP BY adid"
    _, exact_counts = run_sql(data_dir, sql)
    estimates = sorted(tuples(profiles.approx_exposure(spark, data_dir)))
    for actual, expected in zip(estimates, sorted(exact_counts), strict=True):
        assert actual[:2] == expected[:2] and actual == pytest.approx(expected, rel=0.1)


def test_estimated_medians_are_within_rank_tolerance(spark, data_dir):
    sql = (
        "SELECT adid, list(time) FROM impressions WHERE adid IS NOT NULL GROUP BY adid"
    )
    times_by_ad = dict(run_sql(data_dir, sql)[1])
    estimates = tuples(profiles.approx_group_median(spark, data_dir))
    assert {ad: count for ad, count, _ in estimates} == {
        ad: len(times_by_ad[ad]) for ad in times_by_ad
    }
    for ad, count, median in estimates:
        side_counts = sum(t < median for t in times_by_ad[ad]), sum(
            t > median for t in times_by_ad[ad]
        )
        assert max(side_counts) <= math.ceil(0.51 * count)


def test_only_constant_columns_are_dropped(spark, awkward_dir):
    remaining_columns = profiles.drop_constant_columns(spark, awkward_dir).columns
    assert set(profiles.ATTRIBUTE_COLUMNS) - set(remaining_columns) == {
        "creative_is_js",
        "creative_is_voicead",
    }
