from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickloom.functions.labels import label_or_sentinel, is_labelled, row_log_loss
from clickloom.functions.quoting import identifier, text_literal
from clickloom.functions.text import (
    code_level,
    field_count,
    first_matching_rule,
    tokens,
)
from clickloom.functions.times import (
    band_flags,
    day_of_month,
    epoch_day,
    hour_of_day,
    unwrap_day,
)
from clickloom.plans.base_table import BRAND_RULES
from clickloom.plans.blocks import HOUR_BANDS
from tests.made_up import JULY_27


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def test_days_and_hours_use_given_time_zone(evaluate):
    timestamps = [JULY_27 - 1, JULY_27, -1]
    assert evaluate(hour_of_day("x"), "bigint", timestamps) == [23, 0, 23]
    assert evaluate(day_of_month("x"), "bigint", timestamps) == [26, 27, 31]
    assert evaluate(epoch_day("x"), "bigint", timestamps) == [20295, 20296, -1]
    assert evaluate(hour_of_day("x", "Asia/Shanghai"), "bigint", timestamps) == [
        7,
        8,
        7,
    ]
    assert evaluate(day_of_month("x", "Asia/Shanghai"), "bigint", timestamps) == [
        27,
        27,
        1,
    ]


def test_out_of_range_timestamps_do_not_raise(evaluate):
    days = evaluate(day_of_month("x"), "bigint", [2**63 - 1, -(2**63)])
    assert all(1 <= day <= 31 for day in days)


def test_unwrapped_days_increase_across_month_boundary(evaluate):
    assert evaluate(unwrap_day(F.col("x")), "int", [27, 31, 1, 3]) == [27, 31, 32, 34]


def test_noon_falls_in_two_bands(evaluate):
    flags = F.concat(*band_flags(F.col("x"), HOUR_BANDS, "band_").values())
    assert evaluate(flags, "int", [3, 12, 20]) == ["10000", "00110", "00001"]


def test_missing_code_level_is_null(evaluate):
    codes = ["10_20", "10", "10_", "1_2_3", None]
    assert evaluate(code_level("x", 1), "string", codes) == ["20", None, "", "2", None]


def test_fields_and_tokens_split_differently(evaluate):
    texts = ["AG_21,-1,x,3004,ag_21", "a-bc,", "Égal 標籤", "", None]
    assert evaluate(field_count("x"), "string", texts) == [5, 2, 1, 1, 1]
    expected = [["ag_21", "3004", "ag_21"], ["bc"], ["égal", "標籤"], [], []]
    assert evaluate(tokens("x"), "string", texts) == expected


def test_brand_normalization_follows_rule_order_and_is_idempotent(evaluate):
    brand_expr = first_matching_rule("x", BRAND_RULES)
    brands = evaluate(
        brand_expr, "string", ["iPhone8", "OPPO vivo", "oppo", "Lenovo iPad", None]
    )
    assert brands == ["APPLE", "vivo", "oppo", "Lenovo", None]
    assert evaluate(brand_expr, "string", brands) == brands


def test_only_zero_and_one_are_valid_labels(evaluate):
    labels = [0, 1, -1, 2, None]
    assert evaluate(is_labelled("x"), "int", labels) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert evaluate(label_or_sentinel("x"), "int", labels) == [0, 1, -1, -1, -1]


def test_log_loss_is_finite_for_extreme_scores_and_null_for_invalid_inputs(spark):
    rows = [(1, 0.0), (0, 1.0), (1, None), (1, float("nan")), (-1, 0.5)]
    loss_df = spark.createDataFrame(rows, "y int, p double").select(
        row_log_loss("y", "p")
    )
    assert [loss for (loss,) in loss_df.collect()] == [pytest.approx(34.538776)] * 2 + [
        None
    ] * 3


@pytest.mark.parametrize("text", ["it's", "back\\slash", "a`b.c", "${env:HOME}"])
def test_quoting_preserves_special_characters(spark, text):
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text
    name = text.replace("$", "")
    assert spark.range(1).toDF(name).selectExpr(identifier(name)).columns == [name]
