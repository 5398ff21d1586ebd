from __future__ import annotations

from clickloom.operators.cleaning import union_logs, fill_missing, split_labelled
from clickloom.plans.base_table import save_split
from tests.support import assert_rows


def test_unions_logs_by_column_name(spark):
    first_df = spark.createDataFrame([(1, "a", 0)], "id int, text string, click int")
    second_df = spark.createDataFrame([("b", 2)], "text string, id int")
    union_df = union_logs({"first": first_df, "second": second_df})
    assert_rows(union_df, [(1, "a", 0, "first", 0), (2, "b", None, "second", 1)])


def test_fill_missing_handles_each_type_and_preserves_existing_values(spark):
    rows = [(None, float("nan"), None, None), (2**62 + 1, 0.5, True, "")]
    filled_df = fill_missing(
        spark.createDataFrame(rows, "n bigint, x double, flag boolean, s string")
    )
    assert_rows(filled_df, [(-1, -1.0, -1, "-1"), (2**62 + 1, 0.5, 1, "")])


def test_split_assigns_each_row_to_exactly_one_set(spark, out):
    df = spark.createDataFrame(
        list(enumerate([0, 1, None, -1, 2])), "id int, click int"
    )
    labelled_df, unlabelled_df = split_labelled(df, "click")
    assert_rows(labelled_df, [(0, 0), (1, 1)])
    assert_rows(unlabelled_df, [(2, None), (3, -1), (4, 2)])

    save_split(out, "logs", df)
    assert_rows(spark.read.parquet(f"{out.path}/logs/row_set=train"), labelled_df)
    assert_rows(
        spark.read.parquet(f"{out.path}/logs/row_set=score"),
        [(2, -1), (3, -1), (4, -1)],
    )
