from __future__ import annotations

import datetime

import pytest

from clickloom.operators import encoding
from tests.support import assert_rows


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        list(enumerate([9, 10, 2, 9, None])), "seen int, x int"
    )


@pytest.mark.parametrize(
    ("fit", "codes"),
    [
        (encoding.fit_sorted, [1, 2, 0, 1, None]),
        (encoding.fit_lexical, [2, 0, 1, 2, None]),
        (
            lambda df, columns: encoding.fit_first_seen_dictionary(
                df, columns, ["seen"]
            ),
            [0, 1, 2, 0, None],
        ),
    ],
    ids=["sorted", "lexical", "first_seen"],
)
def test_codes_are_independent_of_row_order_and_partitioning(
    rows, either_size, fit, codes
):
    for input_df in (rows, rows.orderBy(rows.seen.desc()).coalesce(1)):
        assert_rows(
            encoding.encode(rows, fit(input_df, ["x"]), ["x"]), list(enumerate(codes))
        )


def test_sorted_encoding_uses_natural_order_of_each_type(spark):
    early = datetime.date(999, 1, 1)
    late = datetime.date(2025, 1, 1)
    df = spark.createDataFrame(
        [(1e10, late, True, "𠮷"), (2.5, early, False, "￮")], list("abcd")
    )
    encoded_df = encoding.encode(df, encoding.fit_sorted(df, df.columns), df.columns)
    assert_rows(encoded_df, [(0, 0, 0, 0), (1, 1, 1, 1)])


def test_saved_dictionary_encodes_new_rows(spark, rows, out):
    dictionary = out.table("dictionary", lambda: encoding.fit_sorted(rows, ["x"]))
    new_df = spark.createDataFrame([(10,), (11,)], "x bigint")
    assert_rows(encoding.encode(new_df, dictionary, ["x"]), [(2,), (None,)])


def test_feature_crosses_collide_only_if_concatenated_values_match(spark):
    df = spark.createDataFrame(
        [("a_b", "c"), ("a", "b_c"), ("a", None)], "l string, r string"
    )
    assert_rows(
        encoding.attach_crosses(df, ["l"], ["r"]).select("l_r"), [(0,), (0,), (None,)]
    )
    pipe_separated_df = encoding.attach_crosses(df, ["l"], ["r"], "|")
    assert_rows(pipe_separated_df.select("l_r"), [(0,), (1,), (None,)])


def test_dummy_columns_replace_source_column(rows):
    wide_df, dummy_names = encoding.dummy_columns(rows, "x")
    assert dummy_names == ["x_2", "x_9", "x_10"] and wide_df.columns == [
        "seen",
        *dummy_names,
    ]
    assert_rows(
        wide_df, [(0, 0, 1, 0), (1, 0, 0, 1), (2, 1, 0, 0), (3, 0, 1, 0), (4, 0, 0, 0)]
    )


def test_exceeding_dummy_column_limit_raises_instead_of_truncating(rows, monkeypatch):
    monkeypatch.setattr(encoding, "MOST_DUMMY_COLUMNS", 2)
    with pytest.raises(ValueError, match="too many"):
        encoding.dummy_columns(rows, "x")
