from __future__ import annotations

import random
from collections import Counter

import pytest

from clickloom.operators.cooccurrence import (
    attach_cooccurring_items,
    attach_selected_items,
)
from clickloom.operators.selection import (
    attach_chi2,
    select_top_percent,
    select_top_features,
)
from clickloom.operators.sparse import VectorSegment, concat_segments, one_hot_encode
from clickloom.operators.tokens import (
    attach_token_counts,
    build_vocabulary,
    find_frequent_tokens,
)
from tests.support import assert_rows


def test_one_hot_encode_maps_each_index_to_column_and_value(spark):
    df = spark.createDataFrame([(10, "b"), (2, None), (2, "a")], "n int, s string")
    encoded = one_hot_encode(df, ["n", "s"])
    assert encoded.width == 4
    assert_rows(
        encoded.features, [(0, "n", "2"), (1, "n", "10"), (2, "s", "a"), (3, "s", "b")]
    )
    assert_rows(encoded.rows, [(10, "b", [1, 3]), (2, None, [0]), (2, "a", [0, 2])])


def test_concat_segments_offsets_indices_and_omits_zeros(spark):
    schema = "a int, b double, c int, places array<int>, times array<int>"
    df = spark.createDataFrame([(0, -1.0, None, [0, 2], [3, 1])], schema)
    segments = [
        VectorSegment.sparse(4, "places"),
        VectorSegment.numeric(["a", "b", "c"]),
        VectorSegment.sparse(4, "places", "times"),
    ]
    matrix = concat_segments(df, segments).drop(*df.columns)
    assert_rows(matrix, [(11, [0, 2, 5, 7, 9], [1.0, 1.0, -1.0, 3.0, 1.0])])


def test_vocabulary_is_filtered_by_document_frequency(spark, either_size):
    long_text = "filler," * 3000 + "bc"
    texts = ["AG_21,-1,x,3004,ag_21,3004", "a-bc,ag_21", long_text, "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    vocabulary, size = build_vocabulary(find_frequent_tokens(df, "text", min_rows=2))
    assert size == 2
    assert_rows(
        attach_token_counts(df, "text", vocabulary).drop("text"),
        [(0, [0], [2]), (1, [0, 1], [1, 1]), (2, [1], [1]), (3, [], []), (4, [], [])],
    )


def test_chi2_uses_counts_and_is_null_for_no_labels_or_single_class(spark):
    candidates = spark.createDataFrame(
        [(5, 4), (2, 2), (0, 0)], "labelled_rows int, clicks int"
    )
    assert_rows(attach_chi2(candidates, 0.5), [(5, 4, 1.8), (2, 2, 2.0), (0, 0, None)])
    assert_rows(attach_chi2(candidates, 1.0).select("chi2"), [(None,)] * 3)


def test_tie_break_prefers_last_for_top_k_and_first_for_top_percent(spark):
    scores = [None, 1.0, 1.0000001, 0.9999999, 5.0]
    scored = spark.createDataFrame(list(enumerate(scores)), "place int, chi2 double")
    assert_rows(select_top_features(scored, 2, ["place"]).select("place"), [(3,), (4,)])
    assert_rows(select_top_percent(scored, 59, ["place"]).select("place"), [(1,), (4,)])


def test_cooccurring_items_exclude_current_item(spark):
    cases = [
        ("u1", 10, [20]),
        ("u1", 10, [20]),
        ("u1", 20, [10]),
        ("u1", None, [10, 20]),
        ("u2", 10, []),
        (None, 30, []),
    ]
    df = spark.createDataFrame([row[:2] for row in cases], "g string, item int")
    assert_rows(attach_cooccurring_items(df, "g", "item", "others"), cases)


@pytest.mark.parametrize("keep_all_up_to", [8, 100])
def test_item_selection_matches_brute_force_reference(spark, keep_all_up_to):
    rng = random.Random(11)
    choices = ([None, 0, 0, 0, *range(12)], [None, *range(25)], [0, 1, -1])
    rows = [tuple(map(rng.choice, choices)) for _ in range(200)]
    item_sets = [
        {item for group, item, _ in rows if group == key and group is not None}
        - {row_item, None}
        for key, row_item, _ in rows
    ]
    counts = {label: Counter() for label in (0, 1, -1)}
    for row, items in zip(rows, item_sets):
        counts[row[2]].update(items)
    label_counts = Counter(row[2] for row in rows)
    ctr = label_counts[1] / (label_counts[0] + label_counts[1])

    def sort_key(item):
        total = counts[0][item] + counts[1][item]
        chi2 = (counts[1][item] - total * ctr) ** 2 / (total * ctr * (1 - ctr))
        return round(chi2, 6), str(item)

    expected = [
        item
        for item, count in (counts[0] + counts[1] + counts[-1]).items()
        if count >= 70
    ]
    assert 8 < len(expected) < 25
    if len(expected) > keep_all_up_to:
        expected = sorted(expected, key=sort_key)[-5:]

    df = spark.createDataFrame(rows, "g int, item int, y int")
    result, selected_items = attach_selected_items(
        df,
        "g",
        "item",
        "y",
        "others",
        min_rows=70,
        keep_all_up_to=keep_all_up_to,
        keep_best=5,
    )
    assert selected_items == sorted(expected)
    assert_rows(
        result,
        [(*row, sorted(items & set(expected))) for row, items in zip(rows, item_sets)],
    )
