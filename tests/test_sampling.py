from __future__ import annotations

from collections import Counter

import pytest

from clickloom.operators.sampling import attach_folds, attach_holdout, stratified_folds
from clickloom.queries import evaluation
from tests.support import assert_rows, run_sql, tuples

LABELLED_IDS_SQL = (
    "SELECT DISTINCT instance_id, click FROM impressions WHERE click IN (0, 1)"
)


def test_holdout_approximates_target_fraction_per_class(spark, medium_dir):
    split = tuples(evaluation.holdout_split(spark, medium_dir))
    assert_rows([row[:2] for row in split], run_sql(medium_dir, LABELLED_IDS_SQL)[1])
    for label in (0, 1):
        sizes = Counter(row_set for _, click, row_set in split if click == label)
        assert set(sizes) == {"train", "valid"}
        assert abs(sizes["valid"] - 0.15 * sizes.total()) <= 1.6 * sizes.total() ** 0.5


def test_fold_sizes_differ_by_at_most_one_per_class(spark, awkward_dir, either_size):
    folds = tuples(evaluation.stratified_folds(spark, awkward_dir))
    assert_rows([row[:2] for row in folds], run_sql(awkward_dir, LABELLED_IDS_SQL)[1])
    for label in (0, 1):
        sizes = Counter(fold for _, click, fold in folds if click == label)
        assert (
            sorted(sizes) == [0, 1, 2, 3, 4]
            and max(sizes.values()) - min(sizes.values()) <= 1
        )


def test_splits_depend_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(500).selectExpr("id", "int(id % 4 = 0) AS y")
    shuffled = df.orderBy(df.id.desc()).repartition(3)
    folds = stratified_folds(df, "id", "y", 5, {"first": 1, "second": 2})
    assert_rows(
        stratified_folds(shuffled, "id", "y", 5, {"second": 2}), folds.drop("first")
    )
    assert 350 < folds.filter("first != second").count() < 450
    assert_rows(
        attach_holdout(shuffled, "id", "y", 1), attach_holdout(df, "id", "y", 1)
    )
    assert tuples(attach_holdout(df, "id", "y", 1)) != tuples(
        attach_holdout(df, "id", "y", 2)
    )


def test_rows_with_same_id_share_fold_even_if_labels_differ(spark):
    rows = [(key, label) for key in range(20) for label in (0, 1, 1, -1)]
    df = spark.createDataFrame(rows, "id int, y int")
    assignments = tuples(attach_folds(df, "id", "y", 4, {"fold": 9}))
    assert len(assignments) == 80
    assert all((fold is None) == (label == -1) for _, label, fold in assignments)
    assert len({(key, fold) for key, _, fold in assignments if fold is not None}) == 20


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError):
        stratified_folds(spark.range(1), "id", "id", 1, {"fold": 1})
    with pytest.raises(ValueError):
        attach_holdout(spark.range(1), "id", "id", valid_share=1)
