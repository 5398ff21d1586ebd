from __future__ import annotations

import numpy as np
import pytest

from clickloom.llm.coarse_vectors import may_reach_similarity, sketch
from clickloom.llm.pivot_index import PivotIndex, link_embeddings, normalize_vectors
from tests.llm.brute_force import smallest_reachable
from tests.llm.prose import with_conflicting_columns
from tests.support import assert_rows, table, tuples

SCHEMA = "vec_id long, embedding array<double>"


def _rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _found_and_expected_pairs(
    spark, vectors: np.ndarray, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    linked_df = link_embeddings(
        table(spark, list(enumerate(vectors.tolist())), SCHEMA), index
    )
    expected_pairs = vectors @ vectors.T >= 0.9
    np.fill_diagonal(expected_pairs, False)
    return np.array(sorted(tuples(linked_df))), expected_pairs


@pytest.mark.parametrize("dimension", [6, 64])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimension):
    rng = np.random.default_rng(5)
    base = normalize_vectors(rng.normal(size=(900, dimension)))
    above = _rotate_vectors(base[:600], 0.901, rng)
    below = _rotate_vectors(base[600:], 0.899, rng)
    vectors = np.vstack([base, above, below])
    actual, expected_pairs = _found_and_expected_pairs(spark, vectors, PivotIndex())
    assert (actual[:, 1] <= expected_pairs.sum(axis=1)).all()
    assert actual[:, 1].sum() >= 0.95 * expected_pairs.sum()


@pytest.mark.parametrize("dimension", [2, 3, 64, 767])
@pytest.mark.parametrize("power", [1, 5])
def test_sketches_never_prune_pairs_at_threshold(dimension, power):
    rng = np.random.default_rng(7)
    left = np.array([0])
    right = np.array([1])
    base = normalize_vectors(rng.normal(size=(500, dimension)) ** power)
    pairs = zip(sketch(base), sketch(_rotate_vectors(base, 0.9, rng)))
    assert all(
        may_reach_similarity(pair, dimension, left, right, 0.9).all() for pair in pairs
    )


def test_sketches_prune_unrelated_vectors():
    sketches = sketch(
        normalize_vectors(np.random.default_rng(8).normal(size=(300, 64)))
    )
    assert {len(vector_sketch) for vector_sketch in sketches} == {33}
    assert (
        may_reach_similarity(sketches, 64, np.arange(300), np.arange(300), 0.9)
        == np.eye(300)
    ).all()


def test_skewed_groups_of_near_and_exact_duplicates_are_counted_exactly(
    spark, as_if_large
):
    rng = np.random.default_rng(6)
    base = normalize_vectors(rng.normal(size=(40, 16)))
    near_duplicates = [
        _rotate_vectors(base[[0] * 150], 0.997, rng),
        _rotate_vectors(base[[0] * 12], 0.92, rng),
    ]
    vectors = rng.permutation(
        np.vstack([base, *near_duplicates, base[[1] * 100], near_duplicates[0][:5]])
    )
    actual, expected_pairs = _found_and_expected_pairs(
        spark, vectors, PivotIndex(block_rows=16, recall=1.0)
    )
    assert actual[:, 1].tolist() == expected_pairs.sum(axis=1).tolist()
    components = smallest_reachable(
        range(len(vectors)), np.argwhere(expected_pairs).tolist()
    )
    assert actual[:, 2].tolist() == list(components.values())
    assert (actual[:, 3] == (actual[:, 0] == actual[:, 2])).all()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(100 + n, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (4, [1e-300, 1e-300]),
    ]
    rows += [
        (5, [-1.0, -1.0]),
        (6, [1.0, 1.0, 0.0]),
        (7, [2.0]),
        (8, [3.0]),
        (None, [1.0, 1.0]),
    ]
    expected = [(100 + n, 0, 100 + n, True) for n in range(len(invalid_vectors))]
    expected += [(3, 3, 2, False), (3, 3, 2, False), (2, 3, 2, True), (4, 3, 2, False)]
    expected += [(5, 0, 5, True), (6, 0, 6, True), (7, 1, 7, True), (8, 1, 7, False)]
    linked_df = link_embeddings(
        with_conflicting_columns(table(spark, rows, SCHEMA), "vector", "kept")
    )
    assert_rows(linked_df, [*expected, (None, 0, None, True)])


def test_empty_input_returns_no_rows(spark):
    assert not tuples(link_embeddings(table(spark, [], SCHEMA)))
