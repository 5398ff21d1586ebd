from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.near_duplicates import (
    NearDuplicateSearch,
    drop_near_duplicates,
    near_duplicate_classes,
)
from clickloom.llm.probminhash import ShingleCounts
from tests.llm.brute_force import probability_jaccard, shingle_bag, smallest_reachable
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, table, tuples


def _apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", min_size=1, max_size=40).map(" ".join), min_size=2, max_size=2
    )
)
def test_similarity_matches_brute_force_and_respects_upper_bound(texts):
    shingle_counts = ShingleCounts.of_texts(pa.array(texts), 5)
    expected = probability_jaccard(*map(shingle_bag, texts))
    assert shingle_counts.similarity(0, 1) == pytest.approx(float(expected))
    assert (
        shingle_counts.similarity_bounds(np.array([0]), np.array([1]))
        >= expected - 1e-9
    )


def test_sketches_estimate_weighted_similarity_regardless_of_batching():
    base_text = generate_prose(1, 100)
    texts = [base_text, base_text + " echo" * 100, "one", ""]
    sketches = ShingleCounts.of_texts(pa.array(texts), 5).sketches(4096)
    weighted_similarity = float(probability_jaccard(*map(shingle_bag, texts[:2])))
    assert weighted_similarity < 0.6
    assert (sketches[0] == sketches[1]).mean() == pytest.approx(
        weighted_similarity, abs=0.03
    )
    assert (
        ShingleCounts.of_texts(pa.array(texts[1:2]), 5).sketches(4096) == sketches[1]
    ).all()
    assert len(set(sketches[2])) == 1


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark, as_if_large):
    rng = random.Random(3)
    shared_prefix = generate_prose(1, 150)
    texts = [_apply_random_edits(generate_prose(2, 400), 1, rng) for _ in range(70)]
    texts += [
        _apply_random_edits(generate_prose(3, 120), rng.randint(0, 3), rng)
        for _ in range(60)
    ]
    texts += [f"{shared_prefix} {generate_prose(100 + n, 15 + n)}" for n in range(40)]
    texts += [generate_prose(4, 50)] * 100 + [
        generate_prose(200 + n, 80) for n in range(20)
    ]
    for _ in range(10):
        texts.append(_apply_random_edits(texts[-1], 1, rng))
    threshold_words = [f"w{n}" for n in range(15)]
    texts += [" ".join(threshold_words[:12]), " ".join(threshold_words[:14])]
    rng.shuffle(texts)

    shingle_counts = list(map(shingle_bag, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if shingle_counts[a].keys() & shingle_counts[b].keys()
        and probability_jaccard(shingle_counts[a], shingle_counts[b]) >= Fraction(4, 5)
    ]
    expected = smallest_reachable(range(len(texts)), edges)
    result_df = near_duplicate_classes(
        documents(spark, texts), NearDuplicateSearch(block_rows=12)
    )
    assert_rows(
        result_df,
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in expected.items()
        ],
    )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = generate_prose(5, 120_000)
    expected_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, ""),
        (30, long_text),
        (40, "a b"),
        (None, "lone"),
    ]
    duplicate_rows = [
        (31, long_text + " more"),
        (30, long_text),
        (41, "a \n b"),
        (None, "a b"),
        (50, "x"),
    ]
    docs_df = table(spark, expected_rows + duplicate_rows, "doc_id long, text string")
    docs_df = with_conflicting_columns(docs_df, "class_id", "text_key")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert not tuples(near_duplicate_classes(documents(spark, [])))
