from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.mixing import MixConfig, capped_targets, mix_sources
from clickloom.llm.quota_tree import Node, allocate_quotas
from tests.llm.brute_force import split_words
from tests.llm.prose import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import table, tuples


def _redistribute_targets(sizes: list[int], weights: list[int]) -> list[float]:
    capped: set[int] = set()
    while True:
        remaining_words = 1.5 * sum(sizes) - sum(2 * sizes[n] for n in capped)
        uncapped_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            2 * sizes[n] if n in capped else remaining_words * weight / uncapped_weight
            for n, weight in enumerate(weights)
        ]
        if not (
            over_cap := {n for n, target in enumerate(targets) if target > 2 * sizes[n]}
        ):
            return targets
        capped |= over_cap


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = map(list, zip(*sources))
    actual = [float(target) for target in capped_targets(sizes, weights, 1.5, 2)]
    assert actual == pytest.approx(_redistribute_targets(sizes, weights))


def test_assigns_each_draw_once_across_equal_sized_shards(spark):
    quotas = [3000, 0, 1, 999]
    assignments = tuples(allocate_quotas(spark, quotas, shards=100))
    expected_draws = [
        (index, draw) for index, quota in enumerate(quotas) for draw in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected_draws
    assert Counter(shard for *_, shard in assignments) == dict.fromkeys(range(100), 40)
    assert (
        abs(
            np.corrcoef([row[1:] for row in assignments if row[0] == 0], rowvar=False)[
                0, 1
            ]
        )
        < 0.1
    )


def test_shard_variance_matches_global_shuffle():
    root = Node(0, 2000, np.zeros(2, int), np.array([150_000, 50_000]))
    counts = [leaf.counts[0] for leaf in root.descend(20, seed=1)]
    assert np.mean(counts) == 75 and np.var(counts) == pytest.approx(
        100 * 0.75 * 0.25, rel=0.1
    )


def test_source_mix_query_meets_targets(spark, medium_dir):
    texts = dict(
        tuples(queries.read_corpus_table(spark, medium_dir).select("doc_id", "text"))
    )
    mix_pdf = queries.source_mix(spark, medium_dir).toPandas()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert set(mix_pdf.taken / mix_pdf["size"]) == {0, 1, 2}
    by_source = mix_pdf.groupby(["source", "source_size", "target"], as_index=False)
    totals_pdf = by_source[["size", "taken"]].sum()
    assert (totals_pdf["size"] == totals_pdf.source_size).all()
    weights = ([5, 2, 1] * len(totals_pdf))[: len(totals_pdf)]
    assert list(totals_pdf.target) == pytest.approx(
        _redistribute_targets(list(totals_pdf["size"]), weights)
    )
    assert np.allclose(totals_pdf.taken, totals_pdf.target, rtol=0.01)


def test_mix_is_independent_of_partitioning_with_edge_cases_and_skew(
    spark, as_if_large
):
    rows = [
        (n, generate_prose(n, 20 + n % 30), "aa", ["hot", "hot", "é", None][n % 4])
        for n in range(400)
    ]
    rows += [(None, text, None, "odd") for text in EDGE_CASE_TEXTS] + [
        (500, "", None, "empty"),
        rows[0],
    ]
    corpus_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "shard", "block", "name"
    )
    weight_calls = []
    config = MixConfig(
        lambda names: weight_calls.append(names) or [1, 1, 9, 1, 3],
        1.2,
        block_documents=8,
    )
    original_mix, repartitioned_mix = (
        mix_sources(df, config) for df in (corpus_df, corpus_df.repartition(3))
    )
    assert weight_calls[0] == ["empty", "hot", "odd", "é", None]

    mixed_rows = tuples(
        original_mix.documents.select("doc_id", "text", "source", "shard", "name")
    )
    assert mixed_rows == tuples(
        repartitioned_mix.documents.select("doc_id", "text", "source", "shard", "name")
    )
    assert all(
        split_words(text) and name == "mine" for _, text, _, _, name in mixed_rows
    )
    assert Counter(row[:2] for row in mixed_rows) <= Counter(
        row[:2] for row in rows * 2
    )
    for source, target in set(tuples(original_mix.sizes.select("source", "target"))):
        assert (
            abs(
                sum(len(split_words(row[1])) for row in mixed_rows if row[2] == source)
                - target
            )
            <= 25
        )
    assert [row[3] for row in mixed_rows] == sorted(row[3] for row in mixed_rows)
    assert (
        sum(a[2] != b[2] for a, b in zip(mixed_rows, mixed_rows[1:]))
        > len(mixed_rows) / 3
    )


def test_empty_input_returns_empty_mix(spark):
    assert not any(map(tuples, mix_sources(documents(spark, []), queries.MIX_CONFIG)))
