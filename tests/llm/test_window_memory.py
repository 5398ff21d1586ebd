"""Tests for per-task memory usage when counting word windows."""

from __future__ import annotations

import tracemalloc

import numpy as np

from clickloom.llm.texts import mix64
from clickloom.llm.window_counts import PivotShards, sum_windows, collect_totals


def _layout(n_shards: int) -> PivotShards:
    return PivotShards(1, n_shards, np.array([0]), np.array([n_shards]), np.array([0]))


def test_shard_is_summarized_in_slices_without_splitting_pivots(spark):
    pivots = np.tile(mix64(np.arange(1, 801, dtype=np.uint64)).view(np.int64), 5)

    def extract_windows(texts):
        return [np.zeros(len(pivots), np.uint8), np.arange(len(pivots)), pivots]

    def summarize(windows):
        counts, _, _, slice_pivots = windows
        yield [
            np.arange(3),
            np.array(
                [int(counts.sum()), len(set(slice_pivots)), len(slice_pivots) > 1000]
            ),
        ]

    texts_df = spark.range(1).selectExpr("'word' AS text")
    sums = sum_windows(texts_df, _layout(1), extract_windows, summarize)
    assert collect_totals(sums, np.arange(3), width=1).tolist() == [[4000, 800, 0]]


def test_partitioning_windows_uses_less_extra_memory_than_a_full_copy():
    rng, count = np.random.default_rng(1), 2**15
    tracemalloc.start()
    ranked_batches = []
    for _ in range(8):
        windows = [
            np.zeros(count, np.uint8),
            *(rng.integers(2**63, size=count) for _ in "abc"),
        ]
        ranked_batches.append([_layout(32).ranks(windows), *windows])
    del windows
    input_bytes, _ = tracemalloc.get_traced_memory()
    _, payloads = _layout(32).deal(ranked_batches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(_layout(32).open(payload)[0].sum() for payload in payloads) == 8 * count
    assert peak_bytes - sum(map(len, payloads)) < 2 * input_bytes
