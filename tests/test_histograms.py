"""Tests for sparse feature histograms, checked against naive counting."""

from __future__ import annotations

import pickle
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickloom.models.binning import BinnedRows, Block, BinLayout, _value_counts
from clickloom.models.histograms import ROW_BITS, _aggregate_sparse_entries

LAYOUT = BinLayout(2, np.zeros(50, np.uint8), {}, np.empty(0, np.int64))


def _make_block(bins: np.ndarray) -> Block:
    row_indices, feature_indices = bins.nonzero()
    cells = feature_indices << LAYOUT.bin_bits | bins[row_indices, feature_indices]
    return Block.joined(
        [BinnedRows(np.zeros(len(bins), bool), {}, cells, row_indices)], LAYOUT
    )


def test_sparse_entry_serializes_to_about_two_bytes():
    bins = np.ones((2000, 50), np.int64)
    assert len(pickle.dumps(_make_block(bins))) < 2.1 * bins.size


@pytest.mark.parametrize("share", [0, 0.1])
@pytest.mark.parametrize("nodes", [1, 4, 300])
def test_sums_sparse_entries_by_node_and_cell(nodes, share):
    rng = np.random.default_rng(nodes)
    bins = rng.integers(4, size=(2000, 50)) * (rng.random((2000, 50)) < share)
    packed_stats = rng.integers(-9, 9, size=2000) << ROW_BITS | 1
    row_indices = rng.permutation(2000)[:900]
    node_slots = np.arange(900) % nodes
    expected = Counter()
    for row_index, node_slot in zip(row_indices, node_slots):
        for feature_index in np.flatnonzero(bins[row_index]):
            cell = feature_index << LAYOUT.bin_bits | bins[row_index, feature_index]
            expected[node_slot << LAYOUT.cell_bits | cell] += packed_stats[row_index]
    actual = _aggregate_sparse_entries(
        _make_block(bins), row_indices, node_slots, packed_stats, LAYOUT
    )
    assert list(zip(*actual)) == sorted(expected.items())


def test_value_counts_are_preaggregated_per_batch():
    vectors = {
        "indices": [[0, 2], None, [], [2]],
        "values": [[7.0, 1.5], [7, 0, -1], [], [1.5]],
    }
    [counts] = _value_counts(iter([pa.record_batch(vectors)]))
    assert sorted(zip(*counts.to_pydict().values())) == [
        (0, 7, 2),
        (2, -1, 1),
        (2, 1.5, 2),
    ]
