from __future__ import annotations

import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import key_tables, kneser_ney, window_counts
from clickloom.llm.copies import NearDuplicateGroups
from clickloom.llm.key_tables import KeyArrays
from clickloom.llm.kneser_ney import fit_kneser_ney
from clickloom.llm.parcels import (
    joined,
    pack_sorted,
    sum_by_key,
    sum_by_key_in_slices,
    unpack_sorted,
)
from clickloom.llm.pseudo_likelihood import fit_masked_model
from clickloom.llm.quality import evaluate_quality
from clickloom.llm.tasks import map_batches
from clickloom.sources.scratch import materialize_as_table, materialize_with_cleanup
from tests.llm.prose import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_rows, scratch_files, shuffle_files

TEXTS = [generate_prose(seed, 40 + seed) for seed in range(80)] + [
    *EDGE_CASE_TEXTS,
    "la " * 900,
] * 2
KEYS = st.integers(-(2**63), 2**63 - 1) | st.integers(-40, 40)


@settings(deadline=None)
@given(st.sets(KEYS, min_size=1), st.sets(KEYS, min_size=1), st.sampled_from([3, 40]))
def test_packed_keys_support_exact_and_prefix_lookup(stored_keys, lookup_keys, shift):
    keys = sorted(stored_keys)
    prefixes = sorted({key >> shift for key in lookup_keys})
    payload = pack_sorted(
        [np.array(keys), np.arange(1, len(keys) + 1, dtype=np.float32)]
    )
    arrays = KeyArrays.of_sorted(unpack_sorted(payload))
    expected = [keys.index(key) + 1 if key in stored_keys else 0 for key in lookup_keys]
    assert arrays.find(np.array(list(lookup_keys))).tolist() == [expected]
    matched_keys, _ = arrays.starting_with(np.array(prefixes), shift)
    assert matched_keys.tolist() == [key for key in keys if key >> shift in prefixes]


def test_multi_wave_sharding_preserves_counts_and_quality_results(spark, monkeypatch):
    docs_df = documents(spark, TEXTS).coalesce(2)
    model = fit_kneser_ney(docs_df)
    pairs_df = fit_masked_model(docs_df, steps=1).table
    monkeypatch.setattr(window_counts, "SHARD_WINDOWS", 200)
    monkeypatch.setattr(window_counts, "LEAST_WAVE_WINDOWS", 100)
    monkeypatch.setattr(window_counts, "MOST_HELD_KEYS", 50)
    monkeypatch.setattr(key_tables, "LEAST_WAVE_BYTES", 15_000)
    sharded_model = fit_kneser_ney(docs_df)
    assert sharded_model.words.table.toArrow() == model.words.table.toArrow()
    assert fit_masked_model(docs_df, steps=1).table.toArrow() == pairs_df.toArrow()
    assert_rows(
        evaluate_quality(docs_df, sharded_model, shard_entries=900),
        evaluate_quality(docs_df, model),
    )


def test_materialize_with_cleanup_removes_intermediate_files(spark):
    def build():
        return materialize_as_table(spark.range(1000).repartition(3)).repartition(2)

    shuffle_before = shuffle_files(spark)
    scratch_before = scratch_files(spark)
    result_df = materialize_with_cleanup(spark, build)
    assert not shuffle_files(spark, once_down_to=shuffle_before) - shuffle_before
    [dir_name] = {file.parent.name for file in scratch_files(spark) - scratch_before}
    assert (
        dir_name == Path(result_df.inputFiles()[0]).parent.name
        and result_df.count() == 1000
    )


def test_near_duplicate_search_leaves_only_its_result_in_scratch(spark):
    scratch_before = scratch_files(spark)
    groups = NearDuplicateGroups.find(
        documents(spark, [generate_prose(1, 200), f"{generate_prose(1, 200)} more"]),
        "text",
    )
    assert len({file.parent for file in scratch_files(spark) - scratch_before}) == 1
    assert groups.variants.count() == 1


def test_word_counting_limits_batch_bytes_for_long_texts(spark, monkeypatch):
    def raise_with_batch_sizes(df, *_):
        sizes_df = map_batches(
            df, lambda batches: ([[b.nbytes]] for b in batches), "size long"
        )
        raise InterruptedError([size for (size,) in sizes_df.collect()])

    monkeypatch.setattr(kneser_ney, "count_words", raise_with_batch_sizes)
    with pytest.raises(InterruptedError) as exc_info:
        fit_kneser_ney(
            spark.range(0, 200, 1, 1).selectExpr("repeat('word ', 20000) AS text")
        )
    [batch_sizes] = exc_info.value.args
    assert sum(batch_sizes) > 20e6 and max(batch_sizes) < 5e6


def test_sliced_aggregation_peak_memory_is_below_full_result_size():
    rng, size = np.random.default_rng(0), 200_000
    parts = [
        [rng.integers(2**20, size=size), *rng.integers(256, size=(8, size))]
        for _ in "abc"
    ]
    expected = sum_by_key(parts)
    assert np.array_equal(joined(sum_by_key_in_slices(parts)), expected)
    tracemalloc.start()
    try:
        assert sum(len(keys) for keys, *_ in sum_by_key_in_slices(parts)) == len(
            expected[0]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < sum(column.nbytes for column in expected)
