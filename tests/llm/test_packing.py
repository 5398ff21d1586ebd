from __future__ import annotations

import bisect
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from clickloom.llm import packing, queries
from clickloom.llm.packing import assemble_sequences, pack_pieces
from clickloom.llm.tokenizing import DEFAULT_TOKENIZER, CachingEncoder, token_pieces
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, table, tuples

TEXT_FRAGMENTS = [*" \n\r\t\u00a0\u2003\x1c\x85é7!", "  ", "the", "'s"]


@pytest.fixture(scope="module")
def encoder() -> CachingEncoder:
    return CachingEncoder(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")
    )


def _token_ids(encoder: CachingEncoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def _best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length
        )
    return len(gaps)


def _assert_well_packed(packed_df, capacity: int) -> None:
    rows = sorted(tuples(packed_df.select("sequence_id", "offset", "length")))
    used_capacity = {}
    for sequence_id, offset, length in rows:
        assert (
            offset == used_capacity.get(sequence_id, 0) and offset + length <= capacity
        )
        used_capacity[sequence_id] = offset + length
    assert list(used_capacity) == list(range(len(used_capacity)))
    assert (
        len(used_capacity)
        <= 1.01 * _best_fit_decreasing([row[2] for row in rows], capacity) + 1
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
@example(texts=["\n\n", "a"])
def test_caching_encoder_matches_tokenizer(encoder, texts):
    encoded = encoder.encode(pa.array(texts))
    ids_per_text = np.split(encoded.values, encoded.bounds[1:-1])
    assert [ids.tolist() for ids in ids_per_text] == [
        _token_ids(encoder, text) for text in texts
    ]


def test_packing_query_chunks_and_packs_every_document(spark, medium_dir, encoder):
    expected = []
    for doc_id, text in tuples(
        queries.read_corpus_table(spark, medium_dir).select("doc_id", "text")
    ):
        ids = np.array([*_token_ids(encoder, text), 0], "<u4")
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = queries.best_fit_packing(spark, medium_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    _assert_well_packed(packed_df, 2048)


def test_sequences_round_trip_edge_case_and_duplicate_documents(spark, encoder):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, generate_prose(1, 500)]
    docs_df = with_conflicting_columns(documents(spark, texts), "length", "ids")
    packed_df = pack_pieces(
        token_pieces(docs_df.union(docs_df.filter("doc_id = 3")), 64), 64
    )
    assembled = tuples(assemble_sequences(packed_df))
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4") for sequence_id, ids, _ in assembled
    }
    actual = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").drop("ids").collect():
        actual[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert actual == [
        [*_token_ids(encoder, text), 0] * (1 + (n == 3)) for n, text in enumerate(texts)
    ]
    _assert_well_packed(packed_df, 64)


@pytest.mark.parametrize(
    "lengths",
    [
        [1100] * 200 + [900] * 200 + [600] * 300,
        [1200] * 20 + [1, 2, 3] * 3000,
        [683] * 500 + [1024] * 101,
        random.Random(1).choices(range(20, 500), k=3000),
    ],
    ids=["three_sizes", "tiny_fillers", "ties", "short"],
)
def test_packs_as_tightly_as_sequential_best_fit_in_few_sweeps(
    spark, monkeypatch, lengths
):
    calls, original_sweep = [], packing._sweep
    monkeypatch.setattr(
        packing, "_sweep", lambda *args: calls.append(1) or original_sweep(*args)
    )
    packed_df = pack_pieces(
        table(spark, [(length,) for length in lengths], "length long")
    )
    assert packed_df.count() == len(lengths) and len(calls) <= 8
    _assert_well_packed(packed_df, 2048)


def test_trailing_pieces_of_large_input_use_remaining_capacity(spark):
    lengths = [2048] * 2000 + [1100, 500, 200, 100]
    packed_df = pack_pieces(
        table(spark, [(length,) for length in lengths], "length long")
    )
    assert packed_df.select("sequence_id").distinct().count() == _best_fit_decreasing(
        lengths, 2048
    )


def test_invalid_lengths_get_nulls_and_packing_is_partition_independent(
    spark, as_if_large
):
    lengths = [None, 0, 11, 2**40, *[6, 4, 3] * 5]
    pieces_df = table(spark, list(enumerate(lengths)), "n int, length long")
    pieces_df = with_conflicting_columns(pieces_df, "offset", "tie")
    baseline, repartitioned = (
        sorted(tuples(pack_pieces(df, 10).select("n", "sequence_id", "offset", "tie")))
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert baseline == repartitioned and baseline[:4] == [
        (n, None, None, "mine") for n in range(4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert not tuples(queries.packing_layout(documents(spark, [])))
