from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from clickloom.llm import queries
from clickloom.llm.language import (
    SLOT_BITS,
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import table, tuples


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    expected = dict(
        tuples(queries.read_corpus_table(spark, medium_dir).select("doc_id", "lang"))
    )
    actual = tuples(queries.language_id(spark, medium_dir))
    assert len(actual) == len(expected) and all(0 <= row[3] <= 1 for row in actual)
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out, *_ in actual
    )
    assert (
        np.mean(
            [
                expected[doc_id] == predicted
                for doc_id, is_held_out, predicted, _ in actual
                if is_held_out
            ]
        )
        > 0.98
    )


def test_supports_more_than_eight_languages(spark):
    def generate_text(language: int, seed: int) -> str:
        letters = [chr(0x4E00 + 3 * language + n) for n in range(6)]
        return "".join(random.Random(seed).choices([*letters, " "], k=400))

    train_rows, test_rows = (
        [(generate_text(n, seed), f"l{n}") for n in range(11)] for seed in (1, 2)
    )
    filters = fit_language_filters(table(spark, train_rows, "text string, lang string"))
    result_df = identify_languages(
        table(spark, test_rows, "text string, lang string"), filters
    )
    assert all(row.lang == row.lang_pred for row in result_df.collect())


def test_coverage_corrects_for_false_positives_in_saturated_bloom_filter():
    random_bits = np.random.default_rng(0).random(2**SLOT_BITS) < 0.8
    filters = LanguageFilters(
        ["full"], random_bits.astype(np.uint8)[None], np.array([0.8**3])
    )
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    assert filters.coverage(pa.array([noise])).max() < 0.03


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    train_rows = [
        (generate_prose(n, 300, language), language)
        for n, language in enumerate([*SYLLABLES, "bb", "bb"])
    ]
    train_rows += [(None, "aa"), (generate_prose(9, 300, "cc"), None)]
    filters = fit_language_filters(table(spark, train_rows, "text string, lang string"))
    mixed_language_text = (
        generate_prose(5, 2_000, "aa") + " " + generate_prose(6, 150_000, "cc")
    )
    texts = [*EDGE_CASE_TEXTS, "ฌฎฏ", mixed_language_text, mixed_language_text]
    docs_df = with_conflicting_columns(documents(spark, texts), "Score", "lang_pred")
    actual = (
        identify_languages(docs_df, filters).orderBy("doc_id").drop("text").collect()
    )
    undetermined_ids = [
        row.doc_id for row in actual if (row.lang_pred, row.score) == ("und", 0)
    ]
    assert undetermined_ids == [0, 1, 2, 4, 5]
    assert [row.lang_pred for row in actual[-3:]] == ["bb", "cc", "cc"]
    assert actual[-1].score == actual[-2].score and actual[0]["a.b"] == "mine"


def test_handles_empty_training_set(spark):
    filters = fit_language_filters(documents(spark, []))
    assert tuples(identify_languages(documents(spark, ["word"]), filters, keep=[])) == [
        ("und", 0)
    ]
    assert not tuples(identify_languages(documents(spark, []), filters))
