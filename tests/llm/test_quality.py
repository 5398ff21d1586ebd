from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import pairwise
from statistics import geometric_mean
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.kneser_ney import BASE, END, START, fit_kneser_ney, word_ngrams
from clickloom.llm.model_shards import ShardMap
from clickloom.llm.quality import drop_low_quality, evaluate_quality, text_statistics
from clickloom.llm.vocabulary import Vocabulary, fit_vocabulary, word_keys
from clickloom.session import setting
from tests.llm.brute_force import split_words
from tests.llm.prose import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, table, tuples

TEXTS = [generate_prose(seed, 40 + 3 * seed) for seed in range(60)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    return fit_kneser_ney(documents(spark, TEXTS))


def _statistics(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeat_starts = [i for i, window in enumerate(windows) if windows.count(window) > 1]
    repeated = {start + offset for start in repeat_starts for offset in range(5)}
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _reference_trigram_model(
    trigrams: list[tuple], base_probs: dict[int, float]
) -> Callable[[tuple], float]:
    raw_counts = Counter(ngram[start:] for ngram in trigrams for start in range(3))
    continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
    counts = {
        g: raw_counts[g] if len(g) == 3 or g[0] == START else continuation_counts[g]
        for g in raw_counts
    }
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())

    def discount(ngram: tuple) -> float:
        n = [count_of_counts[len(ngram), count] for count in range(5)]
        estimates = [0]
        if all(n[1:]):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
        standard_discount = (estimates if min(estimates) > 0 else [0.5, 1, 1.5])[
            min(counts[ngram], 3) - 1
        ]
        return standard_discount if raw_counts[ngram] > 1 else counts[ngram]

    totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discount(ngram)

    def probability(ngram: tuple) -> float:
        backoff_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else base_probs[ngram[0]]
        )
        discounted = counts[ngram] - discount(ngram) if ngram in counts else 0
        return (
            (discounted + backoff_mass[ngram[:-1]] * backoff_prob) / totals[ngram[:-1]]
            if totals[ngram[:-1]]
            else backoff_prob
        )

    return probability


def _reference_spelling_probabilities(vocabulary) -> dict[int, float]:
    whitespace_map = bytes.maketrans(b"\t\n\v\f\r", b"     ")
    data = (
        (" " + "".join(f"{text or ''}  " for text in TEXTS))
        .encode()
        .translate(whitespace_map)
    )
    bigram_counts = Counter(pairwise(data))
    context_counts = Counter(data[:-1])

    def probability(word: str) -> float:
        bigrams = pairwise(f" {word} ".encode())
        return max(
            math.prod(
                (bigram_counts[a, b] + 1 / 256) / (context_counts[a] + 1)
                for a, b in bigrams
            ),
            2**-64,
        )

    words = list({word for text in TEXTS for word in split_words(text)})
    return dict(
        zip(
            [*vocabulary.encode(pa.array(words)).values, END],
            map(probability, [*words, ""]),
        )
    )


def _reference_perplexities(
    vocabulary, base_probs: dict[int, float] | None = None
) -> list[float]:
    texts = []
    for text in (pa.array([text or ""]) for text in TEXTS):
        padded = [START, START, *vocabulary.encode(text).values.tolist(), END]
        folds = word_ngrams(text, vocabulary, 3).values // BASE**3 % 2
        texts.append(list(zip(folds, zip(padded, padded[1:], padded[2:]), strict=True)))
    out_of_fold = [
        [ngram for text in texts for fold, ngram in text if fold != held_out]
        for held_out in (0, 1)
    ]
    base_probs = base_probs or defaultdict(lambda: 1 / (len(vocabulary) + 1))
    models = [
        _reference_trigram_model(trigrams, base_probs) for trigrams in out_of_fold
    ]
    return [
        1 / geometric_mean(models[fold](ngram) for fold, ngram in text)
        for text in texts
    ]


TEXT_FRAGMENTS = [
    "a ",
    "a a a ",
    "é\n",
    "\n",
    " \r\n",
    "#<",
    "\u00a0",
    "\x1c",
    "\x00",
    "abcdefghi",
    "𠮷\v",
]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_text_statistics_match_reference(texts):
    assert list(zip(*text_statistics(pa.array(texts)))) == list(map(_statistics, texts))


@pytest.mark.parametrize("shard_entries", [10**6, 900])
def test_perplexities_match_reference_regardless_of_shard_count(
    spark, model, shard_entries
):
    assert (model.arrays(shard_entries) is None) == (shard_entries == 900)
    assert ShardMap.plan(model, shard_entries).first.any() == (shard_entries == 900)
    evaluated_df = evaluate_quality(
        documents(spark, TEXTS), model, shard_entries=shard_entries
    )
    actual = [
        value
        for _, value in sorted(tuples(evaluated_df.select("doc_id", "perplexity")))
    ]
    assert actual == pytest.approx(_reference_perplexities(model.vocabulary), 1e-5)
    full_vocab = Vocabulary(
        np.unique(word_keys(pa.array([text or "" for text in TEXTS])).values)
    )
    actual = [
        value
        for _, value in sorted(tuples(evaluated_df.select("doc_id", "word_perplexity")))
    ]
    assert actual == pytest.approx(
        _reference_perplexities(
            full_vocab, _reference_spelling_probabilities(full_vocab)
        ),
        1e-5,
    )


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_unsharded_with_multi_shard_words_and_skewed_rows(
    spark, as_if_large, order
):
    docs_df = documents(spark, TEXTS)
    fitted = fit_kneser_ney(docs_df, order=order)
    assert (ShardMap.plan(fitted, 40).count.max() > 1) == (order > 2)
    skewed_df = docs_df.union(
        table(spark, [(3, "unseen " * 500, None, None)] * 40, DOCUMENT_SCHEMA)
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        assert_rows(
            evaluate_quality(skewed_df, fitted, shard_entries=40),
            evaluate_quality(skewed_df, fitted),
        )


def test_sharded_model_handles_empty_input(spark, model):
    assert not tuples(evaluate_quality(documents(spark, []), model, shard_entries=40))


def test_vocabulary_counts_every_word(spark):
    vocabulary = fit_vocabulary(documents(spark, TEXTS), 1e-5)
    counts = Counter(word for text in TEXTS for word in split_words(text))
    frequent_counts = [count for _, count in counts.most_common() if count > 1]
    assert vocabulary.counts[-len(frequent_counts) :].tolist() == frequent_counts
    assert vocabulary.counts.sum() == counts.total()


@pytest.mark.parametrize("context", [(START, START), (16, 17), (3, 200)])
def test_probabilities_sum_to_one(model, context):
    arrays = model.arrays(10**6)
    outcomes = np.array([*range(len(model.vocabulary)), END])
    ngrams = ((2 * BASE + context[0]) * BASE + context[1]) * BASE + outcomes
    assert arrays.probabilities(ngrams).sum() == pytest.approx(1, 1e-5)


def test_perplexity_bounds_are_computed_per_language(spark):
    def generate_repetitive_text(seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(
            f"la {rng.randrange(20)} {rng.randrange(20)}" for _ in range(70)
        )

    # Synthetic outliers: one text is far too predictable for its language, one far too random.
    lexicon = sorted(
        {word for seed in range(60) for word in generate_prose(seed, 200).split()}
    )
    low_quality = [
        (-1, generate_repetitive_text(99), "aa", None),
        (-2, " ".join(lexicon[::5]), "chant", None),
    ]
    low_quality += [
        (-3, "too short", "aa", None),
        (None, "on and on " * 9000, "aa", None),
    ] * 2
    low_quality += [(7, None, None, None), (None, "", None, None)]
    clean = [(n, generate_prose(n, 200), "aa", None) for n in range(60)]
    clean += [(100 + n, generate_repetitive_text(n), "chant", None) for n in range(30)]
    clean += [
        (None, generate_prose(77, 12), None, None),
        (8, generate_prose(78, 20_000), "aa", None),
        clean[0],
    ]
    docs_df = with_conflicting_columns(
        table(spark, clean + low_quality, DOCUMENT_SCHEMA),
        "kept",
        "fingerprint",
        "bits",
    )
    filtered_df = drop_low_quality(docs_df, fit_kneser_ney(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select(docs_df.columns[:4]), clean)


def test_keeps_heavily_duplicated_clean_text(spark):
    base_text = generate_prose(1000, 200)
    texts = [generate_prose(seed, 200) for seed in range(600)]
    texts += [base_text] * 50 + [
        f"{base_text} {generate_prose(seed, 3)}" for seed in range(50)
    ]
    docs_df = documents(spark, texts)
    assert (
        evaluate_quality(docs_df, fit_kneser_ney(docs_df)).where("NOT kept").isEmpty()
    )


def test_near_duplicates_edited_at_any_position_stay_within_word_perplexity_bounds(
    spark,
):
    base_words = generate_prose(1000, 200).split()
    edited = [
        " ".join([*base_words[: n % 200], f"ka{n}", *base_words[n % 200 :]])
        for n in range(600)
    ]
    docs_df = documents(
        spark, [generate_prose(seed, 200) for seed in range(600)] + edited
    )
    evaluated_df = evaluate_quality(docs_df, fit_kneser_ney(docs_df))
    assert evaluated_df.where(
        "word_perplexity NOT BETWEEN word_lower_band AND word_upper_band"
    ).isEmpty()


def test_low_quality_duplicates_in_one_third_of_rows_do_not_widen_bounds(spark):
    # Synthetic low-quality rows: exact and near duplicates of a uniform sample of the lexicon.
    clean = [generate_prose(seed, 200) for seed in range(600)]
    lexicon = sorted({word for text in clean for word in text.split()})
    random_text = " ".join(random.Random(0).sample(lexicon, 200))
    docs_df = documents(
        spark,
        clean
        + [random_text] * 150
        + [f"{random_text} {word}" for word in lexicon[:150]],
    )
    filtered_df = evaluate_quality(docs_df, fit_kneser_ney(docs_df)).where("kept")
    assert_rows(filtered_df.select("doc_id"), [(n,) for n in range(600)])


def test_drops_labelled_low_quality_and_keeps_clean_documents(spark, large_dir):
    labels_df = queries.read_corpus_table(spark, large_dir, "labels")
    evaluated_pdf = (
        queries.quality_rules(spark, large_dir).join(labels_df, "doc_id").toPandas()
    )
    fails_rules = (evaluated_pdf.n_words < 10) | (
        100 * evaluated_pdf.n_repeat_words > 20 * evaluated_pdf.n_words
    )
    assert (evaluated_pdf.base_failed == fails_rules).all() and not evaluated_pdf.kept[
        fails_rules
    ].any()
    retention_rate = evaluated_pdf[~fails_rules].groupby("quality").kept.mean()
    assert retention_rate[0] < 0.25 and retention_rate[1] > 0.995


def test_drops_texts_with_garbled_content_words(spark, medium_dir):
    corpus_df = queries.read_corpus_table(spark, medium_dir).select(
        "doc_id", "text", "lang", "source"
    )
    rows = sorted(tuples(corpus_df))
    rng = random.Random(0)
    counts = Counter(word for row in rows for word in split_words(row[1]))
    min_count = 2e-4 * counts.total()

    # Synthetic corruption: randomize lowercase letters in infrequent words, preserving word shape.
    def garble(word: str) -> str:
        letters = (
            rng.choice(ascii_lowercase) if c in ascii_lowercase else c for c in word
        )
        return word if counts[word] >= min_count else "".join(letters)

    long_rows = [
        row for row in rows if row[2] == "en" and len(split_words(row[1])) > 300
    ][:10]
    garbled_rows = [
        (-1, " ".join(map(garble, split_words(row[1]))), "en", None)
        for row in long_rows
    ]
    mixed_df = corpus_df.union(table(spark, garbled_rows, DOCUMENT_SCHEMA))
    actual = (
        evaluate_quality(mixed_df, fit_kneser_ney(mixed_df))
        .where("doc_id = -1")
        .collect()
    )
    assert len(actual) == 10 and [row for row in actual if row.kept] == []


def test_handles_empty_corpus(spark):
    empty_df = documents(spark, [])
    empty_model = fit_kneser_ney(empty_df)
    assert not tuples(drop_low_quality(empty_df, empty_model))
    assert (
        evaluate_quality(documents(spark, [generate_prose(1, 50)]), empty_model)
        .first()
        .kept
    )
