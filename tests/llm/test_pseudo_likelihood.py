from __future__ import annotations

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import key_tables, queries
from clickloom.llm.key_tables import KeyArrays
from clickloom.llm.pseudo_likelihood import (
    WindowNetwork,
    fit_masked_model,
    log_probabilities,
    score_texts,
)
from clickloom.llm.texts import RaggedArray
from clickloom.llm.vocabulary import SHAPES, word_keys
from tests.llm.prose import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, tuples


def _generate_word_pairs(seed: int, count: int = 400) -> str:
    """Generate random word pairs such as 'a3 b3', where each word determines the other."""
    return " ".join(
        f"a{n} b{n}" for n in random.Random(seed).choices(range(20), k=count)
    )


def _word_probabilities(model, words: RaggedArray) -> np.ndarray:
    arrays = KeyArrays.build(model.table.toArrow())
    return np.exp(log_probabilities(words, model.classifier, arrays.find))


def _total_probability(model, context: np.ndarray, keys: np.ndarray) -> float:
    """Sum P(center word | four context words) over ``keys`` and all unseen-word shapes."""
    texts = np.array(
        [np.insert(context, 2, center) for center in [*range(SHAPES), *keys]]
    )
    return _word_probabilities(
        model, RaggedArray.of_sizes(texts.ravel(), [5] * len(texts))
    )[2::5].sum()


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        documents(spark, [_generate_word_pairs(seed) for seed in range(900)]).coalesce(
            3
        )
    )


def test_gradient_matches_finite_differences():
    network = WindowNetwork(inputs=5, width=3, hidden=4)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=sum(map(math.prod, network.shapes)))
    windows = rng.integers(6, size=(9, 4))
    targets = rng.integers(96, size=9)

    def loss(params: np.ndarray) -> float:
        *_, exp_logits = network.forward(params, windows)
        return -np.log(exp_logits[range(9), targets] / exp_logits.sum(axis=1)).mean()

    steps = np.eye(len(weights)) * 1e-6
    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert network.gradient(weights, windows, targets) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_words_are_predicted_from_bidirectional_context(model):
    probabilities = _word_probabilities(
        model, word_keys(pa.array([_generate_word_pairs(-1)]))
    )
    assert probabilities[::2].mean() > 0.7 and probabilities[1::2].mean() > 0.7


def test_masked_word_does_not_leak_and_probabilities_sum_to_one(model):
    keys = model.classifier.vocabulary.keys
    assert _total_probability(model, keys[4:8], keys) == pytest.approx(1, abs=0.01)


def test_probabilities_sum_to_one_including_rare_words(spark):
    texts = [generate_prose(seed, 300) for seed in range(60)]
    fitted = fit_masked_model(
        documents(spark, texts), network=WindowNetwork(inputs=200)
    )
    keys = word_keys(pa.array(texts)).values
    assert _total_probability(fitted, keys[:4], np.unique(keys)) == pytest.approx(
        1, abs=0.005
    )


def test_model_grows_with_corpus_and_keeps_words_seen_twice(spark):
    small = ["seldom seldom", _generate_word_pairs(0)]
    large = [
        *small,
        *map(_generate_word_pairs, range(900)),
        " ".join(f"w{n} w{n}" for n in range(5000)),
    ]
    small_model, large_model = (
        fit_masked_model(documents(spark, texts)) for texts in (small, large)
    )
    known, unseen = score_texts(
        documents(spark, ["seldom", "xqzvkj"]), large_model
    ).collect()
    assert known.pseudo_log_likelihood > unseen.pseudo_log_likelihood + 0.5
    assert large_model.table.count() >= small_model.table.count() + 5000


def test_words_without_embeddings_are_predicted_from_bidirectional_context(spark):
    fitted = fit_masked_model(documents(spark, [f"a{n} b{n}" for n in range(3000)] * 5))
    texts = pa.array(
        [f"a{n} b{(n + shift) % 3000}" for shift in (0, 1) for n in range(3000)]
    )
    matched, mismatched = _word_probabilities(fitted, word_keys(texts)).reshape(2, -1)
    is_rare = fitted.classifier.vocabulary.encode(texts).values.reshape(2, -1) < SHAPES
    assert matched[is_rare[0]].min() > 100 * mismatched[is_rare[1]].max()


@pytest.mark.parametrize(
    "texts",
    [[], [None], [*EDGE_CASE_TEXTS, *[_generate_word_pairs(1, 300_000), "a1 b1"] * 2]],
)
def test_sharded_scores_match_unsharded(spark, model, texts):
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n_words", "block", "data"
    ).coalesce(1)
    assert_rows(
        score_texts(docs_df, model, shard_entries=3), score_texts(docs_df, model)
    )


def test_training_beats_word_count_baseline_on_held_out_documents(spark, large_dir):
    corpus_df = queries.read_corpus_table(spark, large_dir)
    train_df, held_out_df = (
        corpus_df.filter(f"(xxhash64(text) % 4 = 0) = {is_held_out}")
        for is_held_out in (False, True)
    )
    untrained, fitted = (fit_masked_model(train_df, epochs=epochs) for epochs in (0, 1))
    baseline_score, network_score, full_model_score = (
        score_texts(held_out_df, model, keep=[])
        .selectExpr("sum(pseudo_log_likelihood) / sum(n_words)")
        .first()[0]
        for model in (untrained, replace(fitted, table=untrained.table), fitted)
    )
    assert full_model_score > network_score > baseline_score + 0.5


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        _generate_word_pairs(1, 100_000),
        "a1 b1 a2 b2",
        "a1 b1 a2 b2",
        "a1 b2 a2 b1",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "n_words")
    actual = score_texts(docs_df, model).orderBy("doc_id").drop("text").collect()
    assert [row.n_words for row in actual] == [0, 0, 0, 1, 2, 1, 4, 1, 200_000, 4, 4, 4]
    assert (
        all(row[-2:] == (0, None) for row in actual[:3]) and actual[0]["a.b"] == "mine"
    )
    assert all(1 < row.pseudo_perplexity < math.inf for row in actual[3:])
    matched, duplicate, mismatched = (row.pseudo_log_likelihood for row in actual[-3:])
    assert matched == pytest.approx(duplicate, abs=1e-4) and matched > mismatched


def test_handles_empty_corpus(spark):
    empty_model = fit_masked_model(documents(spark, []))
    assert not tuples(score_texts(documents(spark, []), empty_model))
    unseen = score_texts(documents(spark, ["new"]), empty_model).first()
    assert -math.inf < unseen.pseudo_log_likelihood < 0


def test_identical_context_windows_share_one_forward_pass(model, monkeypatch):
    classifier = model.classifier
    forward = WindowNetwork.forward
    batch_sizes = []
    words = classifier.vocabulary.encode(
        pa.array([_generate_word_pairs(seed % 9) for seed in range(20)])
    )
    windows = classifier.windows(words)
    targets = classifier.classes[words.values]
    *_, exp_logits = forward(classifier.network, classifier.weights, windows)
    expected = np.log(
        exp_logits[np.arange(len(exp_logits)), targets] / exp_logits.sum(axis=1)
    )
    monkeypatch.setattr(
        WindowNetwork,
        "forward",
        lambda *args: batch_sizes.append(len(args[-1])) or forward(*args),
    )
    assert classifier.log_probabilities(words) == pytest.approx(expected, abs=1e-5)
    assert sum(batch_sizes) == len(np.unique(windows, axis=0))


def test_large_weights_do_not_overflow_forward_pass():
    network = WindowNetwork(inputs=5)
    weights = np.full(sum(map(math.prod, network.shapes)), 9, np.float32)
    *_, exp_logits = network.forward(weights, np.zeros((2, 4), np.int64))
    assert exp_logits == pytest.approx(math.exp(60))


def test_multi_wave_scoring_matches_unsharded(spark, model, monkeypatch):
    docs_df = documents(
        spark,
        [_generate_word_pairs(seed) for seed in range(12)] + list(EDGE_CASE_TEXTS),
    ).coalesce(2)
    monkeypatch.setattr(key_tables, "LEAST_WAVE_BYTES", 15_000)
    assert_rows(
        score_texts(docs_df, model, shard_entries=1), score_texts(docs_df, model)
    )
