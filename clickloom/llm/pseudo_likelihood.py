"""Masked pseudo-likelihood scoring of texts with a small bidirectional window network.

Each word is masked in turn and predicted from its left and right context. A text's score is the
sum of these log probabilities. The network predicts the word's class. Each of the two adjacent
words then predicts the word within that class from bigram counts. These use an absolute discount
of one, with the discounted mass redistributed by unigram count, and the two sides are averaged.

All words and bigrams seen at least twice are stored in a table, which grows with the corpus.
Singletons need no entry: a missing word has a count of one, and such a bigram is discounted to zero.

Training reads the whole corpus. In each step every task updates the current weights on its own
partition, and Spark averages the results, weighted by word count. Tasks depend only on their
input, so a failed one can safely be retried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.frames import text_column
from clickloom.llm.key_tables import (
    SHARD_ENTRIES,
    SUMS_SCHEMA,
    LookupFn,
    KeyTable,
    annotate_from_table,
)
from clickloom.llm.keys import sort_keys
from clickloom.llm.parcels import Columns, group_sums, pack_sorted, sum_by_key
from clickloom.llm.tasks import (
    Batches,
    map_batches,
    run_bounds,
    limit_arrow_batch_size,
    text_slices,
)
from clickloom.llm.texts import GOLDEN_RATIO_64, RaggedArray, mix64
from clickloom.llm.vocabulary import (
    SHAPES,
    CountedVocabulary,
    collect_vocabulary,
    count_words,
    word_keys,
)
from clickloom.llm.window_counts import PivotShards, sum_windows
from clickloom.sources.folders import Folder
from clickloom.sources.scratch import (
    passing_scratch,
    eager_shuffle_cleanup,
    materialize_as_table,
)

# The most frequent words each get their own class. All others are grouped by shape and by whether
# they have an embedding.
NUM_CLASSES = 96
SINGLE_WORD_CLASSES = NUM_CLASSES - 2 * SHAPES
MAX_LOG_ODDS = 60
BATCH_WORDS = 2048
BATCHES_PER_PAYLOAD = 64


@dataclass(frozen=True)
class WindowNetwork:
    """Predicts a word's class from ``reach`` embedded words on each side, via one hidden layer.

    Word ids below ``inputs`` have their own embedding; the rest use their shape's embedding.
    """

    reach: int = 2
    inputs: int = 2048
    width: int = 12
    hidden: int = 32

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        input_dim = 2 * self.reach * self.width
        layers = [
            (input_dim, self.hidden),
            (self.hidden,),
            (self.hidden, NUM_CLASSES),
            (NUM_CLASSES,),
        ]
        return [(self.inputs + 1, self.width), *layers]

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split flat weights into views of the embeddings and each layer's matrix and bias."""
        spans = pairwise(accumulate(map(math.prod, self.shapes), initial=0))
        return [
            weights[slice(*span)].reshape(shape)
            for span, shape in zip(spans, self.shapes)
        ]

    def forward(self, weights: np.ndarray, windows: np.ndarray) -> Sequence[np.ndarray]:
        """Return each window's concatenated embeddings, hidden activations and exp(logits)."""
        embeddings, w1, b1, w2, b2 = self.layers(weights)
        features = embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = features @ w1
        hidden += b1
        logits = np.tanh(hidden, out=hidden) @ w2
        logits += b2
        # Hidden activations lie in [-1, 1], so clipping is only needed when the weights are large.
        if (np.abs(w2).sum(axis=0) + np.abs(b2)).max() > MAX_LOG_ODDS - 1:
            logits.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=logits)
        return features, hidden, np.exp(logits, out=logits)

    def gradient(
        self, weights: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy as a flat vector."""
        _, w1, _, w2, _ = self.layers(weights)
        features, hidden, logit_grad = self.forward(weights, windows)
        logit_grad *= 1 / (
            logit_grad @ np.full((NUM_CLASSES, 1), len(targets), logit_grad.dtype)
        )
        logit_grad[np.arange(len(targets)), targets] -= 1 / len(targets)
        ones = np.ones(len(targets), logit_grad.dtype)
        layer2_grads = hidden.T @ logit_grad, ones @ logit_grad
        # Overwrite activations that are no longer needed, so that a batch fits in the CPU cache.
        hidden_grad = logit_grad @ w2.T
        hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        layer1_grads = features.T @ hidden_grad, ones @ hidden_grad
        input_grad = np.matmul(hidden_grad, w1.T, out=features).reshape(
            *windows.shape, -1
        )
        grads = self._by_embedding(windows, input_grad), *layer1_grads, *layer2_grads
        return np.concatenate(grads, axis=None, dtype=weights.dtype)

    def _by_embedding(self, windows: np.ndarray, grads: np.ndarray) -> np.ndarray:
        """Sum the gradients per embedding, packing two columns at a time into a complex number."""
        if self.width % 2:
            grads = np.pad(grads, [(0, 0), (0, 0), (0, 1)])
        rows = windows.T.ravel()
        pairs = grads.view(np.result_type(grads, 1j)).T
        totals = np.zeros((len(pairs), self.inputs + 1), complex)
        for total, pair in zip(totals, pairs):
            np.add.at(total, rows, pair.astype(complex, order="C").ravel())
        return totals.T.copy().view(float)[:, : self.width]


@dataclass(frozen=True)
class ClassModel:
    """A ``network`` with its ``weights``, and the ``vocabulary`` of the words that it embeds."""

    vocabulary: CountedVocabulary
    network: WindowNetwork
    weights: np.ndarray

    @cached_property
    def classes(self) -> np.ndarray:
        """The class of each word id."""
        word_ids = np.arange(len(self.vocabulary))
        has_embedding = word_ids >= SHAPES
        has_own_class = has_embedding & (word_ids < SHAPES + SINGLE_WORD_CLASSES)
        return np.where(
            has_own_class,
            word_ids + SHAPES,
            has_embedding * SHAPES + self.vocabulary.shapes,
        )

    @cached_property
    def class_counts(self) -> np.ndarray:
        return np.bincount(self.classes, self.vocabulary.counts, NUM_CLASSES)

    @cached_property
    def unit_shares(self) -> np.ndarray:
        """The inverse class count for each word id. Shape classes add one for unseen words."""
        smoothed_counts = self.class_counts + (np.arange(NUM_CLASSES) < SHAPES)
        return 1 / smoothed_counts[self.classes]

    def windows(self, words: RaggedArray) -> np.ndarray:
        """Return the embedding rows of each word's context; the last row pads text boundaries."""
        radius = self.network.reach
        padding_idx = self.network.inputs
        shapes = self.vocabulary.shapes
        rows = np.append(np.arange(padding_idx), shapes[padding_idx:]).take(
            words.values
        )
        padded, positions = RaggedArray(rows, words.bounds).padded(radius, padding_idx)
        offsets = [offset for offset in range(-radius, radius + 1) if offset]
        return np.stack([padded.take(positions + offset) for offset in offsets], axis=1)

    def log_probabilities(self, words: RaggedArray) -> np.ndarray:
        """Return the natural log probability of each encoded word's class, given its context.

        Words are sorted by context so that identical windows share one forward pass.
        """
        windows = self.windows(words)
        hashes = reduce(
            lambda acc, rows: (acc + rows) * GOLDEN_RATIO_64,
            windows.view(np.uint64).T,
            0,
        )
        order, _ = sort_keys(hashes)
        windows = windows.take(order, axis=0)
        targets = self.classes.take(words.values.take(order))
        bounds = run_bounds(*windows.T)
        scores = np.zeros(len(targets))
        for start in range(0, len(bounds) - 1, BATCH_WORDS):
            offsets = bounds[start : start + BATCH_WORDS + 1]
            *_, odds = self.network.forward(
                self.weights, windows.take(offsets[:-1], axis=0)
            )
            batch, rows = slice(offsets[0], offsets[-1]), np.arange(len(odds)).repeat(
                np.diff(offsets)
            )
            log_norms = np.log(odds @ np.ones(NUM_CLASSES, odds.dtype))
            scores[order[batch]] = (
                np.log(odds.take(rows * NUM_CLASSES + targets[batch])) - log_norms[rows]
            )
        return scores


@dataclass(frozen=True)
class MaskedModel:
    """A ``classifier`` and a ``table`` with the ``key`` and ``count`` of words, bigrams and slots.

    A slot is the position before or after a given word, restricted to one class; ``kinds`` is the
    number of distinct words seen in it.
    """

    classifier: ClassModel
    table: KeyTable


def log_probabilities(
    words: RaggedArray, classifier: ClassModel, lookup: LookupFn
) -> np.ndarray:
    """Return the natural log probability of each word from ``word_keys``, given its context."""
    word_ids = classifier.vocabulary.number(words)
    unigram_probs = (
        np.maximum(lookup(words.values)[0], 1) * classifier.unit_shares[word_ids.values]
    )
    starts, after_keys, before_keys = _slots(words, classifier)
    discounted_counts = np.maximum(lookup(after_keys ^ before_keys)[0] - 1, 0)
    side_probs = np.array([unigram_probs, unigram_probs])
    for probs, slot_keys, positions in zip(
        side_probs, (after_keys, before_keys), (starts + 1, starts)
    ):
        total, num_distinct = np.maximum(lookup(slot_keys), 1)
        probs[positions] = (
            discounted_counts + num_distinct * unigram_probs[positions]
        ) / total
    return classifier.log_probabilities(word_ids) + np.log(side_probs.mean(axis=0))


def fit_masked_model(
    documents: DataFrame,
    text_col: str = "text",
    network: WindowNetwork = WindowNetwork(),
    steps: int = 3,
    epochs: int = 1,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Count all words, then train for ``epochs``, averaging weights ``steps`` times per epoch.

    Null texts are treated as empty, and rows are not deduplicated. Without training, as with an
    empty corpus, the result is a unigram model. The weights depend slightly on how the corpus is
    partitioned.
    """
    rng = np.random.default_rng(seed)
    weights = rng.normal(0, 0.15, sum(map(math.prod, network.shapes))).astype(
        np.float32
    )
    spark = documents.sparkSession
    folder = Folder.scratch(documents.sparkSession)
    with passing_scratch(spark), eager_shuffle_cleanup(spark):
        counts = count_words(documents, text_col)
        repeated_words = counts.filter("count > 1")
        embedded_words = repeated_words.orderBy(F.desc("count"), "key").limit(
            network.inputs - SHAPES
        )
        model = ClassModel(collect_vocabulary(counts, embedded_words), network, weights)
        *_, w2, b2 = network.layers(weights)
        w2[:] = 0
        b2[:] = np.log((model.class_counts + 1) / (model.class_counts + 1).sum())

        texts = documents.select(text_column(text_col))
        for step in range(epochs * steps):
            subset = texts.filter(
                F.pmod(F.xxhash64("text"), F.lit(steps)) == step % steps
            )
            model = _train_step(
                model,
                subset,
                learning_rate * (1 - step / (epochs * steps)),
                seed + step,
            )
        layout = PivotShards.plan(counts, most_waves=1)
        with limit_arrow_batch_size(spark):
            bigram_sums = _pair_sums(texts if epochs else texts.limit(0), layout, model)
        sums = bigram_sums.union(_word_sums(repeated_words))
        return MaskedModel(
            model, KeyTable.build(sums, _filter_repeated, ["count", "kinds"], folder)
        )


def score_texts(
    documents: DataFrame,
    model: MaskedModel,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Add each text's ``n_words``, total ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

    A text that is null or has no words scores 0 and has a null perplexity. Rows are scored
    independently, including duplicates; ``keep`` lists the input columns to retain, all by default.
    A table with more than ``shard_entries`` words and bigrams is sharded instead of broadcast,
    with the same result.
    """
    classifier = model.classifier

    def get_lookup_keys(texts: pa.Array) -> np.ndarray:
        words = word_keys(texts)
        _, after_keys, before_keys = _slots(words, classifier)
        return np.concatenate(
            [words.values, after_keys, before_keys, after_keys ^ before_keys]
        )

    def score_batch(texts: pa.Array, lookup: LookupFn) -> Sequence:
        words = word_keys(texts)
        log_likelihood = words.totals(log_probabilities(words, classifier, lookup))
        perplexity = np.exp(-log_likelihood / np.maximum(words.sizes, 1))
        return words.sizes, log_likelihood, pa.array(perplexity, mask=words.sizes == 0)

    schema = "n_words long, pseudo_log_likelihood double, pseudo_perplexity double"
    return annotate_from_table(
        documents,
        text_col,
        model.table,
        get_lookup_keys,
        score_batch,
        schema,
        keep,
        shard_entries,
        store_texts=True,
    )


def _slots(words: RaggedArray, classifier: ClassModel) -> Sequence[np.ndarray]:
    """Return each bigram's position and the slot keys after its first word and before its second.

    The bigram's own key is the XOR of the two slot keys.
    """
    starts = np.flatnonzero(np.diff(words.owners) == 0)
    keys = words.values
    salts = _class_salts(keys, classifier)
    return starts, *_slot_keys(
        keys[starts], keys[starts + 1], salts[starts], salts[starts + 1]
    )


def _class_salts(keys: np.ndarray, classifier: ClassModel) -> np.ndarray:
    word_ids = classifier.vocabulary.number(RaggedArray.of_sizes(keys, [len(keys)]))
    return (classifier.classes[word_ids.values].astype(np.uint64) + 1) * GOLDEN_RATIO_64


def _slot_keys(first: np.ndarray, second: np.ndarray, *salts: np.ndarray) -> Columns:
    after_keys = mix64(first.view(np.uint64) + salts[1])
    before_keys = mix64(second.view(np.uint64) - salts[0])
    return after_keys.view(np.int64), before_keys.view(np.int64)


def _pair_sums(
    texts: DataFrame, layout: PivotShards, classifier: ClassModel
) -> DataFrame:
    """Return packed ``count`` and ``kinds`` for repeated bigrams, and partial sums for slots."""

    def extract_bigrams(batch: pa.Array) -> Columns:
        words = word_keys(batch)
        starts = np.flatnonzero(np.diff(words.owners) == 0)
        return (
            np.zeros(len(starts), np.uint8),
            words.values[starts + 1],
            words.values[starts],
        )

    def aggregate_bigrams(bigrams: Columns) -> Iterator[Columns]:
        counts, _, second, first = bigrams
        salts = (_class_salts(keys, classifier) for keys in (first, second))
        after_keys, before_keys = _slot_keys(first, second, *salts)
        indices, counts = group_sums(after_keys ^ before_keys, counts)
        after_keys, before_keys, ones = (
            after_keys[indices],
            before_keys[indices],
            np.ones(len(counts), np.uint8),
        )
        is_split = layout.is_split(first[indices])
        yield _filter_repeated([after_keys ^ before_keys, counts, ones])
        yield _filter_repeated(
            sum_by_key([[column[~is_split] for column in (after_keys, counts, ones)]])
        )
        yield [column[is_split] for column in (after_keys, counts, ones)]
        yield before_keys, counts, ones

    return sum_windows(texts, layout, extract_bigrams, aggregate_bigrams)


def _word_sums(words: DataFrame) -> DataFrame:
    def pack_batches(batches: Batches) -> Iterator[Sequence]:
        for chunk in batched(batches, BATCHES_PER_PAYLOAD):
            sums = sum_by_key(
                [[column.to_numpy() for column in batch.columns] for batch in chunk]
            )
            yield [len(sums[0])], [pack_sorted(sums)]

    return materialize_as_table(
        map_batches(words.selectExpr("key", "count", "1L"), pack_batches, SUMS_SCHEMA)
    )


def _filter_repeated(sums: Columns) -> Columns:
    _, count, num_distinct = sums
    indices = np.flatnonzero(count > num_distinct)
    return [column.take(indices) for column in sums]


def _train_step(
    model: ClassModel, texts: DataFrame, learning_rate: float, seed: int
) -> ClassModel:
    """Run Adam on each partition and average the resulting weights, weighted by word count."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Batches) -> Iterator[Sequence]:
        base_model = broadcast_model.value
        rng = np.random.default_rng(seed)
        weights = base_model.weights.copy()
        num_words = 0
        num_updates = 0
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for chunk in text_slices(batches):
            words = base_model.vocabulary.encode(chunk["text"])
            order = rng.permutation(len(words.values))
            windows = base_model.windows(words).take(order, axis=0)
            targets = base_model.classes.take(words.values.take(order))
            for start in range(0, len(order), BATCH_WORDS):
                batch = slice(start, start + BATCH_WORDS)
                # The epsilon keeps the moments of unused weights from decaying to slow subnormals.
                gradient = (
                    base_model.network.gradient(weights, windows[batch], targets[batch])
                    + 1e-15
                )
                num_updates += 1
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                step_size = (
                    learning_rate
                    * math.sqrt(1 - 0.99**num_updates)
                    / (1 - 0.9**num_updates)
                )
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            num_words += len(order)
        if num_words:
            yield np.arange(len(weights)), weights, np.full(len(weights), num_words)

    partition_weights = map_batches(
        texts, train_partition, "place long, weight float, words long"
    )
    weighted_mean = F.expr("float(sum(double(weight) * words) / sum(words)) AS weight")
    averaged = (
        partition_weights.groupBy("place").agg(weighted_mean).toArrow().sort_by("place")
    )
    broadcast_model.destroy()
    return (
        replace(model, weights=averaged["weight"].to_numpy())
        if len(averaged)
        else model
    )
