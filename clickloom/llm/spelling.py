"""Estimate word probabilities with a byte-level bigram model fitted on a corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.tasks import Batches, map_batches, text_slices
from clickloom.llm.texts import WHITE_SPACE, Words, byte_set, split_words, text_bytes

# Words are identified by hash, so the hash width caps the cost of even a long key or address.
HASH_BITS = 64

_SYMBOLS = np.where(byte_set(WHITE_SPACE), ord(" "), np.arange(256)).astype(np.uint16)


class SpellingModel(NamedTuple):
    """A byte bigram model of space-padded words. ``bits`` holds each bigram's surprisal."""

    bits: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> SpellingModel:
        smoothed = counts.reshape(256, 256) + 1 / 256
        return cls(-np.log2(smoothed / smoothed.sum(axis=1, keepdims=True)).ravel())

    def chances(self, texts: pa.Array | Words) -> np.ndarray:
        """Return the probability of each word, including an empty word that ends each text."""
        words = split_words(texts)
        spans = np.column_stack([words.starts, words.ends + 1]).ravel()
        costs = np.append(self.bits.take(_byte_pairs(words.data.values)), 0)
        bits = np.add.reduceat(costs, spans)[::2]
        bits = np.insert(
            bits, words.hashes.bounds[1:], self.bits[int.from_bytes(b"  ")]
        )
        return np.exp2(-np.minimum(bits, HASH_BITS))


def fit_spelling(texts: DataFrame) -> SpellingModel:
    """Fit the model on byte bigram counts from the ``text`` column, which must not be null."""

    def count_bigrams(batches: Batches) -> Iterator[Sequence]:
        counts = np.zeros(256**2, np.int64)
        for batch in text_slices(batches):
            bigrams = _byte_pairs(text_bytes(batch["text"], after=b"  ").values)
            counts += np.bincount(bigrams, minlength=len(counts))
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_batches(texts, count_bigrams, "key long, count long")
        .groupBy("key")
        .sum("count")
    )
    keys, counts = (col.to_numpy() for col in totals.toArrow().columns)
    return SpellingModel.of_counts(np.bincount(keys, counts, 256**2))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each byte and its predecessor as a 16-bit bigram key."""
    symbols = _SYMBOLS.take(np.insert(data, 0, ord(" ")))
    return symbols[:-1] << 8 | symbols[1:]
