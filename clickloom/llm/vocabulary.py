"""A vocabulary of frequent words, with word shapes as the fallback for out-of-vocabulary words."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.frames import text_column
from clickloom.llm.keys import KeyIndex
from clickloom.llm.tasks import count_keys
from clickloom.llm.texts import RaggedArray, Words, byte_set, split_words
from clickloom.sources.scratch import materialize_as_table

# A word's shape combines the character classes of its first and last bytes. Class 0 is the default.
_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_FIRST_BYTES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    _LETTERS,
)
_LAST_BYTES = _LETTERS, b".!?", b",;:"
SHAPES = SPARE_BIT = 16

_FIRST_CLASS, _LAST_CLASS = (
    np.select(list(map(byte_set, classes)), [1, 2, 3]).astype(np.uint8)
    for classes in (_FIRST_BYTES, _LAST_BYTES)
)


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token IDs: ``SHAPES`` IDs for rare words, then one per word in ``keys``."""

    keys: np.ndarray

    def __len__(self) -> int:
        return SHAPES + len(self.keys)

    @property
    def shapes(self) -> np.ndarray:
        """The word shape of each token ID."""
        return np.concatenate([np.arange(SHAPES), self.keys % SHAPES])

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as a sequence of token IDs."""
        return self.number(word_keys(texts))

    def number(self, words: RaggedArray) -> RaggedArray:
        """Map the output of ``word_keys`` to token IDs."""
        ranks = self._index.places(words.values, (words.values & SHAPES - 1) - SHAPES)
        return RaggedArray(ranks + SHAPES, words.bounds)

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex.of(self.keys)


@dataclass(frozen=True)
class CountedVocabulary(Vocabulary):
    """A vocabulary with an occurrence count for each token ID."""

    counts: np.ndarray


def word_keys(texts: pa.Array | Words) -> RaggedArray:
    """Hash each word to an int64 whose low bits hold an unset ``SPARE_BIT`` and the word shape."""
    words = split_words(texts)
    data = words.data.values
    shapes = 4 * _FIRST_CLASS.take(data[words.starts]) + _LAST_CLASS.take(
        data[words.ends - 1]
    )
    keys = words.hashes.values * (2 * SPARE_BIT) + shapes
    return RaggedArray(keys.view(np.int64), words.hashes.bounds)


def fit_vocabulary(
    documents: DataFrame,
    min_fraction: float,
    text_col: str = "text",
    key_fn: Callable[[pa.Array], RaggedArray] = word_keys,
) -> CountedVocabulary:
    """Fit a vocabulary of frequent words, ordered by descending count.

    A word must occur at least twice and make up at least ``min_fraction`` of all occurrences. This
    limits the vocabulary to ``1 / min_fraction`` words regardless of corpus size.
    """
    return build_vocabulary_from_counts(
        count_words(documents, text_col, key_fn), min_fraction
    )


def build_vocabulary_from_counts(
    counts: DataFrame, min_fraction: float
) -> CountedVocabulary:
    """Build a vocabulary from the output of ``count_words``. See ``fit_vocabulary``."""
    [(total,)] = counts.agg(F.sum("count")).collect()
    min_count = max(2.0, min_fraction * (total or 0))
    return collect_vocabulary(counts, counts.filter(F.col("count") >= min_count))


def count_words(
    documents: DataFrame,
    text_col: str = "text",
    key_fn: Callable[[pa.Array], RaggedArray] = word_keys,
) -> DataFrame:
    """Return a materialized table with the ``key`` and ``count`` of every word."""
    counts = count_keys(
        documents.select(text_column(text_col)),
        lambda batch: key_fn(batch["text"]).values,
    )
    return materialize_as_table(counts)


def collect_vocabulary(counts: DataFrame, selected: DataFrame) -> CountedVocabulary:
    """Collect the ``selected`` rows of ``count_words`` and assign token IDs by descending count."""
    shape_counts = np.zeros(SHAPES, np.int64)
    for shape, occurrences in (
        counts.groupBy(F.pmod("key", F.lit(SHAPES))).sum("count").collect()
    ):
        shape_counts[shape] = occurrences

    frequent_words = selected.toArrow().sort_by(
        [("count", "descending"), ("key", "ascending")]
    )
    keys = frequent_words["key"].to_numpy()
    occurrences = frequent_words["count"].to_numpy()
    np.subtract.at(shape_counts, keys % SHAPES, occurrences)
    return CountedVocabulary(keys, np.concatenate([shape_counts, occurrences]))
