"""Vectorized extraction and hashing of bytes, words and n-grams for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([256**size - 1 for size in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Per-text values in one flat array: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def padded(self, gap: int, fill_value: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the values with ``gap`` padding entries around each text, and their new indices."""
        indices = concat_ranges(
            self.bounds[:-1] + gap * np.arange(1, len(self.bounds)), self.sizes
        )
        result = np.full(
            len(indices) + gap * len(self.bounds), fill_value, self.values.dtype
        )
        result[indices] = self.values
        return result, indices

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per text. ``weights`` must have one entry for each value."""
        sums = np.zeros(len(self.bounds) - 1, np.result_type(weights, np.int64))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums


class Words(NamedTuple):
    """Word hashes and byte offsets for a batch of texts."""

    hashes: RaggedArray
    data: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def byte_set(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def text_bytes(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> RaggedArray:
    """Return each text's UTF-8 bytes between ``before`` and ``after``. Texts must not be null."""
    framed = pc.binary_join_element_wise(before, texts.cast(pa.binary()), after, b"")
    _, offsets, data = framed.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(framed) + 1).astype(np.int64)
    return RaggedArray(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def split_words(texts: pa.Array | Words) -> Words:
    """Find ``WORD_PATTERN`` matches and hash each to 64 bits. ``Words`` input is returned as is."""
    if isinstance(texts, Words):
        return texts
    data = text_bytes(texts, after=b"\n")
    is_space = (data.values == 0x20) | (data.values - 0x09 <= 0x0D - 0x09)
    boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
    starts, ends = boundaries[::2], boundaries[1::2]

    windows = _eight_byte_windows(data.values, "<u8")
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    )
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word = np.repeat(long_words, extra_chunks)
    offsets = 8 * concat_ranges(1, extra_chunks)
    chunks = (
        windows[starts[word] + offsets]
        & _LOW_BYTES[np.minimum(lengths[word] - offsets, 8)]
    )
    np.add.at(hashes, word, mix64(chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64))
    return Words(
        RaggedArray(mix64(hashes), np.searchsorted(starts, data.bounds)),
        data,
        starts,
        ends,
    )


def shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` words. A shorter text yields one shingle if it has any words."""
    (padded, _), sizes = words.padded(width, 0), words.sizes
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step - width]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    starts = words.bounds[:-1] + width * np.arange(1, len(sizes) + 1)
    return RaggedArray.of_sizes(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), counts
    )


def byte_ngrams(data: RaggedArray, order: int) -> RaggedArray:
    """Encode each n-gram of ``order`` bytes (max 7) as a big-endian integer with a leading 1 bit."""
    counts = np.maximum(data.sizes - order + 1, 0)
    is_valid_start = np.ones(len(data.values), bool)
    is_valid_start[concat_ranges(data.bounds[:-1] + counts, data.sizes - counts)] = (
        False
    )
    ngrams = (_eight_byte_windows(data.values, ">u8") >> (64 - 8 * order))[
        is_valid_start
    ]
    ngrams |= 256**order
    return RaggedArray.of_sizes(ngrams, counts)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _eight_byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the eight-byte window at each offset as an integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))
