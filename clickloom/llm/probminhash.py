"""ProbMinHash sketches (Ertl, 2020) and the probability Jaccard similarity that they estimate.

A text is a bag of word shingles, each weighted by its frequency. For weights ``x`` and ``y``
the similarity is the sum, over shared shingles ``i``, of ``1 / sum_j max(x_j / x_i, y_j / y_i)``
(Moulton and Jiang, 2018). Without repeated shingles this equals the ordinary Jaccard similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickloom.llm.texts import (
    GOLDEN_RATIO_64,
    RaggedArray,
    factorize,
    mix64,
    shingles,
    split_words,
)

# Dense text-by-shingle matrices are built in column blocks of about this many elements.
STRIP_CELLS = 1 << 21


class ShingleCounts(NamedTuple):
    """The distinct ``shingles`` of each text in a batch, with their per-text frequencies."""

    shingles: RaggedArray
    weights: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleCounts:
        all_shingles = shingles(split_words(texts).hashes, width)
        text_ids = all_shingles.owners
        distinct, codes = factorize(
            all_shingles.values + text_ids.view(np.uint64) * GOLDEN_RATIO_64
        )
        unique_idx = np.empty(len(distinct), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        sizes = np.bincount(text_ids[unique_idx], minlength=len(texts))
        return cls(
            RaggedArray.of_sizes(all_shingles.values[unique_idx], sizes),
            np.bincount(codes),
        )

    def sketches(self, num_registers: int) -> np.ndarray:
        """Return one sketch per text. Registers match with probability equal to text similarity.

        Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to
        a random register, which stores the shingle with the earliest arrival. A shingle is pruned
        once its arrival time reaches the maximum over its text's registers, which in a long text
        takes a single arrival.
        """
        elements = self.shingles.values
        text_ids = self.shingles.owners
        rates = self.weights
        min_arrivals = np.full(len(self.shingles.sizes) * num_registers, np.inf)
        registers = np.zeros(len(min_arrivals), np.uint64)
        last_arrivals = np.zeros(len(elements))
        num_draws = 0
        while len(elements):
            draw_idx = num_draws + np.arange(1 + num_draws // 2, dtype=np.uint64)
            draws = mix64(elements + (draw_idx[:, None] + 1) * GOLDEN_RATIO_64)
            intervals = -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40) / rates
            intervals[0] += last_arrivals
            arrivals = intervals.cumsum(axis=0) if len(draw_idx) > 1 else intervals
            targets = text_ids * num_registers + (
                (draws & 2**24 - 1) * num_registers >> 24
            ).view(np.int64)
            np.minimum.at(min_arrivals, targets.ravel(), arrivals.ravel())
            min_idx = np.flatnonzero(arrivals == min_arrivals[targets])
            registers[targets.ravel()[min_idx]] = elements[min_idx % len(elements)]

            active = (
                arrivals[-1]
                < min_arrivals.reshape(-1, num_registers).max(axis=1)[text_ids]
            )
            elements = elements[active]
            text_ids = text_ids[active]
            rates = rates[active]
            last_arrivals = arrivals[-1, active]
            num_draws = num_draws + len(draw_idx)
        return registers.reshape(-1, num_registers)

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at two indices."""
        spans = [
            slice(*self.shingles.bounds[text_id : text_id + 2])
            for text_id in (left, right)
        ]
        values = [self.shingles.values[span] for span in spans]
        _, left_idx, right_idx = np.intersect1d(
            *values, assume_unique=True, return_indices=True
        )
        all_x, all_y = (self.weights[span] for span in spans)
        order = np.argsort(all_x[left_idx] / all_y[right_idx])
        x = all_x[left_idx[order]]
        y = all_y[right_idx[order]]
        # Sorted by x / y, the y term is the maximum for earlier shingles and x for later ones.
        x_terms = (all_x.sum() - x.cumsum()) / x
        y_terms = (all_y.sum() - y.sum() + y.cumsum()) / y
        return float((1 / (x_terms + y_terms)).sum())

    def similarity_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's similarity, exact unless shingles repeat.

        If the shared shingles make up fractions ``a`` and ``b`` of the two texts' total weights,
        merging them into one can only raise the similarity, to ``1 / (1 / a + 1 / b - 1)``.
        """
        text_ids = self.shingles.owners
        num_texts = len(self.shingles.sizes)
        _, codes = factorize(self.shingles.values)
        shared = np.flatnonzero(np.bincount(codes)[codes] > 1)
        distinct, columns = factorize(codes[shared])
        width = max(1, min(len(distinct), STRIP_CELLS // num_texts))
        left_overlap, right_overlap = np.zeros((2, len(left), len(right)))
        for start in range(0, len(distinct), width):
            in_block = (columns >= start) & (columns < start + width)
            block = np.zeros((num_texts, width), np.float32)
            block[text_ids[shared[in_block]], columns[in_block] - start] = self.weights[
                shared[in_block]
            ]
            left_overlap += block[left] @ np.sign(block[right]).T
            right_overlap += np.sign(block[left]) @ block[right].T
        totals = self.shingles.totals(self.weights)
        with np.errstate(divide="ignore"):
            return 1 / (
                totals[left, None] / left_overlap + totals[right] / right_overlap - 1
            )
