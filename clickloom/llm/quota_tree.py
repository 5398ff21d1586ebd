"""Allocate exact per-source block quotas to shards using a hypergeometric splitting tree.

If all sampled blocks were shuffled and split into equal shards, the per-source counts in the first
half of the shards would be multivariate hypergeometric, and so on down to single shards. The tree
therefore matches the distribution of a global shuffle, while subtrees split in separate tasks. Each
shard gets a disjoint range of each source's draws, spread over the source by a keyed permutation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.tasks import Batches, map_batches
from clickloom.llm.texts import GOLDEN_RATIO_64, mix64, concat_ranges

# NumPy's exact sampler requires the total block count to be below this limit.
MAX_DRAWS = 10**9
LEVELS_PER_STAGE = 6
FEISTEL_ROUNDS = 6

_NODE_SCHEMA = "first long, shards long, starts array<long>, counts array<long>"


class Node(NamedTuple):
    """A shard range (``first``, ``shards``) and per-source draw ranges (``starts``, ``counts``)."""

    first: int
    shards: int
    starts: np.ndarray
    counts: np.ndarray

    def descend(self, levels: int, seed: int) -> Iterator[Node]:
        """Yield the nodes ``levels`` down, stopping at leaves. Deterministic for a given seed."""
        if not levels or self.shards == 1:
            yield self
            return
        half = self.shards // 2
        rng = np.random.default_rng([seed, self.first, self.shards])
        left_size = int(self.counts.sum()) * half // self.shards
        left = rng.multivariate_hypergeometric(self.counts, left_size)
        yield from Node(self.first, half, self.starts, left).descend(levels - 1, seed)
        rest = Node(
            self.first + half,
            self.shards - half,
            self.starts + left,
            self.counts - left,
        )
        yield from rest.descend(levels - 1, seed)


def allocate_quotas(
    spark: SparkSession, quotas: Sequence[int], shards: int, seed: int = 0
) -> DataFrame:
    """Assign exactly one ``shard`` to each source ``number`` and ``draw`` index below its quota."""
    sizes = np.array(quotas, np.int64)

    def iter_descendants(batches: Batches) -> Iterator[Node]:
        for batch in batches:
            for first, count, *vectors in zip(*batch.columns):
                node = Node(
                    first.as_py(),
                    count.as_py(),
                    *(v.values.to_numpy() for v in vectors),
                )
                yield from node.descend(LEVELS_PER_STAGE, seed)

    def split_nodes(batches: Batches) -> Iterator[Sequence]:
        for node in iter_descendants(batches):
            yield [[value] for value in node]

    def assign_draws(batches: Batches) -> Iterator[Sequence]:
        for leaf in iter_descendants(batches):
            source_ids = np.repeat(np.arange(len(sizes)), leaf.counts)
            keys = mix64(source_ids.view(np.uint64) * GOLDEN_RATIO_64 + seed)
            draws = permute(
                concat_ranges(leaf.starts, leaf.counts), sizes[source_ids], keys
            )
            yield source_ids, draws, np.full(len(source_ids), leaf.first)

    root = pa.table([[0], [shards], [np.zeros_like(sizes)], [sizes]], Node._fields)
    nodes = spark.createDataFrame(root, _NODE_SCHEMA)
    max_span = shards
    while max_span > 2**LEVELS_PER_STAGE:
        n_tasks = min(
            shards // max_span * 2**LEVELS_PER_STAGE,
            spark.sparkContext.defaultParallelism,
        )
        nodes = map_batches(nodes, split_nodes, _NODE_SCHEMA).repartition(
            n_tasks, "first"
        )
        max_span = -(-max_span // 2**LEVELS_PER_STAGE)
    return map_batches(nodes, assign_draws, "number long, draw long, shard int")


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` defined by its key.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        high = values[pending] >> bits
        low = values[pending] & mask
        for round_index in range(FEISTEL_ROUNDS):
            high, low = (
                low,
                high ^ mix64(keys[pending] + low * FEISTEL_ROUNDS + round_index) & mask,
            )
        values[pending] = high << bits | low
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
