"""Aggregate per-task histograms and find the best split for each node in a tree level."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack

from pyspark import RDD, Broadcast, StorageLevel

from clickloom.models.binning import BinLayout
from clickloom.models.histograms import (
    TreeLevel,
    Offer,
    SplitConstraints,
    PackedHistogram,
    merge_histograms,
    find_best_splits,
    partition_histogram,
)
from clickloom.workers import exclude_imports_from_gc

# Histograms with at most this many cells in total are merged on the driver to avoid a shuffle.
COLLECTED_CELLS = 1_000_000
SHARD_CELLS = 4_000_000


class SplitSearch:
    """Finds splits from the root down, retaining each level's histograms until closed.

    Each of the ``num_tasks`` tasks produces up to ``max_cells`` histogram cells per level.
    """

    def __init__(
        self, layout: Broadcast[BinLayout], num_tasks: int, max_cells: int
    ) -> None:
        self.layout = layout
        self.above = []
        self.held = ExitStack()
        self.shuffled = num_tasks * max_cells > COLLECTED_CELLS
        self.shards = min(num_tasks, math.ceil(num_tasks * max_cells / SHARD_CELLS))

    def offers(
        self,
        histograms: RDD[PackedHistogram] | list[PackedHistogram],
        level: TreeLevel,
        constraints: SplitConstraints,
        last: bool,
    ) -> list[Offer]:
        """Return the best split for each splittable node, ordered by slot.

        ``histograms`` may be an already collected list unless the search is ``shuffled``. The
        histograms of the ``last`` level, which are the largest, are not cached.
        """
        if self.shuffled:
            candidates = self._by_shard(histograms, level, constraints, last).collect()
        else:
            collected = (
                histograms if isinstance(histograms, list) else histograms.collect()
            )
            self.above = [
                merge_histograms(collected + self.above, level, self.layout.value)
            ]
            candidates = find_best_splits(
                *self.above, level, self.layout.value, constraints
            )
        candidates.sort(
            key=lambda split: (split.slot, split.gain, -split.question.position)
        )
        return list({split.slot: split for split in candidates}.values())

    def close(self) -> None:
        self.held.close()

    def _by_shard(
        self,
        histograms: RDD[PackedHistogram],
        level: TreeLevel,
        constraints: SplitConstraints,
        last: bool,
    ) -> RDD[Offer]:
        layout, num_shards = self.layout, self.shards

        def merge_shard(pairs: Iterable[tuple]) -> Iterator[tuple]:
            exclude_imports_from_gc()
            (shard, *_), partial_histograms = zip(*pairs)
            yield shard, merge_histograms(partial_histograms, level, layout.value)

        shuffled_rdd = histograms.flatMap(
            lambda histogram: partition_histogram(histogram, layout.value, num_shards)
        ).partitionBy(num_shards)
        # Both RDDs share a partitioner, so their union has one partition per shard.
        combined_rdd = shuffled_rdd.union(*self.above) if self.above else shuffled_rdd
        merged_rdd = combined_rdd.mapPartitions(merge_shard, preservesPartitioning=True)
        self.held.callback(shuffled_rdd.cleanShuffleDependencies)
        if not last:
            self.above = [cached(merged_rdd)]
            self.held.callback(merged_rdd.unpersist)
        return merged_rdd.values().flatMap(
            lambda histogram: find_best_splits(
                histogram, level, layout.value, constraints
            )
        )


def cached(items: RDD) -> RDD:
    # This storage level lets the JVM pass cached bytes to Python without deserializing them first.
    return items.persist(StorageLevel.MEMORY_AND_DISK_DESER)
