"""Score texts with an n-gram model that is too large for one task.

The model is sharded by the last two words of each context, so each position can be scored from a
single shard. Texts are read once and their n-grams are shuffled to the shards. To handle skew, hot
shards are replicated across several salt buckets (the ``lane`` column). Cost therefore grows with
the sum of the corpus and model sizes, not their product, and no process loads the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.kneser_ney import (
    BASE,
    WORD_BITS,
    KneserNeyModel,
    ModelArrays,
    word_ngrams,
)
from clickloom.llm.tasks import Batches, map_batches, run_bounds, text_slices
from clickloom.llm.texts import RaggedArray
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.session import get_shuffle_partitions
from clickloom.sources.scratch import materialize_as_table

# SQL expressions for an n-gram's second-to-last and third-to-last word ids; null if absent.
_PREVIOUS_WORD_SQL = f"IF(key < {BASE**2}, NULL, (key >> {WORD_BITS}) % {BASE})"
_SECOND_PREVIOUS_WORD_SQL = (
    f"IF(key < {BASE**3}, NULL, (key >> {2 * WORD_BITS}) % {BASE})"
)


class ShardMap(NamedTuple):
    """The ``first`` shard and shard ``count`` for the contexts ending in each word id."""

    first: np.ndarray
    count: np.ndarray

    @classmethod
    def plan(cls, model: KneserNeyModel, shard_entries: int) -> ShardMap:
        """Plan shards of about ``shard_entries`` n-grams.

        Rare words share a shard, while frequent words span several.
        """
        first = np.zeros(BASE, np.int64)
        count = np.ones(BASE, np.int64)
        ngram_counts = (
            model.table.groupBy(F.expr(_PREVIOUS_WORD_SQL).alias("previous"))
            .count()
            .dropna()
        )
        shard_id, shard_size = 0, 0
        for word_id, size in sorted(ngram_counts.collect()):
            if shard_size and shard_size + size > shard_entries:
                shard_id, shard_size = shard_id + 1, 0
            first[word_id], count[word_id] = shard_id, (
                -(-size // shard_entries) if model.order > 2 else 1
            )
            shard_id = shard_id + count[word_id] - 1
            shard_size = shard_size + size
        return cls(first, count)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        prev_word, second_prev_word = (
            ngrams >> offset * WORD_BITS & BASE - 1 for offset in (1, 2)
        )
        return self.first[prev_word] + second_prev_word % self.count[prev_word]


def sharded_entropies(
    rows: DataFrame, model: KneserNeyModel, shard_entries: int
) -> DataFrame:
    """Compute the ``entropy`` of ``text`` under the full model for each binary ``fingerprint``.

    Rows with the same fingerprint must have the same text, which must not be null.
    """
    shard_map = ShardMap.plan(model, shard_entries)
    requests = materialize_as_table(_build_shard_requests(rows, model, shard_map))
    shard_loads = materialize_as_table(
        requests.groupBy("shard").agg(F.sum("positions").alias("load"))
    )
    [(total_load,)] = shard_loads.agg(F.sum("load")).collect()
    partition_share = (
        F.col("load") / (total_load or 1) * get_shuffle_partitions(rows.sparkSession)
    )
    replica_counts = Lookup.from_stored(
        shard_loads.select("shard", F.ceil(partition_share).alias("lanes")), ["shard"]
    )

    # Salting with the partition id spreads identical rows and is stable across task retries.
    salt_sql = "pmod(xxhash64(fingerprint, spark_partition_id()), lanes) AS lane"
    salted_requests = attach_lookups(requests, replica_counts).selectExpr(
        "shard", salt_sql, "fingerprint", "grams"
    )
    scoring_input = (
        attach_lookups(_build_shard_entries(model, shard_map), replica_counts)
        .selectExpr(
            "shard", "explode(sequence(0L, lanes - 1)) AS lane", *model.table.columns
        )
        .unionByName(salted_requests, allowMissingColumns=True)
        .repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", F.isnull("key"))
    )
    order, outcomes = model.order, model.outcomes

    def score_requests(batches: Batches) -> Iterator[Sequence]:
        for (*_, is_request), group in groupby(
            _iter_group_slices(batches), itemgetter(0)
        ):
            group_batches = map(itemgetter(1), group)
            if not is_request:
                entries = (
                    batch.select(["key", "share", "backoff"]) for batch in group_batches
                )
                shard_model = ModelArrays.build(
                    pa.Table.from_batches(entries), order, outcomes
                )
                continue
            for batch in group_batches:
                sizes = batch["grams"].value_lengths().to_numpy()
                ngrams = RaggedArray.of_sizes(
                    batch["grams"].flatten().to_numpy(), sizes
                )
                yield batch["fingerprint"], shard_model.bits(ngrams), sizes

    scores = map_batches(
        scoring_input, score_requests, "fingerprint binary, bits double, positions int"
    )
    return scores.groupBy("fingerprint").agg(
        F.expr("sum(bits) / sum(positions) AS entropy")
    )


def _build_shard_requests(
    rows: DataFrame, model: KneserNeyModel, shard_map: ShardMap
) -> DataFrame:
    """Return one row per input row and shard, with the ``grams`` to be scored by that shard."""
    vocabulary, order = model.vocabulary, model.order

    def split_by_shard(batches: Batches) -> Iterator[Sequence]:
        for batch in text_slices(batches):
            ngrams = word_ngrams(batch["text"], vocabulary, order)
            shard_ids = shard_map.shard_of(ngrams.values)
            sort_order = np.argsort(shard_ids, kind="stable")
            shard_ids = shard_ids[sort_order]
            row_indices = ngrams.owners[sort_order]
            bounds = run_bounds(shard_ids, row_indices)
            ngram_lists = pa.ListArray.from_arrays(bounds, ngrams.values[sort_order])
            starts = bounds[:-1]
            yield batch["fingerprint"].take(row_indices[starts]), shard_ids[
                starts
            ], np.diff(bounds), ngram_lists

    schema = "fingerprint binary, shard long, positions long, grams array<long>"
    return map_batches(rows.select("fingerprint", "text"), split_by_shard, schema)


def _build_shard_entries(model: KneserNeyModel, shard_map: ShardMap) -> DataFrame:
    """Replicate each n-gram to every ``shard`` that may back off to it."""
    shard_ranges = pa.table(
        [np.arange(BASE), *shard_map], ["previous", "first", "count"]
    )
    target_shards_sql = f"""CASE WHEN previous IS NULL THEN sequence(0L, {sum(shard_map).max() - 1}L)
                      WHEN earlier IS NULL THEN sequence(first, first + count - 1)
                      ELSE array(first + earlier % count) END"""
    return (
        model.table.selectExpr(
            "*",
            f"{_PREVIOUS_WORD_SQL} AS previous",
            f"{_SECOND_PREVIOUS_WORD_SQL} AS earlier",
        )
        .join(
            F.broadcast(model.table.sparkSession.createDataFrame(shard_ranges)),
            "previous",
            "left",
        )
        .selectExpr(*model.table.columns, f"explode({target_shards_sql}) AS shard")
    )


def _iter_group_slices(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield slices of the sorted batches, keyed by ``(shard, lane, is_request)``."""
    for batch in batches:
        key_columns = batch["shard"], batch["lane"], batch["key"].is_null()
        key_columns = [col.to_numpy(zero_copy_only=False) for col in key_columns]
        for start, stop in pairwise(run_bounds(*key_columns)):
            yield tuple(col[start] for col in key_columns), batch.slice(
                start, stop - start
            )
