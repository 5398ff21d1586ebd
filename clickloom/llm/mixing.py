"""Mix sources to target weights, producing shuffled shards of whole documents.

Each source's documents are bucketed into blocks by a seeded hash. A source's target is met by full
passes over its blocks, then a partial pass over its first blocks and a subset of one last block.
This gives an exact block quota, which ``quota_tree`` allocates to the shards. Each shard is then
randomly ordered on its own, so the texts go through one Spark shuffle and no global sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.frames import (
    join_to_corpus,
    column,
    restore_input_columns,
    nest_input_columns,
)
from clickloom.llm.quota_tree import MAX_DRAWS, allocate_quotas
from clickloom.llm.texts import WORD_PATTERN
from clickloom.operators.ordering import attach_running_totals
from clickloom.session import get_shuffle_partitions
from clickloom.sources.scratch import materialize_as_table

# The source plan is built on the driver and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 200_000

WeightsFn = Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix with ``scale`` times the corpus word count.

    No document appears more than ``max_repeats`` times. ``weights`` takes the source names in code
    point order, null last, and returns their weights. Blocks hold about ``block_documents``
    documents. There are at least ``min_shards`` shards of about ``shard_words`` words each.
    """

    weights: WeightsFn
    scale: float = 1.0
    max_repeats: int = 2
    block_documents: int = 32
    shard_words: int = 4_000_000
    min_shards: int = 8
    seed: int = 0


class MixResult(NamedTuple):
    """The mixed ``documents`` and the ``sizes`` of all input rows, both with a ``mix_key``."""

    documents: DataFrame
    sizes: DataFrame


def mix_sources(
    documents: DataFrame,
    config: MixConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixResult:
    """Sample whole documents until each source is within half a document of its target.

    The mix has the input columns plus ``shard`` and ``epoch``, which distinguishes repeats of a
    document. Each shard is in a single partition, in shuffled order. ``sizes`` has each row's
    ``doc_id``, ``size`` in words, ``source``, ``source_size`` and ``target``.

    Null is treated as a separate source. Texts that are null or have no words are never sampled,
    and rows with the same id, text and source are sampled together. The result is independent of
    the input partitioning, and an empty input produces an empty mix.
    """
    spark = documents.sparkSession
    source_col = column(source).cast("string").alias("source")
    key_col = F.xxhash64(
        F.lit(config.seed), column(doc_id), column(text), source_col
    ).alias("mix_key")
    word_count = F.coalesce(
        F.regexp_count(column(text), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")
    id_col = column(doc_id).alias("doc_id")
    doc_sizes = materialize_as_table(
        documents.select(id_col, word_count.alias("size"), source_col, key_col)
    )
    source_plan, total_words = _plan_sources(doc_sizes, config)

    def assign_blocks(rows: DataFrame) -> DataFrame:
        with_plan = rows.join(
            F.broadcast(source_plan), F.col("source").eqNullSafe(F.col("name"))
        )
        return with_plan.withColumn("block", F.pmod("mix_key", "blocks"))

    last_blocks = _select_from_last_blocks(
        assign_blocks(doc_sizes).filter("size > 0 AND remainder > 0")
    )
    quotas = materialize_as_table(
        source_plan.join(last_blocks, "number", "left").selectExpr(
            "number",
            "blocks",
            "chosen",
            "passes * blocks + coalesce(last_block + 1, 0) AS quota",
        )
    )
    block_counts = [
        row.quota for row in sorted(quotas.select("number", "quota").collect())
    ]
    num_shards = max(config.min_shards, math.ceil(total_words / config.shard_words))
    assignment_sql = """struct(shard, int(draw DIV blocks) AS epoch,
                    IF(draw = quota - 1, chosen, NULL) AS chosen)"""
    block_assignments = materialize_as_table(
        allocate_quotas(spark, block_counts, num_shards, config.seed)
        .join(F.broadcast(quotas), "number")
        .groupBy("number", F.expr("draw % blocks AS block"))
        .agg(F.expr(f"collect_list({assignment_sql}) AS uses"))
    )

    non_empty_docs = nest_input_columns(
        documents.filter(column(text).rlike(WORD_PATTERN)), source_col, key_col
    )
    mixed_docs = (
        join_to_corpus(
            assign_blocks(non_empty_docs), block_assignments, "number", "block"
        )
        .select("row", "mix_key", F.inline("uses"))
        .filter("chosen IS NULL OR array_contains(chosen, mix_key)")
        .drop("chosen")
        .repartitionById(min(num_shards, get_shuffle_partitions(spark)), "shard")
        .sortWithinPartitions("shard", F.xxhash64("mix_key", "epoch"))
    )
    sizes = assign_blocks(doc_sizes).select(*doc_sizes.columns, "source_size", "target")
    return MixResult(
        restore_input_columns(mixed_docs, "shard", "epoch", "mix_key"), sizes
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_repeats: int
) -> list[Fraction]:
    """Allocate ``scale * sum(sizes)`` by weight, redistributing any excess over a source's cap."""
    if len(weights) != len(sizes) or min(weights, default=0) < 0:
        raise ValueError("Every source needs a weight of 0 or more")
    nonzero_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(scale) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    # Process sources in the order they reach their cap, so a single pass is enough.
    for index in sorted(
        nonzero_weights, key=lambda index: sizes[index] / nonzero_weights[index]
    ):
        cap = Fraction(max_repeats * sizes[index])
        targets[index] = min(
            remaining_words * nonzero_weights[index] / remaining_weight, cap
        )
        remaining_words -= targets[index]
        remaining_weight -= nonzero_weights[index]
    return targets


def _plan_sources(doc_sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, float]:
    """Return the per-source sampling plan and the total target word count.

    Each source gets a block count and a target, split into full ``passes`` and a ``remainder``.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    stats = totals.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(stats) > MAX_SOURCES:
        raise ValueError(
            f"A mix can have {MAX_SOURCES} sources at most; group them first"
        )
    weights = config.weights([row.source for row in stats])
    targets = capped_targets(
        [row.size for row in stats], weights, config.scale, config.max_repeats
    )
    max_output_rows = config.max_repeats * sum(row.rows for row in stats)
    docs_per_block = max(
        config.block_documents, math.ceil(2 * max_output_rows / MAX_DRAWS)
    )
    plan = {
        "name": [row.source for row in stats],
        "number": list(range(len(stats))),
        "source_size": [row.size for row in stats],
        "target": list(map(float, targets)),
        "blocks": [math.ceil(row.rows / docs_per_block) for row in stats],
        "passes": [
            round(target) // max(row.size, 1) for row, target in zip(stats, targets)
        ],
        "remainder": [
            round(target) % max(row.size, 1) for row, target in zip(stats, targets)
        ],
    }
    column_types = dict.fromkeys(plan, pa.int64()) | {
        "name": pa.string(),
        "target": pa.float64(),
    }
    source_plan = doc_sizes.sparkSession.createDataFrame(
        pa.table(plan, pa.schema(column_types))
    )
    return source_plan, float(sum(targets))


def _select_from_last_blocks(rows: DataFrame) -> DataFrame:
    """Return the ``last_block`` each source's remainder reaches and the keys ``chosen`` from it.

    Documents are selected greedily, largest first, if they fit. The smallest skipped document is
    then added if it brings the total closer to the target.
    """
    block_sizes = rows.groupBy("number", "block", "remainder").agg(
        F.sum("size").alias("size")
    )
    last_blocks = (
        attach_running_totals(block_sizes, ["number"], ["block"], "size")
        .filter("size_before < remainder AND remainder <= size_before + size")
        .selectExpr("number", "block", "remainder - size_before AS room")
    )
    selection_sql = """aggregate(
        sort_array(collect_list(struct(size, mix_key)), false),
        named_struct('room', room, 'keys', CAST(array() AS array<bigint>),
                     'spare', CAST(NULL AS struct<size: bigint, mix_key: bigint>)),
        (so_far, next) -> IF(next.size <= so_far.room,
            named_struct('room', so_far.room - next.size,
                         'keys', array_append(so_far.keys, next.mix_key), 'spare', so_far.spare),
            named_struct('room', so_far.room, 'keys', so_far.keys, 'spare', next)),
        done -> IF(done.spare.size < 2 * done.room,
                   array_append(done.keys, done.spare.mix_key), done.keys))"""
    return (
        rows.join(F.broadcast(last_blocks), ["number", "block"])
        .groupBy("number", "block", "room", "mix_key")
        .agg(F.sum("size").alias("size"))
        .groupBy("number", F.col("block").alias("last_block"), "room")
        .agg(F.expr(selection_sql).alias("chosen"))
    )
