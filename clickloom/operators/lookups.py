"""Many-to-one joins that handle large lookup tables and skewed join keys.

Nearly every feature aggregates by key and joins the result back to the input. The aggregation
tolerates hot keys because Spark partially aggregates before the shuffle. The join does not: one
key may hold a third of the rows, and the lookup may grow with the log. Each lookup is therefore
materialized and sized first. If it fits ``spark.sql.autoBroadcastJoinThreshold``, and all lookups
together fit ``spark.clickloom.broadcastBudget``, it is broadcast to avoid shuffling the input.
Otherwise both sides are shuffled, with hot keys salted across several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from clickloom.functions.quoting import identifier
from clickloom.session import (
    get_broadcast_budget,
    get_broadcast_threshold,
    get_shuffle_partitions,
)
from clickloom.sources.folders import BucketSpec
from clickloom.sources.parts import PartitionBuckets
from clickloom.sources.scratch import pin

# Hash buckets per shuffle task. Counting by bucket instead of by key keeps skew detection cheap.
BUCKETS_PER_TASK = 32

# Whole-stage codegen emits one method for a chain of broadcast joins, and the JVM does not
# JIT-compile oversized methods. Coalescing to more partitions than exist ends the codegen stage
# without a shuffle.
MAX_JOINS_PER_METHOD = 9
ANY_PARTITION_COUNT = 2**31 - 1


@dataclass(frozen=True)
class Lookup:
    """A materialized table that is unique on ``keys``, with its estimated ``size`` in bytes."""

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def build(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialize ``table`` and create a lookup with its estimated size."""
        return cls.from_stored(pin(table), keys)

    @classmethod
    def from_stored(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup from an already saved or checkpointed table, estimating its size."""
        [(size,)] = table.selectExpr(f"sum({row_size_sql(table.schema)})").collect()
        return cls(table, keys, size or 0)

    @property
    def outputs(self) -> list[str]:
        return [name for name in self.table.columns if name not in self.keys]


def row_size_sql(schema: StructType) -> str:
    """Return SQL that estimates the size in bytes of one row in a hash table."""
    size_exprs = [f"{32 + 8 * len(schema)}L"]
    for field in schema:
        name = identifier(field.name)
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"coalesce(16 + 8L * array_size({name}), 0)")
        elif not isinstance(data_type, AtomicType):
            size_exprs.append(f"coalesce(8L * octet_length(string({name})), 0)")
    return " + ".join(size_exprs)


def select_broadcast_tables(
    spark: SparkSession, sizes: Sequence[int], limit: int | None = None
) -> list[bool]:
    """Flag tables to broadcast, smallest first, within the per-table limit and total budget."""
    limit, budget = (
        get_broadcast_threshold(spark) if limit is None else limit
    ), get_broadcast_budget(spark)
    sorted_indices = sorted(range(len(sizes)), key=sizes.__getitem__)
    cumulative_sizes = dict(zip(sorted_indices, accumulate(sorted(sizes))))
    return [
        size <= limit and cumulative_sizes[index] <= budget
        for index, size in enumerate(sizes)
    ]


def attach_lookups(
    rows: DataFrame,
    *lookups: Lookup,
    limit: int | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Left join ``lookups`` to ``rows``, keeping every input row exactly once.

    Rows with a null or unmatched join key get nulls. ``limit`` overrides the session's broadcast
    threshold in bytes. Input stored in ``buckets`` by a unique key stays in place: only its keys
    are shuffled to a large lookup, and the matches are joined back. Input in ``PartitionBuckets``
    also stays in place, and each partition looks up each of its distinct keys once.
    """
    output_cols = [
        *rows.columns,
        *(name for lookup in lookups for name in lookup.outputs),
    ]
    if len(set(output_cols)) < len(output_cols):
        duplicate_cols = sorted(
            {name for name in output_cols if output_cols.count(name) > 1}
        )
        raise ValueError(
            f"Lookup columns would clash with existing ones: {duplicate_cols}"
        )

    broadcast_mask = select_broadcast_tables(
        rows.sparkSession, [lookup.size for lookup in lookups], limit
    )
    small_lookups = [
        lookup
        for lookup, can_broadcast in zip(lookups, broadcast_mask)
        if can_broadcast
    ]
    large_lookups = [
        lookup
        for lookup, can_broadcast in zip(lookups, broadcast_mask)
        if not can_broadcast
    ]
    if isinstance(buckets, PartitionBuckets):
        input_df = rows
        for index, lookup in enumerate(large_lookups):
            lookup_df, join_keys = _alias_join_keys(
                _copartition_lookup(input_df, lookup, buckets), f"_large_{index}"
            )
            rows = _left_join(rows, lookup_df.hint("shuffle_hash"), join_keys)
    elif large_lookups and buckets:
        skewed_buckets = _find_skewed_buckets(rows, large_lookups)
        for matches_df in [
            _get_lookup_matches(rows, *pair, buckets)
            for pair in zip(large_lookups, skewed_buckets)
        ]:
            rows = rows.join(matches_df.hint("merge"), buckets.key, "left")
    elif large_lookups:
        skewed_buckets = _find_skewed_buckets(rows, large_lookups)
        rows = rows.withColumn("_origin", F.spark_partition_id())
        for index, lookup in enumerate(large_lookups):
            rows = _join_salted(rows, lookup, f"_large_{index}", skewed_buckets[index])
    # Apply broadcast joins last so that their columns are not carried through the shuffles.
    for index, lookup in enumerate(small_lookups):
        lookup_df, join_keys = _alias_join_keys(lookup, f"_small_{index}")
        if index and index % MAX_JOINS_PER_METHOD == 0:
            rows = rows.coalesce(ANY_PARTITION_COUNT)
        rows = _left_join(rows, lookup_df.hint("broadcast"), join_keys)
    return rows.selectExpr(*map(identifier, output_cols))


def combine_blocks(blocks: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Join column blocks that describe the same rows on ``keys``, which must be unique."""
    return reduce(
        lambda left, right: left.join(right.hint("merge"), list(keys)), blocks
    )


def validate_matching_keys(
    blocks: Mapping[str, DataFrame], keys: Sequence[str]
) -> None:
    """Raise ``ValueError`` unless every block has exactly the same keys as the first.

    Blocks are compared by row count and a 64-bit checksum of their keys, which avoids a join.
    """
    summary_dfs = [
        block.agg(F.lit(name), F.count("*"), F.bit_xor(F.xxhash64(*keys)))
        for name, block in blocks.items()
    ]
    key_stats = {
        name: stats for name, *stats in reduce(DataFrame.union, summary_dfs).collect()
    }
    reference, *others = blocks
    mismatched = [name for name in others if key_stats[name] != key_stats[reference]]
    if mismatched:
        raise ValueError(
            f"Blocks {mismatched} do not cover the same rows as '{reference}'"
        )


def _get_lookup_matches(
    rows: DataFrame,
    lookup: Lookup,
    skewed_buckets: Mapping[int, Sequence[int]],
    buckets: BucketSpec,
) -> DataFrame:
    """Return each row's unique key and lookup values, co-partitioned with ``rows``."""
    keys = map(identifier, dict.fromkeys([buckets.key, *lookup.keys]))
    keys_df = rows.selectExpr(*keys, "spark_partition_id() AS _origin")
    output_cols = list(map(identifier, lookup.outputs))
    # Grouping tells the optimizer that keys are unique, so it can eliminate the join if unused.
    return (
        _join_salted(keys_df, lookup, "_large", skewed_buckets)
        .repartition(buckets.count, buckets.key)
        .groupBy(buckets.key)
        .agg(*(F.expr(f"first({name}) AS {name}") for name in output_cols))
    )


def _copartition_lookup(
    rows: DataFrame, lookup: Lookup, partitions: PartitionBuckets
) -> Lookup:
    """Return the lookup entries that each partition needs, co-partitioned with ``rows``.

    Keys are deduplicated first, so a hot key is looked up only once per partition.
    """
    lookup_df, join_keys = _alias_join_keys(lookup, "_large")
    keys = [partitions.key, *lookup.keys]
    keys_df = rows.selectExpr(*map(identifier, keys)).distinct()
    matches_df = _left_join(keys_df, lookup_df.hint("merge"), join_keys).drop(
        *join_keys
    )
    return Lookup(
        matches_df.repartition(partitions.count, partitions.key), keys, lookup.size
    )


def _alias_join_keys(lookup: Lookup, prefix: str) -> tuple[DataFrame, dict[str, str]]:
    """Return the lookup table with aliased join keys, and a map from alias to input column."""
    aliases = {key: f"{prefix}_key_{index}" for index, key in enumerate(lookup.keys)}
    lookup_df = lookup.table.toDF(
        *[aliases.get(name, name) for name in lookup.table.columns]
    )
    return lookup_df, {alias: identifier(key) for key, alias in aliases.items()}


def _left_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, str]
) -> DataFrame:
    condition = " AND ".join(f"{column} = {key}" for key, column in join_keys.items())
    return rows.join(lookup_df, F.expr(condition), "left")


def _bucket(lookup: Lookup, key_exprs: Iterable[str]) -> str:
    """Return SQL for a key's hash bucket, casting to the lookup's types so both sides agree."""
    key_types = [
        lookup.table.schema[key].dataType.simpleString() for key in lookup.keys
    ]
    typed_keys = ", ".join(
        f"try_cast({expr} AS {data_type})"
        for expr, data_type in zip(key_exprs, key_types)
    )
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(lookup.table.sparkSession)
    return f"pmod(xxhash64({typed_keys}), {num_buckets})"


def _find_skewed_buckets(
    rows: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, list[int]]]:
    """Return each lookup's skewed hash buckets, grouped by the number of salts they need.

    A bucket is skewed if it holds more than half the average row count per task. Fewer than two
    buckets per task can qualify, which bounds the data collected to the driver.
    """
    bucket_exprs = ", ".join(
        _bucket(lookup, map(identifier, lookup.keys)) for lookup in lookups
    )
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("lookup"))
    skewed_df = (
        rows.selectExpr(f"posexplode(array({bucket_exprs})) AS (lookup, bucket)")
        .groupBy("lookup", "bucket")
        .count()
        .withColumn(
            "tasks", row_fraction * 2 * get_shuffle_partitions(rows.sparkSession)
        )
        .filter("tasks > 1")
        .selectExpr("lookup", "int(pow(2, ceil(log2(tasks))))", "bucket")
    )
    skewed_buckets: list[dict[int, list[int]]] = [{} for _ in lookups]
    for index, num_salts, bucket in sorted(skewed_df.collect()):
        skewed_buckets[index].setdefault(num_salts, []).append(bucket)
    return skewed_buckets


def _join_salted(
    rows: DataFrame,
    lookup: Lookup,
    prefix: str,
    skewed_buckets: Mapping[int, Sequence[int]],
) -> DataFrame:
    """Run a salted sort-merge join, replicating lookup rows in skewed buckets once per salt.

    The salt is derived from the row's original partition ID. Unlike a row hash, this can separate
    duplicate rows; unlike a random number, it is deterministic across task retries.
    """
    lookup_df, join_keys = _alias_join_keys(lookup, prefix)
    when_clauses = "".join(
        f" WHEN _bucket IN ({', '.join(map(str, buckets))}) THEN {num_salts}"
        for num_salts, buckets in skewed_buckets.items()
    )
    num_salts = f"CASE{when_clauses} ELSE 1 END" if when_clauses else "1"
    replicated_df = (
        lookup_df.selectExpr("*", f"{_bucket(lookup, join_keys)} AS _bucket")
        .selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS _copy")
        .drop("_bucket")
    )
    salted_df = (
        rows.selectExpr("*", f"{_bucket(lookup, join_keys.values())} AS _bucket")
        .selectExpr("*", f"pmod(_origin, {num_salts}) AS _salt")
        .drop("_bucket")
    )
    joined_df = _left_join(
        salted_df, replicated_df.hint("merge"), {**join_keys, "_copy": "_salt"}
    )
    return joined_df.drop("_copy", "_salt")
