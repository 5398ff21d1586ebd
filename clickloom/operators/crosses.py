"""Dense codes for feature crosses of encoded columns, computed and joined on integer keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier
from clickloom.operators.lookups import (
    Lookup,
    attach_lookups,
    combine_blocks,
    select_broadcast_tables,
    row_size_sql,
)
from clickloom.operators.ordering import add_row_numbers
from clickloom.session import get_shuffle_partitions
from clickloom.sources.folders import BucketSpec
from clickloom.sources.scratch import pin


def attach_code_crosses(
    rows: DataFrame,
    left: Sequence[str],
    right: Sequence[str],
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Add the same features as ``attach_crosses``, for columns of codes from 0 to 2**31 - 1.

    Each pair is packed into one bigint. Its string form, which orders the new codes, is built only
    once per distinct pair. Input stored in ``buckets`` by a unique key is not shuffled.
    """
    pair_exprs = {
        f"{a}_{b}": f"int({identifier(a)}) * {2**32} + int({identifier(b)})"
        for a in left
        for b in right
    }
    row_key, num_partitions = buckets or (
        "_row",
        get_shuffle_partitions(rows.sparkSession),
    )
    keyed_df = (
        rows
        if buckets
        else pin(rows.withColumn(row_key, F.monotonically_increasing_id()))
    )
    explode_expr = (
        f"posexplode(array({', '.join(pair_exprs.values())})) AS (_cross, _pair)"
    )
    long_df = keyed_df.selectExpr(identifier(row_key), explode_expr)
    sort_key = F.expr(f"(_pair DIV {2**32}) || '_' || (_pair % {2**32})")
    distinct_df = long_df.drop(row_key).dropna().distinct()
    dictionary_df = add_row_numbers(
        distinct_df, [sort_key], "_code", within="_cross"
    ).rows

    lookup_df = dictionary_df.select("_pair", "_code")
    sizes_df = dictionary_df.groupBy("_cross").agg(
        F.expr(f"sum({row_size_sql(lookup_df.schema)})")
    )
    sizes = dict.fromkeys(range(len(pair_exprs)), 0) | dict(sizes_df.collect())
    broadcast_mask = select_broadcast_tables(rows.sparkSession, list(sizes.values()))
    small_crosses = {
        index: name for index, name in enumerate(pair_exprs) if broadcast_mask[index]
    }
    large_crosses = {
        index: name
        for index, name in enumerate(pair_exprs)
        if not broadcast_mask[index]
    }
    if large_crosses:
        is_large = F.col("_cross").isin(*large_crosses)
        size = sum(map(sizes.get, large_crosses))
        lookup = Lookup(dictionary_df.filter(is_large), ["_cross", "_pair"], size)
        pivot_exprs = [
            F.expr(f"max(IF(_cross = {index}, _code, NULL))").alias(name)
            for index, name in large_crosses.items()
        ]
        # The join spreads a row's values across partitions, so map-side aggregation would not help.
        encoded_df = attach_lookups(long_df.filter(is_large), lookup).repartition(
            num_partitions, row_key
        )
        keyed_df = combine_blocks(
            [keyed_df, encoded_df.groupBy(row_key).agg(*pivot_exprs)], [row_key]
        )

    join_keys = {
        f"_pair_{name}": F.expr(pair_exprs[name]) for name in small_crosses.values()
    }
    lookups = [
        Lookup(
            lookup_df.filter(f"_cross = {index}").toDF(join_key, name),
            [join_key],
            sizes[index],
        )
        for (index, name), join_key in zip(small_crosses.items(), join_keys)
    ]
    crossed_df = attach_lookups(keyed_df.withColumns(join_keys), *lookups)
    return crossed_df.selectExpr(*map(identifier, [*rows.columns, *pair_exprs]))
