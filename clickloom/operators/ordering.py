"""Global row numbers and running totals, computed without a single-partition sort.

Both operators range-partition and sort the rows, so a large group can span many partitions, and
then offset each partition by the total of the preceding ones. Range boundaries are
nondeterministic, so the sorted rows are pinned before the offsets are computed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.sources.scratch import pin

# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    within: str | None = None,
) -> NumberedRows:
    """Add a 0-based bigint row number, sorted by ``order``, which must have no ties.

    If ``within`` is given, numbering restarts for each value of that column. It must be non-null
    and have low cardinality, e.g. column names or class labels.
    """
    group_cols = [within] if within else []
    sorted_df = pin(
        rows.orderBy(*group_cols, *order).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            f"monotonically_increasing_id() % {2**ROW_OFFSET_BITS} AS _place",
        )
    )
    # Collects one row per partition, plus one for each group boundary inside a partition.
    segments = (
        sorted_df.groupBy("_part", *group_cols)
        .agg(F.expr("min(_place) AS _first"), F.expr("count(*) AS _rows"))
        .collect()
    )
    partition_sizes = Counter()
    group_offsets = {}
    total = 0
    for segment in sorted(
        segments, key=lambda segment: (segment["_part"], segment["_first"])
    ):
        if within:
            group_offsets.setdefault(segment[within], total)
        partition_sizes[segment["_part"]] += segment["_rows"]
        total += segment["_rows"]

    offsets = accumulate(
        (partition_sizes[i] for i in range(max(partition_sizes, default=0))), initial=0
    )
    row_number = F.expr(
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    if group_offsets:
        offset_map = F.create_map(
            *map(F.lit, chain.from_iterable(group_offsets.items()))
        )
        row_number -= F.try_element_at(offset_map, within)
    return NumberedRows(
        sorted_df.withColumn(output_col, row_number).drop("_part", "_place"), total
    )


def attach_running_totals(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], weight: str
) -> DataFrame:
    """Add each group's exclusive running sum ``{weight}_before`` and its total ``{weight}_total``.

    Supports any number of groups of any size. Group keys must be non-null, and ``order`` must
    have no ties within a group.
    """
    before_col = f"{weight}_before"
    total_col = f"{weight}_total"
    sorted_df = pin(
        rows.orderBy(*group_cols, *order).withColumn("_part", F.spark_partition_id())
    )

    def sum_preceding(window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(weight).over(frame), F.lit(0))

    # A group has at most one subtotal per partition, so these windows stay small.
    by_group = Window.partitionBy(*group_cols)
    offsets = (
        sorted_df.groupBy("_part", *group_cols)
        .agg(F.sum(weight).alias(weight))
        .withColumns(
            {
                before_col: sum_preceding(by_group.orderBy("_part")),
                total_col: F.sum(weight).over(by_group),
            }
        )
        .drop(weight)
    )
    local_sum = sum_preceding(Window.partitionBy("_part", *group_cols).orderBy(*order))
    joined_df = sorted_df.join(offsets, ["_part", *group_cols])
    return joined_df.withColumn(before_col, F.col(before_col) + local_sum).drop("_part")
