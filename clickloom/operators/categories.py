"""Process multiple categorical columns in a single pass.

A *category table* has one row per ``(column_name, category)``, where the category is the column
value cast to a string. It takes one scan and one shuffle to build for any number of columns.
Dictionaries, counts and rates are also saved and applied to new rows in this format.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from clickloom.functions.quoting import identifier, text_literal
from clickloom.operators.lookups import (
    Lookup,
    attach_lookups,
    combine_blocks,
    select_broadcast_tables,
    row_size_sql,
)
from clickloom.session import get_shuffle_partitions
from clickloom.sources.folders import BucketSpec
from clickloom.sources.parts import PartitionBuckets
from clickloom.sources.scratch import materialize_as_table

COLUMN = "column_name"
CATEGORY = "category"

# A checkpoint is always scanned in full. If scanning it once per column would waste more bytes
# than this, it is first rewritten as a table partitioned by column name.
RESCAN_LIMIT = 512 * 1024**2

# Maximum number of input shuffles. Each column too large to broadcast costs one.
MOST_ROW_SHUFFLES = 3


def melt(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*keep, column_name, category)`` row per input row and column."""
    string_exprs = [
        F.expr(f"string({identifier(name)}) AS {identifier(name)}") for name in columns
    ]
    return rows.unpivot(list(keep), string_exprs, COLUMN, CATEGORY)


def group_by_categories(
    rows: DataFrame,
    columns: Sequence[str],
    also_by: Sequence[str] = (),
    using: Sequence[str] = (),
) -> GroupedData:
    """Group by the categories of all ``columns`` at once, retaining ``using`` for aggregation."""
    return melt(rows, columns, [*also_by, *using]).groupBy(COLUMN, CATEGORY, *also_by)


def column_position(columns: Sequence[str]) -> str:
    """Return SQL for the 1-based index of a category table's ``column_name`` in ``columns``."""
    return f"array_position(array({', '.join(map(text_literal, columns))}), {COLUMN})"


def attach_categories(
    rows: DataFrame,
    table: DataFrame,
    columns: Sequence[str],
    output_patterns: Mapping[str, str],
    extra_keys: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Left join a saved or checkpointed category table to ``rows`` on each of ``columns``.

    ``output_patterns`` maps the table's columns to output names, with ``{}`` as a placeholder for
    the input column name. ``extra_keys`` lists additional join keys, such as the period. Lookups
    are sized per column, so one large column does not prevent broadcasting the others.
    With many large columns the input is materialized, so pass only the columns that are needed.
    Input stored in ``buckets`` is neither materialized nor shuffled; see ``attach_lookups``.
    """
    table = _filter_by_column_names(table, columns).select(
        COLUMN, CATEGORY, *extra_keys, *output_patterns
    )
    sizes = _estimate_lookup_sizes(rows, table, columns)
    total_size = sum(sizes.values())
    broadcast_mask = select_broadcast_tables(rows.sparkSession, list(sizes.values()))
    output_cols = [
        alias
        for column in columns
        for _, alias in _output_aliases(output_patterns, column)
    ]

    enriched_df, remaining_cols = rows, list(columns)
    large_cols = [
        column
        for column, can_broadcast in zip(sizes, broadcast_mask)
        if not can_broadcast
    ]
    if len(large_cols) > MOST_ROW_SHUFFLES and not isinstance(
        buckets, PartitionBuckets
    ):
        combined_lookup = Lookup(
            _filter_by_column_names(table, large_cols),
            [COLUMN, CATEGORY, *extra_keys],
            total_size,
        )
        enriched_df = _attach_via_unpivot(
            rows, combined_lookup, large_cols, output_patterns, extra_keys, buckets
        )
        remaining_cols = [column for column in columns if column not in large_cols]

    if total_size * (len(remaining_cols) - 1) > RESCAN_LIMIT and not table.inputFiles():
        table = materialize_as_table(
            _filter_by_column_names(table, remaining_cols), partition_by=COLUMN
        )
    lookups = []
    for column in remaining_cols:
        join_key = column
        data_type = rows.schema[column].dataType
        # Integers join fastest in their native type; other types may not round-trip via string.
        if not isinstance(data_type, (IntegralType, StringType)):
            join_key = f"_text_{column}"
            data_type = StringType()
            enriched_df = enriched_df.withColumn(
                join_key, F.expr(f"string({identifier(column)})")
            )
        lookup_df = _filter_by_column_names(table, [column]).selectExpr(
            f"try_cast({CATEGORY} AS {data_type.simpleString()}) AS {identifier(join_key)}",
            *map(identifier, extra_keys),
            *[
                f"{source} AS {alias}"
                for source, alias in _output_aliases(output_patterns, column)
            ],
        )
        lookups.append(Lookup(lookup_df, [join_key, *extra_keys], sizes[column]))
    enriched_df = attach_lookups(enriched_df, *lookups, buckets=buckets)
    return enriched_df.selectExpr(*map(identifier, rows.columns), *output_cols)


def get_broadcastable_columns(
    rows: DataFrame, table: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Return the ``columns`` whose subset of the category table is small enough to broadcast."""
    sizes = _estimate_lookup_sizes(
        rows, _filter_by_column_names(table, columns), columns
    )
    return list(
        compress(
            sizes, select_broadcast_tables(rows.sparkSession, list(sizes.values()))
        )
    )


def _estimate_lookup_sizes(
    rows: DataFrame, table: DataFrame, columns: Sequence[str]
) -> dict[str, int]:
    """Estimate lookup bytes per column, excluding column names and stringified integer keys."""
    size_exprs = (
        row_size_sql(table.drop(COLUMN).schema),
        f"coalesce(octet_length({CATEGORY}), 0)",
    )
    sizes_df = table.groupBy(COLUMN).agg(
        *(F.expr(f"sum({size_expr})") for size_expr in size_exprs)
    )
    return dict.fromkeys(columns, 0) | {
        column: (
            size - string_size
            if isinstance(rows.schema[column].dataType, IntegralType)
            else size
        )
        for column, size, string_size in sizes_df.collect()
    }


def _filter_by_column_names(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    return table.filter(f"{COLUMN} IN ({', '.join(map(text_literal, columns))})")


def _output_aliases(
    output_patterns: Mapping[str, str], column: str
) -> list[tuple[str, str]]:
    return [
        (identifier(source), identifier(pattern.format(column)))
        for source, pattern in output_patterns.items()
    ]


def _attach_via_unpivot(
    rows: DataFrame,
    lookup: Lookup,
    columns: Sequence[str],
    output_patterns: Mapping[str, str],
    extra_keys: Sequence[str],
    buckets: BucketSpec | None,
) -> DataFrame:
    """Look up any number of large columns by unpivoting, joining once and pivoting back."""
    if not buckets:
        rows = materialize_as_table(
            rows.withColumn("_row", F.monotonically_increasing_id())
        )
    row_key, num_partitions = buckets or (
        "_row",
        get_shuffle_partitions(rows.sparkSession),
    )
    long_df = attach_lookups(melt(rows, columns, keep=[row_key, *extra_keys]), lookup)
    pivot_exprs = [
        F.expr(f"max(IF({COLUMN} = {text_literal(column)}, {source}, NULL)) AS {alias}")
        for column in columns
        for source, alias in _output_aliases(output_patterns, column)
    ]
    # The join spreads a row's values across partitions, so map-side aggregation would not help.
    pivoted_df = (
        long_df.repartition(num_partitions, row_key).groupBy(row_key).agg(*pivot_exprs)
    )
    joined_df = combine_blocks([rows, pivoted_df], [row_key])
    return joined_df if buckets else joined_df.drop(row_key)
