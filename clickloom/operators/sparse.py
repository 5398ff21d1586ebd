"""Sparse feature matrices, stored as plain array columns.

Each row has ascending ``feature_indices`` and, unless all its features are 0/1 indicators, the
corresponding ``feature_values``. Arrays can be saved as Parquet and read by any tool.
A category table with a ``feature_index`` column maps each index to its feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier
from clickloom.operators.categories import (
    CATEGORY,
    COLUMN,
    attach_categories,
    get_broadcastable_columns,
    column_position,
    melt,
)
from clickloom.operators.encoding import native_sort_keys
from clickloom.operators.ordering import NumberedRows, add_row_numbers
from clickloom.sources.folders import BucketSpec

INDEX = "feature_index"
INDICES = "feature_indices"
VALUES = "feature_values"
WIDTH = "feature_count"


class DesignMatrix(NamedTuple):
    """Sparse ``rows``, their ``features`` metadata table, and the vector size ``width``."""

    rows: DataFrame
    features: DataFrame
    width: int


class VectorSegment(NamedTuple):
    """A vector slice of size ``width``, as SQL expressions for its non-zero indices and values."""

    indices: str
    values: str
    width: int

    @classmethod
    def sparse(
        cls, width: int, indices: str = INDICES, values: str | None = None
    ) -> VectorSegment:
        """Build a segment from array columns; without ``values``, each listed index has value 1."""
        ones_sql = f"array_repeat(1D, size({identifier(indices)}))"
        values_sql = (
            f"cast({identifier(values)} AS array<double>)" if values else ones_sql
        )
        return cls(identifier(indices), values_sql, width)

    @classmethod
    def numeric(cls, columns: Sequence[str]) -> VectorSegment:
        """Build a segment with one index per numeric column, treating null as 0."""
        value_exprs = [f"coalesce(double({identifier(name)}), 0D)" for name in columns]
        index_exprs = [
            f"IF({value} = 0, -1, {index})" for index, value in enumerate(value_exprs)
        ]
        return cls(
            f"array_remove(array({', '.join(index_exprs)}), -1)",
            f"array_remove(array({', '.join(value_exprs)}), 0D)",
            len(columns),
        )


def concat_segments(rows: DataFrame, segments: Sequence[VectorSegment]) -> DataFrame:
    """Concatenate segments into ``feature_count``, ``feature_indices`` and ``feature_values``."""
    width, index_exprs = 0, []
    for segment in segments:
        shifted_indices = f"transform({segment.indices}, place -> place + {width})"
        index_exprs.append(shifted_indices if width else segment.indices)
        width += segment.width
    return rows.withColumns(
        {
            WIDTH: F.lit(width),
            INDICES: F.expr(f"concat({', '.join(index_exprs)})"),
            VALUES: F.expr(
                f"concat({', '.join(segment.values for segment in segments)})"
            ),
        }
    )


def indicator_sort_keys(rows: DataFrame, columns: Sequence[str]) -> list[Column | str]:
    """Return category sort keys: position in ``columns``, then the column's native sort order."""
    return [F.expr(column_position(columns)), *native_sort_keys(rows, columns)]


def index_features(
    features: DataFrame, order: Sequence[Column | str], name: str = INDEX
) -> NumberedRows:
    """Assign 0-based feature indices in ``order``. Vector indices are 32-bit integers."""
    numbered_df, total = add_row_numbers(features, order, name)
    if total >= 2**31:
        raise ValueError(f"{total} features are more than one vector can hold")
    return NumberedRows(
        numbered_df.withColumn(name, F.expr(f"int({identifier(name)})")), total
    )


def attach_indicators(
    rows: DataFrame,
    features: DataFrame,
    columns: Sequence[str],
    name: str = INDICES,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Add the ascending indices of each row's categories, skipping those not in ``features``."""
    # Pack the broadcastable columns' indices into an array first, so later shuffles move narrower rows.
    index_table = features.select(COLUMN, CATEGORY, INDEX)
    first_batch = (
        columns if buckets else get_broadcastable_columns(rows, index_table, columns)
    )
    rows = rows.withColumn("_places", F.expr("cast(array() AS array<int>)"))
    for batch in filter(
        None, [first_batch, [column for column in columns if column not in first_batch]]
    ):
        index_cols = [f"_index_{column}" for column in batch]
        indices_sql = ", ".join(
            f"coalesce({identifier(index_col)}, -1)" for index_col in index_cols
        )
        rows = (
            attach_categories(
                rows, features, batch, {INDEX: "_index_{}"}, buckets=buckets
            )
            .withColumn("_places", F.expr(f"concat(_places, array({indices_sql}))"))
            .drop(*index_cols)
        )
    return rows.withColumn(name, F.expr("sort_array(array_remove(_places, -1))")).drop(
        "_places"
    )


def one_hot_encode(rows: DataFrame, columns: Sequence[str]) -> DesignMatrix:
    """One-hot encode every distinct non-null value of each column, with no minimum frequency."""
    categories = melt(rows, columns).dropna().distinct()
    features, width = index_features(categories, indicator_sort_keys(rows, columns))
    features = features.select(INDEX, COLUMN, CATEGORY)
    return DesignMatrix(attach_indicators(rows, features, columns), features, width)
