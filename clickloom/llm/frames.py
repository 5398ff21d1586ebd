"""DataFrame helpers that preserve input columns and avoid shuffling document text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.session import get_broadcast_threshold

# Shuffling full documents is expensive, so use a higher broadcast threshold than Spark's default.
MAX_BROADCAST_BYTES = 64 << 20


def column(name: str) -> Column:
    """Return the column ``name``, quoted to handle dots and backticks."""
    return F.col(identifier(name))


def text_column(name: str) -> Column:
    """Return the column ``name`` as valid UTF-8 aliased to ``text``, with nulls as empty strings."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit(""))).alias(
        "text"
    )


def non_conflicting_columns(
    names: Iterable[str], added_cols: Iterable[str]
) -> list[str]:
    """Return the ``names`` that are not in ``added_cols``, compared case-insensitively as in Spark."""
    reserved_names = {name.lower() for name in added_cols}
    return [name for name in names if name.lower() not in reserved_names]


def nest_input_columns(rows: DataFrame, *working_cols: Column) -> DataFrame:
    """Select ``working_cols`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return rows.select(F.struct(*map(column, rows.columns)).alias("row"), *working_cols)


def restore_input_columns(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Unnest the ``row`` struct. ``added_cols`` replace columns of the same name or are appended."""
    remaining = {name.lower(): F.col(name) for name in added_cols}
    input_names = rows.schema["row"].dataType.names
    columns = [
        remaining.pop(name.lower(), F.col("row")[name].alias(name))
        for name in input_names
    ]
    return rows.select(*columns, *remaining.values())


def join_to_corpus(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left-join full-text ``rows`` to a materialized lookup table with one row per join key.

    The lookup table is broadcast if its measured size is small enough and broadcast joins are
    enabled. Otherwise both sides are shuffled, with hot keys split across several tasks.
    """
    session_threshold = get_broadcast_threshold(rows.sparkSession)
    limit = (
        max(session_threshold, MAX_BROADCAST_BYTES)
        if session_threshold >= 0
        else session_threshold
    )
    return attach_lookups(rows, Lookup.from_stored(lookup_df, keys), limit=limit)
