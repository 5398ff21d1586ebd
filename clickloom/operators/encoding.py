"""Ordinal encoding, feature crosses and one-hot encoding for categorical columns.

A *dictionary* is a category table with a 0-based ``code`` that is contiguous within each column.
Fitting and encoding are separate steps, so a dictionary can be saved and applied to new data.
Nulls are not encoded; fill them first to treat them as a category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickloom.functions.labels import label_counts
from clickloom.functions.quoting import identifier, text_literal
from clickloom.operators.categories import (
    CATEGORY,
    COLUMN,
    attach_categories,
    column_position,
    group_by_categories,
    melt,
)
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.operators.ordering import add_row_numbers
from clickloom.sources.folders import BucketSpec

CODE = "code"
FIRST_SEEN = "first_seen"

# More indicator columns than this make the query plan too wide to run; long format has no limit.
MOST_DUMMY_COLUMNS = 10_000


def fit_lexical(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a dictionary in lexicographic (code point) order: '' < '-1' < '10' < '2'."""
    return _build_dictionary(melt(rows, columns).distinct(), [CATEGORY])


def fit_sorted(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit a dictionary in each column's native sort order, so numeric 2 comes before 10."""
    return _build_dictionary(
        melt(rows, columns).distinct(), native_sort_keys(rows, columns)
    )


def fit_first_seen_dictionary(
    rows: DataFrame, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fit a dictionary in order of first appearance, with rows sorted by ``order``."""
    return _build_dictionary(
        aggregate_first_seen(rows, columns, order), [FIRST_SEEN, CATEGORY]
    )


def build_new_dictionary_entries(
    dictionary_df: DataFrame,
    rows: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return entries for categories not in ``dictionary_df``, using the next available codes."""
    unseen_df = aggregate_first_seen(rows, columns, order).join(
        dictionary_df, [COLUMN, CATEGORY], "anti"
    )
    code_offsets = Lookup.build(
        dictionary_df.groupBy(COLUMN).agg(F.expr("count(*) AS _taken")), [COLUMN]
    )
    entries_df = attach_lookups(
        _build_dictionary(unseen_df, [FIRST_SEEN, CATEGORY]), code_offsets
    )
    return entries_df.selectExpr(
        COLUMN, CATEGORY, f"{CODE} + coalesce(_taken, 0) AS {CODE}"
    )


def encode(
    rows: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Replace ``columns`` with their codes. Values not in the dictionary become null."""
    encoded_df = attach_categories(
        rows, dictionary_df, columns, {CODE: "_code_{}"}, buckets=buckets
    )
    source_cols = [
        f"_code_{name}" if name in columns else name for name in rows.columns
    ]
    return encoded_df.selectExpr(*map(identifier, source_cols)).toDF(*rows.columns)


def attach_crosses(
    rows: DataFrame, left: Sequence[str], right: Sequence[str], separator: str = "_"
) -> DataFrame:
    """Add a feature cross ``{a}_{b}`` for each pair of ``left`` and ``right`` columns.

    Values are concatenated and encoded in lexicographic order. Pairs that produce the same string
    share a code; use a separator that appears in no value to avoid such collisions.
    """
    concat_exprs = {
        f"{a}_{b}": F.expr(
            f"concat(string({identifier(a)}), {text_literal(separator)}, string({identifier(b)}))"
        )
        for a in left
        for b in right
    }
    crossed_df = rows.withColumns(concat_exprs)
    return encode(
        crossed_df, fit_lexical(crossed_df, list(concat_exprs)), list(concat_exprs)
    )


def dummy_columns(rows: DataFrame, column: str) -> tuple[DataFrame, list[str]]:
    """One-hot encode ``column``, replacing it with a 0/1 ``{column}_{value}`` column per value.

    Also returns the new column names in order. A null value is encoded as all zeros.
    """
    quoted_col = identifier(column)
    distinct_df = (
        rows.filter(f"{quoted_col} IS NOT NULL").selectExpr(quoted_col).distinct()
    )
    values_df = (
        distinct_df.orderBy(quoted_col)
        .limit(MOST_DUMMY_COLUMNS + 1)
        .selectExpr(f"string({quoted_col})")
    )
    values = [value for (value,) in values_df.collect()]
    if len(values) > MOST_DUMMY_COLUMNS:
        raise ValueError(
            f"'{column}' has too many values for a column each; use list_dummies"
        )
    output_cols = [f"{column}_{value}" for value in values]
    indicators = [
        F.expr(f"int(string({quoted_col}) <=> {text_literal(value)})").alias(name)
        for value, name in zip(values, output_cols)
    ]
    return rows.select("*", *indicators).drop(column), output_cols


def list_dummies(rows: DataFrame, column: str) -> DataFrame:
    """One-hot encode ``column`` in long format, with one row per input row and distinct value.

    Unlike ``dummy_columns``, this has no cardinality limit. Each output row has the indicator's
    ``column_name`` and ``column_position``, and the 0/1 ``indicator``.
    """
    dictionary_df = fit_sorted(rows, [column])
    quoted_col = identifier(column)
    cardinality = dictionary_df.count()
    names_df = dictionary_df.selectExpr(
        f"int({CODE}) AS column_position",
        f"{text_literal(f'{column}_')} || {CATEGORY} AS {COLUMN}",
    )
    positions = f"slice(sequence(0, {cardinality}), 1, {cardinality})"
    encoded_df = encode(rows, dictionary_df, [column])
    long_df = encoded_df.selectExpr("*", f"explode({positions}) AS column_position")
    return attach_lookups(
        long_df, Lookup.from_stored(names_df, ["column_position"])
    ).selectExpr(
        *(identifier(name) for name in rows.columns if name != column),
        COLUMN,
        "column_position",
        f"int({quoted_col} <=> column_position) AS indicator",
    )


def native_sort_keys(rows: DataFrame, columns: Sequence[str]) -> list[Column | str]:
    """Return sort keys that order each column's categories by the column's original data type."""
    cols_by_type: dict[str, list[str]] = {}
    for name in columns:
        data_type = rows.schema[name].dataType
        if not isinstance(data_type, StringType):
            cols_by_type.setdefault(data_type.simpleString(), []).append(name)
    typed_keys = [
        F.expr(
            f"IF({column_position(names)} > 0, try_cast({CATEGORY} AS {data_type}), NULL)"
        )
        for data_type, names in cols_by_type.items()
    ]
    return [*typed_keys, CATEGORY]


def aggregate_first_seen(
    rows: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    label_col: str | None = None,
) -> DataFrame:
    """Build a category table with ``first_seen``, the minimum ``order`` value per category.

    If ``label_col`` is given, the same pass also counts ``labelled_rows`` and ``clicks``.

    Taking the minimum of a struct directly would make Spark sort every (row, column) pair. Sorting
    within partitions once instead lets a hash aggregate find the first row in each partition.
    """
    count_cols = ["labelled_rows", "clicks"] if label_col else []
    sorted_df = rows.sortWithinPartitions(*order).withColumns(
        {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    agg_input_cols = ["_place", *order, *([label_col] if label_col else [])]
    per_partition_df = group_by_categories(
        sorted_df, columns, ["_part"], agg_input_cols
    ).agg(
        *[
            F.expr(f"min_by({name}, _place) AS {name}")
            for name in map(identifier, order)
        ],
        *(label_counts(label_col) if label_col else []),
    )
    return per_partition_df.groupBy(COLUMN, CATEGORY).agg(
        F.min(F.struct(*order)).alias(FIRST_SEEN),
        *[F.expr(f"sum({name}) AS {name}") for name in count_cols],
    )


def _build_dictionary(
    categories_df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    non_null_df = categories_df.filter(f"{CATEGORY} IS NOT NULL")
    return add_row_numbers(non_null_df, order, CODE, within=COLUMN).rows.select(
        COLUMN, CATEGORY, CODE
    )
