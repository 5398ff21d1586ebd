"""Grouped statistics, joined back to the source table or to another table.

Null and NaN values are ignored, and rows with a null key are excluded from grouping. Statistics
with the same keys share one aggregation and one join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.quoting import identifier
from clickloom.operators.categories import attach_categories, group_by_categories
from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.operators.ordering import attach_running_totals
from clickloom.sources.folders import BucketSpec
from clickloom.sources.scratch import pin


def _variance(value: Column) -> Column:
    # Merging partial means can leave a rounding error, but equal values must give exactly 0.
    all_equal = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(all_equal, 0.0).otherwise(F.var_samp(value))


_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "count": F.count,
    "nunique": F.count_distinct,
    "sum": lambda value: F.coalesce(F.sum(value), F.lit(0)),
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "var": _variance,
    "std": lambda value: F.sqrt(_variance(value)),
}
STATISTIC_KINDS = (*_AGGREGATES, "median")
ZERO_DEFAULT_KINDS = ("count", "nunique", "sum")


@dataclass(frozen=True)
class Statistic:
    """An exact aggregate of the column ``value``, where ``kind`` is one of ``STATISTIC_KINDS``.

    Variance and standard deviation are sample statistics (n-1 denominator). The output column
    ``name`` defaults to ``{value}_{keys}_{kind}``.
    """

    kind: str
    value: str
    name: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in STATISTIC_KINDS:
            raise ValueError(
                f"Unknown statistic '{self.kind}'; choose from {STATISTIC_KINDS}"
            )

    def output(self, keys: Sequence[str], prefix: str = "") -> str:
        return prefix + (self.name or "_".join([self.value, *keys, self.kind]))


def compute_group_statistics(
    rows: DataFrame, keys: Sequence[str], *statistics: Statistic, prefix: str = ""
) -> DataFrame:
    """Return one row per group with its keys and statistics."""
    rows = rows.dropna(subset=list(keys))
    stats_by_name = {
        statistic.output(keys, prefix): statistic for statistic in statistics
    }
    aggregates, median_dfs = [], []
    for name, statistic in stats_by_name.items():
        value = _nan_to_null(rows, statistic.value)
        if statistic.kind == "median":
            median_dfs.append(_compute_exact_medians(rows, keys, value, name))
        else:
            aggregates.append(_AGGREGATES[statistic.kind](value).alias(name))
    result = rows.groupBy(*keys).agg(*aggregates) if aggregates else median_dfs.pop()
    for median_df in median_dfs:
        result = result.join(median_df, list(keys))
    return result.select(*keys, *stats_by_name)


def attach_group_statistics(
    rows: DataFrame, keys: Sequence[str], *statistics: Statistic
) -> DataFrame:
    """Add each row's group statistics, or nulls if any of its keys is null."""
    return attach_lookups(
        rows, Lookup.build(compute_group_statistics(rows, keys, *statistics), keys)
    )


def attach_history_statistics(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *statistics: Statistic,
    prefix: str = "",
) -> DataFrame:
    """Aggregate ``history`` by ``keys`` and join the statistics to ``rows``.

    For unmatched rows, counts and sums are 0 and the other statistics are null.
    """
    stats_df = compute_group_statistics(history, keys, *statistics, prefix=prefix)
    zero_fill_cols = [
        stat.output(keys, prefix)
        for stat in statistics
        if stat.kind in ZERO_DEFAULT_KINDS
    ]
    return attach_lookups(rows, Lookup.build(stats_df, keys)).fillna(
        0, subset=zero_fill_cols
    )


def attach_frequencies(
    rows: DataFrame,
    columns: Sequence[str],
    counts: DataFrame | None = None,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Count-encode each column as ``{column}_count_num``, the number of rows with the same value.

    If a saved category table of ``counts`` is given, it is used instead; unseen values get null.
    """
    counts = (
        pin(group_by_categories(rows, columns).count()) if counts is None else counts
    )
    return attach_categories(
        rows, counts, columns, {"count": "{}_count_num"}, buckets=buckets
    )


def attach_flag_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    flags: Sequence[str],
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Add ``{flag}_{key}_mean``, ``_var`` and ``_sum`` for each integer flag and individual key.

    Single-row groups get a variance of 0, since these columns are used directly as model inputs.
    """
    sql_templates = {
        "mean": "avg({})",
        "var": "coalesce(var_samp({}), 0)",
        "sum": "coalesce(sum({}), 0)",
    }
    aggregates, outputs = [], {}
    for index, flag in enumerate(flags):
        for kind, template in sql_templates.items():
            aggregates.append(
                F.expr(f"{template.format(identifier(flag))} AS {kind}_{index}")
            )
            outputs[f"{kind}_{index}"] = f"{flag}_{{}}_{kind}"
    stats_df = pin(group_by_categories(rows, keys, using=flags).agg(*aggregates))
    return attach_categories(rows, stats_df, keys, outputs, buckets=buckets)


def _nan_to_null(rows: DataFrame, column: str) -> Column:
    is_float = dict(rows.dtypes)[column] in ("float", "double")
    return F.expr(
        f"nanvl({identifier(column)}, NULL)" if is_float else identifier(column)
    )


def _compute_exact_medians(
    rows: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Compute exact medians from running counts; Spark's median buffers each group in one task."""
    values = rows.withColumn("_value", value)
    counts = values.groupBy(*keys, "_value").agg(F.expr("count(_value) AS _n"))
    # A value contributes to the median if its cumulative count range includes the group's midpoint.
    return (
        attach_running_totals(counts, keys, ["_value"], "_n")
        .filter("_n_total BETWEEN 2 * _n_before AND 2 * (_n_before + _n)")
        .groupBy(*keys)
        .agg(F.avg("_value").alias(output_col))
    )
