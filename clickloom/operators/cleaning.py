"""Union logs, fill missing values and split out labelled rows, all without shuffling."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import is_labelled
from clickloom.functions.quoting import identifier

SOURCE = "source_log"
SOURCE_NUMBER = "source_no"


class TrainScoreSplit(NamedTuple):
    """Training and scoring DataFrames with the same columns."""

    labelled: DataFrame
    to_score: DataFrame

    def together(self) -> DataFrame:
        return self.labelled.unionByName(self.to_score)


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named logs, tagging each row with its ``source_log`` and 0-based ``source_no``."""
    return append(
        log_df.withColumns({SOURCE: F.lit(name), SOURCE_NUMBER: F.lit(index)})
        for index, (name, log_df) in enumerate(logs.items())
    )


def flags_to_int(rows: DataFrame) -> DataFrame:
    """Cast every boolean column to 0 or 1, preserving nulls."""
    boolean_cols = [name for name, data_type in rows.dtypes if data_type == "boolean"]
    return rows.withColumns(
        {name: F.expr(f"int({identifier(name)})") for name in boolean_cols}
    )


def fill_missing(
    rows: DataFrame, value: int = -1, but: Collection[str] = ()
) -> DataFrame:
    """Replace null and NaN with ``value`` in numeric, boolean (cast to int) and string columns.

    Columns listed in ``but`` are not filled.
    """
    subset = (
        [identifier(name) for name in rows.columns if name not in but] if but else None
    )
    return flags_to_int(rows).fillna(value, subset).fillna(str(value), subset)


def split_labelled(rows: DataFrame, label_col: str) -> TrainScoreSplit:
    """Split rows into a training set (label 0 or 1) and a scoring set (all others)."""
    return TrainScoreSplit(
        rows.filter(is_labelled(label_col)), rows.filter(~is_labelled(label_col))
    )
