"""Incremental updates to stored counts and dictionaries, one log delivery at a time.

Only the new delivery is read; earlier logs are never reprocessed. Deliveries are identified by
name and merges are idempotent: merging the same name again is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.labels import is_labelled, label_counts
from clickloom.operators.cleaning import fill_missing
from clickloom.operators.encoding import (
    build_new_dictionary_entries,
    fit_first_seen_dictionary,
)
from clickloom.operators.rates import PERIOD, add_counts
from clickloom.plans.recipes import with_periods
from clickloom.schema import ID, LABEL, TIME
from clickloom.sources.deliveries import DeliveryTable
from clickloom.sources.folders import Folder

DICTIONARY_COLUMNS = ("creative_id", "app_id", "make", "model")


def merge_daily_counts(
    log_df: DataFrame,
    delivery_name: str,
    folder: Folder,
    key: str = "adid",
    zone: str = "UTC",
) -> DeliveryTable:
    """Add a delivery's labelled rows to the counts per key and day, and recompute the rates."""
    folder.claim(zone=zone)
    table = DeliveryTable(folder, keys=[key, PERIOD], cluster_by=[key])
    labelled_df = with_periods(log_df.filter(is_labelled(LABEL)), zone)
    counts = labelled_df.groupBy(key, PERIOD).agg(*label_counts(LABEL))
    table.combine(delivery_name, counts, partial(add_counts, keys=[key]))
    return table


def merge_dictionary(
    log_df: DataFrame,
    delivery_name: str,
    folder: Folder,
    columns: Sequence[str] = DICTIONARY_COLUMNS,
) -> DeliveryTable:
    """Assign the next unused codes to new values in time and id order, keeping existing codes."""
    filled_df = fill_missing(log_df)
    order_by = [TIME, ID]

    def build_new_entries(existing_df: DataFrame | None) -> DataFrame:
        if existing_df is None:
            entries = fit_first_seen_dictionary(filled_df, columns, order_by)
        else:
            entries = build_new_dictionary_entries(
                existing_df, filled_df, columns, order_by
            )
        return entries.withColumn("first_log", F.lit(delivery_name))

    table = DeliveryTable(folder)
    table.merge(delivery_name, build_new_entries)
    return table
