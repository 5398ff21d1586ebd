"""Streaming jobs for impressions. All jobs are restartable and retain late-arriving rows.

Each job takes a streaming DataFrame from any source. ``every`` is the trigger interval; see
``start_table_stream``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.categories import CATEGORY, COLUMN, melt
from clickloom.operators.cleaning import fill_missing
from clickloom.operators.exposure import reach_aggregates
from clickloom.operators.rates import PERIOD, add_counts, period_counts
from clickloom.plans.base_table import base_table
from clickloom.plans.blocks import EXPOSURE_COLUMNS
from clickloom.plans.ingest import IngestResult, classify_lines
from clickloom.plans.recipes import RATE_COLUMNS, with_periods
from clickloom.plans.serving import Enricher, Scorer
from clickloom.schema import LABEL
from clickloom.sources.deliveries import DeliveryTable
from clickloom.sources.folders import Folder
from clickloom.sources.scratch import pin
from clickloom.sources.tables import rate_limited_stream_reader
from clickloom.sources.tsv import get_header_lines, assign_line_ids, read_text
from clickloom.streaming.runner import (
    StreamingTable,
    append_stream,
    start_table_stream,
    upsert_stream,
)

RATE_KEYS = ("key_column", "key_value")


def ingest_line_stream(
    lines_df: DataFrame, folder: Folder, every: str | None = None
) -> StreamingTable:
    """Parse incoming lines into the ``accepted`` and ``quarantined`` tables.

    Headers are persisted, so a file may span micro-batches if its header arrives in the first one.
    """
    header_table = DeliveryTable(folder / "headers", ["file_name"], sole_writer=True)

    def with_headers(delivery_id: str, batch_df: DataFrame) -> DataFrame:
        first_lines_df = pin(get_header_lines(batch_df))
        header_table.merge(
            delivery_id,
            lambda existing_df: (
                first_lines_df
                if existing_df is None
                else first_lines_df.join(existing_df, "file_name", "anti")
            ),
        )
        return batch_df.unionByName(
            header_table.read().join(first_lines_df, "file_name", "semi")
        )

    return _ingest(lines_df, with_headers, folder, every)


def ingest_file_stream(
    path: str, folder: Folder, every: str | None = None
) -> StreamingTable:
    """Ingest tab-separated files as they arrive under ``path``, like ``ingest_line_stream``."""
    text_df = read_text(rate_limited_stream_reader(folder.spark), path)
    return _ingest(
        text_df,
        lambda delivery_id, batch_df: pin(assign_line_ids(batch_df)),
        folder,
        every,
    )


def base_table_stream(
    log: DataFrame, folder: Folder, every: str | None = None, zone: str = "UTC"
) -> StreamingTable:
    """Append the cleaned impressions to a base table."""
    folder.claim(zone=zone)
    return append_stream(
        log, folder, lambda batch_df: base_table(batch_df, zone), every
    )


def enrich_stream(
    log: DataFrame, lookups_folder: Folder, folder: Folder, every: str | None = None
) -> StreamingTable:
    """Append each impression's features, using the lookups saved by ``Enricher.fit``."""
    return append_stream(log, folder, Enricher.load(lookups_folder), every)


def score_stream(
    log: DataFrame, model_folder: Folder, folder: Folder, every: str | None = None
) -> StreamingTable:
    """Append each impression's score, using the model saved by ``Scorer.fit``."""
    return append_stream(log, folder, Scorer.load(model_folder), every)


def daily_rate_stream(
    log: DataFrame,
    folder: Folder,
    every: str | None = None,
    zone: str = "UTC",
    columns: Sequence[str] = RATE_COLUMNS,
) -> StreamingTable:
    """Maintain counts and the historical click-through rate per category and day.

    The output table holds the state: each batch's counts are added regardless of event date, and
    rates are recomputed for the affected categories. Only the parts of the table containing those
    categories are read.
    """
    folder.claim(zone=zone)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        counts_df = period_counts(with_periods(batch_df, zone), columns, LABEL)
        return counts_df.withColumnsRenamed(dict(zip((COLUMN, CATEGORY), RATE_KEYS)))

    table = DeliveryTable(
        folder, [*RATE_KEYS, PERIOD], cluster_by=RATE_KEYS, sole_writer=True
    )
    return upsert_stream(
        log, table, aggregate_batch, partial(add_counts, keys=RATE_KEYS), every
    )


def ad_exposure_stream(
    log: DataFrame,
    folder: Folder,
    every: str | None = None,
    columns: Sequence[str] = EXPOSURE_COLUMNS,
) -> StreamingTable:
    """Maintain each ad's ``row_count`` and exact distinct counts for ``columns``.

    The state store holds a count per (ad, column, value hash) rather than a set per ad, so a hot
    ad is spread across all partitions. An entry is new if all of its rows are in the current batch.
    Unlike ``dropDuplicates``, the aggregation combines duplicates before the shuffle.
    """
    # Unpivot adid as well, so that its entry holds the ad's total row count.
    unpivoted_df = melt(fill_missing(log), ["adid", *columns], ["adid"])
    unpivoted_df = unpivoted_df.withColumn(CATEGORY, F.unhex(F.md5(CATEGORY)))
    totals_df = unpivoted_df.groupBy(unpivoted_df.columns).agg(
        F.expr("count(*) AS row_count")
    )
    totals_and_rows_df = totals_df.unionByName(unpivoted_df, allowMissingColumns=True)
    latest_count = F.max("row_count").alias("row_count")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        updated_entries_df = batch_df.groupBy("adid", COLUMN, CATEGORY).agg(
            F.expr("max(row_count) AS row_count"),
            F.expr("bigint(max(row_count) = count_if(row_count IS NULL)) AS is_new"),
        )
        new_value_counts = reach_aggregates("adid", columns, "is_new")
        return updated_entries_df.groupBy("adid").agg(latest_count, *new_value_counts)

    def compute_updates(
        existing_df: DataFrame | None, batch_counts_df: DataFrame
    ) -> DataFrame:
        if existing_df is None:
            return batch_counts_df
        reach_sums = [
            F.sum(name).alias(name)
            for name in batch_counts_df.drop("adid", "row_count").columns
        ]
        matched_df = existing_df.join(batch_counts_df, "adid", "semi")
        return (
            batch_counts_df.unionByName(matched_df)
            .groupBy("adid")
            .agg(latest_count, *reach_sums)
        )

    table = DeliveryTable(folder, ["adid"], cluster_by=["adid"], sole_writer=True)
    return upsert_stream(
        totals_and_rows_df, table, aggregate_batch, compute_updates, every
    )


def _ingest(
    stream_df: DataFrame,
    to_lines: Callable[[str, DataFrame], DataFrame],
    folder: Folder,
    every: str | None,
) -> StreamingTable:
    accepted_table, quarantine_table = (
        DeliveryTable(folder / name, sole_writer=True) for name in IngestResult._fields
    )

    def write_batch(delivery_id: str, batch_df: DataFrame) -> None:
        parsed = IngestResult.from_sorted(
            pin(classify_lines(to_lines(delivery_id, batch_df)))
        )
        quarantine_table.append(delivery_id, lambda: parsed.quarantined)
        accepted_table.append(delivery_id, lambda: parsed.accepted)

    return start_table_stream(stream_df, accepted_table, write_batch, every)
