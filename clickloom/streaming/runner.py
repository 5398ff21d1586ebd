"""Start streaming queries that write to a table with exactly-once semantics.

Spark replays an interrupted micro-batch with the same batch id. Writes are idempotent because the
delivery id is derived from the batch id and a table skips deliveries it has already committed.
The checkpoint is stored inside the table's folder, so the two cannot get out of sync.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickloom.session import setting
from clickloom.sources.deliveries import DeliveryTable
from clickloom.sources.folders import Folder
from clickloom.sources.scratch import passing_scratch

CHECKPOINT = "_checkpoint"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamingTable:
    """A table and the streaming query that writes to it."""

    table: DeliveryTable
    query: StreamingQuery

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the table's contents."""
        self.query.awaitTermination()
        return self.table.read()


def start_table_stream(
    rows: DataFrame,
    table: DeliveryTable,
    write_batch: Callable[[str, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingTable:
    """Call ``write_batch(delivery_id, batch_df)`` for each micro-batch of ``rows``.

    The query processes the available data and stops, unless ``every`` sets a trigger interval
    such as ``"1 minute"``. Any state is stored off-heap in RocksDB, and intermediate results
    materialized for a batch are removed once the batch is written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch(batch_df.sparkSession):
            write_batch(f"batch_{batch_id}", batch_df)

    writer = rows.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with setting(rows.sparkSession, STATE_STORE, ROCKSDB_PROVIDER):
        return StreamingTable(
            table, writer.start(checkpointLocation=(table.folder / CHECKPOINT).path)
        )


def append_stream(
    rows: DataFrame,
    folder: Folder,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingTable:
    """Append ``transform(batch_df)`` to the table in ``folder``."""
    table = DeliveryTable(folder, sole_writer=True)

    def write_batch(delivery_id: str, batch_df: DataFrame) -> None:
        table.append(delivery_id, lambda: transform(batch_df))

    return start_table_stream(rows, table, write_batch, every)


def upsert_stream(
    rows: DataFrame,
    table: DeliveryTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    compute_updates: Callable[[DataFrame | None, DataFrame], DataFrame],
    every: str | None = None,
) -> StreamingTable:
    """Upsert ``compute_updates(existing_df, aggregate_batch(batch_df))`` into a clustered table."""

    def write_batch(delivery_id: str, batch_df: DataFrame) -> None:
        if not table.combine(delivery_id, aggregate_batch(batch_df), compute_updates):
            # The batch is already committed, but it must be consumed for Spark to update its state.
            batch_df.write.format("noop").mode("append").save()

    return start_table_stream(rows, table, write_batch, every, output_mode="update")
