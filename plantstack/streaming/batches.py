"""Shared micro-batch utilities for the streaming jobs.

Late rows must never be dropped, so a watermark cannot bound the state. Most jobs store their state in Parquet tables
instead, where each batch reads only the affected month partitions. After a restart, Spark replays the unfinished
batch with the same rows and batch ID. Tables that already contain that batch skip the write, and prior state is read
as of before the batch. This gives exactly-once results wherever a job is interrupted.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantstack.functions.columns import month_start
from plantstack.sources.folders import Location
from plantstack.sources.outputs import BatchTable


def start(
    writer: DataStreamWriter, folder: Location, name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that resumes from its checkpoint in `folder`.

    By default it stops after processing all available data. With an `interval` such as `5 minutes`, it keeps polling
    for new files.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder.path}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the streaming queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class BatchConsumer(ABC):
    """Base class for `foreachBatch` sinks that incrementally update the tables in one folder."""

    def __init__(self, folder: Location, name: str):
        self.folder = folder
        self.name = name

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start(
            stream_df.writeStream.foreachBatch(self.apply),
            self.folder,
            self.name,
            interval,
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        await_queries(self.start(stream_df))
        return self.read()

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since a fully or partly processed batch may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""


def _read_prior_batch_rows(
    table: BatchTable, batch_id: int, df: DataFrame, column: str
) -> DataFrame:
    """Read the rows of earlier batches whose value in the low-cardinality `column` also appears in `df`.

    The values are collected into a filter so that Spark can prune partitions and row groups.
    """
    if all(stored_id >= batch_id for stored_id in table.numbers):
        return table.read().limit(0)
    values = [value for (value,) in df.select(column).distinct().collect()]
    return table.read(before=batch_id).filter(col(column).isin(values))


def append_new_rows(
    table: BatchTable,
    batch_id: int,
    df: DataFrame,
    keys: Sequence[str],
    event_time: str,
) -> DataFrame:
    """Append and return the rows of `df` whose keys are not in any earlier batch. `df` must already be deduplicated.

    The table is partitioned by the `month` of `event_time`, so duplicates of a row must share its event time.
    """
    df = df.withColumn("month", month_start(event_time))
    existing_keys_df = _read_prior_batch_rows(table, batch_id, df, "month").select(
        *keys
    )
    return table.append(
        df.join(existing_keys_df, list(keys), "left_anti"),
        batch_id,
        partition_by=["month"],
    )
