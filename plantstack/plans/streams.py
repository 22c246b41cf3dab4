"""Streaming jobs. Each processes the files added since its last run with the same `output_dir`, then stops."""

from pyspark.sql import DataFrame, SparkSession

from plantstack.sources.outputs import resolve_output_folder
from plantstack.sources.tables import read_table, stream_table
from plantstack.streaming.batches import await_queries
from plantstack.streaming.ingest import PageIngest, ParseMonitor
from plantstack.streaming.snapshots import (
    CapacityChanges,
    CurrentStack,
    HistoryDeduplicator,
)
from plantstack.streaming.supply import TightSupplyMonitor


def stream_page_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract records from incoming pages and maintain a per-page ingestion log."""
    ingest = PageIngest(resolve_output_folder(spark, output_dir))
    return ingest.catch_up(stream_table(spark, data_dir, "listing_pages"))


def stream_parse_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming raw rows, route them to the valid or rejected output, and monitor the hourly failure rate."""
    monitor = ParseMonitor(resolve_output_folder(spark, output_dir))
    await_queries(*monitor.start(stream_table(spark, data_dir, "raw_plants")))
    return monitor.read()


def stream_current_stack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each area's capacity stack from its latest snapshot, handling late and duplicate rows."""
    stack = CurrentStack(resolve_output_folder(spark, output_dir))
    return stack.catch_up(stream_table(spark, data_dir, "plant_history"))


def stream_history_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append snapshot rows to a table exactly once, tracking counts of redelivered and late rows."""
    deduplicator = HistoryDeduplicator(resolve_output_folder(spark, output_dir))
    return deduplicator.catch_up(stream_table(spark, data_dir, "plant_history"))


def stream_capacity_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each plant's capacity across incoming snapshots and report its latest change."""
    change_tracker = CapacityChanges(resolve_output_folder(spark, output_dir))
    return change_tracker.catch_up(stream_table(spark, data_dir, "plant_history"))


def stream_tight_supply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Monitor incoming demand and report each period in which it exceeds `threshold` times installed capacity."""
    monitor = TightSupplyMonitor(
        resolve_output_folder(spark, output_dir),
        read_table(spark, data_dir, "plants"),
        threshold,
    )
    return monitor.catch_up(stream_table(spark, data_dir, "grid_load"))
