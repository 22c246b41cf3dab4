"""Tables maintained from a stream of snapshot rows, which may arrive out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, inline, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from plantstack.functions.numeric import exact_sum
from plantstack.operators.clean import normalize_text
from plantstack.operators.history import (
    PLANT,
    RUN,
    capacity_changes,
    drop_redelivered_rows,
    newest_runs,
)
from plantstack.operators.stack import source_totals
from plantstack.sources.folders import Location
from plantstack.sources.outputs import BatchTable, VersionedTable
from plantstack.sources.tables import SCHEMAS
from plantstack.streaming import batches
from plantstack.streaming.upserts import UpsertTable

_RUN_KEY_SCHEMA = "area string, scraped_at timestamp_ntz"

# A row is late if its `loaded_at` is more than this interval after its `scraped_at`.
LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


class HistoryDeduplicator(batches.BatchConsumer):
    """Deduplicates rows by `row_id` into `history`, and tracks duplicate and late rows per run in `deliveries`."""

    def __init__(self, folder: Location):
        super().__init__(folder, "history_dedup")
        self.history = BatchTable(
            folder / "history", SCHEMAS["plant_history"] + ", month date"
        )
        self.deliveries = BatchTable(
            folder / "deliveries",
            f"{_RUN_KEY_SCHEMA}, n_delivered bigint, n_kept bigint, n_late bigint, completed_at timestamp_ntz",
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        new_df = batches.append_new_rows(
            self.history, batch_id, df.distinct(), ["row_id"], "scraped_at"
        )
        input_df = df.selectExpr(
            *RUN,
            "1 AS n_delivered",
            "0 AS n_kept",
            "0 AS n_late",
            "loaded_at AS completed_at",
        )
        new_df = new_df.selectExpr(
            *RUN,
            "0",
            "1",
            f"int(loaded_at > scraped_at + {LATENESS_THRESHOLD})",
            "loaded_at",
        )
        self.deliveries.append(self._per_run(input_df.union(new_df)), batch_id)

    @staticmethod
    def _per_run(counts_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_delivered", "n_kept", "n_late")
        ]
        return counts_df.groupBy(*RUN).agg(
            *sum_exprs, F.max("completed_at").alias("completed_at")
        )

    def read(self) -> DataFrame:
        """Return each run's delivered, retained and late row counts, and its latest load time."""
        return self._per_run(self.deliveries.read())


class CurrentStack(batches.BatchConsumer):
    """Maintains capacity by source for each area's latest snapshot.

    Each batch adds its new rows to the stored totals, or replaces the totals if it contains a newer snapshot. Rows
    from older snapshots are filtered out before the shuffle.
    """

    def __init__(self, folder: Location):
        super().__init__(folder, "current_stack")
        self.newest = VersionedTable(folder / "newest_runs", _RUN_KEY_SCHEMA)
        self.counted = BatchTable(
            folder / "counted_rows",
            f"row_id bigint, {_RUN_KEY_SCHEMA}, source string, output_mw double, month date",
        )
        self.stack = VersionedTable(
            folder / "current_stack",
            "area string, source string, scraped_at timestamp_ntz, plant_count bigint, total_mw double",
        )

    def apply(self, df: DataFrame, batch_id: int) -> None:
        latest_df = self.newest.write(
            newest_runs(df.select(*RUN).union(self.newest.read(before=batch_id))),
            batch_id,
        )
        current_df = drop_redelivered_rows(
            df.join(latest_df, RUN, "left_semi"), [*RUN, "source", "output_mw"]
        )
        new_df = batches.append_new_rows(
            self.counted, batch_id, current_df, ["row_id"], "scraped_at"
        )
        existing_df = self.stack.read(before=batch_id).join(latest_df, RUN, "left_semi")
        totals_df = existing_df.unionByName(
            source_totals(normalize_text(new_df), RUN).select(existing_df.columns)
        )
        sum_exprs = [
            F.sum("plant_count").alias("plant_count"),
            exact_sum("total_mw").alias("total_mw"),
        ]
        self.stack.write(
            totals_df.groupBy("area", "source", "scraped_at").agg(*sum_exprs), batch_id
        )

    def read(self) -> DataFrame:
        return self.stack.read()


class CapacityChanges(batches.BatchConsumer):
    """Maintains each plant's capacity change count and its latest change.

    A late row can fall anywhere in a plant's timeline, so Spark's state store holds the full timeline of each plant.
    Only the timelines updated by a batch are emitted and recomputed.
    """

    _CHANGES = (
        "area string, plant_url string, batch_no int, n_changes bigint, changed_at timestamp_ntz, old_mw double, "
        "new_mw double"
    )

    def __init__(self, folder: Location):
        super().__init__(folder, "capacity_changes")
        self.table = UpsertTable(
            folder / "capacity_changes", self._CHANGES, self._latest
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return df.groupBy(*PLANT).agg(
            *(max_by(name, "batch_no").alias(name) for name in df.columns[2:])
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        timeline = collect_set(struct("scraped_at", "row_id", "output_mw")).alias(
            "timeline"
        )
        timelines_df = (
            stream_df.filter("plant_url IS NOT NULL").groupBy(*PLANT).agg(timeline)
        )
        writer = timelines_df.writeStream.outputMode("update").foreachBatch(self.apply)
        return batches.start(writer, self.folder, self.name, interval)

    def apply(self, df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.changes.numbers:
            # Force evaluation, since the state store only commits a replayed batch if its rows are computed.
            df.write.format("noop").mode("append").save()
            return
        changes_df = capacity_changes(df.select(*PLANT, inline("timeline")))
        self.table.upsert(changes_df.withColumn("batch_no", lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return the plants whose capacity has changed. A late row can reset a plant to zero changes, excluding it."""
        return self.table.read().filter("n_changes > 0").drop("batch_no")
