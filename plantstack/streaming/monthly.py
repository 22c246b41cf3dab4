"""Tables that load the snapshot history incrementally, one calendar month of `loaded_at` at a time, oldest first.

Each write stores a checkpoint of the processed months and their row counts. A month is pending if its count differs
from the checkpoint, so an interrupted job resumes at the unfinished month, rerunning a completed job is a no-op, and
a month with new rows is reprocessed. Processing a month is idempotent.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from plantstack.functions.columns import month_start
from plantstack.functions.numeric import exact_sum
from plantstack.operators.clean import normalize_text
from plantstack.operators.history import (
    PLANT,
    RUN,
    TRACKED_COLUMNS,
    drop_redelivered_rows,
    newest_runs,
)
from plantstack.operators.lookups import broadcast_if_small
from plantstack.session import run_concurrently
from plantstack.sources.folders import Location
from plantstack.sources.outputs import BatchTable, VersionedTable
from plantstack.sources.scratch import checkpoint, materialize
from plantstack.sources.tables import SCHEMAS
from plantstack.streaming.upserts import UpsertTable


def _with_load_month(history_df: DataFrame) -> DataFrame:
    return history_df.withColumn("load_month", month_start("loaded_at").cast("string"))


def _find_pending_months(
    history_df: DataFrame, processed: Mapping[str, int]
) -> dict[str, int]:
    """Return the row count of each new or changed month, oldest first."""
    counts = sorted(history_df.groupBy("load_month").count().collect())
    return {month: n_rows for month, n_rows in counts if processed.get(month) != n_rows}


def _iter_month_checkpoints(
    processed: Mapping[str, int], pending: Mapping[str, int]
) -> Iterator[tuple[str, dict]]:
    """Yield each pending month with the checkpoint metadata to store once it has been processed."""
    for month, n_rows in pending.items():
        processed = {**processed, month: n_rows}
        yield month, {"months": processed}


class PlantRegister:
    """Maintains one current record per plant: its latest scraped record, or its last listing if it was never scraped.

    The register is stored in two tables. `listed` is the initial load from the plant list and is written once.
    `sighted` holds the scraped records and takes precedence. Each month upserts only its own plants into `sighted`.
    """

    _RECORD = (
        "area string, plant_url string, last_seen timestamp_ntz, row_id bigint, name string, operator string, "
        "source string, method string, output_mw double, first_seen timestamp_ntz"
    )

    def __init__(self, folder: Location):
        self.listed = VersionedTable(folder / "plant_register/listed", self._RECORD)
        self.sighted = UpsertTable(
            folder / "plant_register/sighted", self._RECORD, self._merged
        )
        self.set_aside = BatchTable(
            folder / "rows_without_link",
            SCHEMAS["plant_history"] + ", load_month string",
        )

    @staticmethod
    def _records(df: DataFrame, *extra_cols: str) -> DataFrame:
        record_cols = [
            *PLANT,
            "scraped_at AS last_seen",
            "row_id",
            *TRACKED_COLUMNS,
            "scraped_at AS first_seen",
        ]
        return df.filter("plant_url IS NOT NULL").selectExpr(*record_cols, *extra_cols)

    @staticmethod
    def _merged(records_df: DataFrame, *extra_keys: str) -> DataFrame:
        latest_record = expr(
            f"max(struct(last_seen, row_id, {', '.join(TRACKED_COLUMNS)})) AS winner"
        )
        merged_df = records_df.groupBy(*PLANT, *extra_keys).agg(
            latest_record, expr("min(first_seen) AS first_seen")
        )
        return merged_df.select(*PLANT, "winner.*", "first_seen", *extra_keys)

    def catch_up(self, plants_df: DataFrame, history_df: DataFrame) -> None:
        """Initialize the register from the plant list if needed, then upsert each pending month."""
        processed = self.sighted.changes.report().get("months", {})
        new_df = _with_load_month(history_df)
        pending = _find_pending_months(new_df, processed)
        if self.listed.numbers and self.set_aside.numbers and not pending:
            return

        listings_df = plants_df.selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS scraped_at"
        )
        new_df = new_df.filter(col("load_month").isin(*pending))
        staged_df, *_ = run_concurrently(
            history_df.sparkSession,
            [
                # Reduce to one record per plant and month in a single pass. Each upsert reads only its own partition.
                lambda: materialize(
                    self._merged(self._records(new_df, "load_month"), "load_month"),
                    ["load_month"],
                ),
                lambda: self.listed.write(
                    self._merged(self._records(listings_df)), version=0
                ),
                lambda: self._set_aside(new_df, listings_df, list(pending)),
            ],
        )
        for month, metadata in _iter_month_checkpoints(processed, pending):
            self.sighted.upsert(
                staged_df.filter(f"load_month = '{month}'").drop("load_month"),
                notes=metadata,
            )

    def _set_aside(
        self, new_df: DataFrame, listings_df: DataFrame, months: list[str]
    ) -> None:
        """Quarantine rows with no `plant_url` that are not stored yet. Plant list rows go into the first batch only."""
        if self.set_aside.numbers:
            existing_df = self.set_aside.read().filter(col("load_month").isin(months))
            candidates_df = new_df.join(existing_df, "row_id", "left_anti")
        else:
            candidates_df = new_df.unionByName(listings_df, allowMissingColumns=True)
        self.set_aside.append(
            candidates_df.filter("plant_url IS NULL").select(new_df.columns)
        )

    def read(self) -> DataFrame:
        """Return the register, with `is_current` flagging the plants in their area's latest snapshot."""
        scraped_df = self.sighted.read()
        register_df = scraped_df.union(
            self.listed.read().join(scraped_df, PLANT, "left_anti")
        )
        latest_runs_df = newest_runs(
            self.set_aside.read()
            .select(*RUN)
            .union(scraped_df.select("area", "last_seen"))
        )
        return register_df.join(
            broadcast_if_small(latest_runs_df), "area", "left"
        ).selectExpr(
            *PLANT,
            *TRACKED_COLUMNS,
            "first_seen",
            "last_seen",
            "(last_seen = scraped_at) IS TRUE AS is_current",
        )


class RunSummaries:
    """Maintains capacity by source for every run. Each month's load replaces the summaries of the runs it affects."""

    def __init__(self, folder: Location):
        self.summaries = BatchTable(
            folder / "run_summaries",
            "area string, scraped_at timestamp_ntz, source string, plant_count bigint, total_mw double, "
            "avg_mw double, last_loaded_at timestamp_ntz",
        )

    def catch_up(self, history_df: DataFrame) -> None:
        """Process each pending month.

        A single pass computes monthly partial aggregates for the affected runs. Duplicates of a row share its
        `loaded_at`, so the partial aggregates never overlap, and a run's summary is their sum over processed months.
        """
        processed = self.summaries.report().get("months", {})
        df = _with_load_month(history_df)
        pending = _find_pending_months(df, processed)
        if not pending:
            return
        if processed:
            affected_runs_df = (
                df.filter(col("load_month").isin(*pending)).select(*RUN).distinct()
            )
            df = df.join(broadcast_if_small(affected_runs_df), RUN, "left_semi")

        valid_df = normalize_text(df.dropna(subset=["source", "output_mw"]))
        partial_aggs_df = (
            drop_redelivered_rows(
                valid_df, [*RUN, "source", "output_mw", "loaded_at", "load_month"]
            )
            .groupBy(*RUN, "source", "load_month")
            .agg(
                expr("count(*) AS n"),
                exact_sum("output_mw").alias("mw"),
                expr("max(loaded_at) AS loaded_at"),
            )
            .selectExpr(
                "*",
                "collect_set(load_month) OVER (PARTITION BY area, scraped_at) AS touched_in",
            )
        )
        updates_df = checkpoint(
            partial_aggs_df.withColumn("as_of", explode("touched_in"))
            .filter(col("load_month").isin(*processed) | expr("load_month <= as_of"))
            .groupBy("as_of", *RUN, "source")
            .agg(
                F.sum("n").alias("plant_count"),
                exact_sum("mw").alias("total_mw"),
                (exact_sum("mw") / F.sum("n")).alias("avg_mw"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        for month, metadata in _iter_month_checkpoints(processed, pending):
            self.summaries.append(
                updates_df.filter(f"as_of = '{month}'").drop("as_of"), notes=metadata
            )

    def read(self) -> DataFrame:
        return self.summaries.read_newest(RUN)
