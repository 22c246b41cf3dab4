"""A merge-on-read keyed table whose upsert cost scales with the batch size rather than the table size."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plantstack.sources.folders import Location
from plantstack.sources.outputs import BatchTable, VersionedTable

# Compact once the unmerged changes exceed this multiple of the row count of the base or largest batch, if larger.
CHANGES_PER_BASE = 8


class UpsertTable:
    """A table that appends each batch to `changes` and applies `merge` on read to get the current row for each key.

    Changes are periodically compacted into a new `base`, so readers only have to merge a few rows per key.
    """

    def __init__(
        self, folder: Location, schema: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self.changes = BatchTable(folder / "changes", schema)
        self.base = VersionedTable(folder / "base", schema)
        self.merge = merge

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Upsert a batch that has one row per key. `notes` is stored as metadata and returned by `changes.report`."""
        last_report = self.changes.report()
        count_metrics = [expr("count(*) AS n_rows")]
        running_stats = {
            "n_earlier": last_report.get("n_earlier", 0) + last_report.get("n_rows", 0),
            "largest": max(last_report.get("largest", 0), last_report.get("n_rows", 0)),
        }
        self.changes.append(
            rows,
            batch_id,
            notes={**(notes or {}), **running_stats},
            metrics=count_metrics,
        )

        last_report = self.changes.report()
        base_report = self.base.report()
        n_written = last_report["n_earlier"] + last_report["n_rows"]
        estimated_n_keys = max(
            last_report["largest"], last_report["n_rows"], base_report.get("n_rows", 0)
        )
        if (
            n_written - base_report.get("n_merged", 0)
            > CHANGES_PER_BASE * estimated_n_keys
        ):
            self.base.write(
                self.read(),
                self.changes.numbers[-1],
                count_metrics,
                {"n_merged": n_written},
            )

    def read(self) -> DataFrame:
        return self.merge(
            self.base.read().union(
                self.changes.read(after=max(self.base.numbers, default=-1))
            )
        )
