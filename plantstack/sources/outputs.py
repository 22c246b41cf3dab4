"""Parquet output tables. Each write adds a numbered folder, and existing folders are immutable."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from plantstack.sources.folders import Location
from plantstack.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of `output_dir`, defaulting to a new folder under the cluster's shared folder."""
    if output_dir is not None:
        return Location(spark, output_dir)
    folder = get_shared_folder(spark) / f"output-{uuid.uuid4().hex}"
    log.info("No output folder was given; writing to %s", folder.path)
    return folder


class _NumberedFolders:
    """Base class for tables stored as atomically published `<label>=<n>` folders. Concurrent writers are unsupported.

    Publishing an existing number is a no-op, so retries are idempotent.
    """

    label: str

    def __init__(self, folder: Location, schema: StructType | str | None = None):
        self.folder = folder
        self.schema = schema
        name_parts = [entry.name.partition("=") for entry in folder.entries()]
        self.numbers = sorted(
            int(number) for label, _, number in name_parts if label == self.label
        )

    def _publish(
        self,
        df: DataFrame,
        number: int | None,
        notes: Mapping[str, object] | None,
        metrics: Sequence[Column] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        def write_files(staging: Location) -> None:
            observation = Observation()
            observed_df = df.observe(observation, *metrics) if metrics else df
            observed_df.write.parquet(
                staging.path, partitionBy=list(partition_by) or None
            )
            report = {**(observation.get if metrics else {}), **(notes or {})}
            if report:
                log.info("%s: %s", self.folder.path, report)
                staging.write_report(report)

        if number is None:
            number = max(self.numbers, default=-1) + 1
        target = self.folder.publish(f"{self.label}={number}", write_files)
        self.numbers = sorted({*self.numbers, number})
        return self.folder.spark.read.schema(df.schema).parquet(target.path)

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(
                f"No table has been published in {self.folder.path}"
            )
        return self.folder.spark.read.schema(self.schema).parquet().limit(0)

    def newest(self) -> Location:
        """Return the folder of the latest write."""
        return self.folder / f"{self.label}={max(self.numbers, default=0)}"

    def report(self) -> dict:
        """Return the metrics and metadata (`notes`) stored with the latest write."""
        return self.newest().read_report()


class VersionedTable(_NumberedFolders):
    """A table that is fully replaced on each write. The highest `version=<n>` folder is the current version."""

    label = "version"

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        metrics: Sequence[Column] = (),
        notes: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Publish `df`, by default as the next version, and return the stored rows.

        `metrics` are aggregates observed during the write. They are logged and saved in the report along with `notes`.
        """
        return self._publish(df, version, notes, metrics=metrics)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the latest version lower than `before`.

        If there is no such version, a table with a declared schema reads as empty.
        """
        versions = [
            version for version in self.numbers if before is None or version < before
        ]
        if not versions:
            return self._empty()
        return self.folder.spark.read.load(
            f"{self.folder.path}/version={versions[-1]}", "parquet", self.schema
        )


class BatchTable(_NumberedFolders):
    """An append-only table with one `batch=<n>` partition per write, readable in full by any Parquet reader."""

    label = "batch"

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, object] | None = None,
        metrics: Sequence[Column] = (),
    ) -> DataFrame:
        """Publish `df`, by default as the next batch, and return the stored rows of that batch."""
        return self._publish(df, batch_id, notes, metrics, partition_by)

    def _with_batch(self) -> DataFrame:
        df = (
            self.folder.spark.read.load(self.folder.path, "parquet", self.schema)
            if self.numbers
            else self._empty()
        )
        # Spark infers the partition column from file paths, so it is missing until a batch has data files.
        return df if "batch" in df.columns else df.withColumn("batch", lit(0))

    def read(self, before: int | None = None, after: int = -1) -> DataFrame:
        """Read all rows, or only the batches strictly between `after` and `before`."""
        df = self._with_batch().filter(f"batch > {after}")
        return (df if before is None else df.filter(f"batch < {before}")).drop("batch")

    def read_newest(self, keys: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest batch containing it, so a batch overwrites only its own keys."""
        if len(self.numbers) <= 1:
            return self.read()
        latest_batch = F.max("batch").over(Window.partitionBy(*keys))
        return (
            self._with_batch()
            .withColumn("newest", latest_batch)
            .filter("batch = newest")
            .drop("batch", "newest")
        )


def save_table(df: DataFrame, folder: Location, *metrics: Column) -> DataFrame:
    """Publish `df` as the next version of the table in `folder`, report `metrics`, and return the stored rows."""
    return VersionedTable(folder).write(df, metrics=metrics)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table published with `save_table`."""
    return VersionedTable(Location(spark, path)).read()


def load_report(spark: SparkSession, path: str) -> dict:
    """Return the metrics stored with the current version of a table published with `save_table`."""
    return VersionedTable(Location(spark, path)).report()
