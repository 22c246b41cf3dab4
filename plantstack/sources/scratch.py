"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir` so that they outlive executors."""

import tempfile
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from plantstack.sources.folders import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder if none is set."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="plantstack-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Location(spark, path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path in the shared folder that is deleted when the application exits."""
    return f"{get_shared_folder(spark).scratch().path}/rows"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate for reuse by several consumers. Faster than `materialize`, but uses more storage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), path: str | None = None
) -> DataFrame:
    """Write `df` to Parquet and read it back to truncate lineage, enable pruning and give Spark size statistics."""
    path = path or new_scratch_path(df.sparkSession)
    df.write.partitionBy(list(partition_by)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame with its row count and size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int


def materialize_with_stats(
    df: DataFrame | MaterializedFrame, path: str | None = None
) -> MaterializedFrame:
    """Materialize `df`, counting its rows during the write. A `MaterializedFrame` is returned unchanged."""
    if isinstance(df, MaterializedFrame):
        return df
    path = path or new_scratch_path(df.sparkSession)
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr("count(*) AS n_rows")), path=path
    )
    return MaterializedFrame(
        materialized_df,
        observation.get["n_rows"],
        Location(df.sparkSession, path).size(),
    )
