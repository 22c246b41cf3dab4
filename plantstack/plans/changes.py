"""Jobs that track changes across the snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from plantstack.operators import history, sketches
from plantstack.sources.outputs import resolve_output_folder, save_table
from plantstack.sources.tables import read_table
from plantstack.streaming.monthly import PlantRegister, RunSummaries


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plant_history")


def upsert_plant_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each monthly batch into the `plant_register` table, keeping the latest record per plant."""
    register = PlantRegister(resolve_output_folder(spark, output_dir))
    register.catch_up(
        read_table(spark, data_dir, "plants"),
        read_table(spark, data_dir, "plant_history"),
    )
    return register.read()


def refresh_run_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the `run_summaries` table, recomputing only snapshots affected by late-arriving rows."""
    summaries = RunSummaries(resolve_output_folder(spark, output_dir))
    summaries.catch_up(_read_history(spark, data_dir))
    return summaries.read()


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plants added, removed or changed between consecutive snapshots."""
    return history.snapshot_diff(_read_history(spark, data_dir))


def plant_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 table `plant_versions` from the snapshots, with a validity period for each version."""
    versions = history.plant_versions(_read_history(spark, data_dir))
    return save_table(
        versions, resolve_output_folder(spark, output_dir) / "plant_versions"
    )


def capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end capacity by area and fuel, forward-filling months that have no snapshot."""
    return history.capacity_trend(_read_history(spark, data_dir))


def capacity_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each snapshot's capacity change into added, removed, uprated and derated plants."""
    return history.capacity_bridge(_read_history(spark, data_dir))


def fuel_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plants that switched from one fuel to another, and sum their capacity."""
    return history.fuel_switches(_read_history(spark, data_dir))


def plant_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in each plant's history, distinguishing removed plants from temporarily missing ones."""
    return history.plant_absences(_read_history(spark, data_dir))


def short_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots with far fewer rows than the preceding ones, which may indicate an incomplete scrape."""
    return history.short_run_check(_read_history(spark, data_dir))


def approx_distinct_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's distinct plants per snapshot, and its cumulative distinct plants and operators."""
    return sketches.approx_distinct_plants(_read_history(spark, data_dir))


def frequent_operators(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent operators in the history, with approximate counts."""
    return sketches.frequent_operators(_read_history(spark, data_dir), min_share)
