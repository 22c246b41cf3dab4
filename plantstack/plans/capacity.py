"""Jobs that analyse installed capacity by source, size, region and operator."""

from pyspark.sql import DataFrame, SparkSession

from plantstack.operators import clean, fleet, ownership, quality, sketches, stack
from plantstack.sources.outputs import resolve_output_folder
from plantstack.sources.scratch import checkpoint
from plantstack.sources.snapshots import write_stack_summary
from plantstack.sources.tables import read_table


def _read_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plants")


def publish_stack_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: str | None = None,
    name_prefix: str = "",
) -> DataFrame:
    """Aggregate raw rows by source and write one CSV per area under `stamp`, which defaults to the current time."""
    plants = clean.clean_known_layout(read_table(spark, data_dir, "raw_plants"))
    summary = checkpoint(stack.capacity_by_source(plants, by=["area"]))
    write_stack_summary(
        summary,
        resolve_output_folder(spark, output_dir).path,
        stamp,
        ["area"],
        name_prefix,
    )
    return summary


def power_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack each area's capacity by source, largest first, with chart labels."""
    return stack.power_stack(
        clean.normalize_text(_read_plants(spark, data_dir)), by=["area"]
    ).drop("stack_mw")


def sort_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single capacity stack across all areas, sorted in plotting order."""
    segments = stack.power_stack(clean.normalize_text(_read_plants(spark, data_dir)))
    return stack.sort_by_capacity(segments.drop("stack_mw"))


def capacity_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plants by area and source, using the schema of the published summaries for comparison."""
    return stack.capacity_by_source(
        clean.normalize_text(_read_plants(spark, data_dir)), by=["area"]
    )


def capacity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum capacity by area and source, with subtotals for each and a grand total."""
    return stack.capacity_totals(
        clean.normalize_text(_read_plants(spark, data_dir)), by=["area"]
    )


def capacity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean, min and max of non-null capacities per area, including plants with no source."""
    return quality.capacity_stats(_read_plants(spark, data_dir), by=["area"])


def capacity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main fuel's share of capacity per area."""
    return fleet.capacity_mix(_read_plants(spark, data_dir), by=["area"])


def largest_plants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the `k` largest plants per area and fuel."""
    return fleet.largest_plants(_read_plants(spark, data_dir), k)


def capacity_size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of plants and capacity across size classes, by area and fuel."""
    return fleet.capacity_size_classes(_read_plants(spark, data_dir))


def multi_fuel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum capacity by primary and secondary fuel. Pricing uses only the first tag, so it ignores secondary fuels."""
    return fleet.multi_fuel_pairs(_read_plants(spark, data_dir))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up capacity by fuel through the hierarchy of areas, zones and grids."""
    return fleet.region_rollup(
        _read_plants(spark, data_dir), read_table(spark, data_dir, "areas")
    )


def capacity_outliers(
    spark: SparkSession, data_dir: str, factor: float = 100
) -> DataFrame:
    """Flag plants whose capacity is far enough from their fuel's median to suggest a unit error."""
    return fleet.capacity_outliers(_read_plants(spark, data_dir), factor)


def gap_filled_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capacity missing from the stack by imputing null capacities with the peer-group median."""
    return fleet.gap_filled_capacity(_read_plants(spark, data_dir))


def approx_capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate plant capacity quantiles for each fuel, by area and overall."""
    return sketches.approx_capacity_quantiles(_read_plants(spark, data_dir))


def operator_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each operator across all areas: portfolio size, area count, main fuel and rank."""
    return ownership.operator_portfolios(_read_plants(spark, data_dir))


def operator_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each area's capacity is among its operators."""
    return ownership.operator_concentration(_read_plants(spark, data_dir))


def operator_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operator brands into companies by shared legal names, and sum each company's capacity."""
    return ownership.operator_alias_groups(_read_plants(spark, data_dir))
