"""Jobs that build merit orders and dispatch them against demand."""

from pyspark.sql import DataFrame, SparkSession

from plantstack.operators import clean, dispatch, history, merit
from plantstack.sources.tables import read_table


def _read_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plants")


def _read_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.hourly_demand(read_table(spark, data_dir, "grid_load"))


def merit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each area's capacity into fuel blocks, rank them by marginal cost and compute cumulative capacity."""
    return merit.merit_order(
        read_table(spark, data_dir, "plants", required=merit.PRICING_COLUMNS),
        by=["area"],
    )


def raw_to_merit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each area's merit order directly from raw scraped rows in a single scan."""
    return merit.merit_order(
        clean.clean_known_layout(read_table(spark, data_dir, "raw_plants")), by=["area"]
    )


def price_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each plant's primary fuel, hydro type, block and marginal cost."""
    return merit.price_plants(_read_plants(spark, data_dir)).select(
        "row_id",
        "area",
        "clean_source",
        "method_clean",
        "hydro_type",
        "block",
        "marginal_cost",
        "output_mw",
    )


def block_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum capacity by area and block, including batteries and plants with no source, which supply curves exclude."""
    return merit.block_capacity(
        merit.price_plants(_read_plants(spark, data_dir)), by=["area"]
    )


def sort_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single merit order across all areas, sorted by marginal cost for plotting."""
    return merit.sort_by_cost(merit.merit_order(_read_plants(spark, data_dir)))


def supply_curve_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points and steps for plotting each area's supply curve."""
    steps_df = merit.supply_curve_steps(
        merit.merit_order(_read_plants(spark, data_dir), by=["area"]), by=["area"]
    )
    return steps_df.select(
        "area",
        "block",
        "source",
        "marginal_cost",
        "start_mw",
        "cum_capacity",
        "next_cum_capacity",
    )


def plant_merit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the plant-level merit order with global and per-area cumulative capacity."""
    return merit.plant_merit_order(_read_plants(spark, data_dir))


def merit_order_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each area's merit order under every fuel cost scenario."""
    return merit.merit_order_scenarios(
        _read_plants(spark, data_dir),
        read_table(spark, data_dir, "fuel_costs"),
        by=["area"],
    )


def unpriced_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fuels missing from each cost scenario and the capacity that falls back to the default cost."""
    return merit.unpriced_fuels(
        _read_plants(spark, data_dir), read_table(spark, data_dir, "fuel_costs")
    )


def clearing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's hourly clearing price from its demand and merit order."""
    return dispatch.clearing_price(
        _read_plants(spark, data_dir), _read_hourly_demand(spark, data_dir)
    )


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the energy supplied by each fuel under hourly merit-order dispatch."""
    return dispatch.generation_mix(
        _read_plants(spark, data_dir), _read_hourly_demand(spark, data_dir)
    )


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours at each clearing price per area and cost scenario."""
    fuel_costs_df = read_table(spark, data_dir, "fuel_costs")
    return dispatch.price_duration_curve(
        _read_plants(spark, data_dir),
        _read_hourly_demand(spark, data_dir),
        fuel_costs_df,
    )


def merit_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a supply curve per snapshot to track capacity at each marginal cost over time."""
    return history.merit_order_history(read_table(spark, data_dir, "plant_history"))


def reserve_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly demand with the capacity in the latest snapshot as of that hour."""
    run_capacity_df = history.run_capacity(read_table(spark, data_dir, "plant_history"))
    return dispatch.reserve_margin(
        run_capacity_df, _read_hourly_demand(spark, data_dir)
    )
