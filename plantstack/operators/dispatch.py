"""Match demand against supply to compute hourly prices, generation and reserve margins.

Meter readings are pre-aggregated to one row per area and hour, and plants to a few cost levels per area. Joins
and windows run only on these aggregates, so their size does not grow with the number of meters or plants.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc_nulls_first,
    expr,
    lag,
    last,
    sort_array,
    struct,
    try_divide,
    when,
)

from plantstack.functions.numeric import round_mw, exact_sum, total
from plantstack.operators.merit import (
    DEFAULT_COSTS,
    CostTable,
    capacity_by_cost,
    cross_join_scenarios,
    aggregate_by_fuel,
    get_generating_plants,
    price_scenarios,
)
from plantstack.operators.ranking import ordered_window, cumulative_frame
from plantstack.sources.scratch import checkpoint


def deduplicate_readings(grid_load: DataFrame) -> DataFrame:
    """Return the distinct meter readings with a non-null load."""
    return (
        grid_load.filter("load_mw IS NOT NULL")
        .select("meter_id", "area", "hour_at", "load_mw")
        .distinct()
    )


def sum_readings(readings: DataFrame) -> DataFrame:
    """Sum already deduplicated readings into `demand_mw` per area and hour."""
    return readings.groupBy("area", "hour_at").agg(
        exact_sum("load_mw").alias("demand_mw")
    )


def hourly_demand(grid_load: DataFrame) -> DataFrame:
    """Deduplicate meter readings and sum them into `demand_mw` per area and hour."""
    return sum_readings(deduplicate_readings(grid_load))


def _plants_with_capacity(
    plants: DataFrame, costs: CostTable = DEFAULT_COSTS
) -> DataFrame:
    return get_generating_plants(plants.filter("output_mw > 0"), costs)


def _with_needed_mw(demand: DataFrame) -> DataFrame:
    return demand.withColumn("needed_mw", round_mw("demand_mw"))


def _with_clearing_price(
    demand: DataFrame, priced_supply: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add `price`, the lowest cost at which the area's supply covers `needed_mw`, and the total `capacity_mw`."""
    cost_level = struct("marginal_cost", round_mw("cum_capacity").alias("reach_mw"))
    supply_curves = (
        capacity_by_cost(priced_supply, by)
        .groupBy(*by)
        .agg(
            sort_array(collect_list(cost_level)).alias("levels"),
            F.max("cum_capacity").alias("capacity_mw"),
        )
    )
    price = expr(
        "get(filter(levels, level -> level.reach_mw >= needed_mw), 0).marginal_cost"
    )
    return demand.join(supply_curves, list(by), "left").withColumn("price", price)


def clearing_price(
    plants: DataFrame, demand: DataFrame, costs: CostTable = DEFAULT_COSTS
) -> DataFrame:
    """Compute the hourly `price` and `unserved_mw`. The price is null if the area's plants cannot meet demand."""
    priced_demand = _with_clearing_price(
        _with_needed_mw(demand), _plants_with_capacity(plants, costs), ["area"]
    )
    return priced_demand.selectExpr(
        *demand.columns,
        "price",
        "greatest(demand_mw - coalesce(capacity_mw, 0), 0) unserved_mw",
    )


def price_duration_curve(
    plants: DataFrame, demand: DataFrame, fuel_costs: DataFrame
) -> DataFrame:
    """Count the hours at each clearing price, and at or above it, per scenario and area.

    A null price indicates a shortage and ranks highest.
    """
    group_keys = ["scenario", "area"]
    priced_supply = price_scenarios(
        aggregate_by_fuel(_plants_with_capacity(plants), ["area"]), fuel_costs
    )
    scenario_demand = cross_join_scenarios(_with_needed_mw(demand), fuel_costs)
    hours_by_price = (
        _with_clearing_price(scenario_demand, priced_supply, group_keys)
        .groupBy(*group_keys, "price")
        .agg(count("*").alias("n_hours"))
    )
    price_desc_window = cumulative_frame(
        ordered_window(group_keys, desc_nulls_first("price"))
    )
    return hours_by_price.withColumn(
        "hours_at_or_above", F.sum("n_hours").over(price_desc_window)
    )


def generation_mix(
    plants: DataFrame, demand: DataFrame, costs: CostTable = DEFAULT_COSTS
) -> DataFrame:
    """Compute the energy each fuel supplies under merit-order dispatch, splitting cost ties pro rata by capacity."""
    cost_level_keys = ["area", "marginal_cost"]
    offers = checkpoint(
        _plants_with_capacity(plants, costs)
        .groupBy(*cost_level_keys, col("clean_source").alias("fuel"))
        .agg(total("output_mw").alias("output_mw"))
    )
    load_factor_sql = "least(greatest(try_divide(demand_mw - (cum_capacity - output_mw), output_mw), 0), 1)"
    full_load_hours = (
        demand.filter("demand_mw > 0")
        .join(capacity_by_cost(offers, ["area"]), "area")
        .groupBy(*cost_level_keys)
        .agg(expr(f"sum({load_factor_sql}) AS hours"))
    )
    return (
        offers.join(full_load_hours, cost_level_keys, "left")
        .groupBy("area", "fuel")
        .agg(
            total("output_mw").alias("capacity_mw"),
            expr("coalesce(sum(output_mw * hours), 0) AS energy_mwh"),
        )
        .withColumn(
            "energy_share",
            try_divide(
                "energy_mwh", F.sum("energy_mwh").over(Window.partitionBy("area"))
            ),
        )
    )


def reserve_margin(run_capacity: DataFrame, demand: DataFrame) -> DataFrame:
    """Compare hourly demand with the `capacity_mw` of the area's latest snapshot at or before that hour.

    This is an as-of join: snapshots and demand rows are unioned, then the snapshot is forward-filled per area.
    """
    snapshots = run_capacity.selectExpr(
        "area", "scraped_at AS hour_at", "struct(scraped_at, capacity_mw) AS snapshot"
    )
    as_of_window = cumulative_frame(
        ordered_window(["area"], "hour_at", asc_nulls_last("snapshot"))
    )
    return (
        demand.unionByName(snapshots, allowMissingColumns=True)
        .withColumn("current", last("snapshot", ignorenulls=True).over(as_of_window))
        .filter("snapshot IS NULL")
        .select(*demand.columns, "current.*")
        .withColumn(
            "cover_ratio",
            when(round_mw("demand_mw") > 0, try_divide("capacity_mw", "demand_mw")),
        )
    )


def installed_capacity(plants: DataFrame, by: Sequence[str] = ("area",)) -> DataFrame:
    """Return the total `capacity_mw` per group regardless of source, or 0 if no capacity is known."""
    return plants.groupBy(*by).agg(total("output_mw").alias("capacity_mw"))


def tight_spells(
    demand: DataFrame, capacity: DataFrame, threshold: float = 0.9
) -> DataFrame:
    """Find periods of consecutive hours in which an area's demand exceeds `threshold` times its `installed_capacity`."""
    area_window = ordered_window(["area"], "hour_at")
    is_consecutive = col("hour_at") <= lag("hour_at").over(area_window) + expr(
        "INTERVAL 1 HOUR"
    )
    return (
        demand.join(capacity.filter("capacity_mw > 0"), "area")
        .filter(round_mw("demand_mw") > round_mw(col("capacity_mw") * threshold))
        .withColumn("starts", when(is_consecutive, 0).otherwise(1))
        .withColumn("spell", F.sum("starts").over(cumulative_frame(area_window)))
        .groupBy("area", "spell")
        .agg(
            F.min("hour_at").alias("first_hour"),
            F.max("hour_at").alias("last_hour"),
            count("*").alias("n_hours"),
            F.max("demand_mw").alias("peak_mw"),
            F.max("capacity_mw").alias("capacity_mw"),
        )
        .drop("spell")
    )
