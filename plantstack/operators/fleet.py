"""Plant fleet composition by area and fuel. A plant's fuel is the primary tag of its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnull,
    lit,
    split,
    transform,
    when,
)

from plantstack.functions.columns import with_optimizer_barrier
from plantstack.functions.fuel import MAIN_FUELS, fuel_or_unknown, primary_tag
from plantstack.functions.numeric import round_half_even, total
from plantstack.functions.text import fold
from plantstack.operators.graphs import ancestors
from plantstack.operators.lookups import broadcast_if_small
from plantstack.operators.quality import filter_valid_rows
from plantstack.operators.ranking import compute_median_bounds, top_per_group
from plantstack.sources.scratch import checkpoint

SHARE_COLUMNS = tuple(f"{fuel}_share" for fuel in (*MAIN_FUELS, "other"))

# Exclusive upper bound of each size class, in MW.
SIZE_CLASSES = {
    "under_1": 1,
    "1_to_10": 10,
    "10_to_100": 100,
    "100_to_1000": 1000,
    "from_1000": float("inf"),
}

_AREA_FUEL_KEYS = ["area", "fuel"]


def with_fuel(plants: DataFrame) -> DataFrame:
    """Add a `fuel` column, defaulting to `unknown`."""
    return plants.withColumn("fuel", fuel_or_unknown())


def capacity_mix(plants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's `total_mw` and the shares of each main fuel and all others. Shares are null at 0 MW."""
    fuel_index = array_position(lit(list(MAIN_FUELS)), primary_tag("source"))
    share_indexes = dict(zip(SHARE_COLUMNS, [*range(1, len(MAIN_FUELS) + 1), 0]))
    return (
        plants.groupBy(*by, coalesce(fuel_index, lit(0)).alias("slot"))
        .agg(total("output_mw").alias("mw"))
        .groupBy(*by)
        .agg(
            total("mw").alias("total_mw"),
            *(
                expr(f"sum(IF(slot = {i}, mw, 0)) AS mw_{i}")
                for i in share_indexes.values()
            ),
        )
        .selectExpr(
            *by,
            "total_mw",
            *(
                f"try_divide(mw_{i}, total_mw) AS {share}"
                for share, i in share_indexes.items()
            ),
        )
    )


def largest_plants(plants: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` largest plants per area and fuel, with each plant's share of the group's capacity."""
    valid_plants = with_fuel(filter_valid_rows(plants)).select(
        *_AREA_FUEL_KEYS, "row_id", "name", "output_mw"
    )
    totals = valid_plants.groupBy(*_AREA_FUEL_KEYS).agg(
        total("output_mw").alias("total_mw")
    )
    top_plants = top_per_group(
        valid_plants, _AREA_FUEL_KEYS, [desc("output_mw"), "row_id"], k
    )
    return top_plants.join(totals, _AREA_FUEL_KEYS).selectExpr(
        *_AREA_FUEL_KEYS,
        "rank_no",
        "row_id",
        "name",
        "output_mw",
        "try_divide(output_mw, total_mw) AS capacity_share",
    )


def capacity_size_classes(plants: DataFrame) -> DataFrame:
    """Aggregate plant count and capacity per area, fuel and size class, with each class's share of the plants."""
    size_class = when(isnull("output_mw"), "unknown")
    for name, upper_bound in SIZE_CLASSES.items():
        size_class = size_class.when(col("output_mw") < upper_bound, name)
    return (
        with_fuel(plants)
        .groupBy(*_AREA_FUEL_KEYS, size_class.alias("size_class"))
        .agg(count("*").alias("n_plants"), total("output_mw").alias("total_mw"))
        .withColumn(
            "plant_share",
            col("n_plants")
            / F.sum("n_plants").over(Window.partitionBy(*_AREA_FUEL_KEYS)),
        )
    )


def multi_fuel_pairs(plants: DataFrame) -> DataFrame:
    """Aggregate the count and capacity of multi-fuel plants per area, primary fuel and secondary fuel."""
    return (
        plants.filter("contains(source, ';')")
        .select(
            "area", "output_mw", transform(split("source", ";"), fold).alias("tags")
        )
        .selectExpr(
            "*",
            "tags[0] AS primary_fuel",
            "explode(array_except(tags, array(tags[0], ''))) AS other_fuel",
        )
        .filter("primary_fuel != ''")
        .groupBy("area", "primary_fuel", "other_fuel")
        .agg(count("*").alias("n_plants"), total("output_mw").alias("total_mw"))
    )


def region_rollup(plants: DataFrame, areas: DataFrame) -> DataFrame:
    """Roll up plant count and capacity by fuel through the area hierarchy. `own_mw` excludes descendant areas."""
    direct_totals = (
        with_fuel(plants)
        .groupBy(*_AREA_FUEL_KEYS)
        .agg(count("*").alias("n_plants"), total("output_mw").alias("mw"))
    )
    area_ancestors = (
        ancestors(areas.select("area", "parent_area"))
        .groupBy("node")
        .agg(collect_list("ancestor"))
    )
    return (
        direct_totals.join(area_ancestors.toDF("area", "above"), "area", "left")
        .selectExpr(
            "fuel",
            "n_plants",
            "mw",
            "posexplode(array(area) || coalesce(above, array())) AS (place, area)",
        )
        .groupBy(*_AREA_FUEL_KEYS)
        .agg(
            expr("sum(n_plants) AS n_plants"),
            total("mw").alias("total_mw"),
            expr("sum(IF(place = 0, mw, 0)) AS own_mw"),
        )
    )


def capacity_outliers(plants: DataFrame, factor: float = 100) -> DataFrame:
    """Find plants at least `factor` times larger or smaller than the exact median capacity for their fuel."""
    fuel = with_optimizer_barrier(primary_tag("source")).alias("fuel")
    plants_with_capacity = plants.filter("output_mw > 0").select(
        "row_id", "area", fuel, "output_mw"
    )
    histogram = checkpoint(
        plants_with_capacity.groupBy("fuel", "output_mw").count()
    ).filter("fuel != ''")
    medians = compute_median_bounds(
        histogram, ["fuel"], "output_mw", "count"
    ).selectExpr("fuel", "lower_middle AS median_mw")
    ratio = round_half_even("ratio", 9)
    return (
        plants_with_capacity.join(broadcast_if_small(medians), "fuel")
        .selectExpr(
            *plants_with_capacity.columns, "median_mw", "output_mw / median_mw AS ratio"
        )
        .withColumn(
            "direction", when(ratio >= factor, "high").when(ratio <= 1 / factor, "low")
        )
        .filter("direction IS NOT NULL")
    )


def gap_filled_capacity(plants: DataFrame) -> DataFrame:
    """Compute known and imputed capacity per area and fuel.

    Missing capacities are imputed with the exact median for the same area and fuel. If that group has no known
    capacity, the fuel's median across all areas is used instead.
    """
    histogram = checkpoint(
        with_fuel(plants).groupBy(*_AREA_FUEL_KEYS, "output_mw").count()
    )

    def compute_medians(by: list[str], alias: str) -> DataFrame:
        median_bounds = compute_median_bounds(
            filter_valid_rows(histogram), by, "output_mw", "count"
        )
        return median_bounds.selectExpr(
            *by, f"(lower_middle + upper_middle) / 2 AS {alias}"
        )

    group_stats = histogram.groupBy(*_AREA_FUEL_KEYS).agg(
        expr("sum(IF(output_mw IS NULL, 0, count)) AS n_known"),
        expr("sum(IF(output_mw IS NULL, count, 0)) AS n_gaps"),
        total(expr("output_mw * count")).alias("known_mw"),
    )
    return (
        group_stats.join(
            compute_medians(_AREA_FUEL_KEYS, "local_mw"), _AREA_FUEL_KEYS, "left"
        )
        .join(compute_medians(["fuel"], "overall_mw"), "fuel", "left")
        .withColumn("median_mw", coalesce("local_mw", "overall_mw"))
        .selectExpr(
            *_AREA_FUEL_KEYS,
            "n_known",
            "IF(median_mw IS NULL, 0, n_gaps) AS n_filled",
            "IF(median_mw IS NULL, n_gaps, 0) AS n_unfilled",
            "known_mw",
            "coalesce(median_mw * n_gaps, 0) AS filled_mw",
        )
    )
