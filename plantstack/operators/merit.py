"""Build the merit order: cumulative capacity in single-fuel blocks, sorted by marginal cost.

`by` lists extra grouping keys, such as the area. Without it, all rows form a single curve.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    try_element_at,
    when,
)

from plantstack.functions.columns import with_optimizer_barrier, typed_literal
from plantstack.functions.fuel import merit_order_block_key, hydro_type, primary_tag
from plantstack.functions.numeric import total
from plantstack.functions.text import missing_to_null
from plantstack.operators.quality import filter_valid_rows
from plantstack.operators.ranking import (
    ordered_window,
    add_running_totals,
    cumulative_frame,
    with_quantile_band,
)
from plantstack.sources.scratch import checkpoint
from plantstack.sources.tables import require_columns


@dataclass(frozen=True)
class CostTable:
    """Marginal costs per MWh: by type for hydro plants, by fuel for others, and a default for anything unlisted."""

    hydro: Mapping[str, int]
    fuels: Mapping[str, int]
    default: int = 50


# Standard marginal costs in euros per MWh.
DEFAULT_COSTS = CostTable(
    hydro={
        "run_of_river": 10,
        "reservoir": 35,
        "pumped_storage": 45,
        "unknown_hydro": 25,
    },
    fuels={
        "solar": 0,
        "wind": 0,
        "waste": 25,
        "nuclear": 30,
        "biomass": 50,
        "geothermal": 60,
        "biogas": 70,
        "gas": 90,
        "combustion": 150,
    },
)

# Chart labels for the hydro blocks.
BLOCK_LABELS = {
    "run_of_river": "run-of-river hydro",
    "reservoir": "reservoir hydro",
    "pumped_storage": "pumped-storage hydro",
    "unknown_hydro": "hydro (unspecified)",
}

# Non-generating blocks: a missing source serialized as a string, and batteries.
EXCLUDED_BLOCKS = ("nan", "battery")

PRICING_COLUMNS = ("source", "method", "output_mw")
_COST_ORDER = ("marginal_cost", "block")


def classify_plants(plants: DataFrame) -> DataFrame:
    """Add the primary tags `clean_source` and `method_clean`, plus `hydro_type` and `block`."""
    require_columns(
        [name.lower() for name in plants.columns], PRICING_COLUMNS, "The plant table"
    )
    method = primary_tag(missing_to_null("method"))
    return (
        plants.withColumn(
            "clean_source",
            with_optimizer_barrier(primary_tag(missing_to_null("source"))),
        )
        # With a separate `hydro_method`, jobs that prune `method_clean` normalize the method only for hydro plants.
        .withColumns(
            {
                "method_clean": method,
                "hydro_method": when(expr("clean_source = 'hydro'"), method),
            }
        )
        .withColumn("hydro_type", hydro_type("clean_source", "hydro_method"))
        .withColumn("block", merit_order_block_key("clean_source", "hydro_type"))
        .drop("hydro_method")
    )


def _map_lookup(mapping: Mapping[str, object], value_type: str, key: str) -> Column:
    return try_element_at(
        typed_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def marginal_cost(classified: DataFrame, costs: CostTable = DEFAULT_COSTS) -> DataFrame:
    """Add `marginal_cost`. Costs are not looked up by method, so oil and coal get the default and rank before gas."""
    hydro_cost = _map_lookup(costs.hydro, "bigint", "hydro_type")
    fuel_cost = _map_lookup(costs.fuels, "bigint", "clean_source")
    return classified.withColumn(
        "marginal_cost", coalesce(hydro_cost, fuel_cost, lit(costs.default))
    )


def price_plants(plants: DataFrame, costs: CostTable = DEFAULT_COSTS) -> DataFrame:
    """Add each plant's fuel, hydro type, block and marginal cost."""
    return marginal_cost(classify_plants(plants), costs)


def exclude_blocks(
    df: DataFrame, excluded: Sequence[str] = EXCLUDED_BLOCKS, key: str = "block"
) -> DataFrame:
    """Drop rows whose `key` column is null or in `excluded`."""
    return df.filter(~col(key).isin(*excluded) if excluded else isnotnull(key))


def get_generating_plants(
    plants: DataFrame, costs: CostTable = DEFAULT_COSTS
) -> DataFrame:
    """Return the priced plants that are eligible for the merit order."""
    return exclude_blocks(price_plants(plants, costs), key="clean_source")


def block_capacity(priced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each block's total capacity and its first plant's cost. Blocks without capacity are kept with 0 MW."""
    first_cost = min_by("marginal_cost", "row_id").alias("marginal_cost")
    return priced.groupBy(*by, "block").agg(
        first_cost, total("output_mw").alias("output_mw")
    )


def add_block_labels(
    blocks: DataFrame, labels: Mapping[str, str] = BLOCK_LABELS
) -> DataFrame:
    """Add `source`, the block's display label."""
    return blocks.withColumn(
        "source", coalesce(_map_lookup(labels, "string", "block"), "block")
    )


def add_cumulative_capacity(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `rank_no` and the running total `cum_capacity`, ordered by ascending cost and then by block."""
    window = ordered_window(by, *_COST_ORDER)
    return blocks.withColumns(
        {
            "rank_no": row_number().over(window),
            "cum_capacity": total("output_mw", cumulative_frame(window)),
        }
    )


def sort_by_cost(blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort blocks for display by ascending cost, breaking ties by block."""
    return blocks.orderBy(*by, *_COST_ORDER)


def merit_order(
    plants: DataFrame, by: Sequence[str] = (), costs: CostTable = DEFAULT_COSTS
) -> DataFrame:
    """Return the block-level supply curve. Plants are aggregated map-side, so only blocks are shuffled."""
    blocks = add_block_labels(block_capacity(get_generating_plants(plants, costs), by))
    return add_cumulative_capacity(
        blocks.select(*by, "block", "source", "marginal_cost", "output_mw"), by
    )


def supply_curve_steps(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the previous and next cumulative capacity to each row of a `merit_order`.

    A block's capacity spans `start_mw` to `cum_capacity`. A step chart through the points draws its cost from
    `cum_capacity` to `next_cum_capacity`.
    """
    window = ordered_window(by, *_COST_ORDER)
    return curve.withColumns(
        {
            "start_mw": lag("cum_capacity", default=0.0).over(window),
            "next_cum_capacity": lead("cum_capacity").over(window),
        }
    )


def capacity_by_cost(priced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the supply curve by cost: `output_mw` at each marginal cost and `cum_capacity` at or below it."""
    cost_levels = priced.groupBy(*by, "marginal_cost").agg(
        total("output_mw").alias("output_mw")
    )
    return cost_levels.withColumn(
        "cum_capacity",
        total("output_mw", cumulative_frame(ordered_window(by, "marginal_cost"))),
    )


def plant_merit_order(plants: DataFrame, costs: CostTable = DEFAULT_COSTS) -> DataFrame:
    """Return the plant-level supply curve, overall and per area, ordered by cost and then `row_id`.

    Costs are skewed (half of all plants may share one), so each cost is split into `row_id` ranges whose running
    totals are computed in parallel.
    """
    band_keys = ["marginal_cost", "band"]
    curve = filter_valid_rows(
        get_generating_plants(with_quantile_band(plants, "row_id"), costs)
    )
    curve = curve.selectExpr("row_id", "area", "output_mw", *band_keys, "1 AS one")
    subtotals = checkpoint(
        curve.groupBy("area", *band_keys).agg(
            F.sum("one").alias("one"), total("output_mw").alias("output_mw")
        )
    )
    curve = add_running_totals(
        curve,
        {"rank_no": "one", "cum_capacity": "output_mw"},
        band_keys,
        ["row_id"],
        [],
        subtotals,
    )
    curve = add_running_totals(
        curve,
        {"area_cum_capacity": "output_mw"},
        band_keys,
        ["row_id"],
        ["area"],
        subtotals,
    )
    return curve.selectExpr(
        "row_id",
        "area",
        "output_mw",
        "marginal_cost",
        "bigint(rank_no) rank_no",
        "cum_capacity",
        "area_cum_capacity",
    )


def aggregate_by_fuel(classified: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate plants to one row per fuel and hydro type, which is the granularity of a cost table."""
    return classified.groupBy(*by, "clean_source", "hydro_type").agg(
        F.min("row_id").alias("row_id"),
        count("*").alias("n_plants"),
        total("output_mw").alias("output_mw"),
    )


def cross_join_scenarios(totals: DataFrame, fuel_costs: DataFrame) -> DataFrame:
    """Cross join aggregated rows with the distinct `scenario` values of a cost table."""
    return totals.withColumn(
        "scenario", explode(fuel_costs.select(collect_set("scenario")).scalar())
    )


def price_scenarios(
    totals: DataFrame, fuel_costs: DataFrame, default: int = DEFAULT_COSTS.default
) -> DataFrame:
    """Price the output of `aggregate_by_fuel` under every `scenario`, adding `marginal_cost` and an `is_listed` flag.

    Only the small aggregate is replicated per scenario, never the plant-level rows.
    """
    scenario_costs = fuel_costs.groupBy(
        "scenario", struct("clean_source", "hydro_type").alias("fuel_key")
    ).agg(F.min("marginal_cost").alias("listed_cost"))
    return (
        cross_join_scenarios(totals, fuel_costs)
        .withColumn("fuel_key", struct("clean_source", "hydro_type"))
        .join(scenario_costs, ["scenario", "fuel_key"], "left")
        .select(
            "scenario",
            *totals.columns,
            coalesce("listed_cost", lit(default)).alias("marginal_cost"),
            isnotnull("listed_cost").alias("is_listed"),
        )
    )


def merit_order_scenarios(
    plants: DataFrame, fuel_costs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the merit order for each scenario in a cost table."""
    priced = price_scenarios(
        aggregate_by_fuel(get_generating_plants(plants), by), fuel_costs
    )
    keys = ["scenario", *by]
    blocks = block_capacity(
        priced.withColumn("block", merit_order_block_key("clean_source", "hydro_type")),
        keys,
    )
    return add_cumulative_capacity(blocks, keys)


def unpriced_fuels(plants: DataFrame, fuel_costs: DataFrame) -> DataFrame:
    """Return the fuels missing from each scenario, with the plant count and capacity that get the default cost."""
    unpriced = price_scenarios(
        aggregate_by_fuel(get_generating_plants(plants)), fuel_costs
    ).filter("NOT is_listed")
    return unpriced.selectExpr(
        "scenario",
        "clean_source AS fuel",
        "hydro_type",
        "n_plants",
        "output_mw AS total_mw",
    )
