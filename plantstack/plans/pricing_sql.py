"""DuckDB SQL reference queries for the pricing jobs."""

from plantstack.plans.sql_terms import (
    CLEAN_ROWS,
    HOURLY_DEMAND,
    DISTINCT_HISTORY,
    as_single_area,
    first_tag,
    total,
    null_if_missing,
)


def _priced_plants_sql(plants: str) -> str:
    return f"""(
        SELECT *, {first_tag(null_if_missing('source'))} AS clean_source,
               {first_tag(null_if_missing('method'))} AS method_clean,
               CASE WHEN clean_source IS DISTINCT FROM 'hydro' THEN NULL
                    WHEN method_clean LIKE '%run-of-the-river%' THEN 'run_of_river'
                    WHEN method_clean LIKE '%water-storage%' THEN 'reservoir'
                    WHEN method_clean LIKE '%water-pumped-storage%' THEN 'pumped_storage'
                    ELSE 'unknown_hydro' END AS hydro_type,
               coalesce(hydro_type, clean_source) AS block,
               CASE hydro_type WHEN 'run_of_river' THEN 10 WHEN 'unknown_hydro' THEN 25
                    WHEN 'reservoir' THEN 35 WHEN 'pumped_storage' THEN 45
                    ELSE CASE clean_source WHEN 'solar' THEN 0 WHEN 'wind' THEN 0 WHEN 'waste' THEN 25
                              WHEN 'nuclear' THEN 30 WHEN 'geothermal' THEN 60 WHEN 'biogas' THEN 70
                              WHEN 'gas' THEN 90 WHEN 'combustion' THEN 150 ELSE 50 END
               END::BIGINT AS marginal_cost
        FROM {plants}
    )"""


def _generating_plants_sql(plants: str) -> str:
    return f"(SELECT * FROM {_priced_plants_sql(plants)} WHERE clean_source NOT IN ('nan', 'battery'))"


def _supply_curve_sql(priced_plants: str, by: str) -> str:
    return f"""
        SELECT *, row_number() OVER curve::INT AS rank_no, {total('output_mw', 'OVER curve')} AS cum_capacity
        FROM (SELECT {by}, block, arg_min(marginal_cost, row_id) AS marginal_cost, {total('output_mw')} AS output_mw
              FROM {priced_plants} GROUP BY {by}, block)
        WINDOW curve AS (PARTITION BY {by} ORDER BY marginal_cost, block)
    """


def _merit_order_sql(plants: str) -> str:
    return f"""
        SELECT area, block,
               CASE block WHEN 'run_of_river' THEN 'run-of-river hydro' WHEN 'reservoir' THEN 'reservoir hydro'
                    WHEN 'pumped_storage' THEN 'pumped-storage hydro' WHEN 'unknown_hydro' THEN 'hydro (unspecified)'
                    ELSE block END AS source,
               marginal_cost, output_mw, rank_no, cum_capacity
        FROM ({_supply_curve_sql(_generating_plants_sql(plants), 'area')})
    """


def _capacity_by_cost_sql(priced_plants: str, by: str) -> str:
    return f"""
        SELECT *, {total('output_mw', f'OVER (PARTITION BY {by} ORDER BY marginal_cost)')} AS cum_capacity
        FROM (SELECT {by}, marginal_cost, {total('output_mw')} AS output_mw FROM {priced_plants} GROUP BY ALL)
    """


def _cross_join_scenarios_sql(relation: str) -> str:
    return f"(SELECT *, unnest((SELECT list(DISTINCT scenario) FROM fuel_costs)) AS scenario FROM {relation})"


def _scenario_prices_sql(plants: str) -> str:
    return f"""(
        SELECT plant.* EXCLUDE (marginal_cost), coalesce(cost.marginal_cost, 50) AS marginal_cost,
               cost.marginal_cost IS NULL AS omitted
        FROM {_cross_join_scenarios_sql(_generating_plants_sql(plants))} plant LEFT JOIN fuel_costs cost
          ON cost.scenario = plant.scenario AND cost.clean_source = plant.clean_source
         AND cost.hydro_type IS NOT DISTINCT FROM plant.hydro_type
    )"""


_PLANTS_WITH_CAPACITY = "(SELECT * FROM plants WHERE output_mw > 0)"
_CLEARING_PRICE_AGG = (
    "min(marginal_cost) FILTER (round(cum_capacity, 6) >= round(demand_mw, 6))"
)

MERIT_ORDER = _merit_order_sql("plants")

RAW_TO_MERIT_ORDER = _merit_order_sql(CLEAN_ROWS)

PRICE_PLANTS = f"""
SELECT row_id, area, clean_source, method_clean, hydro_type, block, marginal_cost, output_mw FROM {_priced_plants_sql('plants')}
"""

BLOCK_CAPACITY = f"SELECT area, block, marginal_cost, output_mw FROM ({_supply_curve_sql(_priced_plants_sql('plants'), 'area')})"

SORT_BY_COST = f"SELECT * EXCLUDE (area) FROM ({_merit_order_sql(as_single_area('plants'))}) ORDER BY rank_no"

SUPPLY_CURVE_STEPS = f"""
SELECT area, block, source, marginal_cost, lag(cum_capacity, 1, 0) OVER curve AS start_mw, cum_capacity,
       lead(cum_capacity) OVER curve AS next_cum_capacity
FROM ({MERIT_ORDER}) WINDOW curve AS (PARTITION BY area ORDER BY rank_no)
"""

PLANT_MERIT_ORDER = f"""
SELECT row_id, area, output_mw, marginal_cost, row_number() OVER curve AS rank_no,
       {total('output_mw', 'OVER curve')} AS cum_capacity,
       {total('output_mw', 'OVER (PARTITION BY area ORDER BY marginal_cost, row_id)')} AS area_cum_capacity
FROM {_generating_plants_sql('plants')} WHERE output_mw IS NOT NULL WINDOW curve AS (ORDER BY marginal_cost, row_id)
"""

MERIT_ORDER_SCENARIOS = _supply_curve_sql(
    _scenario_prices_sql("plants"), "scenario, area"
)

UNPRICED_FUELS = f"""
SELECT scenario, clean_source AS fuel, hydro_type, count(*) AS n_plants, {total('output_mw')} AS total_mw
FROM {_scenario_prices_sql('plants')} WHERE omitted GROUP BY ALL
"""

CLEARING_PRICE = f"""
SELECT area, hour_at, demand_mw, {_CLEARING_PRICE_AGG} AS price,
       greatest(demand_mw - coalesce(max(cum_capacity), 0), 0) AS unserved_mw
FROM {HOURLY_DEMAND} LEFT JOIN ({_capacity_by_cost_sql(_generating_plants_sql(_PLANTS_WITH_CAPACITY), 'area')}) USING (area) GROUP BY area, hour_at, demand_mw
"""

GENERATION_MIX = f"""
WITH supplied AS (
    SELECT area, marginal_cost,
           sum(least(output_mw, greatest(coalesce(demand_mw, 0) - (cum_capacity - output_mw), 0)))
               / any_value(output_mw) AS hours
    FROM ({_capacity_by_cost_sql(_generating_plants_sql(_PLANTS_WITH_CAPACITY), 'area')}) LEFT JOIN {HOURLY_DEMAND} USING (area) GROUP BY ALL
)
SELECT *, energy_mwh / nullif(sum(energy_mwh) OVER (PARTITION BY area), 0) AS energy_share
FROM (
    SELECT area, clean_source AS fuel, {total('output_mw')} AS capacity_mw, sum(output_mw * hours) AS energy_mwh
    FROM {_generating_plants_sql(_PLANTS_WITH_CAPACITY)} JOIN supplied USING (area, marginal_cost) GROUP BY ALL
)
"""

PRICE_DURATION_CURVE = f"""
SELECT scenario, area, price, count(*) AS n_hours,
       sum(count(*)) OVER (PARTITION BY scenario, area ORDER BY price DESC NULLS FIRST)::BIGINT AS hours_at_or_above
FROM (
    SELECT scenario, area, hour_at, {_CLEARING_PRICE_AGG} AS price
    FROM {_cross_join_scenarios_sql(HOURLY_DEMAND)}
    LEFT JOIN ({_capacity_by_cost_sql(_scenario_prices_sql(_PLANTS_WITH_CAPACITY), 'scenario, area')}) USING (scenario, area) GROUP BY ALL
)
GROUP BY scenario, area, price
"""

MERIT_ORDER_HISTORY = _capacity_by_cost_sql(
    _generating_plants_sql(DISTINCT_HISTORY), "area, scraped_at"
)

RESERVE_MARGIN = f"""
SELECT demand.area, hour_at, demand_mw, scraped_at, capacity_mw,
       CASE WHEN round(demand_mw, 6) > 0 THEN capacity_mw / demand_mw END AS cover_ratio
FROM {HOURLY_DEMAND} demand
ASOF LEFT JOIN (SELECT area, scraped_at, {total('output_mw')} AS capacity_mw FROM {DISTINCT_HISTORY} GROUP BY ALL) run
  ON run.area = demand.area AND hour_at >= scraped_at
"""
