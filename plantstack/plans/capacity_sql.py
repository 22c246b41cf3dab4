"""DuckDB reference queries for the capacity jobs."""

from plantstack.functions.fuel import MAIN_FUELS
from plantstack.plans.sql_terms import (
    CLEAN_ROWS,
    FUEL,
    OPERATOR,
    as_single_area,
    exact_sum,
    first_tag,
    normalize_text,
    total,
)

_STACK_PLANTS = f"""(
    SELECT area, {normalize_text('source')} AS source, output_mw FROM plants WHERE source IS NOT NULL AND output_mw IS NOT NULL
)"""
_PLANTS_WITH_FUEL = (
    f"(SELECT * REPLACE ({OPERATOR} AS operator), {FUEL} AS fuel FROM plants)"
)


def _summary_sql(plants: str) -> str:
    return f"""
        SELECT *, row_number() OVER (PARTITION BY area ORDER BY total_mw DESC, source)::INT AS rank_no
        FROM (
            SELECT area, source, round_even({exact_sum('output_mw')} * 100, 0) / 100 AS total_mw,
                   count(*) AS plant_count, round_even({exact_sum('output_mw')} / count(*) * 100, 0) / 100 AS avg_mw
            FROM {plants} WHERE source IS NOT NULL AND output_mw IS NOT NULL GROUP BY area, source
        )
    """


def _stack_sql(plants: str) -> str:
    return rf"""
        SELECT area, source, total_mw, row_number() OVER stack::INT AS rank_no,
               {total('total_mw', 'OVER stack')} - total_mw AS bottom_mw, {total('total_mw', 'OVER stack')} AS top_mw,
               format('{{}} ({{:,}} MW)',
                      coalesce(array_to_string(
                          [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(source, '\pL+|\PL+')], ''), ''),
                      round_even(total_mw, 0)::BIGINT) AS label,
               format('Total: {{:,}} MW',
                      round_even({total('total_mw', 'OVER (PARTITION BY area)')}, 0)::BIGINT) AS total_label
        FROM (SELECT area, source, {total('output_mw')} AS total_mw FROM {plants} GROUP BY ALL)
        WINDOW stack AS (PARTITION BY area ORDER BY total_mw DESC, source)
    """


PUBLISH_STACK_SUMMARY = _summary_sql(CLEAN_ROWS)

CAPACITY_BY_SOURCE = _summary_sql(_STACK_PLANTS)

POWER_STACK = _stack_sql(_STACK_PLANTS)

SORT_BY_CAPACITY = f"SELECT * EXCLUDE (area) FROM ({_stack_sql(as_single_area(_STACK_PLANTS))}) ORDER BY rank_no"

CAPACITY_TOTALS = f"""
SELECT ['area_source', 'area', 'source', 'all'][grouping(area, source) + 1] AS grain, area, source,
       count(*) AS n_plants, {total('output_mw')} AS total_mw, avg(output_mw) AS avg_mw,
       min(output_mw) AS min_mw, max(output_mw) AS max_mw
FROM {_STACK_PLANTS} GROUP BY CUBE (area, source) HAVING count(*) > 0
"""

CAPACITY_STATS = f"""
SELECT area, count(output_mw) AS valid_count, {exact_sum('output_mw')} AS total_mw, avg(output_mw) AS avg_mw,
       min(output_mw) AS min_mw, max(output_mw) AS max_mw
FROM plants GROUP BY area
"""


def _share(condition: str) -> str:
    return (
        f"coalesce(sum(output_mw) FILTER ({condition}), 0) / nullif(sum(output_mw), 0)"
    )


CAPACITY_MIX = f"""
SELECT area, {total('output_mw')} AS total_mw,
       {", ".join(_share(f"fuel = '{fuel}'") + f" AS {fuel}_share" for fuel in MAIN_FUELS)},
       {_share(f"fuel NOT IN {MAIN_FUELS}")} AS other_share
FROM {_PLANTS_WITH_FUEL} GROUP BY area
"""

LARGEST_PLANTS = f"""
SELECT area, fuel, row_number() OVER (PARTITION BY area, fuel ORDER BY output_mw DESC, row_id)::INT AS rank_no,
       row_id, name, output_mw, output_mw / nullif(sum(output_mw) OVER (PARTITION BY area, fuel), 0) AS capacity_share
FROM {_PLANTS_WITH_FUEL} WHERE output_mw IS NOT NULL QUALIFY rank_no <= 10
"""

CAPACITY_SIZE_CLASSES = f"""
SELECT area, fuel,
       CASE WHEN output_mw >= 1000 THEN 'from_1000' WHEN output_mw >= 100 THEN '100_to_1000'
            WHEN output_mw >= 10 THEN '10_to_100' WHEN output_mw >= 1 THEN '1_to_10'
            WHEN output_mw < 1 THEN 'under_1' ELSE 'unknown' END AS size_class,
       count(*) AS n_plants, {total('output_mw')} AS total_mw,
       count(*) / sum(count(*)) OVER (PARTITION BY area, fuel) AS plant_share
FROM {_PLANTS_WITH_FUEL} GROUP BY area, fuel, size_class
"""

MULTI_FUEL_PAIRS = f"""
SELECT area, primary_fuel, other_fuel, count(*) AS n_plants, {total('output_mw')} AS total_mw
FROM (
    SELECT DISTINCT row_id, area, output_mw, {first_tag('source')} AS primary_fuel, {normalize_text('tag')} AS other_fuel
    FROM (SELECT *, unnest(string_split(source, ';')) AS tag FROM plants)
)
WHERE primary_fuel != '' AND other_fuel NOT IN ('', primary_fuel) GROUP BY ALL
"""

REGION_ROLLUP = f"""
WITH RECURSIVE reach(home, area) AS (
    SELECT DISTINCT area, area FROM plants
    UNION SELECT home, parent_area FROM reach JOIN areas USING (area) WHERE parent_area IS NOT NULL
)
SELECT reach.area, fuel, count(*) AS n_plants, {total('output_mw')} AS total_mw,
       {total('if(home = reach.area, output_mw, 0)')} AS own_mw
FROM {_PLANTS_WITH_FUEL} plant JOIN reach ON plant.area = home GROUP BY ALL
"""

CAPACITY_OUTLIERS = f"""
WITH sized AS (SELECT row_id, area, {first_tag('source')} AS fuel, output_mw FROM plants WHERE output_mw > 0)
SELECT row_id, area, fuel, output_mw, median_mw, output_mw / median_mw AS ratio,
       CASE WHEN round(ratio, 9) >= 100 THEN 'high' WHEN round(ratio, 9) <= 0.01 THEN 'low' END AS direction
FROM sized JOIN (SELECT fuel, quantile_disc(output_mw, 0.5) AS median_mw FROM sized GROUP BY fuel) USING (fuel)
WHERE fuel != '' AND direction IS NOT NULL
"""

GAP_FILLED_CAPACITY = f"""
SELECT area, fuel, count(output_mw) AS n_known, count(guess) AS n_filled,
       count(*) - count(output_mw) - count(guess) AS n_unfilled,
       {total('output_mw')} AS known_mw, coalesce(sum(guess), 0) AS filled_mw
FROM (
    SELECT *, CASE WHEN output_mw IS NULL THEN coalesce(median(output_mw) OVER (PARTITION BY area, fuel),
                                                        median(output_mw) OVER (PARTITION BY fuel)) END AS guess
    FROM {_PLANTS_WITH_FUEL}
)
GROUP BY area, fuel
"""

OPERATOR_PORTFOLIOS = f"""
SELECT *, rank() OVER (ORDER BY round(total_mw, 6) DESC) AS rank_no
FROM (
    SELECT operator, count(*) AS n_plants, count(DISTINCT area) AS n_areas, count(DISTINCT fuel) AS n_fuels,
           {total('output_mw')} AS total_mw, first(fuel ORDER BY round(fuel_mw, 6) DESC, fuel) AS main_fuel
    FROM (SELECT *, {total('output_mw', 'OVER (PARTITION BY operator, fuel)')} AS fuel_mw FROM {_PLANTS_WITH_FUEL})
    WHERE operator IS NOT NULL GROUP BY operator
)
"""

OPERATOR_CONCENTRATION = f"""
WITH holdings AS (
    SELECT area, operator, {total('output_mw')} AS mw FROM {_PLANTS_WITH_FUEL} WHERE output_mw > 0 GROUP BY ALL
), shares AS (
    SELECT *, if(operator IS NULL, NULL, mw / sum(mw) FILTER (operator IS NOT NULL) OVER (PARTITION BY area)) AS share
    FROM holdings
)
SELECT area, coalesce(sum(mw) FILTER (operator IS NOT NULL), 0) AS known_mw,
       coalesce(sum(mw) FILTER (operator IS NULL), 0) AS unknown_mw, count(operator) AS n_operators,
       max(share) AS top_share, list_sum(max(share, 3)) AS top_three_share, 10000 * sum(share * share) AS hhi
FROM shares GROUP BY area
"""

OPERATOR_ALIAS_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT operator, nullif({normalize_text('operator_name')}, '') AS legal FROM {_PLANTS_WITH_FUEL} WHERE operator IS NOT NULL
), reach(operator, alias) AS (
    SELECT operator, operator FROM named
    UNION SELECT reach.operator, other.operator
    FROM reach JOIN named own ON own.operator = reach.alias JOIN named other USING (legal)
), companies AS (
    SELECT operator, min(alias) AS company, count(*) AS n_aliases FROM reach GROUP BY operator
)
SELECT operator, company, n_aliases, n_plants, total_mw
FROM companies JOIN (
    SELECT company, count(*) AS n_plants, {total('output_mw')} AS total_mw
    FROM {_PLANTS_WITH_FUEL} JOIN companies USING (operator) GROUP BY company
) USING (company)
"""
