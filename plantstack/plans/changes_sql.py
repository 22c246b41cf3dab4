"""DuckDB reference queries for the snapshot history jobs."""

from plantstack.operators.history import TRACKED_COLUMNS
from plantstack.plans.sql_terms import (
    DISTINCT_HISTORY,
    FUEL,
    PLANT_OBSERVATIONS,
    normalize_text,
    total,
)

_TRACKED = ", ".join(TRACKED_COLUMNS)

_RUNS = """(
    SELECT *, row_number() OVER runs AS run_no, lag(scraped_at) OVER runs AS previous_at,
           lead(scraped_at) OVER runs AS next_at
    FROM (SELECT DISTINCT area, scraped_at FROM plant_history) WINDOW runs AS (PARTITION BY area ORDER BY scraped_at)
)"""

# One row per plant and run of its area, with its current (`new`) and previous (`old`) state, null when absent.
_GRID = f"""(
    SELECT *, lag(new) OVER (PARTITION BY area, plant_url ORDER BY scraped_at) AS old
    FROM (SELECT DISTINCT area, plant_url FROM {PLANT_OBSERVATIONS}) JOIN {_RUNS} USING (area)
    LEFT JOIN (SELECT area, plant_url, scraped_at, struct_pack({_TRACKED}) AS new FROM {PLANT_OBSERVATIONS})
        USING (area, plant_url, scraped_at)
)"""

# Gaps and islands: `stretch` numbers each sequence of consecutive runs in which a plant is unchanged or stays absent.
_STRETCHES = f"""(
    SELECT *, count(*) FILTER (new IS DISTINCT FROM old) OVER (PARTITION BY area, plant_url ORDER BY run_no) AS stretch
    FROM {_GRID}
)"""

_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN change_type = 'changed' AND old.{name} IS DISTINCT FROM new.{name} THEN '{name}' END"
    for name in TRACKED_COLUMNS
)

UPSERT_PLANT_REGISTER = f"""
SELECT area, plant_url, {_TRACKED}, min(scraped_at) OVER plant AS first_seen, scraped_at AS last_seen,
       coalesce(scraped_at = max(scraped_at) OVER (PARTITION BY area), false) AS is_current
FROM (SELECT * FROM plants UNION ALL BY NAME SELECT * FROM plant_history)
WINDOW plant AS (PARTITION BY area, plant_url)
QUALIFY plant_url IS NOT NULL AND row_number() OVER (plant ORDER BY scraped_at DESC NULLS LAST, row_id DESC) = 1
"""

REFRESH_RUN_SUMMARIES = f"""
SELECT area, scraped_at, {normalize_text('source')} AS source, count(*) AS plant_count, {total('output_mw')} AS total_mw,
       avg(output_mw) AS avg_mw, max(loaded_at) AS last_loaded_at
FROM {DISTINCT_HISTORY} WHERE source IS NOT NULL AND output_mw IS NOT NULL GROUP BY ALL
"""

SNAPSHOT_DIFF = f"""
SELECT area, scraped_at, plant_url, previous_at,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       [field FOR field IN [{_CHANGED_FIELDS}] IF field IS NOT NULL] AS changed_fields,
       old.output_mw AS old_mw, new.output_mw AS new_mw
FROM {_GRID} WHERE run_no > 1 AND old IS DISTINCT FROM new
"""

PLANT_VERSIONS = f"""
SELECT area, plant_url, row_number() OVER (PARTITION BY area, plant_url ORDER BY valid_from)::INT AS version_no,
       new.*, valid_from, valid_to
FROM (
    SELECT area, plant_url, stretch, new, min(scraped_at) AS valid_from, last(next_at ORDER BY run_no) AS valid_to
    FROM {_STRETCHES} WHERE new IS NOT NULL GROUP BY ALL
)
"""

PLANT_ABSENCES = f"""
SELECT area, plant_url, min(previous_at) AS last_seen, count(*)::INT AS missed_runs,
       last(next_at ORDER BY run_no) AS returned_at
FROM {_STRETCHES} WHERE new IS NULL AND stretch > 0 GROUP BY area, plant_url, stretch
"""

CAPACITY_BRIDGE = f"""
SELECT area, scraped_at, {total('old.output_mw')} AS opening_mw,
       {total('if(old IS NULL, new.output_mw, 0)')} AS added_mw,
       {total('if(new IS NULL, old.output_mw, 0)')} AS removed_mw,
       {total('if(step > 0, step, 0)')} AS uprated_mw, {total('if(step < 0, -step, 0)')} AS derated_mw,
       {total('new.output_mw')} AS closing_mw
FROM (SELECT area, scraped_at FROM {_RUNS} WHERE run_no > 1) LEFT JOIN (
    SELECT *, CASE WHEN old IS NOT NULL AND new IS NOT NULL
                   THEN coalesce(new.output_mw, 0) - coalesce(old.output_mw, 0) END AS step
    FROM {_GRID}
) USING (area, scraped_at)
GROUP BY ALL
"""

FUEL_SWITCHES = f"""
SELECT from_fuel, to_fuel, count(*) AS n_switches, count(DISTINCT (area, plant_url)) AS n_plants,
       {total('output_mw')} AS total_mw
FROM (
    SELECT *, {FUEL} AS to_fuel, lag({FUEL}) OVER (PARTITION BY area, plant_url ORDER BY scraped_at) AS from_fuel
    FROM {PLANT_OBSERVATIONS}
)
WHERE from_fuel != to_fuel GROUP BY ALL
"""

SHORT_RUN_CHECK = f"""
SELECT *, avg(n_rows) OVER (PARTITION BY area ORDER BY scraped_at ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
              AS baseline_rows,
       coalesce(2 * n_rows < baseline_rows, false) AS is_short
FROM (SELECT area, scraped_at, count(*) AS n_rows, count(output_mw) AS n_valid FROM {DISTINCT_HISTORY} GROUP BY ALL)
"""

CAPACITY_TREND = f"""
WITH fuelled AS (
    SELECT *, {FUEL} AS fuel FROM {DISTINCT_HISTORY}
), months AS (
    SELECT area, unnest(generate_series(date_trunc('month', min(scraped_at)),
                                        (SELECT max(scraped_at) FROM plant_history), INTERVAL 1 MONTH)) AS month_start
    FROM plant_history GROUP BY area
), calendar AS (
    SELECT area, month_start::DATE AS month_start, max(scraped_at) AS scraped_at
    FROM months JOIN {_RUNS} USING (area) WHERE scraped_at < month_start + INTERVAL 1 MONTH GROUP BY ALL
)
SELECT *, round(total_mw - lag(total_mw) OVER (PARTITION BY area, fuel ORDER BY month_start), 6) AS change_mw
FROM (
    SELECT area, fuel, month_start, scraped_at, count(row_id) AS n_plants, {total('output_mw')} AS total_mw
    FROM calendar JOIN (SELECT DISTINCT area, fuel FROM fuelled) USING (area)
    LEFT JOIN fuelled USING (area, fuel, scraped_at) GROUP BY ALL
)
"""
