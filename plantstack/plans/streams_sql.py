"""DuckDB SQL reference queries for the streaming jobs' final output once all input has been processed."""

from plantstack.plans.sql_terms import (
    CLEAN_ROWS,
    HOURLY_DEMAND,
    LATEST_SNAPSHOT_ROWS,
    PLANT_OBSERVATIONS,
    normalize_text,
    total,
)

STREAM_PARSE_MONITOR = f"""
SELECT area, date_trunc('hour', scraped_at) AS window_start, count(output_mw) AS parsed,
       count(*) - count(output_mw) AS failed, avg((output_mw IS NULL)::INT) AS failure_rate,
       {total('output_mw')} AS total_mw
FROM {CLEAN_ROWS} GROUP BY ALL
"""

STREAM_CURRENT_STACK = f"""
SELECT area, {normalize_text('source')} AS source, scraped_at, count(*) AS plant_count, {total('output_mw')} AS total_mw
FROM {LATEST_SNAPSHOT_ROWS} WHERE source IS NOT NULL AND output_mw IS NOT NULL GROUP BY ALL
"""

STREAM_HISTORY_DEDUP = """
SELECT area, scraped_at, count(*) AS n_delivered, count(DISTINCT row_id) AS n_kept,
       count(DISTINCT row_id) FILTER (loaded_at > scraped_at + INTERVAL 24 HOUR) AS n_late,
       max(loaded_at) AS completed_at
FROM plant_history GROUP BY ALL
"""

STREAM_CAPACITY_CHANGES = f"""
SELECT area, plant_url, count(*) AS n_changes, max(scraped_at) AS changed_at,
       arg_max(before_mw, scraped_at) AS old_mw, arg_max(output_mw, scraped_at) AS new_mw
FROM (
    SELECT *, lag(output_mw) OVER (PARTITION BY area, plant_url ORDER BY scraped_at) AS before_mw
    FROM {PLANT_OBSERVATIONS} WHERE output_mw IS NOT NULL
)
WHERE output_mw != before_mw GROUP BY ALL
"""

STREAM_TIGHT_SUPPLY = f"""
WITH tight AS (
    SELECT *, hour_at - lag(hour_at) OVER (PARTITION BY area ORDER BY hour_at) > INTERVAL 1 HOUR AS after_gap
    FROM {HOURLY_DEMAND} JOIN (SELECT area, {total('output_mw')} AS capacity_mw FROM plants GROUP BY area) USING (area)
    WHERE capacity_mw > 0 AND round(demand_mw, 6) > round(0.9 * capacity_mw, 6)
)
SELECT area, min(hour_at) AS first_hour, max(hour_at) AS last_hour, count(*) AS n_hours, max(demand_mw) AS peak_mw,
       capacity_mw
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY area ORDER BY hour_at) AS spell FROM tight)
GROUP BY area, spell, capacity_mw
"""
