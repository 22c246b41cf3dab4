"""DuckDB SQL reference queries for the snapshot jobs that don't require CSV parsing."""

from plantstack.plans.sql_terms import null_if_missing

_TEXT_COLUMNS = (
    "area",
    "name",
    "operator",
    "operator_name",
    "source",
    "method",
    "plant_url",
    "wikidata_url",
)

SNAPSHOT_ROUND_TRIP = f"""
SELECT row_id, {", ".join(f"{null_if_missing(column)} AS {column}" for column in _TEXT_COLUMNS)},
       output_mw, output_mw IS NOT NULL AS in_valid
FROM plants
"""

SNAPSHOT_CATALOG = """
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_name DESC)::INT AS rank_no,
       file_id, file_name, modified_at,
       CASE WHEN starts_with(file_name, 'plants_full_') THEN 'full'
            WHEN starts_with(file_name, 'plants_valid_') THEN 'valid'
            WHEN starts_with(file_name, 'power_stack_') THEN 'stack' ELSE 'other' END AS kind,
       nullif(regexp_extract(file_name, '[0-9]{8}_[0-9]{6}'), '') AS stamp, coalesce(strlen(content), 0) AS n_bytes
FROM snapshot_files WHERE ends_with(file_name, '.csv') QUALIFY rank_no <= 5
"""
