"""DuckDB SQL reference queries for the cleaning jobs."""

from plantstack.plans.sql_terms import CLEAN_ROWS, exact_sum, normalize_text, strip

_CELLS = """(
    SELECT row_id, scrape_id, min(row_id) OVER (PARTITION BY scrape_id, field_names) AS first_row_id,
           unnest(field_names) AS field_name, unnest(field_values) AS value,
           unnest(range(len(field_names)))::INT AS pos
    FROM raw_records
)"""

_FIELDS = f"""(
    SELECT scrape_id, first_row_id, pos, field_name,
           coalesce(list(value ORDER BY row_id) FILTER (value IS NOT NULL), []) AS filled
    FROM {_CELLS} GROUP BY ALL
)"""

_FIRST_PASS = f"""(
    SELECT *, coalesce(pos = min(pos) FILTER (qualifies) OVER (PARTITION BY first_row_id), false) AS chosen
    FROM (
        SELECT *, filled[:10] AS sample_values,
               len([v FOR v IN filled[:10] IF regexp_matches(v, '[0-9].*[wW]')])::INT AS hits,
               regexp_matches(lower(field_name), 'output|power|capacity')
                   OR (hits > 0 AND 2 * hits >= len(sample_values)) AS qualifies
        FROM {_FIELDS}
    )
)"""

_SECOND_PASS = f"""(
    WITH named AS (
        SELECT *, bool_or(chosen AND field_name = 'col_3') OVER (PARTITION BY first_row_id) AS shifted,
               CASE field_name WHEN 'col_0' THEN 'Name' WHEN 'col_1' THEN 'Operator' WHEN 'col_2' THEN 'Operator_Name'
                    WHEN 'col_3' THEN if(shifted, 'Power_Output', 'Source')
                    WHEN 'col_4' THEN if(shifted, 'Source', 'Method')
                    WHEN 'col_5' THEN if(shifted, 'Method', 'col_5') ELSE field_name END AS new_name,
               len([v FOR v IN filled[:20] IF regexp_matches(v, '(?i)[0-9].*[mkg]w')]) AS unit_hits
        FROM {_FIRST_PASS}
    ), graded AS (
        SELECT *, CASE WHEN new_name = 'Power_Output' THEN 1
                       WHEN new_name NOT IN ('Output_MW', 'Source', 'Name', 'Operator')
                            AND unit_hits > 0 AND 10 * unit_hits >= 3 * len(filled[:20]) THEN 2
                       WHEN new_name = 'Output' THEN 3 END AS grade
        FROM named
    )
    SELECT *, grade IS NOT NULL
              AND row_number() OVER (PARTITION BY first_row_id ORDER BY grade NULLS LAST, pos) = 1 AS is_capacity
    FROM graded
)"""

DETECT_CAPACITY_COLUMN = f"""
SELECT scrape_id, first_row_id, pos, field_name, sample_values, hits, chosen FROM {_FIRST_PASS}
"""

RESOLVE_CAPACITY_COLUMN = f"""
SELECT scrape_id, first_row_id, list(new_name ORDER BY pos) AS renamed,
       min(new_name) FILTER (is_capacity) AS capacity_field, min(pos) FILTER (is_capacity) AS pos,
       coalesce(['name', 'content', 'fallback'][min(grade)], 'none') AS reason
FROM {_SECOND_PASS} GROUP BY scrape_id, first_row_id
"""


def _field_sql(field_name: str) -> str:
    return f"first(if(is_capacity, NULL, value) ORDER BY pos) FILTER (new_name = '{field_name}')"


CLEAN_PLANTS = f"""
WITH raw_plants AS (
    SELECT row_id, NULL AS area, NULL AS scraped_at, {_field_sql('Name')} AS col_0, {_field_sql('Operator')} AS col_1,
           {_field_sql('Operator_Name')} AS col_2, min(value) FILTER (is_capacity) AS col_3,
           {_field_sql('Source')} AS col_4, {_field_sql('Method')} AS col_5,
           {_field_sql('plant_url')} AS plant_url, {_field_sql('wikidata_url')} AS wikidata_url
    FROM {_CELLS} JOIN (SELECT first_row_id, pos, new_name, is_capacity FROM {_SECOND_PASS}) USING (first_row_id, pos)
    GROUP BY row_id
)
SELECT row_id, name, operator, operator_name, source, method, plant_url, wikidata_url, output_raw, output_mw
FROM {CLEAN_ROWS} JOIN raw_plants USING (row_id)
"""

CLEAN_KNOWN_LAYOUT = f"""
SELECT row_id, area, name, operator, operator_name, source, method, output_raw, output_mw FROM {CLEAN_ROWS}
"""

UNION_LAYOUTS = f"""
SELECT field_name, (row_number() OVER (ORDER BY min([row_id, pos])) - 1)::INT AS pos, count(*) AS n_present,
       count(value) AS n_filled, (SELECT count(*) FROM raw_records) - count(value) AS n_null
FROM {_CELLS} GROUP BY field_name
"""

UNIT_COLUMN_HINTS = f"""
SELECT scrape_id, field_name, coalesce(bool_or(place <= 5 AND regexp_matches(value, '[0-9].*[wW]')), false) AS has_units
FROM (SELECT *, dense_rank() OVER (PARTITION BY scrape_id ORDER BY row_id) AS place FROM {_CELLS}) GROUP BY ALL
"""

PARSE_COVERAGE = f"""
SELECT area, count(*) AS total_rows, count(output_mw) AS parsed, count(*) - count(output_mw) AS failed,
       count(output_raw) AS raw_non_null, count(DISTINCT output_raw) AS raw_distinct,
       {exact_sum('output_mw')} AS total_mw, avg(output_mw) AS avg_mw,
       min(output_mw) AS min_mw, max(output_mw) AS max_mw
FROM {CLEAN_ROWS} GROUP BY area
"""

COLUMN_PROFILE = "SELECT count(col_3) AS n_non_null, count(DISTINCT col_3) AS n_distinct FROM raw_plants"

VALID_ROWS = f"""
SELECT row_id, area, name, operator, source, method, output_mw FROM {CLEAN_ROWS} WHERE output_mw IS NOT NULL
"""

REJECTED_ROWS = rf"""
SELECT row_id, area, {strip('col_0')} AS name, {strip('col_1')} AS operator, {normalize_text('col_4')} AS source,
       col_3 AS output_raw,
       CASE WHEN coalesce({strip('col_3')}, '') = '' THEN 'missing'
            WHEN NOT regexp_matches(col_3, '[0-9]') THEN 'no_digits'
            WHEN regexp_matches(regexp_extract(col_3, '[0-9.,]+'), '^[.,]*$|\..*\.') THEN 'bad_number' END AS reason
FROM raw_plants WHERE reason IS NOT NULL
"""

TOP_FAILED_VALUES = f"""
SELECT area, output_raw, count(*) AS n_rows,
       row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, output_raw)::INT AS rank_no
FROM ({REJECTED_ROWS}) WHERE output_raw IS NOT NULL GROUP BY area, output_raw QUALIFY rank_no <= 10
"""

AMBIGUOUS_CAPACITY_AUDIT = f"""
SELECT area,
       CASE WHEN dot_dropped THEN 'dot_dropped'
            WHEN len([part FOR part IN regexp_extract_all(run, ',[0-9]*') IF length(part) != 4]) > 0
                THEN 'decimal_comma'
            WHEN regexp_matches(substr(output_raw, strpos(output_raw, run) + length(run)), '[0-9]') THEN 'more_numbers'
            WHEN output_raw ILIKE '%wh%' THEN 'energy_unit'
            WHEN output_raw NOT ILIKE '%w%' THEN 'no_unit' ELSE 'none' END AS risk,
       count(*) AS n_rows, {exact_sum('output_mw')} AS total_mw
FROM {CLEAN_ROWS} WHERE output_mw IS NOT NULL GROUP BY ALL
"""
