"""DuckDB SQL reference queries for the plant list jobs."""

from plantstack.operators.quality import TEXT_COLUMNS
from plantstack.plans.sql_terms import (
    LATEST_SNAPSHOT_ROWS,
    WHITESPACE_PATTERN,
    normalize_text,
    strip,
)

_DISPLAY_COLUMNS = "row_id, area, name, output_mw, source, operator"

SEARCH_ANY_COLUMN = f"SELECT {_DISPLAY_COLUMNS} FROM plants WHERE concat_ws(' ', {', '.join(TEXT_COLUMNS)}) ILIKE '%nuclear%'"

SEARCH_COLUMN = f"SELECT {_DISPLAY_COLUMNS} FROM plants WHERE source ILIKE '%hydro%'"

MATCH_COUNT = """
SELECT area, count(*) AS total_rows, count(*) FILTER (source ILIKE '%hydro%') AS n_matches FROM plants GROUP BY area
"""

PREVIEW_PLANTS = """
SELECT area, row_number() OVER (PARTITION BY area ORDER BY row_id)::INT AS rank_no, row_id, name, output_mw, source
FROM plants QUALIFY rank_no <= 20
"""

SOURCE_COUNTS = """
SELECT area, source, count(*) AS n_rows, count(output_mw) AS n_valid,
       row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, source)::INT AS rank_no
FROM plants WHERE source IS NOT NULL GROUP BY area, source
"""

FIELD_COMPLETENESS = " UNION ALL ".join(f"""
    SELECT area, '{column}' AS column_name, count(*) - count({column}) AS n_null,
           count({column}) - count(filled) AS n_blank, count(filled) AS n_filled,
           count(DISTINCT filled) AS n_distinct, max(length(filled))::INT AS max_length
    FROM (SELECT *, CASE WHEN {strip(column)} != '' THEN {column} END AS filled FROM plants) GROUP BY area
    """ for column in TEXT_COLUMNS)

_LATEST_TEXT_AGGS = ", ".join(
    f"arg_max({column}, row_id) FILTER ({strip(column)} != '') AS {column}"
    for column in ("name", "operator", "source", "method")
)

DEDUPLICATE_PLANTS = f"""
SELECT min(row_id) AS row_id, arg_min(area, row_id) AS area, plant_url, count(*) AS n_listings, {_LATEST_TEXT_AGGS},
       arg_max(output_mw, row_id) FILTER (output_mw IS NOT NULL) AS output_mw
FROM plants GROUP BY plant_url, CASE WHEN plant_url IS NULL THEN plants.row_id END
"""

PLANT_IDENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT row_id, 'plant ' || plant_url AS link FROM plants WHERE plant_url != ''
    UNION ALL SELECT row_id, 'item ' || wikidata_url FROM plants WHERE wikidata_url != ''
), reach(row_id, link) AS (
    SELECT min(row_id), link FROM links GROUP BY link
    UNION SELECT reach.row_id, onward.link
    FROM reach JOIN links via USING (link) JOIN links onward ON onward.row_id = via.row_id
)
SELECT *, count(*) OVER (PARTITION BY site_id) AS site_rows
FROM (
    SELECT plants.row_id, coalesce(min(reach.row_id), plants.row_id) AS site_id
    FROM plants LEFT JOIN links USING (row_id) LEFT JOIN reach USING (link) GROUP BY plants.row_id
)
"""

SIMILAR_PLANT_NAMES = f"""
WITH grams AS (
    SELECT area, name, len(grams) AS size, unnest(grams) AS gram
    FROM (
        SELECT *, list_distinct([substr(name, i, 3) FOR i IN range(1, length(name) - 1)]) AS grams
        FROM (SELECT DISTINCT area, trim(regexp_replace(lower(name), '{WHITESPACE_PATTERN}+', ' ', 'g')) AS name FROM plants)
    )
)
SELECT area, a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM grams a JOIN grams b USING (area, gram) WHERE a.name < b.name
GROUP BY area, a.name, b.name, a.size, b.size HAVING similarity >= 0.8::DOUBLE
"""


def _latest_listings_sql(relation: str) -> str:
    return f"""(
        SELECT row_id, area, plant_url, {normalize_text('source')} AS source, output_mw FROM {relation} WHERE plant_url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY area, plant_url ORDER BY row_id DESC) = 1
    )"""


RECONCILE_LIST_WITH_SCRAPE = f"""
SELECT area, plant_url,
       CASE WHEN scraped.row_id IS NULL THEN 'list_only' WHEN listed.row_id IS NULL THEN 'scrape_only'
            WHEN listed.output_mw IS DISTINCT FROM scraped.output_mw THEN 'capacity_differs'
            WHEN listed.source IS DISTINCT FROM scraped.source THEN 'source_differs' END AS status,
       listed.output_mw AS list_mw, scraped.output_mw AS scrape_mw
FROM {_latest_listings_sql('plants')} listed FULL JOIN {_latest_listings_sql(LATEST_SNAPSHOT_ROWS)} scraped USING (area, plant_url)
WHERE status IS NOT NULL
"""
