"""Shared DuckDB SQL fragments that reimplement the package's core rules independently of Spark."""

from plantstack.functions.text import MISSING_MARKERS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    return f"lower({strip(expr)})"


def first_tag(tags: str) -> str:
    return normalize_text(f"string_split({tags}, ';')[1]")


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ({_MISSING_MARKERS_SQL}) THEN {expr} END"


def exact_sum(expr: str, over: str = "") -> str:
    return f"(sum(CAST({expr} AS DECIMAL(28, 9))) {over})::VARCHAR::DOUBLE"


def total(expr: str, over: str = "") -> str:
    return f"coalesce({exact_sum(expr, over)}, 0)"


def as_single_area(relation: str) -> str:
    return f"(SELECT * REPLACE ('' AS area) FROM {relation})"


FUEL = f"coalesce(nullif({first_tag('source')}, ''), 'unknown')"
OPERATOR = f"nullif({normalize_text('operator')}, '')"

CLEAN_ROWS = rf"""(
    SELECT row_id, area, scraped_at, {strip('col_0')} AS name, {strip('col_1')} AS operator, col_2 AS operator_name,
           {normalize_text('col_4')} AS source, {strip('col_5')} AS method, col_3 AS output_raw,
           regexp_extract(col_3, '[0-9.,]+') AS run,
           replace(run, ',', '') AS digits,
           regexp_full_match(digits, '[0-9]*\.[0-9][0-9][0-9]') AS dot_dropped,
           TRY_CAST(CASE WHEN dot_dropped THEN replace(digits, '.', '') ELSE digits END AS DOUBLE) AS quantity,
           CASE WHEN col_3 ILIKE '%kw%' THEN quantity / 1000
                WHEN col_3 ILIKE '%gw%' THEN quantity * 1000
                WHEN col_3 ILIKE '%w%' AND col_3 NOT ILIKE '%mw%' THEN quantity / 1000000
                ELSE quantity END AS output_mw
    FROM raw_plants
)"""

HOURLY_DEMAND = f"""(
    SELECT area, hour_at, {exact_sum('load_mw')} AS demand_mw
    FROM (SELECT DISTINCT * FROM grid_load WHERE load_mw IS NOT NULL) GROUP BY ALL
)"""

DISTINCT_HISTORY = "(SELECT DISTINCT * FROM plant_history)"

PLANT_OBSERVATIONS = """(
    SELECT * FROM plant_history WHERE plant_url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area, scraped_at, plant_url ORDER BY row_id DESC) = 1
)"""

LATEST_SNAPSHOT_ROWS = f"(SELECT * FROM {DISTINCT_HISTORY} QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY area))"
