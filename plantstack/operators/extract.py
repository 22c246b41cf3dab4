"""Extract raw records from stored listing pages: one record per table row, with named fields and links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode, struct, substring

from plantstack.functions.columns import with_optimizer_barrier
from plantstack.functions.quantity import has_power_unit, to_megawatts
from plantstack.operators.ranking import with_previous_value
from plantstack.sources.pages import parse_pages


def _header_names() -> Column:
    """Return a parsed page's headers, replacing blank ones with positional names."""
    return expr(
        "transform(table.headers, (text, i) -> IF(text = '', 'col_' || i, text))"
    )


def _cell_values_sql(prefer_numeric_child: bool) -> str:
    """SQL for the values of `row`. Preferring the numeric child reads `<b>500</b> kW` as `500`, losing the unit."""
    if prefer_numeric_child:
        return "zip_with(row.numeric_texts, row.texts, (numeric, whole) -> coalesce(numeric, whole))"
    return "row.texts"


def _explode_table_rows(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).selectExpr(
        "page_id", "posexplode(table.rows) AS (row_no, row)"
    )


def html_table_rows(pages: DataFrame, prefer_numeric_child: bool = True) -> DataFrame:
    """Return the `cells` of each non-empty body row in each page's first table, with a zero-based `row_no`."""
    return _explode_table_rows(pages).selectExpr(
        "page_id", "row_no", f"{_cell_values_sql(prefer_numeric_child)} AS cells"
    )


def html_row_links(pages: DataFrame) -> DataFrame:
    """Return the first link in each row's first and last cells, as absolute URLs."""
    return _explode_table_rows(pages).selectExpr(
        "page_id",
        "row_no",
        "row.first_link AS plant_url",
        "row.last_link AS wikidata_url",
    )


def html_table_headers(pages: DataFrame) -> DataFrame:
    """Return one row per header cell in each page's first table, with a zero-based `pos`."""
    return parse_pages(pages, headers_only=True).select(
        "page_id", posexplode(_header_names()).alias("pos", "header")
    )


def html_cell_value(pages: DataFrame, prefer_numeric_child: bool = True) -> DataFrame:
    """Return one row per body cell, with its `whole_text` and the extracted `cell_value`."""
    cells = _explode_table_rows(pages).selectExpr(
        "*",
        f"posexplode({_cell_values_sql(prefer_numeric_child)}) AS (pos, cell_value)",
    )
    return cells.selectExpr(
        "page_id", "row_no", "pos", "row.texts[pos] AS whole_text", "cell_value"
    )


def lost_units(pages: DataFrame) -> DataFrame:
    """Find cells with a power unit whose numeric child and full text parse to different MW values."""
    has_unit = has_power_unit("whole_text") | col("whole_text").rlike(r"[0-9] ?W\b")
    return (
        html_cell_value(pages)
        .filter(expr("cell_value != whole_text") & has_unit)
        .withColumns(
            {
                "stated_mw": to_megawatts("whole_text"),
                "extracted_mw": to_megawatts("cell_value"),
            }
        )
        .filter("stated_mw != extracted_mw")
    )


def table_to_records(
    parsed_pages: DataFrame, prefer_numeric_child: bool = True
) -> DataFrame:
    """Replace each parsed page's `table` with `records`, appending the links to `field_names` and `field_values`.

    Cells are named by the headers if the cell and header counts match (`fits_header`), and by position otherwise.
    A duplicate field name keeps its first position and its last value.
    """
    named_rows_sql = f"""
        transform(table.rows, row -> struct(
            size(row.texts) = size(headers) AS fits_header,
            IF(size(row.texts) = size(headers), headers, transform(row.texts, (text, i) -> 'col_' || i))
                || array('plant_url', 'wikidata_url') AS names,
            {_cell_values_sql(prefer_numeric_child)} || array(row.first_link, row.last_link) AS cells))
    """
    last_values_sql = """
        transform(array_distinct(row.names),
                  name -> element_at(row.cells, -int(array_position(reverse(row.names), name))))
    """
    records_sql = f"""
        transform({named_rows_sql}, (row, row_no) -> struct(
            row_no AS row_no,
            row.fits_header AS fits_header,
            IF(has_repeats, array_distinct(row.names), row.names) AS field_names,
            IF(has_repeats, {last_values_sql}, row.cells) AS field_values))
    """
    has_duplicates_sql = "size(array_union(headers, array('plant_url', 'wikidata_url'))) < size(headers) + 2"
    return (
        parsed_pages.withColumn("headers", _header_names())
        .withColumn("has_repeats", expr(has_duplicates_sql))
        .withColumn("records", with_optimizer_barrier(expr(records_sql)))
        .drop("table", "headers", "has_repeats")
    )


def explode_records(nested_df: DataFrame) -> DataFrame:
    """Explode the `records` array from `table_to_records` into one row per record."""
    return nested_df.selectExpr("* EXCEPT (records)", "inline(records)")


def extract_plants(pages: DataFrame, prefer_numeric_child: bool = True) -> DataFrame:
    """Extract raw records keyed by `page_id` and `row_no`. Pages without a table produce no records."""
    return explode_records(table_to_records(parse_pages(pages), prefer_numeric_child))


def page_ledger(parsed_pages: DataFrame) -> DataFrame:
    """Summarize each parsed page with its `status`, record count and number of records that don't match the header."""
    return parsed_pages.selectExpr(
        "* EXCEPT (table)",
        "CASE WHEN table IS NULL THEN 'no_table' WHEN size(table.rows) = 0 THEN 'no_rows' ELSE 'ok' END AS status",
        "coalesce(array_size(table.rows), 0L) AS n_records",
        "coalesce(array_size(filter(table.rows, r -> size(r.texts) != size(table.headers))), 0L) AS n_mismatched",
    )


def header_drift(pages: DataFrame) -> DataFrame:
    """Find fetches whose headers differ from the previous fetch of the same URL, ignoring fetches without a table."""
    fetches = (
        parse_pages(pages, ["page_id", "url", "fetched_at"], headers_only=True)
        .filter("table IS NOT NULL")
        .select("page_id", "url", "fetched_at", _header_names().alias("headers"))
    )
    minute_bucket = substring(
        col("fetched_at").cast("string"), 1, len("YYYY-MM-DD HH:MM")
    )
    return (
        with_previous_value(
            fetches,
            struct("page_id", "headers"),
            ["url"],
            minute_bucket,
            order=["fetched_at", "page_id"],
        )
        .filter("headers != previous.headers")
        .selectExpr(
            "page_id",
            "url",
            "previous.page_id AS previous_page_id",
            "previous.headers AS old_headers",
            "headers AS new_headers",
        )
    )
