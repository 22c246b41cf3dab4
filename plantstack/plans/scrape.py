"""Jobs that process stored HTML listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from plantstack.operators import extract, merit, publish
from plantstack.sources.outputs import resolve_output_folder, save_table
from plantstack.sources.tables import read_table


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def publish_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name_prefix: str = "",
) -> DataFrame:
    """Extract, clean and publish each crawl run as timestamped full, valid and summary CSV snapshots."""
    return publish.publish_snapshot(
        _read_pages(spark, data_dir),
        resolve_output_folder(spark, output_dir).path,
        name_prefix,
    )


def extract_plants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse pages into the `raw_records` table and report the number of rows that don't match their header."""
    records_df = save_table(
        extract.extract_plants(_read_pages(spark, data_dir)),
        resolve_output_folder(spark, output_dir) / "raw_records",
        expr("count(*) AS n_records"),
        expr("count_if(NOT fits_header) AS n_mismatched"),
    )
    return records_df.drop("fits_header")


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table row's cells before column names are assigned, for debugging page layouts."""
    return extract.html_table_rows(_read_pages(spark, data_dir))


def html_row_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each table row's plant and Wikidata URLs to seed a follow-up crawl."""
    return extract.html_row_links(_read_pages(spark, data_dir))


def html_table_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the column headers of each page's plant table."""
    return extract.html_table_headers(_read_pages(spark, data_dir))


def html_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's full text and extracted value, for diagnosing units dropped during extraction."""
    return extract.html_cell_value(_read_pages(spark, data_dir))


def lost_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose unit is dropped during extraction, with their stated and published capacity in MW."""
    return extract.lost_units(_read_pages(spark, data_dir))


def pages_to_merit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merit order per crawl run and area directly from stored pages, without writing snapshots."""
    plants_df = publish.clean_pages(_read_pages(spark, data_dir)).withColumn(
        "row_id", struct("page_id", "row_no")
    )
    return merit.merit_order(plants_df, by=["stamp", "area"])


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header changes between fetches of a page, to catch schema drift before it breaks cleaning."""
    return extract.header_drift(_read_pages(spark, data_dir))
