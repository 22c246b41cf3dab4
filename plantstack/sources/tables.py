"""Input table schemas and readers. Each table is a Parquet file or folder named `<table>.parquet` in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "listing_pages": (
        "page_id bigint, url string, area string, run_at timestamp_ntz, fetched_at timestamp_ntz, html string"
    ),
    "raw_records": (
        "row_id bigint, scrape_id bigint, area string, field_names array<string>, field_values array<string>"
    ),
    "raw_plants": (
        "row_id bigint, area string, scraped_at timestamp_ntz, col_0 string, col_1 string, col_2 string, "
        "col_3 string, col_4 string, col_5 string, col_6 string, plant_url string, wikidata_url string"
    ),
    "plants": (
        "row_id bigint, area string, name string, operator string, operator_name string, source string, "
        "method string, plant_url string, wikidata_url string, output_mw double"
    ),
    "plant_history": (
        "row_id bigint, area string, scraped_at timestamp_ntz, loaded_at timestamp_ntz, plant_url string, "
        "name string, operator string, source string, method string, output_mw double"
    ),
    # A multi-part snapshot has one row per part. `first_record` is the number of records in the preceding parts.
    "snapshot_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content string, first_record int"
    ),
    "grid_load": "meter_id bigint, area string, hour_at timestamp_ntz, load_mw double, received_at timestamp_ntz",
    "fuel_costs": "scenario string, clean_source string, hydro_type string, marginal_cost bigint",
    "saved_searches": "search_id bigint, term string, column_name string",
    "areas": "area string, parent_area string",
}

FILES_PER_BATCH = 1000


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Sequence[str], required: Sequence[str], input_name: str
) -> None:
    """Raise `MissingColumnsError`, listing the missing and available columns, if any required column is absent."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {missing}; it has {list(available)}"
        )


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema. Missing columns are read as null, or raise an error if `required`."""
    path = f"{data_dir}/{table_name}.parquet"
    if required:
        require_columns(
            [column.lower() for column in spark.read.parquet(path).columns],
            required,
            path,
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or a folder.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
