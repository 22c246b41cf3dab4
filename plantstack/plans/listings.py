"""Jobs for maintaining the plant list: search, profiling, deduplication and record linkage."""

from pyspark.sql import DataFrame, SparkSession

from plantstack.operators import explore, identity, linkage, quality, similarity
from plantstack.sources.outputs import resolve_output_folder, save_table
from plantstack.sources.tables import read_table

_SHOWN_COLUMNS = ("row_id", "area", *explore.SEARCH_RESULT_COLUMNS)


def _read_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plants")


def search_any_column(
    spark: SparkSession, data_dir: str, term: str = "nuclear"
) -> DataFrame:
    """Find the plants that match a pattern in any column."""
    return explore.select_existing_columns(
        explore.search_any(_read_plants(spark, data_dir), term), _SHOWN_COLUMNS
    )


def search_column(
    spark: SparkSession, data_dir: str, term: str = "hydro", column: str = "source"
) -> DataFrame:
    """Find the plants that match a pattern in the given column."""
    return explore.select_existing_columns(
        explore.search_column(_read_plants(spark, data_dir), term, column),
        _SHOWN_COLUMNS,
    )


def match_count(
    spark: SparkSession,
    data_dir: str,
    term: str = "hydro",
    column: str | None = "source",
) -> DataFrame:
    """Count total rows and pattern matches per area."""
    return explore.match_count(_read_plants(spark, data_dir), term, column, by=["area"])


def saved_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches over the plant list and count their matches."""
    searches_df = read_table(spark, data_dir, "saved_searches")
    return explore.saved_search_counts(_read_plants(spark, data_dir), searches_df)


def preview_plants(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the preview columns for the first `n` plants in each area."""
    preview_df = explore.preview(_read_plants(spark, data_dir), n, by=["area"])
    return explore.select_existing_columns(
        preview_df, ("area", "rank_no", "row_id", *explore.PREVIEW_COLUMNS)
    )


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per area and raw source value, ranked by descending frequency."""
    return explore.source_counts(_read_plants(spark, data_dir), by=["area"])


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each text column per area."""
    return quality.field_completeness(_read_plants(spark, data_dir), by=["area"])


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample, stratified by area and fuel, for manual review."""
    return quality.review_sample(_read_plants(spark, data_dir), size, seed)


def deduplicate_plants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate listings so capacity is not double-counted, and write the result to `merged_plants`."""
    deduplicated_df = identity.deduplicate_plants(_read_plants(spark, data_dir))
    return save_table(
        deduplicated_df, resolve_output_folder(spark, output_dir) / "merged_plants"
    )


def plant_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into sites by finding connected components over shared plant and Wikidata URLs."""
    return identity.plant_identity_clusters(_read_plants(spark, data_dir))


def similar_plant_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Fuzzy-match plant names within each area to find candidate duplicates."""
    return similarity.similar_plant_names(_read_plants(spark, data_dir), threshold)


def reconcile_list_with_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discrepancies between the plant list and each area's latest scrape."""
    return identity.reconcile_list_with_scrape(
        _read_plants(spark, data_dir), read_table(spark, data_dir, "plant_history")
    )


def link_unlinked_plants(
    spark: SparkSession, data_dir: str, min_score: float = linkage.MIN_SCORE
) -> DataFrame:
    """Link each snapshot row without a plant URL to its best match in the plant list."""
    history_df = read_table(spark, data_dir, "plant_history")
    return linkage.link_unlinked_plants(
        history_df, _read_plants(spark, data_dir), min_score
    )
