"""Entity resolution: identify listings that describe the same plant by their URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct, when

from plantstack.functions.text import fold, is_not_blank
from plantstack.operators.graphs import group_by_shared_links
from plantstack.operators.history import PLANT, latest_listings, newest_runs
from plantstack.operators.lookups import broadcast_if_small, join_lookup


def deduplicate_plants(plants: DataFrame) -> DataFrame:
    """Return one record per `plant_url`, with its first `row_id` and `area` and each field's latest non-missing value.

    Rows with a null `plant_url` are treated as distinct plants.
    """
    row_id = col("row_id")
    latest_text_cols = [
        max_by(name, when(is_not_blank(name), row_id)).alias(name)
        for name in ("name", "operator", "source", "method")
    ]
    merged = plants.groupBy(
        "plant_url", expr("IF(plant_url IS NULL, row_id, NULL) AS unlinked_id")
    ).agg(
        expr("min(row_id) AS row_id"),
        expr("min_by(area, row_id) AS area"),
        expr("count(*) AS n_listings"),
        *latest_text_cols,
        expr(
            "max_by(output_mw, row_id) FILTER (WHERE output_mw IS NOT NULL) AS output_mw"
        ),
    )
    return merged.selectExpr("row_id", "area", "* EXCEPT (row_id, area, unlinked_id)")


def plant_identity_clusters(plants: DataFrame) -> DataFrame:
    """Assign each listing to a site: the connected component of rows sharing a `plant_url` or `wikidata_url`."""
    links = plants.selectExpr(
        "row_id AS member", "posexplode(array(plant_url, wikidata_url)) AS (kind, url)"
    )
    components = group_by_shared_links(
        links.filter("url != ''").selectExpr("member", "concat(kind, url) AS link")
    )
    sites = components.groupBy("root").agg(
        F.min("member").alias("site_id"), count("*").alias("site_rows")
    )
    site_assignments = join_lookup(
        components, sites, ["root"], "site_rows"
    ).withColumnRenamed("member", "row_id")
    return (
        plants.select("row_id")
        .join(site_assignments, "row_id", "left")
        .selectExpr(
            "row_id",
            "coalesce(site_id, row_id) AS site_id",
            "coalesce(site_rows, 1) AS site_rows",
        )
    )


def reconcile_list_with_scrape(plants: DataFrame, history: DataFrame) -> DataFrame:
    """Return plants that differ between the curated list and their area's latest scrape, with a mismatch `status`."""

    def select_comparison_fields(df: DataFrame, alias: str) -> DataFrame:
        return latest_listings(df, ["source", "output_mw"]).select(
            *PLANT, struct(fold("source").alias("source"), "output_mw").alias(alias)
        )

    latest_scrape = history.join(
        broadcast_if_small(newest_runs(history)), ["area", "scraped_at"], "left_semi"
    )
    status_sql = """
        CASE WHEN scraped IS NULL THEN 'list_only'
             WHEN listed IS NULL THEN 'scrape_only'
             WHEN listed.output_mw IS DISTINCT FROM scraped.output_mw THEN 'capacity_differs'
             WHEN listed.source IS DISTINCT FROM scraped.source THEN 'source_differs'
        END AS status
    """
    return (
        select_comparison_fields(plants, "listed")
        .join(select_comparison_fields(latest_scrape, "scraped"), PLANT, "full")
        .selectExpr(
            *PLANT,
            status_sql,
            "listed.output_mw AS list_mw",
            "scraped.output_mw AS scrape_mw",
        )
        .filter("status IS NOT NULL")
    )
