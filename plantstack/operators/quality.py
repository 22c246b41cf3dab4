"""Data quality checks for plant records: parse coverage, rejected rows and field completeness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    try_divide,
    xxhash64,
)

from plantstack.functions.fuel import fuel_or_unknown
from plantstack.functions.numeric import exact_sum
from plantstack.functions.quantity import has_quantity, misparse_risk, rejection_reason
from plantstack.functions.text import is_not_blank
from plantstack.operators.ranking import top_per_group

TEXT_COLUMNS = (
    "name",
    "operator",
    "operator_name",
    "source",
    "method",
    "plant_url",
    "wikidata_url",
)


def filter_valid_rows(plants: DataFrame) -> DataFrame:
    """Return the rows with a non-null capacity. Zero counts as valid."""
    return plants.filter("output_mw IS NOT NULL")


def filter_rejected_rows(clean_df: DataFrame) -> DataFrame:
    """Return the rows whose raw capacity failed to parse, with an added `reason` column."""
    rejected = clean_df.filter(isnull("output_raw") | ~has_quantity("output_raw"))
    return rejected.withColumn("reason", rejection_reason("output_raw"))


def parse_count_aggs() -> list[Column]:
    """Return aggregate expressions for the `total_rows`, `parsed` and `failed` counts."""
    n_rows = count("*")
    n_parsed = count("output_mw")
    return [
        n_rows.alias("total_rows"),
        n_parsed.alias("parsed"),
        (n_rows - n_parsed).alias("failed"),
    ]


def capacity_aggs() -> list[Column]:
    """Return unrounded `total_mw`, `avg_mw`, `min_mw` and `max_mw` aggregates, null if a group has no capacities."""
    total_mw = exact_sum("output_mw")
    return [
        total_mw.alias("total_mw"),
        try_divide(total_mw, count("output_mw")).alias("avg_mw"),
        expr("min(output_mw) AS min_mw"),
        expr("max(output_mw) AS max_mw"),
    ]


def capacity_stats(plants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, sum, mean, min and max of non-null capacities, regardless of source."""
    return plants.groupBy(*by).agg(
        count("output_mw").alias("valid_count"), *capacity_aggs()
    )


def _profile_aggs(column: str, prefix: str = "") -> list[Column]:
    return [
        count(column).alias(f"{prefix}non_null"),
        count_distinct(column).alias(f"{prefix}distinct"),
    ]


def column_profile(
    df: DataFrame, column: str = "output_raw", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null count and exact distinct count of a column."""
    return df.groupBy(*by).agg(*_profile_aggs(column, "n_"))


def parse_coverage(clean_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report parse counts, a profile of the raw capacity strings and statistics of the parsed values."""
    return clean_df.groupBy(*by).agg(
        *parse_count_aggs(), *_profile_aggs("output_raw", "raw_"), *capacity_aggs()
    )


def top_failed_values(
    clean_df: DataFrame, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` most frequent unparseable capacity strings, to help prioritise parser fixes."""
    failures = filter_rejected_rows(clean_df).filter("output_raw IS NOT NULL")
    counts = failures.groupBy(*by, "output_raw").agg(count("*").alias("n_rows"))
    return top_per_group(counts, by, [desc("n_rows"), "output_raw"], k)


def ambiguous_capacity_audit(clean_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count parsed rows and sum their capacity by `misparse_risk`."""
    with_risk = clean_df.filter(has_quantity("output_raw")).withColumn(
        "risk", misparse_risk("output_raw")
    )
    return with_risk.groupBy(*by, "risk").agg(
        count("*").alias("n_rows"), exact_sum("output_mw").alias("total_mw")
    )


def field_completeness(
    plants: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Count null, blank and filled rows per text column, with the distinct count and max length of filled values."""
    return (
        plants.unpivot(list(by), list(columns), "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .count()
        .withColumn("filled", is_not_blank("value"))
        .groupBy(*by, "column_name")
        .agg(
            expr("sum(IF(filled IS NULL, count, 0)) AS n_null"),
            expr("sum(IF(NOT filled, count, 0)) AS n_blank"),
            expr("sum(IF(filled, count, 0)) AS n_filled"),
            expr("count_if(filled) AS n_distinct"),
            expr("max(length(value)) FILTER (WHERE filled) AS max_length"),
        )
    )


def review_sample(plants: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to `sample_size` plants per area and fuel, each with its sampling `weight`.

    Rows with the lowest `row_id` hashes are selected, so the sample is stable across storage layouts and task retries.
    """
    strata_cols = ["area", "fuel"]
    population = plants.select(
        "row_id", "area", fuel_or_unknown().alias("fuel"), "output_mw"
    )
    sampled = top_per_group(
        population, strata_cols, [xxhash64("row_id", lit(seed)), "row_id"], sample_size
    )
    strata_counts = population.groupBy(*strata_cols).count()
    return sampled.join(strata_counts, strata_cols).selectExpr(
        *population.columns, f"count / least(count, {sample_size}) AS weight"
    )
