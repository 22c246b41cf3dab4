"""Approximate aggregations using mergeable sketches. Each scans its input once and shuffles sketches, not rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from plantstack.operators.fleet import with_fuel
from plantstack.operators.ownership import normalize_operator, filter_known_operators
from plantstack.operators.quality import filter_valid_rows
from plantstack.operators.ranking import ordered_window, cumulative_frame

QUANTILES = {"p10_mw": 0.1, "p50_mw": 0.5, "p90_mw": 0.9, "p99_mw": 0.99}

# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 256


def approx_capacity_quantiles(plants: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate capacity `QUANTILES` per area and fuel, and per fuel (null area). Max rank error is n / `accuracy`."""
    return (
        with_fuel(filter_valid_rows(plants))
        .groupingSets([["area", "fuel"], ["fuel"]], "area", "fuel")
        .agg(
            count("*").alias("n_plants"),
            percentile_approx("output_mw", list(QUANTILES.values()), accuracy).alias(
                "sizes"
            ),
        )
        .selectExpr(
            "area",
            "fuel",
            "n_plants",
            *(f"sizes[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def approx_distinct_plants(history: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct plants per run, and cumulative distinct plants and operators, using HyperLogLog.

    Cumulative counts come from a running union of the per-run sketches. The default size has a 0.8% standard error.
    """

    def build_sketch(value: Column) -> Column:
        # Hash the value first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), log2_registers)

    def cumulative_estimate(sketch_col: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(sketch_col).over(
                cumulative_frame(ordered_window(["area"], "scraped_at"))
            )
        )

    runs = history.withColumn("operator", normalize_operator()).groupBy(
        "area", "scraped_at"
    )
    return runs.agg(
        count("*").alias("n_rows"),
        build_sketch(col("plant_url")).alias("plants"),
        build_sketch(col("operator")).alias("operators"),
    ).select(
        "area",
        "scraped_at",
        "n_rows",
        hll_sketch_estimate("plants").alias("plants_in_run"),
        cumulative_estimate("plants").alias("plants_so_far"),
        cumulative_estimate("operators").alias("operators_so_far"),
    )


def frequent_operators(
    history: DataFrame, min_share: float = 0.005, n_counters: int = 10_000
) -> DataFrame:
    """Find operators that appear in at least `min_share` of rows with a known operator, using a frequent-items sketch.

    Counts are never underestimated, and are overestimated by at most 3 / `n_counters` of all rows. There are no false
    negatives, but operators within that margin of the threshold may be false positives.
    """
    sketches = (
        filter_known_operators(history)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(operator, {n_counters}) AS sketch"),
            count("*").alias("n_rows"),
        )
    )
    return (
        # A global merge fails on empty input. Grouping by a constant returns no rows instead.
        sketches.groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
            F.sum("n_rows").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {n_counters})) AS (operator, est_rows)",
            "total_rows",
        )
        .filter(f"est_rows / total_rows >= {min_share}D")
    )
