"""Plant ownership metrics. Operators are trimmed and lower-cased for comparison and output; blank means unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, dense_rank, desc, expr, struct

from plantstack.functions.columns import with_optimizer_barrier
from plantstack.functions.numeric import round_mw, total
from plantstack.functions.text import empty_to_null, fold
from plantstack.operators.fleet import with_fuel
from plantstack.operators.graphs import group_by_shared_links
from plantstack.operators.lookups import join_lookup
from plantstack.operators.ranking import (
    magnitude_band,
    ordered_window,
    add_running_totals,
    top_per_group,
)
from plantstack.sources.scratch import checkpoint


def normalize_operator(column: str = "operator") -> Column:
    """Normalize a brand or legal name for comparison, returning null if it is blank."""
    return empty_to_null(fold(column))


def filter_known_operators(plants: DataFrame) -> DataFrame:
    """Normalize `operator` and keep the plants where it is not blank."""
    return plants.withColumn(
        "operator", with_optimizer_barrier(fold("operator"))
    ).filter("operator != ''")


def _rank_by_capacity(portfolios: DataFrame) -> DataFrame:
    """Add `rank_no`, 1 plus the number of rows with a larger `total_mw`, without a single-partition sort."""
    keyed = checkpoint(portfolios.withColumn("size", round_mw("total_mw")))
    size_counts = (
        keyed.groupBy("size").count().withColumn("band", -magnitude_band("size"))
    )
    ranks = add_running_totals(
        size_counts, {"as_large": "count"}, ["band"], [desc("size")]
    )
    ranks = ranks.selectExpr("size", "count", "bigint(as_large) - count + 1 AS rank_no")
    return join_lookup(keyed, ranks, ["size"], "count").drop("size", "count")


def operator_portfolios(plants: DataFrame) -> DataFrame:
    """Return each operator's plant, area and fuel counts, total capacity, main fuel and overall rank by capacity."""
    holdings = (
        with_fuel(filter_known_operators(plants))
        .groupBy("operator", "area", "fuel")
        .agg(count("*").alias("n_plants"), total("output_mw").alias("mw"))
    )
    # Count distinct areas with dense_rank so that the window and both aggregations below share one shuffle.
    by_fuel = (
        holdings.withColumn(
            "area_no", dense_rank().over(ordered_window(["operator"], "area"))
        )
        .groupBy("operator", "fuel")
        .agg(
            expr("sum(n_plants) AS n_plants"),
            expr("max(area_no) AS area_no"),
            total("mw").alias("mw"),
        )
    )
    portfolios = by_fuel.groupBy("operator").agg(
        expr("sum(n_plants) AS n_plants"),
        expr("bigint(max(area_no)) AS n_areas"),
        expr("count(*) AS n_fuels"),
        total("mw").alias("total_mw"),
        F.min(struct(-round_mw("mw"), "fuel"))["fuel"].alias("main_fuel"),
    )
    return _rank_by_capacity(portfolios)


def operator_concentration(plants: DataFrame) -> DataFrame:
    """Return the largest operators' capacity shares and the Herfindahl-Hirschman index (`hhi`) for each area."""
    holdings = (
        plants.filter("output_mw > 0")
        .withColumn("operator", normalize_operator())
        .groupBy("area", "operator")
        .agg(total("output_mw").alias("mw"))
        .selectExpr(
            "area",
            "IF(operator IS NULL, NULL, mw) AS known",
            "IF(operator IS NULL, mw, 0) AS unknown",
        )
    )
    area_stats = holdings.groupBy("area").agg(
        total("known").alias("known_mw"),
        expr("max(unknown) AS unknown_mw"),
        expr("count(known) AS n_operators"),
        expr("max(known) AS top_mw"),
        expr("sum(known * known) AS squares"),
    )
    top_three = top_per_group(holdings, ["area"], [desc("known")], 3).groupBy("area")
    return area_stats.join(
        top_three.agg(total("known").alias("top_three_mw")), "area"
    ).selectExpr(
        "area",
        "known_mw",
        "unknown_mw",
        "n_operators",
        "try_divide(top_mw, known_mw) AS top_share",
        "try_divide(top_three_mw, known_mw) AS top_three_share",
        "10000 * try_divide(squares, known_mw * known_mw) AS hhi",
    )


def operator_alias_groups(plants: DataFrame) -> DataFrame:
    """Map each operator to its `company`: the alphabetically first brand transitively linked by shared legal names."""
    name_pairs = checkpoint(
        filter_known_operators(plants)
        .withColumn("link", normalize_operator("operator_name"))
        .groupBy(col("operator").alias("member"), "link")
        .agg(count("*").alias("n_plants"), total("output_mw").alias("mw"))
    )
    brands = (
        name_pairs.groupBy("member")
        .agg(expr("sum(n_plants) AS n_plants"), total("mw").alias("mw"))
        .join(group_by_shared_links(name_pairs), "member", "left")
        .withColumn("root", coalesce("root", "member"))
    )
    companies = brands.groupBy("root").agg(
        expr("min(member) AS company"),
        expr("count(*) AS n_aliases"),
        expr("sum(n_plants) AS n_plants"),
        total("mw").alias("total_mw"),
    )
    return join_lookup(
        brands.selectExpr("member AS operator", "root"),
        companies,
        ["root"],
        "n_aliases",
    ).drop("root")
