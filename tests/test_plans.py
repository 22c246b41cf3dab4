"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from plantstack.operators import clean, publish
from plantstack.plans import capacity, changes, listings, pricing
from plantstack.sources.tables import read_table


def _count_plan_nodes(plan, node):
    return len(re.findall(rf"^\(\d+\) {node}", plan, re.MULTILINE))


def test_merit_order_uses_one_pruned_scan_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(pricing.merit_order(spark, sample_dir))
    assert (
        "ReadSchema: struct<row_id:bigint,area:string,source:string,method:string,output_mw:double>"
        in plan
    )
    assert (_count_plan_nodes(plan, "Scan"), _count_plan_nodes(plan, "Exchange")) == (
        1,
        2,
    ) and "Join" not in plan
    assert plan.index("partial_sum") < plan.index("hashpartitioning")


def test_pages_are_parsed_once_and_cleaned_without_a_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(publish.clean_pages(read_table(spark, sample_dir, "listing_pages")))
    assert (
        _count_plan_nodes(plan, "MapInArrow"),
        _count_plan_nodes(plan, "Exchange"),
    ) == (1, 0)
    assert "Exchange" not in plan_of(
        clean.clean_known_layout(read_table(spark, sample_dir, "raw_plants"))
    )


def test_run_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    pages = publish.filter_pages_by_run(
        read_table(spark, sample_dir, "listing_pages"), ["2025-01-01", "2025-02-01"]
    )
    assert "PushedFilters: [In(run_at" in plan_of(pages)


@pytest.mark.parametrize(
    "job",
    [
        capacity.largest_plants,
        capacity.operator_concentration,
        listings.review_sample,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, sample_dir)))


@pytest.mark.parametrize(
    "job",
    [
        pricing.clearing_price,
        pricing.price_duration_curve,
        pricing.reserve_margin,
        changes.capacity_trend,
    ],
)
def test_range_and_scenario_lookups_avoid_nested_loop_joins(
    spark, sample_dir, plan_of, job
):
    assert not re.search("NestedLoop|Cartesian", plan_of(job(spark, sample_dir)))
