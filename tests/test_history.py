"""Tests that tracking plants across scrape runs takes a single shuffle, with no skew from hot plant_url keys."""

from datetime import datetime

import pytest

from plantstack.operators import history, lookups
from plantstack.sources.tables import read_table
from tests.support import assert_same_rows, write_tables

JAN, FEB, MAR, APR = (datetime(2025, month, 1) for month in range(1, 5))

# The March run has no row with a plant_url. A row with a null row_id ranks last during deduplication,
# and yields null values if it is the only row for its key.
ROWS = [
    (1, "North", JAN, "a", "Alpha", 1.0),
    *[(3, "North", FEB, "a", None, 1.0)] * 3,
    (2, "North", FEB, "a", "superseded", 9.0),
    (None, "North", FEB, "a", "no id", 9.0),
    (4, "North", MAR, None, "no link", 9.0),
    (5, "North", APR, "a", None, 1.0),
    (None, "North", APR, "", "no id", 9.0),
    (6, "South", FEB, "a", "Alpha", None),
    (7, None, FEB, "a", "no area", 9.0),
    (8, "North", None, "a", "no stamp", 9.0),
]

EXPECTED = {
    history.plant_versions: [
        ("North", "a", 1, "Alpha", None, None, None, 1.0, JAN, FEB),
        ("North", "a", 2, None, None, None, None, 1.0, FEB, MAR),
        ("North", "a", 3, None, None, None, None, 1.0, APR, None),
        ("North", "", 1, None, None, None, None, None, APR, None),
        ("South", "a", 1, "Alpha", None, None, None, None, FEB, None),
    ],
    history.snapshot_diff: [
        ("North", FEB, "a", JAN, "changed", ["name"], 1.0, 1.0),
        ("North", MAR, "a", FEB, "removed", [], 1.0, None),
        ("North", APR, "a", MAR, "added", [], None, 1.0),
        ("North", APR, "", MAR, "added", [], None, None),
    ],
}


@pytest.mark.parametrize("operator", EXPECTED)
def test_plan_has_one_shuffle_and_two_sorts(spark, sample_dir, plan_of, operator):
    plan = plan_of(operator(read_table(spark, sample_dir, "plant_history")))
    assert (plan.count(") Exchange\n"), plan.count(") Sort\n")) == (1, 2)


@pytest.mark.parametrize("operator", EXPECTED)
@pytest.mark.parametrize("case", ["plain", "hot link", "many runs"])
def test_handles_null_keys_duplicate_ids_and_empty_input(
    spark, tmp_path, monkeypatch, operator, case
):
    if case == "hot link":
        monkeypatch.setattr(history, "HOT_KEY_ROWS", 2)
    if case == "many runs":
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    columns = ["row_id", "area", "scraped_at", "plant_url", "name", "output_mw"]
    data_dir = write_tables(
        tmp_path, plant_history=[dict(zip(columns, row)) for row in ROWS]
    )
    history_df = read_table(spark, data_dir, "plant_history")
    assert_same_rows(operator(history_df), EXPECTED[operator])
    assert operator(history_df.limit(0)).isEmpty()


def test_hot_key_rows_are_deduplicated_before_repartitioning(spark):
    df = spark.range(0, 4 * lookups.HOT_KEY_ROWS, 1, 8).selectExpr(
        "id AS row_id",
        "'North' AS area",
        "id % 5 AS scraped_at",
        "IF(id % 3 = 0, 'hot', string(id)) AS plant_url",
    )
    assert (
        history._repartition_by_plant(df, []).filter("plant_url = 'hot'").count() == 5
    )


@pytest.mark.parametrize(("n_shares", "n_partitions"), [(0, 1), (3, 3), (9, 8)])
def test_partition_count_scales_with_row_count_regardless_of_compression(
    spark, n_shares, n_partitions
):
    df = spark.range(n_shares * history.MIN_PARTITION_ROWS + 1).selectExpr(
        "id AS row_id",
        "'North' AS area",
        "id % 50 AS scraped_at",
        "string(id div 50) AS plant_url",
    )
    assert (
        history._repartition_by_plant(df, [])
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == n_partitions
    )
