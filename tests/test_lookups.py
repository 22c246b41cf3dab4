"""Tests for the join strategies used only on large data, triggered here by lowering the thresholds."""

import pytest

from plantstack.operators import lookups
from plantstack.plans import capacity

N_ROWS = 200_000


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookups, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(lookups, "HOT_KEYS", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def skewed(spark):
    return spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id", "IF(id % 10 > 0, 0, id) AS key"
    )


def test_small_lookup_is_broadcast(skewed, plan_of):
    assert "BroadcastHashJoin" in plan_of(
        skewed.join(lookups.broadcast_if_small(skewed.groupBy("key").count()), "key")
    )


def test_large_lookup_uses_adaptive_skew_join(skewed, plan_of, as_if_large):
    counts_df = lookups.broadcast_if_small(skewed.groupBy("key").count())
    joined_df = skewed.join(counts_df, "key").selectExpr("count(id + count)")
    assert joined_df.collect() == [(N_ROWS,)]
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_hot_key_rows_are_spread_across_partitions(skewed, as_if_large):
    joined_df = lookups.join_lookup(
        skewed, skewed.groupBy("key").count(), ["key"], "count"
    )
    partition_sizes = [
        n
        for _, n in joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) <= N_ROWS / 8
