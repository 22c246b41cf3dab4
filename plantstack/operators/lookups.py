"""Many-to-one joins that handle lookup tables of any size and skewed join keys.

The lookup is materialized and measured first, and broadcast only if it is small. Materializing also helps large
lookups: adaptive query execution splits a skewed partition only when both sides of the join come directly from a
shuffle, which is not the case for an aggregate on the join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from plantstack.sources.scratch import MaterializedFrame, materialize_with_stats

# A table must be within both limits to be broadcast. Parquet size alone is unreliable, as rows may compress well.
BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 8 * 2**20

# Minimum row count for a hot key, and the maximum number of hot keys to join by broadcast.
HOT_KEY_ROWS = 50_000
HOT_KEYS = 5000


def _is_broadcastable(lookup: MaterializedFrame) -> bool:
    return lookup.n_rows <= BROADCAST_ROWS and lookup.n_bytes <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame | MaterializedFrame) -> DataFrame:
    """Return the lookup with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
    materialized = materialize_with_stats(lookup)
    return materialized.rows.hint(
        "broadcast" if _is_broadcastable(materialized) else "merge"
    )


def skew_join(
    rows: DataFrame,
    lookup: MaterializedFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left sort-merge join with a lookup whose `weight` column holds the row count per key.

    The hottest keys use a broadcast join instead, so only the remaining rows are shuffled.
    """
    keys = list(keys)
    hot_keys = lookup.rows.filter(col(weight) >= HOT_KEY_ROWS)
    if hot_keys.isEmpty():
        return rows.join(lookup.rows.hint("merge"), keys, how)
    hot_lookup = broadcast(hot_keys.orderBy(desc(weight), *keys).limit(HOT_KEYS))
    non_hot_joined = rows.join(hot_lookup, keys, "left_anti").join(
        lookup.rows.hint("merge"), keys, how
    )
    return rows.join(hot_lookup, keys).unionByName(non_hot_joined)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the whole lookup is small enough, and `skew_join` otherwise."""
    materialized = materialize_with_stats(lookup)
    if _is_broadcastable(materialized):
        return rows.join(broadcast(materialized.rows), list(keys), how)
    return skew_join(rows, materialized, keys, weight, how)
