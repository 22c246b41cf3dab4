"""Exact similarity self-join of plant names, using trigram Jaccard similarity.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008). With each name's trigrams sorted rarest first, two similar
names must share a trigram in their prefixes, so only names in the same prefix-trigram bucket are compared.

The trigram vocabulary is finite, so buckets grow with the data. To limit skew, an oversized bucket is split by the
next trigram its names share, repeatedly if needed. Buckets that are still oversized are divided into tiles that are
compared in parallel. No names are dropped, and the number of comparisons per task and bucket is bounded.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, lower

from plantstack.functions.columns import with_optimizer_barrier
from plantstack.functions.text import normalize_for_matching
from plantstack.functions.trigrams import (
    trigram_log_frequencies,
    trigram_signature,
    trigram_similarity,
)
from plantstack.operators.lookups import broadcast_if_small
from plantstack.sources.scratch import materialize, materialize_with_stats

# The row fan-out from splitting grows with name length, so splitting is limited to names with up to this many trigrams.
_SHORT_NAME_TRIGRAMS = 40
_MAX_DEPTH = 3


def _build_signatures(plants: DataFrame, threshold: float) -> DataFrame:
    """Compute each distinct name's trigram count, bitmask, `slack` (trigrams a match may lack) and prefix tokens."""
    log_frequencies = trigram_log_frequencies(plants.select(lower("name")))
    names = (
        plants.select(
            "area", with_optimizer_barrier(normalize_for_matching("name")).alias("name")
        )
        .filter("length(name) >= 3")
        .distinct()
    )
    return names.withColumn(
        "grams", trigram_signature("name", log_frequencies, 1 - threshold, _MAX_DEPTH)
    ).selectExpr(
        "area",
        "name",
        "xxhash64(area, name) AS id",
        "grams.size",
        "grams.low",
        "grams.high",
        f"int(grams.size * {1 - threshold}D) AS slack",
        # Pad every list with the same sentinels so that even single-trigram names share a token at every depth.
        f"grams.rarest || sequence(-{_MAX_DEPTH}L, -2L) AS tokens",
    )


def _assign_buckets(
    signatures: DataFrame, threshold: float, bucket_size: int
) -> DataFrame:
    """Explode names into one row per `bucket`, with its number of `tiles` and of trigrams `skipped` to reach it.

    A pair is matched in the short-name buckets if its smaller name is short, and in the long-name buckets otherwise.
    """
    entries = (
        signatures.withColumn("is_short", expr("explode(array(true, false))"))
        .filter(
            f"IF(is_short, size * {threshold}D <= {_SHORT_NAME_TRIGRAMS}, size > {_SHORT_NAME_TRIGRAMS})"
        )
        .selectExpr("*", "xxhash64(area, is_short) AS bucket", "0 AS skipped")
    )
    assigned_dfs = []
    for depth in range(_MAX_DEPTH):
        entries = entries.withColumn(
            "skipped", expr("explode(sequence(skipped, slack))")
        )
        entries = entries.withColumn(
            "bucket", expr(f"xxhash64(bucket, tokens[skipped + {depth}])")
        )
        tile_counts = entries.groupBy("bucket").agg(
            expr(f"int(ceil(count(*) / {bucket_size})) AS tiles")
        )
        oversized_buckets = materialize_with_stats(tile_counts.filter("tiles > 1"))
        if oversized_buckets.n_rows == 0:
            assigned_dfs.append(entries.withColumn("tiles", lit(1)))
            break
        with_tiles = entries.join(
            broadcast_if_small(oversized_buckets), "bucket", "left"
        ).fillna({"tiles": 1})
        split_condition = (
            "is_short AND tiles > 1" if depth + 1 < _MAX_DEPTH else "false"
        )
        assigned_dfs.append(with_tiles.filter(f"NOT ({split_condition})"))
        entries = with_tiles.filter(split_condition).drop("tiles")
    return reduce(DataFrame.unionByName, assigned_dfs)


def _generate_candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Return the id pairs within each bucket that pass the size, positional and bitmask filters.

    Similar names share at least `overlap_ratio` of their combined size, which bounds their symmetric difference.
    """
    overlap_ratio = threshold / (1 + threshold)
    own_tile = "int(pmod(id, tiles))"
    all_tiles = "explode(sequence(0, tiles - 1))"
    columns = ["bucket", "id", "size", "size - skipped AS remaining", "low", "high"]
    smaller = entries.filter(f"size - skipped >= {overlap_ratio}D * 2 * size")
    smaller = smaller.selectExpr(
        *columns, f"{own_tile} AS tile_row", f"{all_tiles} AS tile_column"
    )
    larger = entries.selectExpr(
        *columns, f"{own_tile} AS tile_column", f"{all_tiles} AS tile_row"
    )
    candidate_filter = f"""
        bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high) <= {1 - 2 * overlap_ratio}D * (a.size + b.size)
        AND least(a.remaining, b.remaining) >= {overlap_ratio}D * (a.size + b.size)
        AND (a.size < b.size OR a.size = b.size AND a.id < b.id)
    """
    pairs = smaller.alias("a").join(
        larger.alias("b").hint("merge"), ["bucket", "tile_row", "tile_column"]
    )
    return (
        pairs.filter(candidate_filter)
        .selectExpr("a.id AS id", "b.id AS other_id")
        .distinct()
    )


def _join_names(candidates: DataFrame, signatures: DataFrame) -> DataFrame:
    """Join names onto the candidate pairs. Doing this last avoids shuffling long names with every bucket entry."""
    names = signatures.select("id", "area", "name")
    named_pairs = candidates.join(names, "id").join(
        names.toDF("other_id", "area", "other"), ["other_id", "area"]
    )
    return named_pairs.selectExpr(
        "area", "least(name, other) AS name_a", "greatest(name, other) AS name_b"
    )


def similar_plant_names(
    plants: DataFrame, threshold: float = 0.8, bucket_size: int = 2000
) -> DataFrame:
    """Return all pairs of distinct names in the same area with a `similarity` of at least `threshold`.

    Names are lowercased and their whitespace collapsed before comparison. `bucket_size` only affects performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    # Filter candidates with a slightly lower threshold so that floating-point error cannot drop pairs on the boundary.
    relaxed_threshold = threshold * (1 - 1e-9)
    signatures = materialize(_build_signatures(plants, relaxed_threshold))
    pairs = _join_names(
        _generate_candidate_pairs(
            _assign_buckets(signatures, relaxed_threshold, bucket_size),
            relaxed_threshold,
        ),
        signatures,
    )
    similarity = with_optimizer_barrier(trigram_similarity("name_a", "name_b"))
    return pairs.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )
