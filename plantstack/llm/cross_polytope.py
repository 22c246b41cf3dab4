"""Near-duplicate detection for embeddings using cross-polytope locality-sensitive hashing (LSH).

Each vector is rotated with random sign flips and fast Hadamard transforms, then hashed to the nearest signed axis.
Several such hashes are concatenated into the code of its home bucket in one hash table, and the next-nearest axes give
the codes of additional buckets to probe (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015). Two
vectors are a candidate pair if either probes the other's home bucket in any table. Candidates are verified by cosine
similarity in double precision.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from plantstack.llm.batches import list_array
from plantstack.llm.corpus import workspace
from plantstack.llm.links import (
    TILE_SUMMARY_SCHEMA,
    build_duplicate_clusters,
    summarize_tile,
)
from plantstack.operators.lookups import join_lookup

# Hadamard transforms in fewer dimensions yield too few distinct rotations.
_MIN_WIDTH = 64
# Vectors per bucket, assuming a label's vectors are uniformly distributed.
_TARGET_BUCKET_SIZE = 128
_CALIBRATION_PAIRS = 2000
_VALUES_PER_CHUNK = 2**17


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The number of rows must be a power of two."""
    width, n_vectors = vectors.shape
    for bit in range(width.bit_length() - 1):
        halves = vectors.reshape(-1, 2, n_vectors << bit)
        vectors = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return vectors.reshape(width, n_vectors) / math.sqrt(width)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


class CrossPolytopeHasher(NamedTuple):
    """Multi-probe LSH functions for vectors zero-padded to `width` dimensions."""

    width: int
    n_hashes: int
    n_probes: int
    n_tables: int
    seed: int

    def probes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return a row of bucket codes per unit vector: its home bucket, followed by the next-nearest buckets."""
        padded = np.pad(vectors.T, [(0, self.width - vectors.shape[1]), (0, 0)])
        all_signs = np.random.default_rng([self.seed, table]).choice(
            [-1.0, 1.0], (self.n_hashes, 3, self.width, 1)
        )
        codes = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for rotation in all_signs:
            rotated = padded
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            projections = np.concatenate([rotated, -rotated]).T
            gaps = projections.max(axis=1, keepdims=True) - projections
            axes = np.argsort(gaps, axis=1, kind="stable")[:, : self.n_probes]
            codes = (codes[:, :, None] * 2 * self.width + axes[:, None]).reshape(
                len(vectors), -1
            )
            costs = (
                costs[:, :, None] + np.take_along_axis(gaps, axes, 1)[:, None] ** 2
            ).reshape(len(vectors), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            codes = np.take_along_axis(codes, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return codes


def calibrate_hasher(
    width: int, n_vectors: int, threshold: float, recall: float, seed: int = 0
) -> CrossPolytopeHasher:
    """Build a hasher that finds a pair at the threshold with probability `recall`, and closer pairs more reliably.

    The code length is chosen to keep buckets small for `n_vectors`. The per-table collision probability is then
    estimated from random pairs at the threshold, and determines how many tables are needed.
    """
    n_hashes = max(1, math.ceil(math.log(n_vectors / _TARGET_BUCKET_SIZE, 2 * width)))
    hasher = CrossPolytopeHasher(
        width, n_hashes, n_probes=2 * n_hashes, n_tables=1, seed=seed
    )
    rng, collisions = np.random.default_rng(seed), []
    while len(collisions) < _CALIBRATION_PAIRS:
        base, ortho = map(
            _l2_normalize,
            rng.standard_normal((2, max(_VALUES_PER_CHUNK // width, 1), width)),
        )
        ortho = _l2_normalize(ortho - base * (base * ortho).sum(axis=1, keepdims=True))
        a = hasher.probes(base, 0)
        b = hasher.probes(threshold * base + math.sqrt(1 - threshold**2) * ortho, 0)
        collisions += ((a == b[:, :1]) | (b == a[:, :1])).any(axis=1).tolist()
    collision_prob = (sum(collisions) + 1) / (len(collisions) + 2)
    return hasher._replace(
        n_tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], hashers: Mapping[int, CrossPolytopeHasher]
) -> Iterator[pa.RecordBatch]:
    """Add `codes`, the concatenated probe codes of all tables, and `n_probes`, the number of probes per table."""
    for batch in batches:
        for dimension in pc.unique(batch["dimension"]):
            dim_batch = batch.filter(pc.equal(batch["dimension"], dimension))
            hasher = hashers[dim_batch["width"][0].as_py()]
            chunk_size = max(_VALUES_PER_CHUNK // hasher.width, 1)
            for chunk in (
                dim_batch.slice(start, chunk_size)
                for start in range(0, dim_batch.num_rows, chunk_size)
            ):
                vectors = _l2_normalize(_to_matrix(chunk["embedding"]))
                codes = np.hstack(
                    [hasher.probes(vectors, table) for table in range(hasher.n_tables)]
                )
                code_lists = list_array(
                    np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
                )
                n_probes = pa.array(np.full(len(codes), hasher.n_probes, np.int32))
                yield chunk.append_column("codes", code_lists).append_column(
                    "n_probes", n_probes
                )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return one row per digest, with a unique `node` id, its `dimension` and its padded `width`."""
    return (
        df.groupBy("digest", "label")
        .agg(
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            first("embedding").alias("embedding"),
        )
        .withColumn("dimension", size("embedding"))
        .withColumn(
            "width",
            expr(f"shiftleft(1, length(bin(greatest(dimension, {_MIN_WIDTH}) - 1)))"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _with_hash_codes(
    nodes: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Add LSH codes, using one hasher per power-of-two width, calibrated for the largest label of that width."""
    max_counts = (
        nodes.groupBy("width", "label")
        .count()
        .groupBy("width")
        .agg(F.max("count"))
        .collect()
    )
    hashers = {
        width: calibrate_hasher(width, n_vectors, threshold, recall, seed)
        for width, n_vectors in max_counts
    }
    input_df = nodes.drop("digest", "first_id")
    schema = f"{input_df.schema.toDDL()}, codes array<bigint>, n_probes int"
    return input_df.mapInArrow(partial(_hash_vectors, hashers=hashers), schema)


def _probe_matches(query_codes: np.ndarray, target_codes: np.ndarray) -> np.ndarray:
    """Return a mask of whether each query probes each target's home bucket, given their codes in one table."""
    return np.any(
        [probe[:, None] == target_codes[:, 0] for probe in query_codes.T], axis=0
    )


def _verify_tile(tile: pa.Table) -> pa.Table:
    """Verify the candidate pairs in one tile of a bucket and summarize the resulting links.

    Queries (`is_visitor`) probe the bucket, and targets (`is_host`) have it as their home bucket. Each pair is counted
    only once, in the first table where it collides.
    """
    queries = tile.filter(tile["is_visitor"])
    targets = tile.filter(tile["is_host"])
    if not queries.num_rows or not targets.num_rows:
        return summarize_tile(
            queries, targets, np.zeros((queries.num_rows, targets.num_rows), bool)
        )
    table, n_probes, threshold = (
        tile[name][0].as_py() for name in ("table", "n_probes", "threshold")
    )
    linked = (
        _l2_normalize(_to_matrix(queries["embedding"]))
        @ _l2_normalize(_to_matrix(targets["embedding"])).T
        >= threshold
    )
    query_codes, target_codes = (
        _to_matrix(side["codes"]).reshape(side.num_rows, -1, n_probes)
        for side in (queries, targets)
    )
    for prev in range(table):
        linked &= ~(
            _probe_matches(query_codes[:, prev], target_codes[:, prev])
            | _probe_matches(target_codes[:, prev], query_codes[:, prev]).T
        )
    is_mutual = _probe_matches(target_codes[:, table], query_codes[:, table]).T
    linked &= ~is_mutual | (
        queries["node"].to_numpy()[:, None] < targets["node"].to_numpy()
    )
    return summarize_tile(queries, targets, linked)


def _verify_buckets(
    hashed_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Verify every bucket. Skewed buckets are salted into parts, and each pair of parts is verified separately."""
    bucket_keys = ["label", "dimension", "table", "code"]
    entries = hashed_df.selectExpr("*", "posexplode(codes) AS (probe, code)")
    entries = entries.selectExpr(
        "*", "probe div n_probes AS table", "probe % n_probes = 0 AS is_home"
    )
    skewed = (
        entries.groupBy(*bucket_keys)
        .agg(count("*").alias("n_entries"))
        .filter(col("n_entries") > tile_rows)
    )
    query_tiles = "transform(sequence(0, n_parts - 1), other -> struct(part AS visiting, other AS hosting))"
    target_tiles = "transform(sequence(0, n_parts - 1), other -> struct(other AS visiting, part AS hosting))"
    role_flags = [
        "visiting = part AS is_visitor",
        "is_home AND hosting = part AS is_host",
    ]
    return (
        join_lookup(entries, skewed, bucket_keys, "n_entries", "left")
        .withColumn("n_parts", expr(f"coalesce(ceil(n_entries / {tile_rows}), 1)"))
        .withColumn("part", expr("pmod(xxhash64(node), n_parts)"))
        .selectExpr(
            "*",
            f"inline(IF(is_home, array_union({query_tiles}, {target_tiles}), {query_tiles}))",
        )
        .selectExpr(
            *bucket_keys,
            "visiting",
            "hosting",
            *role_flags,
            "node",
            "copies",
            "embedding",
            "codes",
            "n_probes",
        )
        .withColumn("threshold", lit(float(threshold)))
        .groupBy(*bucket_keys, "visiting", "hosting")
        .applyInArrow(_verify_tile, TILE_SUMMARY_SCHEMA)
    )


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    Vectors are linked if they have the same `label` and dimension and a cosine similarity of at least `threshold`.
    Pairs below the threshold are never linked, and a pair exactly at it is found with probability `recall`. `n_links`
    is the number of other directly linked vectors, `component_id` is the minimum id in the connected component, and
    `kept` is true where it equals `vec_id`. Identical vectors are hashed once and are always linked. A task compares
    about `tile_rows` by `tile_rows` vectors at a time.

    A vector has no links if its label is null, if it is null, empty or all zeros, or if it contains a null or
    non-finite value. Every input row produces one output row, and ids do not affect linking. `component_id` is null
    only if every id in the component is null. Other columns are ignored, and empty input produces no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_usable = expr(
        f"label IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    digest_cols = ["label", size("embedding"), "embedding"]
    digest = struct(
        xxhash64(*digest_cols).alias("low"),
        xxhash64(lit(1), *digest_cols).alias("high"),
    )
    keyed_df = vectors.select(
        "vec_id",
        "label",
        "embedding",
        digest.alias("digest"),
        is_usable.alias("is_usable"),
    )

    with workspace(vectors.sparkSession) as materialize_temp:
        # Materialize the nondeterministic node ids before using them so a task retry cannot change them.
        nodes = materialize_temp(
            _deduplicate_vectors(keyed_df.filter("is_usable"))
        ).rows
        hashed_df = materialize_temp(
            _with_hash_codes(nodes, threshold, recall, seed)
        ).rows
        clusters = build_duplicate_clusters(
            nodes,
            materialize_temp(_verify_buckets(hashed_df, threshold, tile_rows)).rows,
        )

    linked_df = join_lookup(
        keyed_df.filter("is_usable").select("vec_id", "digest"),
        clusters,
        ["digest"],
        "copies",
        "left",
    )
    return (
        linked_df.unionByName(
            keyed_df.filter("is_usable IS NOT TRUE").select("vec_id"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "bigint(coalesce(component_id, vec_id)) component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
