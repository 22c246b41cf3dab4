import math

import duckdb
import numpy as np
import pytest

from plantstack.llm import cross_polytope, queries, queries_sql
from plantstack.llm.corpus import SCHEMAS
from tests.llm.brute_force import connected_components
from tests.llm.samples import write_table
from tests.support import assert_same_rows, check_data_dirs


def _make_pairs_with_cosine(cosine, n_pairs, dimension=64):
    base, orthogonal = np.random.default_rng(5).standard_normal((2, n_pairs, dimension))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


def test_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(
        cross_polytope.hadamard_transform(np.eye(16)), np.array(signs) / 4
    )


@pytest.mark.parametrize("n_vectors", [100, 10**6, 10**8])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    hasher = cross_polytope.calibrate_hasher(
        64, n_vectors, threshold=0.93, recall=0.999
    )
    pairs = _make_pairs_with_cosine(0.93, 1000)
    collided = False
    for table in range(hasher.n_tables):
        a, b = (hasher.probes(side, table) for side in pairs)
        collided |= ((a == b[:, :1]) | (b == a[:, :1])).any(axis=1)
    assert collided.mean() >= 0.995


def test_clusters_match_sql(spark, sample_dir, empty_corpus, tmp_path):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 0.0, 0.0],
    ]
    near_collinear = [[1.0, 0.0], [3e38, 1e37], [1e-40, 0.0], [-1.0, 0.0]]
    borderline = [
        vector.tolist()
        for cosine in (0.9299, 0.9301)
        for vector in np.vstack(_make_pairs_with_cosine(cosine, 1, 20))
    ]
    rows = [
        (n, vector, 1, "extra") for n, vector in enumerate(edge_cases + near_collinear)
    ]
    rows += [(20 + n, vector, 2 + n // 2, None) for n, vector in enumerate(borderline)]
    rows += [
        (30, [1.0, 0.0], None, None),
        (31, [1.0, 0.0], None, None),
        (32, [1.0, 0.0], 9, None),
    ]
    edge_case_dir = write_table(
        tmp_path, "embeddings", f"{SCHEMAS['embeddings']}, node string", rows
    )

    def check(data_dir):
        embeddings = duckdb.connect().read_parquet(f"{data_dir}/embeddings.parquet")
        expected = embeddings.query(
            "embeddings", queries_sql.EMBEDDING_DUPLICATES
        ).fetchall()
        assert_same_rows(
            queries.embedding_duplicates(spark, data_dir), expected, data_dir
        )

    check_data_dirs(spark, [sample_dir, empty_corpus, edge_case_dir], check)


def test_edges_are_counted_once_in_skewed_buckets(frame):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((12, 64))[[0] * 150 + list(range(12)) * 8]
    vectors = (centroids + 0.17 * rng.standard_normal(centroids.shape)).astype(
        np.float32
    )
    vectors = np.vstack([vectors, vectors[:20]]).astype(float)
    ids = [None, 7, 7, *range(3, len(vectors))]
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.93
    components = connected_components(ids, lambda a, b: adjacency[a, b])
    embeddings_df = frame(
        SCHEMAS["embeddings"],
        [(vec_id, vector, 0) for vec_id, vector in zip(ids, vectors.tolist())],
    )
    expected = [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in zip(ids, components)
    ]
    assert_same_rows(
        cross_polytope.cluster_embeddings(embeddings_df, tile_rows=40), expected
    )
