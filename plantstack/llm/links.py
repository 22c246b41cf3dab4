"""Build near-duplicate clusters from the links in tiles of a similarity matrix, without materializing pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from plantstack.llm.corpus import materialize
from plantstack.operators.graphs import connected_components
from plantstack.operators.lookups import join_lookup
from plantstack.sources.scratch import MaterializedFrame

TILE_SUMMARY_SCHEMA = "node bigint, root bigint, n_links bigint"


def _min_reachable_nodes(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the minimum node in the connected component of each of the `n_nodes` nodes.

    `rows` and `columns` map the axes of `adjacency` to node indices. Each pass follows only one edge per row and
    column, chosen from the edges whose endpoints are still in different components.
    """
    root = np.arange(n_nodes)
    while (unmerged := adjacency & (root[rows, None] != root[columns])).any():
        row_edges = np.stack([rows, columns[unmerged.argmax(axis=1)]])[
            :, unmerged.any(axis=1)
        ]
        column_edges = np.stack([columns, rows[unmerged.argmax(axis=0)]])[
            :, unmerged.any(axis=0)
        ]
        endpoint_roots = root[np.hstack([row_edges, column_edges])]
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def summarize_tile(left: pa.Table, right: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Return one `TILE_SUMMARY_SCHEMA` row per linked node, with its minimum reachable node and link count in the tile.

    Both sides need `node` and `copies`, the number of rows that the node represents. `adjacency` must not contain any
    pair twice.
    """
    nodes, inverse = np.unique(
        np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()]),
        return_inverse=True,
    )
    rows, columns = np.split(inverse, [left.num_rows])
    n_links = np.zeros(len(nodes), np.int64)
    n_links[rows] += np.einsum("ij,j->i", adjacency, right["copies"].to_numpy())
    n_links[columns] += np.einsum("ij,i->j", adjacency, left["copies"].to_numpy())
    roots = nodes[_min_reachable_nodes(adjacency, rows, columns, len(nodes))]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }
    )


def build_duplicate_clusters(
    nodes: DataFrame, summaries: DataFrame
) -> MaterializedFrame:
    """Return `n_links` and `component_id`, keyed by `digest`, for each distinct item with exact duplicates or links.

    `nodes` has one row per distinct item: `digest`, `node`, `copies` and `first_id`, the minimum id among the copies.
    `summaries` is read twice. `component_id` is the minimum id in the cluster, and `leads` marks the cluster's single
    representative.
    """
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(summaries.selectExpr("node AS a", "root AS b"))
    members = materialize(
        nodes.join(link_counts.join(roots, "node"), "node", "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": expr("coalesce(n_links, 0) + copies - 1"),
            }
        )
        .filter("n_links > 0")
        .select("digest", "copies", "first_id", "root", "n_links")
    ).rows
    representative = F.min(
        struct(col("first_id").isNull().alias("lacks_id"), "first_id", "digest")
    ).alias("leader")
    clusters = members.groupBy("root").agg(
        representative, count("*").alias("n_members")
    )
    label_exprs = ["leader.first_id AS component_id", "digest = leader.digest AS leads"]
    labelled = join_lookup(members, clusters, ["root"], "n_members")
    return materialize(
        labelled.selectExpr("digest", "copies", "first_id", "n_links", *label_exprs)
    )
