"""Connected components and transitive closure, computed in a number of passes logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from plantstack.operators.lookups import join_lookup
from plantstack.sources.scratch import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)


def _relabel(
    df: DataFrame, column: str, labels: DataFrame | MaterializedFrame
) -> DataFrame:
    """Replace each `node` in `column` with its `root`. `n_uses` is the join key frequency, which is skewed for hubs."""
    other_columns = df.drop(column).columns
    relabelled_df = join_lookup(
        df.select(*other_columns, col(column).alias("node")), labels, ["node"], "n_uses"
    )
    return relabelled_df.select(*other_columns, col("root").alias(column))


def _simplify_edges(edges: DataFrame) -> MaterializedFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return materialize_with_stats(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract(edges: DataFrame, pass_no: int) -> DataFrame:
    endpoint_exprs = [
        f"struct(IF({pass_no} = 0, 0, xxhash64({endpoint}, {pass_no})) AS place, {endpoint} AS root)"
        for endpoint in "ab"
    ]
    root_candidates = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)",
        f"least({', '.join(endpoint_exprs)}) AS choice",
    )
    # Hash ordering only halves a star graph, so leaves merge into their neighbour on alternate passes.
    # Doing so on every pass would make two adjacent leaves swap labels forever.
    merge_leaves = pass_no > 0 and pass_no % 2 == 0
    root = expr(
        f"IF({merge_leaves} AND count(*) = 1, min(neighbour), min(choice).root) AS root"
    )
    labels = materialize_with_stats(
        root_candidates.groupBy("node").agg(root, expr("count(*) AS n_uses"))
    )
    remaining_edges = _simplify_edges(
        _relabel(_relabel(edges, "a", labels), "b", labels)
    )
    if not remaining_edges.n_rows:
        return labels.rows.select("node", "root")

    final_roots = (
        labels.rows.groupBy(col("root").alias("node"))
        .agg(count("*").alias("n_uses"))
        .join(_contract(remaining_edges.rows, pass_no + 1), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    members = labels.rows.selectExpr("node AS member", "root AS label")
    return materialize(_relabel(members, "label", final_roots).toDF("node", "root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `root` to each `node` in the (`a`, `b`) edge list. Nodes share a root if and only if they are connected.

    Each pass merges every node into the minimum of itself and its neighbours, using one aggregation and two joins,
    until no edges remain. The first pass compares node IDs directly, so a star centred on its minimum node collapses
    immediately. Later passes compare reseeded hashes, which removes a constant fraction of the nodes regardless of
    graph topology (randomised contraction; Boegeholz, Brand and Todor, 2020).
    """
    return _contract(_simplify_edges(edges).rows, pass_no=0)


def group_by_shared_links(memberships: DataFrame) -> DataFrame:
    """Group members that are transitively connected by shared `link` values.

    Returns `member` and `root`, the group's representative member, for members that share a link with another.
    To avoid generating all pairs, each member is connected to the minimum member of each of its links, so a link
    on n rows produces a star of n edges.
    """
    memberships = memberships.filter("link IS NOT NULL")
    hubs = memberships.groupBy("link").agg(
        F.min("member").alias("hub"), count("*").alias("n_members")
    )
    edges = join_lookup(
        memberships, hubs.filter("n_members > 1"), ["link"], "n_members"
    ).selectExpr("member a", "hub b")
    return connected_components(edges).toDF("member", "root")


def ancestors(parents: DataFrame) -> DataFrame:
    """Return all distinct (`node`, `ancestor`) pairs, excluding self-pairs. Handles cycles.

    Expects one row per node, with its name and its parent. Each pass doubles the distance covered by adding the
    ancestors of the farthest ancestor found so far (pointer jumping).
    """
    edges = parents.toDF("node", "ancestor").filter("node != ancestor")
    closure, n_pairs, _ = materialize_with_stats(edges.withColumn("steps", lit(1)))
    distance, n_previous_pairs = 1, 0
    while n_pairs > n_previous_pairs:
        frontier = closure.filter(f"steps = {distance}").selectExpr(
            "node", "ancestor AS via"
        )
        extended_paths = frontier.join(
            closure.toDF("via", "ancestor", "steps"), "via"
        ).filter("node != ancestor")
        all_paths = closure.union(
            extended_paths.selectExpr("node", "ancestor", f"steps + {distance}")
        )
        distance, n_previous_pairs = 2 * distance, n_pairs
        closure, n_pairs, _ = materialize_with_stats(
            all_paths.groupBy("node", "ancestor").agg(F.min("steps").alias("steps"))
        )
    return closure.drop("steps")
