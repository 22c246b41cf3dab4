"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

With one row per distinct text and one column per shingle, the incidence matrix times its transpose gives the overlap
of every pair of texts. Bounds derived from the set sizes prune most of that product up front:

1. A row that shares too few of its shingles with other rows cannot match any of them. A sample of the columns is
   enough to prove this for most rows; the remaining rows are then counted in full.
2. Columns that occur in only one row contribute nothing to the product. Rows of equal size that agree in all other
   columns, such as pages generated from one template, are collapsed and multiplied once.
3. Prefix filtering: two matching rows share one of their rarest shingles (Bayardo, Ma and Srikant, 2007). Rows are
   partitioned into blocks of bounded size, and a row is compared only with the blocks that its prefix overlaps.

Each remaining pair of blocks (a tile) is multiplied in one task. No match is missed, and row pairs are never
materialized as Spark rows. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    min_by,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from plantstack.llm import batches as arrays
from plantstack.llm.corpus import (
    Materializer,
    materialize,
    text_digest,
    text_or_empty,
    unpack_row,
    pack_row,
    workspace,
)
from plantstack.llm.links import (
    TILE_SUMMARY_SCHEMA,
    build_duplicate_clusters,
    summarize_tile,
)
from plantstack.operators.lookups import join_lookup
from plantstack.sources.scratch import MaterializedFrame

# Columns multiplied per chunk, and how many times cheaper one cell of a dense product is than one sparse addition.
_COLUMNS_PER_CHUNK = 512
_DENSE_SPEEDUP = 512

_IDENTICAL_SET_KEYS = ("family", "pattern")


@dataclass(frozen=True)
class JaccardConfig:
    """Two texts are linked if their sets of `n_words`-word shingles have a Jaccard similarity of at least `percent`.

    The other fields affect only performance. `screen_share` is the fraction of columns sampled to prefilter rows; it
    only pays off well above `1 - percent / 100`. Blocks are limited to roughly `block_rows` rows or `block_entries`
    shingles.
    """

    n_words: int = 5
    percent: int = 80
    screen_share: float = 0.3
    block_rows: int = 1024
    block_entries: int = 2**18

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("n_words must be positive, and percent from 1 to 100")

    def least_overlap(self) -> Column:
        """Return the minimum overlap that a set of size `n_shingles` needs with another set to match it."""
        return expr(f"(n_shingles * {self.percent} + 99) div 100")


def _shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as parallel arrays of text indices and unsigned hashes."""
    data, text_starts = arrays.concat_text_bytes(pc.ascii_lower(texts))
    starts, lengths = arrays.word_spans(data)
    word_counts = np.diff(np.searchsorted(starts, text_starts))

    # Zero padding after each text keeps shingles from spanning two texts and completes the shingle of a short text.
    word_hashes = np.zeros(len(starts) + n_words * len(texts), np.uint64)
    padding_before = n_words * np.repeat(np.arange(len(texts)), word_counts)
    word_hashes[np.arange(len(starts)) + padding_before] = arrays.hash_segments(
        data, starts, lengths
    )
    hashes = word_hashes[: len(word_hashes) - n_words]
    for offset in range(1, n_words):
        hashes = arrays.splitmix64(hashes) + word_hashes[offset : offset + len(hashes)]

    shingle_counts = np.maximum(word_counts - n_words + 1, np.minimum(word_counts, 1))
    text_idx, offset = arrays.segment_indices(shingle_counts)
    hashes = hashes[arrays.lengths_to_offsets(word_counts + n_words)[text_idx] + offset]
    for start, stop in pairwise(arrays.lengths_to_offsets(shingle_counts).tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (offset[1:] == 0)
    return text_idx[is_first], hashes[is_first]


def with_shingles(texts: DataFrame, n_words: int, fraction: float = 1.0) -> DataFrame:
    """Replace the non-null `text` with `n_shingles` and the `shingles` in the lowest `fraction` of the hash space.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `n_words` words has one
    shingle, and a text with no words has none.
    """
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            text_idx, hashes = _shingle_hashes(batch["text"], n_words)
            sampled = hashes <= max_hash
            bounds = np.arange(batch.num_rows + 1)
            sizes = pa.array(np.diff(np.searchsorted(text_idx, bounds)))
            sets = arrays.list_array(
                np.searchsorted(text_idx[sampled], bounds),
                hashes[sampled].view(np.int64),
            )
            yield batch.append_column("n_shingles", sizes).append_column(
                "shingles", sets
            ).drop_columns("text")

    template = texts.drop("text").selectExpr(
        "*", "bigint(NULL) n_shingles", "CAST(NULL AS array<bigint>) shingles"
    )
    return texts.mapInArrow(shingle_batches, template.schema)


def _prefilter_candidates(sketches: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return the distinct texts that have exact duplicates or `may_link` to another text.

    `may_link` is true if too few of a text's sampled shingles are unique to it to rule out a match.
    """
    by_text = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    min_node = F.min("node").alias("node")
    singleton_counts = (
        by_text.agg(min_node, first("shingles").alias("shingles"))
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(min_node, count("*").alias("n_rows"))
        .filter("n_rows = 1")
        .groupBy("node")
        .agg(count("*").alias("n_alone"))
    )
    return (
        by_text.agg(
            min_node, count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
        .join(singleton_counts, "node", "left")
        .withColumn(
            "may_link",
            expr("n_shingles - coalesce(n_alone, 0)") >= config.least_overlap(),
        )
        .filter("may_link OR copies > 1")
        .select("digest", "node", "copies", "first_id", "may_link")
    )


def _build_matrix_rows(
    sets: DataFrame, config: JaccardConfig, materializer: Materializer
) -> DataFrame:
    """Return the rows with enough shared `shingles` to match, with those sorted rarest first and their prefix length.

    `family` is the minimum hash from the last prefix shingle onward, which near duplicates usually have in common.
    Rows with the same size and the same shared shingles also have the same `pattern`.
    """
    entries = sets.select("node", explode("shingles").alias("shingle"))
    shared_shingles = materializer(
        entries.groupBy("shingle").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    return (
        join_lookup(entries, shared_shingles, ["shingle"], "n_rows")
        .groupBy("node")
        .agg(
            expr(
                "sort_array(collect_list(struct(n_rows, shingle))).shingle AS shingles"
            )
        )
        .join(sets.drop("shingles"), "node")
        .withColumn(
            "n_prefix", (size("shingles") - config.least_overlap() + 1).cast("int")
        )
        .filter("n_prefix > 0")
        .withColumn(
            "family", expr("array_min(slice(shingles, n_prefix, size(shingles)))")
        )
        .withColumn("pattern", xxhash64("shingles", "n_shingles"))
    )


def _collapse_identical_sets(rows: DataFrame) -> DataFrame:
    """Collapse rows with the same size and shared shingles into one representative, summing their `copies`."""
    common_cols = [
        first(name).alias(name) for name in ("shingles", "n_shingles", "n_prefix")
    ]
    aggregates = [
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
        count("*").alias("n_twins"),
    ]
    return rows.groupBy(*_IDENTICAL_SET_KEYS).agg(*common_cols, *aggregates)


def _expand_identical_set_links(
    rows: DataFrame, collapsed: DataFrame, summaries: DataFrame, percent: int
) -> DataFrame:
    """Return extra summaries that give each collapsed row its representative's links and those within its group."""
    mutual_expr = f"(100 + {percent}) * bigint(size(shingles)) >= {percent} * 2 * n_shingles AS link_mutually"
    groups = (
        collapsed.filter("n_twins > 1")
        .selectExpr(
            *_IDENTICAL_SET_KEYS, "n_twins", "node", "copies AS all_copies", mutual_expr
        )
        .join(
            summaries.groupBy("node").agg(F.sum("n_links").alias("n_found")),
            "node",
            "left",
        )
        .fillna({"n_found": 0})
        .withColumnRenamed("node", "root")
        .filter("link_mutually OR n_found > 0")
    )
    n_links_expr = "IF(node = root, 0, n_found) + IF(link_mutually, all_copies - copies, 0) AS n_links"
    return join_lookup(rows, groups, _IDENTICAL_SET_KEYS, "n_twins").selectExpr(
        "node", "root", n_links_expr
    )


def _assign_rows_to_tiles(
    rows: DataFrame, config: JaccardConfig, materializer: Materializer
) -> DataFrame:
    """Replicate each row for every block that its prefix overlaps, keyed by the block pair (`low`, `high`)."""
    load_factor = f"greatest(count(*) / {config.block_rows}, sum(n_shingles) / {config.block_entries})"
    families = rows.groupBy("family").agg(
        expr(f"ceil({load_factor}) AS n_blocks"), count("*").alias("n_members")
    )
    rows = join_lookup(
        rows, families.filter("n_blocks > 1"), ["family"], "n_members", "left"
    )
    rows = rows.withColumn(
        "block", expr("xxhash64(family, pmod(xxhash64(node), n_blocks))")
    )

    prefixes = rows.selectExpr(
        "node", "block", "explode(slice(shingles, 1, n_prefix)) AS shingle"
    )
    blocks = expr("sort_array(collect_set(block)) AS blocks")
    inverted_index = prefixes.groupBy("shingle").agg(blocks, count("*").alias("n_rows"))
    candidate_blocks = (
        join_lookup(
            prefixes.drop("block"),
            materializer(inverted_index.filter("n_rows > 1")),
            ["shingle"],
            "n_rows",
        )
        .groupBy("node")
        .agg(expr("array_distinct(flatten(collect_set(blocks))) AS partners"))
    )
    tile_exprs = [
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block <= partner AS is_left",
    ]
    return (
        rows.join(candidate_blocks, "node")
        .withColumn("partner", explode("partners"))
        .selectExpr(*tile_exprs, "node", "copies", "n_shingles", "shingles")
    )


def _to_dense_matrix(
    entries: np.ndarray, column_map: np.ndarray, n_rows: int
) -> np.ndarray:
    matrix = np.zeros((n_rows, column_map[-1] + 1), np.float32)
    matrix[entries[0], column_map[entries[1]]] = 1
    return matrix


def _accumulate_product(
    overlaps: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Add the product of two column chunks to `overlaps` in place.

    Each chunk is in COO format: a 2 x N array of row indices and column indices, sorted by column.
    """
    n_left, n_right = (
        np.bincount(side[1], minlength=_COLUMNS_PER_CHUNK) for side in (left, right)
    )
    is_dense = n_left * n_right * _DENSE_SPEEDUP > overlaps.size
    col_map = np.cumsum(is_dense) - 1
    a, b = (
        _to_dense_matrix(side[:, is_dense[side[1]]], col_map, n)
        for side, n in zip((left, right), overlaps.shape)
    )
    overlaps += (a @ b.T).astype(overlaps.dtype)

    left_rows, columns = left[:, ~is_dense[left[1]]]
    entry_idx, offset = arrays.segment_indices(n_right[columns])
    right_rows = right[0][
        arrays.lengths_to_offsets(n_right)[columns[entry_idx]] + offset
    ]
    np.add.at(
        overlaps.reshape(-1),
        left_rows[entry_idx] * overlaps.shape[1] + right_rows,
        np.int32(1),
    )


def overlap_counts(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of every set in `left` with every set in `right`."""
    values = [pc.list_flatten(side).to_numpy() for side in (left, right)]
    distinct, columns = np.unique(np.concatenate(values), return_inverse=True)
    chunk_bounds = np.arange(_COLUMNS_PER_CHUNK, len(distinct), _COLUMNS_PER_CHUNK)
    chunks = []
    for side, side_columns in zip((left, right), np.split(columns, [len(values[0])])):
        order = np.argsort(side_columns)
        rows = np.repeat(np.arange(len(side)), pc.list_value_length(side).to_numpy())
        entries = np.stack([rows[order], side_columns[order] % _COLUMNS_PER_CHUNK])
        chunks.append(
            np.split(
                entries, np.searchsorted(side_columns[order], chunk_bounds), axis=1
            )
        )
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for left_chunk, right_chunk in zip(*chunks):
        _accumulate_product(overlaps, left_chunk, right_chunk)
    return overlaps


def _verify_tiles(tile_rows: DataFrame, percent: int) -> DataFrame:
    def verify_tile(block_pair: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        on_diagonal = block_pair[0] == block_pair[1]
        left = tile if on_diagonal else tile.filter(tile["is_left"])
        right = tile if on_diagonal else tile.filter(pc.invert(tile["is_left"]))
        margins = overlap_counts(left["shingles"], right["shingles"]) * np.int64(
            100 + percent
        )
        margins -= percent * left["n_shingles"].to_numpy()[:, None]
        adjacency = margins >= percent * right["n_shingles"].to_numpy()
        return summarize_tile(
            left, right, np.triu(adjacency, 1) if on_diagonal else adjacency
        )

    return tile_rows.groupBy("low", "high").applyInArrow(
        verify_tile, TILE_SUMMARY_SCHEMA
    )


def _cluster_documents(
    docs: DataFrame, config: JaccardConfig, materializer: Materializer
) -> tuple[DataFrame, MaterializedFrame]:
    """Return the `doc_id`, `digest` and `n_shingles` of every document, and the duplicate clusters of their texts."""
    texts = docs.select("doc_id", text_digest(), text_or_empty())
    sketches = with_shingles(texts, config.n_words, config.screen_share)
    # Materialize the node ids before they are used, so that a retry cannot change them.
    sketches = materializer(
        sketches.withColumn("node", monotonically_increasing_id())
    ).rows
    nodes = materializer(_prefilter_candidates(sketches, config))

    candidates = (
        join_lookup(texts.drop("doc_id"), nodes, ["digest"], "copies")
        .filter("may_link")
        .dropDuplicates(["node"])
    )
    sets = materializer(
        with_shingles(candidates.select("node", "copies", "text"), config.n_words)
    ).rows
    rows = materializer(_build_matrix_rows(sets, config, materializer)).rows
    collapsed = materializer(_collapse_identical_sets(rows)).rows
    summaries = materializer(
        _verify_tiles(
            _assign_rows_to_tiles(collapsed, config, materializer), config.percent
        )
    ).rows
    summaries = summaries.union(
        _expand_identical_set_links(rows, collapsed, summaries, config.percent)
    )
    return sketches.select("doc_id", "digest", "n_shingles"), build_duplicate_clusters(
        nodes.rows, summaries
    )


def jaccard_join(docs: DataFrame, config: JaccardConfig = JaccardConfig()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for every document.

    `component_id` is the minimum id in the document's connected component, including its own, and `n_links` counts the
    other documents it links to directly. A text that is null or has no words has no shingles and no links. Every input
    row produces one output row; repeated rows count as exact duplicates, and ids do not affect matching. A null id is
    the minimum only if the cluster has no other id. Other columns are ignored, and empty input returns no rows.
    """
    label_exprs = [
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    ]
    with workspace(docs.sparkSession) as materializer:
        members, clusters = _cluster_documents(docs, config, materializer)
        labelled = join_lookup(members, clusters, ["digest"], "copies", "left")
        return materialize(
            labelled.selectExpr("doc_id", "n_shingles", *label_exprs)
        ).rows


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` cluster, one with the minimum id, with all its columns unchanged."""
    with workspace(docs.sparkSession) as materializer:
        _, clusters = _cluster_documents(docs, config, materializer)
    rows = join_lookup(
        docs.select(pack_row(), "doc_id", text_digest()),
        clusters,
        ["digest"],
        "copies",
        "left",
    )
    representatives = rows.filter("leads AND doc_id <=> first_id").groupBy("digest")
    deduplicated = representatives.agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unpack_row(
        rows.filter("leads IS NULL").select("row").union(deduplicated.select("row"))
    )
