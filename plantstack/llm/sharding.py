"""Split documents into contiguous shards balanced by size in bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
)

from plantstack.llm import ordering
from plantstack.llm.corpus import row_hash, text_or_empty, unpack_row, pack_row
from plantstack.sources.scratch import checkpoint


def stored_size() -> Column:
    """Return the UTF-8 byte length of `text` plus one separator byte. A null text has size 1."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame, n_shards: int, size: Column | None = None
) -> DataFrame:
    """Split documents into equal-sized shards in `doc_id` order, adding `shard` and a consecutive 0-based `slot` in it.

    Uses a distributed prefix sum: each id range adds its local running total to the total of all preceding ranges.
    A document is assigned to the shard containing its midpoint, so a shard deviates from its target size by at most
    the largest document. Parallelism depends on the number of ranges, not shards. `size` defaults to `stored_size`
    and is clamped to a minimum of 1.

    Returns one row per input row. Null ids sort last, and ties on `doc_id` are broken by a hash of the row.
    A document larger than a shard can leave a shard empty. Existing `shard` or `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    size = greatest(stored_size() if size is None else size.cast("bigint"), lit(1))
    rows = docs.select(
        pack_row(), "doc_id", size.alias("size"), row_hash(docs).alias("tie")
    )
    rows = ordering.with_id_range(rows, col("tie"))

    range_totals = checkpoint(
        rows.groupBy("range_no").agg(
            F.sum("size").alias("size"), count("*").alias("n_rows")
        )
    )
    total_size = range_totals.agg(F.sum("size")).first()[0] or 1
    # Both broadcasts are bounded by configuration: one row per range here, and one row per shard below.
    offsets = broadcast(
        ordering.range_offsets(
            range_totals, {"size_before": col("size"), "rank": col("n_rows")}
        )
    )
    sum_cols = {"size_before": col("size"), "rank": lit(1)}
    shard_expr = f"(2 * CAST(size_before AS decimal(20)) + size) * {n_shards} div {2 * total_size}"
    ranked = ordering.with_prefix_sums(
        ordering.repartition_by_id_range(rows), offsets, sum_cols, ordering.ID_SORT_KEYS
    )
    ranked = ranked.withColumn("shard", expr(shard_expr).cast("int"))
    first_ranks = broadcast(
        ranked.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    sharded = ranked.join(first_ranks, "shard").withColumn(
        "slot", col("rank") - col("first_rank")
    )
    return unpack_row(sharded, "shard", "slot")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by `shard` and sorted by `slot`."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
