"""Mix data sources to target weights, using only native Spark expressions.

Each source's documents are put in a pseudo-random order and repeated over epochs until its target is reached. The
resulting word stream is split into fixed-size blocks, and the block count is the source's quota. A binary tree
allocates the quotas to the output shards by multivariate hypergeometric sampling, so that each shard's composition is
distributed as if all blocks had been shuffled globally (Sanders et al., "Efficient Parallel Random Sampling", 2018).
All randomness is derived from hashes, so reruns and retries are deterministic.

Documents and blocks are distributed across the cluster. The list of sources is not: each tree node stores it in a
single row, which scales to roughly ten thousand sources.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from plantstack.functions.columns import typed_literal
from plantstack.llm import ordering
from plantstack.llm.corpus import (
    row_hash,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from plantstack.operators.lookups import broadcast_if_small, join_lookup

# A prime larger than any quota, so that multiplying by it modulo the quota permutes a source's blocks.
_PERMUTING_PRIME = 9_223_372_036_854_775_783

# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_SHUFFLE = 6


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` maps sources to weights, and unlisted sources get weight 0. If it is a sequence, it is cycled over the
    sources in code point order, nulls last. The total budget is `total_share` times the corpus word count. No source
    is read more than `max_epochs` times; any shortfall is redistributed to the others by weight. The shard count is
    chosen to keep shards below roughly `shard_words` words, and is at least `min_shards`.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    total_share: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 4096
    shard_words: int = 2**24
    min_shards: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0:
            raise ValueError("A recipe needs weights, none of them negative")
        if (
            min(
                self.total_share,
                self.max_epochs,
                self.block_words,
                self.shard_words,
                self.min_shards,
            )
            <= 0
        ):
            raise ValueError(
                "The shares, epochs and sizes of a recipe must be positive"
            )


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. A null text counts as 0."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            typed_literal(list(weights), "array<double>"),
            col("source_no") % len(weights),
        )
    lookup = typed_literal(
        {name: weight for name, weight in weights.items() if name is not None},
        "map<string,double>",
    )
    weight_or_zero = coalesce(try_element_at(lookup, col("source")), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        weight_or_zero
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_no`, `target` (words) and `quota` (blocks), given one row per `source` with its `source_size`.

    Uses water-filling: sources reach their cap in order of cap per unit weight. If all sources before a given one are
    capped, the rest split the remaining budget; the highest such share per unit weight is the level at which
    redistribution converges.
    """
    all_rows = Window.partitionBy()
    order = [try_divide("cap", "weight").asc_nulls_last(), "source_no"]
    suffix_window = Window.orderBy(*order).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    remaining = F.sum("source_size").over(all_rows) * float(
        config.total_share
    ) - ordering.exclusive_prefix_sum("cap", order)
    water_level = coalesce(F.max("share").over(all_rows), lit(0.0))
    return (
        sources.withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumns(
            {
                "weight": _source_weight(config.weights),
                "cap": col("source_size") * float(config.max_epochs),
            }
        )
        .withColumn("share", try_divide(remaining, F.sum("weight").over(suffix_window)))
        .withColumn("target", least("cap", col("weight") * water_level))
        .withColumn("quota", ceil(col("target") / config.block_words))
        .drop("cap", "share")
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the `successes` are among `draws` items taken from `population` without replacement.

    Iterates over the outcomes, weighting each by its probability ratio to the previous one, and selects one by
    reservoir sampling. Outcomes more than ten standard deviations from the mean are skipped, as their probability is
    below double precision.
    """
    fraction = draws / population
    half_width = (
        10 * sqrt(successes * fraction * (1 - fraction) * (1 - successes / population))
        + 20
    )
    lower = greatest(
        lit(0), draws + successes - population, floor(successes * fraction - half_width)
    )
    upper = least(successes, draws, ceil(successes * fraction + half_width))

    def update_reservoir(state: Column, k: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(seed, k), 11) / 2.0**53
        total = state["total"] + state["weight"]
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        selected = when(uniform * total < state["weight"], k).otherwise(state["pick"])
        return struct(
            (state["weight"] * pmf_ratio).alias("weight"),
            total.alias("total"),
            selected.alias("pick"),
        )

    initial_state = struct(
        lit(1.0).alias("weight"), lit(0.0).alias("total"), lower.alias("pick")
    )
    return aggregate(sequence(lower, upper), initial_state, update_reservoir)["pick"]


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of `draws` items fall in each category, using one conditional draw per category.

    `counts` holds the category sizes, which must be positive.
    """

    def make_state(population: Column, n_left: Column, samples: Column) -> Column:
        return struct(
            population.alias("population"),
            n_left.alias("wanted"),
            samples.alias("picks"),
        )

    def sample_category(state: Column, count: Column) -> Column:
        population = state["population"]
        n_left = state["wanted"]
        samples = state["picks"]
        sample = array(
            sample_hypergeometric(population, count, n_left, xxhash64(seed, population))
        )
        return transform(
            sample,
            lambda n: make_state(
                population - count, n_left - n, concat(samples, array(n))
            ),
        )[0]

    population = aggregate(
        counts, lit(0).cast("bigint"), lambda total, count: total + count
    )
    return aggregate(
        counts,
        make_state(population, draws, array().cast("array<bigint>")),
        sample_category,
    )["picks"]


def assign_blocks_to_shards(
    quotas: DataFrame, n_shards: int, seed: int = 0
) -> DataFrame:
    """Assign a `shard` to every `block` below the `quota` of each `source_no`. Shard sizes differ by at most one block.

    Each tree node covers the shards from `low` to `high` and holds a contiguous run of each source's draw indices. Its
    left child takes the head of each run and its right child the tail. Runs are therefore disjoint, and a per-source
    permutation maps the draw indices to blocks.
    """
    run_expr = "struct(source_no, quota, 0L AS first, quota AS n)"
    nodes = (
        quotas.filter("quota > 0")
        .selectExpr(
            f"sort_array(collect_list({run_expr})) AS runs",
            "CAST(sum(quota) AS decimal(20)) AS n_blocks",
        )
        .withColumns({"low": lit(0), "high": lit(n_shards)})
    )
    left_capacity = expr(
        f"n_blocks * middle div {n_shards} - n_blocks * low div {n_shards}"
    )
    to_left = sample_multivariate_hypergeometric(
        col("runs.n"), left_capacity, xxhash64(lit(seed), "low", "high")
    )

    def child_expr(low: str, high: str, first: str, n: str) -> str:
        runs = f"zip_with(runs, to_left, (r, k) -> struct(r.source_no, r.quota, {first} AS first, {n} AS n))"
        return f"struct({low} AS low, {high} AS high, filter({runs}, r -> r.n > 0) AS runs)"

    children = f"{child_expr('low', 'middle', 'r.first', 'k')}, {child_expr('middle', 'high', 'r.first + k', 'r.n - k')}"
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("middle", shiftright(col("low") + col("high"), 1))
            .withColumn("to_left", explode_outer(array(to_left)))
            .selectExpr(
                "n_blocks",
                f"inline_outer(filter(array({children}), node -> size(node.runs) > 0))",
            )
        )
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                ordering.shuffle_partitions(quotas.sparkSession), "low"
            )

    permuted = f"pmod(CAST(draw AS decimal(18)) * {_PERMUTING_PRIME} + xxhash64({seed}, source_no), quota)"
    return (
        nodes.selectExpr("low AS shard", "inline(runs)")
        .selectExpr(
            "shard",
            "source_no",
            "quota",
            "explode(sequence(first, first + n - 1)) AS draw",
        )
        .selectExpr("source_no", f"CAST({permuted} AS bigint) AS block", "shard")
    )


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its 0-based `epoch` and its `shard`.

    No text is shuffled. A document that is never sampled has one row, with null `epoch` and `shard`. All rows have
    `doc_id`, `row_hash`, `size` in words, their source's `source_no`, `source_size` and `target`, and `doc_no`, which
    is unique within the source.

    Documents are sampled whole, as long as their midpoint falls before the target, so a source misses its target by at
    most half a document. A null source is treated as a source of its own. Documents with no words, including null
    texts, are never sampled. Duplicate rows and rows with null or equal ids are all treated as separate documents.
    Empty input returns no rows.
    """
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("key")
    sizes = materialize(
        docs.select(
            "doc_id",
            row_hash(docs).alias("row_hash"),
            join_key,
            word_count().alias("size"),
        )
    )
    sources = sizes.rows.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    targets = materialize(
        compute_source_targets(sources.withColumn("source", col("key.source")), config)
    )
    n_blocks = targets.rows.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(
        config.min_shards, math.ceil(n_blocks * config.block_words / config.shard_words)
    )
    blocks = materialize(assign_blocks_to_shards(targets.rows, n_shards, config.seed))

    # Range-partition each source's random order in proportion to its row count, so large sources span many tasks.
    n_ranges = ceil(
        col("n_docs")
        / max(sizes.n_rows, 1)
        * 8
        * ordering.shuffle_partitions(docs.sparkSession)
    )
    rows = (
        join_lookup(sizes.rows, targets, ["key"], "n_docs")
        .withColumn(
            "turn",
            shiftrightunsigned(xxhash64(lit(config.seed), "row_hash"), 11) / 2.0**53,
        )
        .withColumn("range_no", floor(col("turn") * n_ranges))
    )
    sums = {"words_before": col("size"), "doc_no": lit(1)}
    offsets = ordering.range_offsets(rows, sums, by=["source_no"])
    rows = ordering.with_prefix_sums(
        rows, offsets, sums, ["turn", "doc_id", "row_hash"], by=["source_no"]
    )

    def word_offset(epoch: Column) -> Column:
        return epoch * col("source_size") + col("words_before")

    def is_sampled(epoch: Column) -> Column:
        return (col("size") > 0) & (
            word_offset(epoch) + col("size") / 2 < col("target")
        )

    epochs = F.filter(
        sequence(lit(0), lit(math.ceil(config.max_epochs) - 1)), is_sampled
    )
    return (
        rows.withColumn("epoch", explode_outer(epochs))
        # Give unsampled documents negative blocks that match nothing; a shared null join key would skew one task.
        .withColumn(
            "block",
            coalesce(
                floor(word_offset(col("epoch")) / config.block_words),
                -1 - col("doc_no"),
            ),
        )
        .join(broadcast_if_small(blocks), ["source_no", "block"], "left")
        .select(
            "doc_id",
            "row_hash",
            "size",
            "source_no",
            "source_size",
            "target",
            "doc_no",
            "epoch",
            "shard",
        )
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    placement: Sequence[str] = ("epoch", "shard", "position"),
) -> DataFrame:
    """Return each document as often as `plan_mix` samples it, partitioned by shard and randomly ordered within each.

    `placement` lists the columns to add, out of `epoch`, `shard` and `position` (0-based within the shard). They
    replace input columns of the same name.
    """
    return apply_plan(docs, plan_mix(docs, config), config.seed, placement)


def apply_plan(
    docs: DataFrame, plan: DataFrame, seed: int, placement: Sequence[str]
) -> DataFrame:
    """Like `mix_sources`, but using an existing `plan_mix` result for the same documents.

    `placement` may also include the plan's `source_no` and `doc_no`.
    """
    join_keys = ["id_hash", "row_hash"]
    occurrence_keys = ["source_no", "doc_no", "epoch"]
    id_hash = xxhash64("doc_id").alias("id_hash")
    sampled = plan.filter("shard IS NOT NULL").select(
        id_hash, "row_hash", *occurrence_keys, "shard"
    )
    rows = docs.select(
        pack_row(), id_hash, row_hash(docs).alias("row_hash")
    ).dropDuplicates(join_keys)
    shuffled = (
        rows.join(sampled.hint("merge"), join_keys)
        .withColumn("lot", xxhash64(lit(seed), *occurrence_keys))
        .repartition("shard")
        .sortWithinPartitions("shard", "lot", *occurrence_keys)
    )
    position = (
        row_number().over(Window.partitionBy("shard").orderBy("lot", *occurrence_keys))
        - 1
    )
    return unpack_row(shuffled.withColumn("position", position), *placement)
