import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, expr, lit

from plantstack.llm import mixing, queries
from plantstack.llm.corpus import read_corpus
from tests.llm.samples import split_words
from tests.support import check_data_dirs, collect_rows, read_table_rows


def _expected_targets(sizes, weights=(5, 2, 1)):
    """Compute per-source targets by iteratively capping sources and redistributing the remaining budget."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[n % len(weights)] for n, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped:
            return {
                source: float(target) for source, target in (targets | shares).items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def test_each_source_is_within_half_a_document_of_target(spark, corpora):
    def check(data_dir):
        docs = read_table_rows(data_dir, "documents")
        mix_rows = queries.source_mix(spark, data_dir).collect()
        sizes = Counter()
        for doc in docs:
            sizes[doc["source"]] += len(split_words(doc["text"]))
        expected = Counter(
            (doc["doc_id"], len(split_words(doc["text"])), sizes[doc["source"]])
            for doc in docs
        )
        assert Counter(row[:3] for row in mix_rows) == expected
        assert all(row.taken in (0, row.size, 2 * row.size) for row in mix_rows)
        for source, target in _expected_targets(sizes).items():
            source_rows = [row for row in mix_rows if row.source_size == sizes[source]]
            assert [row.target for row in source_rows] == pytest.approx(
                [target] * len(source_rows)
            )
            assert (
                abs(sum(row.taken for row in source_rows) - target)
                <= max(row.size for row in source_rows) / 2
            )

    check_data_dirs(spark, corpora, check)


def test_reported_word_counts_are_computed_from_mixed_output(
    spark, awkward_corpus, monkeypatch
):
    def apply_and_corrupt(*args, original_fn=mixing.apply_plan):
        # Inject synthetic corruption for this test.
        return original_fn(*args).withColumn("text", concat("text", lit(" more")))

    monkeypatch.setattr(mixing, "apply_plan", apply_and_corrupt)
    mixed_counts = Counter()
    reported_counts = Counter()
    for row in mixing.mix_sources(
        read_corpus(spark, awkward_corpus).select("doc_id", "text", "source")
    ).collect():
        mixed_counts[row.doc_id] += len(split_words(row.text))
    for row in queries.source_mix(spark, awkward_corpus).collect():
        reported_counts[row.doc_id] += row.taken
    assert reported_counts == mixed_counts


def test_named_weights_exclude_unlisted_sources(frame):
    sources_df = frame(
        "source string, source_size bigint",
        [("a", 100), ("b", 900), ("c", 500), ("d", 0), (None, 500)],
    )
    config = mixing.MixConfig({"a": 6, "b": 3, "d": 9, None: 1}, total_share=0.5)
    targets = dict(
        mixing.compute_source_targets(sources_df, config)
        .select("source", "target")
        .collect()
    )
    assert targets == {"a": 200, "b": 600, "c": 0, "d": 0, None: 200}


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, n_draws, n_trials = [5, 3, 2], 4, 20_000
    sample_col = mixing.sample_multivariate_hypergeometric(
        expr("array(5L, 3L, 2L)"), expr("4L"), col("id")
    )
    observed = {
        tuple(outcome): frequency
        for outcome, frequency in spark.range(n_trials)
        .groupBy(sample_col)
        .count()
        .collect()
    }
    assert len(observed) == 11
    for outcome, frequency in observed.items():
        probability = math.prod(map(math.comb, counts, outcome)) / math.comb(
            sum(counts), n_draws
        )
        assert sum(outcome) == n_draws and abs(
            frequency - n_trials * probability
        ) < 4 * math.sqrt(n_trials * probability)


def test_large_samples_have_expected_mean_and_stddev(spark):
    sample_col = mixing.sample_hypergeometric(
        *map(expr, ("3000000L", "1000000L", "1500000L", "id"))
    )
    mean, stddev = (
        spark.range(400)
        .select(sample_col.alias("n"))
        .agg(avg("n"), F.stddev("n"))
        .first()
    )
    assert mean == pytest.approx(500_000, abs=80) and stddev == pytest.approx(
        408, rel=0.15
    )


def test_assigns_each_block_once_to_balanced_well_mixed_shards(frame):
    quotas = {0: 7000, 1: 0, 2: 2999, 3: 1}
    assignments = collect_rows(
        mixing.assign_blocks_to_shards(
            frame("source_no int, quota bigint", list(quotas.items())), n_shards=77
        )
    )
    assert sorted(row[:2] for row in assignments) == [
        (source, n) for source, quota in quotas.items() for n in range(quota)
    ]
    assert Counter(Counter(shard for *_, shard in assignments).values()) == {
        130: 67,
        129: 10,
    }
    largest_source_counts = Counter(
        shard for source, _, shard in assignments if source == 0
    ).values()
    assert (
        70 < min(largest_source_counts) < 88 and 94 < max(largest_source_counts) < 112
    )


def test_mix_upsamples_whole_rows_and_is_independent_of_partitioning(
    spark, awkward_corpus, plan_of
):
    docs_df = read_corpus(spark, awkward_corpus)
    config = mixing.MixConfig(block_words=50, min_shards=3)
    mixed_df = mixing.mix_sources(docs_df, config)
    assert mixed_df.columns == [
        *docs_df.drop("epoch", "shard").columns,
        "epoch",
        "shard",
        "position",
    ]
    assert not re.search("Python|Arrow|Pandas", plan_of(mixed_df))
    rows = mixed_df.collect()
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert {(row.doc_id, row.text, row.key) for row in rows} <= set(
        collect_rows(docs_df.select("doc_id", "text", "key"))
    )
    no_placement_df = mixing.mix_sources(docs_df, config, placement=())
    assert [row.doc_id for row in no_placement_df.collect()] == [
        row.doc_id for row in rows
    ]
    plan_df = (
        mixing.plan_mix(docs_df.repartition(3), config)
        .where("shard IS NOT NULL")
        .select("doc_id", "epoch", "shard")
    )
    assert Counter((row.doc_id, row.epoch, row.shard) for row in rows) == Counter(
        collect_rows(plan_df)
    )
