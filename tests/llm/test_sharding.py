import zlib
from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import concat_ws, lit, xxhash64

from plantstack.llm import ordering, queries, sharding
from plantstack.llm.corpus import read_corpus
from tests.llm.samples import DOCS_SCHEMA
from tests.support import (
    assert_same_rows,
    check_data_dirs,
    collect_rows,
    read_table_rows,
)


def test_shard_boundaries_follow_global_prefix_sum(spark, corpora):
    def check(data_dir):
        rows = sorted(
            queries.balanced_shards(spark, data_dir).collect(),
            key=lambda row: (row.shard, row.slot),
        )
        texts = [
            (doc["doc_id"], (doc["text"] or "").encode())
            for doc in read_table_rows(data_dir, "documents")
        ]
        assert Counter(row[:3] for row in rows) == Counter(
            (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
        )
        ids = [row.doc_id for row in rows]
        sizes = [row.size for row in rows]
        assert ids == sorted(ids, key=lambda doc_id: (doc_id is None, doc_id))
        midpoints = [end - size / 2 for end, size in zip(accumulate(sizes), sizes)]
        shard_counts = Counter(
            int(8 * midpoint // sum(sizes)) for midpoint in midpoints
        )
        assert [(row.shard, row.slot) for row in rows] == [
            (shard, slot) for shard, n in shard_counts.items() for slot in range(n)
        ]

    check_data_dirs(spark, corpora, check)


def test_sizes_and_checksums_are_computed_from_sharded_output(
    spark, awkward_corpus, monkeypatch
):
    def assign_and_corrupt(*args, original_fn=sharding.assign_shards):
        # Inject synthetic corruption for this test.
        return original_fn(*args).withColumn("text", concat_ws("", "text", lit("!")))

    monkeypatch.setattr(sharding, "assign_shards", assign_and_corrupt)
    texts = [
        f"{doc['text'] or ''}!".encode()
        for doc in read_table_rows(awkward_corpus, "documents")
    ]
    report_df = queries.balanced_shards(spark, awkward_corpus)
    assert_same_rows(
        report_df.select("size", "text_crc32"),
        [(len(text) + 1, zlib.crc32(text)) for text in texts],
    )


def test_written_shards_preserve_columns_regardless_of_input_partitioning(
    spark, awkward_corpus, tmp_path
):
    docs_df = read_corpus(spark, awkward_corpus)
    sharding.write_shards(docs_df, f"{tmp_path}/shards", 3)
    sharded_df = sharding.assign_shards(docs_df.repartition(5), 3)
    assert sharded_df.columns == [*docs_df.drop("shard").columns, "shard", "slot"]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").to(sharded_df.schema),
        collect_rows(sharded_df),
    )


def test_skewed_id_is_split_across_ordered_ranges(frame):
    docs_df = frame(DOCS_SCHEMA, [(7 if n % 4 else n, str(n)) for n in range(2000)])
    ranged_df = ordering.with_id_range(docs_df, xxhash64("text")).orderBy(
        *ordering.ID_SORT_KEYS
    )
    range_numbers = [row.range_no for row in ranged_df.collect()]
    assert (
        range_numbers == sorted(range_numbers)
        and max(Counter(range_numbers).values()) < 600
    )
