"""Queries that run each operator on a full table in a data directory and return one row per document or chunk."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, crc32, expr, octet_length, sha2, size
from pyspark.sql.types import LongType

from plantstack.llm import (
    cross_polytope,
    html_text,
    imatch,
    jaccard,
    language,
    mixing,
    packing,
    sharding,
    suffixes,
)
from plantstack.llm.batches import lengths_to_offsets
from plantstack.llm.corpus import read_corpus, materialize, text_or_empty
from plantstack.llm.token_store import read_token_store, write_token_store
from plantstack.sources.scratch import new_scratch_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    doc_keys = ["source_no", "doc_no"]
    report_cols = ["doc_id", "size", "source_size", "target"]
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source")
    config = mixing.MixConfig()
    plan = materialize(mixing.plan_mix(docs, config)).rows
    mixed = mixing.apply_plan(docs, plan, config.seed, [*doc_keys, "shard", "position"])
    # Materialize with shard and position; otherwise the optimizer drops the shuffling, as the rows are only aggregated.
    samples = materialize(
        mixed.select(
            *doc_keys, "shard", "position", mixing.word_count().alias("n_words")
        )
    ).rows
    word_counts = samples.groupBy(*doc_keys).agg(F.sum("n_words").alias("taken"))
    planned_docs = plan.select(*doc_keys, *report_cols).distinct()
    return planned_docs.join(word_counts.hint("merge"), doc_keys, "left").selectExpr(
        *report_cols, "coalesce(taken, 0L) AS taken"
    )


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by bytes and cannot grow."""
    metric_cols = [
        sharding.stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    ]
    sharded = sharding.assign_shards(read_corpus(spark, data_dir), n_shards)
    return sharded.select("doc_id", *metric_cols, "shard", "slot").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at Jaccard similarity >= 0.8 over five-word shingles."""
    return jaccard.jaccard_join(read_corpus(spark, data_dir))


@arrow_udf(LongType())
def _ids_crc32(lists: pa.Array) -> pa.Array:
    ids = lists.flatten().to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)], pa.int64()
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, token count and checksum."""
    path = output_dir or new_scratch_path(spark)
    write_token_store(read_corpus(spark, data_dir), path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's connected component and degree, at cosine similarity >= 0.93 within its label."""
    return cross_polytope.cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's I-Match fingerprint, using a lexicon built from the full corpus."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return imatch.compute_fingerprints(docs, imatch.build_lexicon(docs))


def sequence_manifest(sequences: DataFrame) -> DataFrame:
    """Return each chunk's source, location and token checksum. `offset` is always 0, as a chunk fills its sequence."""
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as sequences of up to 4,096 tokens, then read them back and return their manifest."""
    path = output_dir or new_scratch_path(spark)
    packing.write_sequences(read_corpus(spark, data_dir), path)
    return sequence_manifest(packing.read_sequences(spark, path))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte windows, and a hash of the remaining bytes.

    `n_repeated_words` counts the words in repeated passages of over 50 words, including those too short to be removed.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return suffixes.find_repeats(docs, min_words=suffixes.MIN_WORDS).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
        ),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(suffixes.bytes_outside_spans(), 256).alias("kept_sha256"),
        expr(
            "aggregate(word_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_repeated_words"
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents and any with a null id from training."""
    held_out = "coalesce(crc32(string(doc_id)) % 5 = 0, true) AS held_out"
    docs = read_corpus(spark, data_dir).selectExpr("doc_id", "text", "lang", held_out)
    model = language.train_language_model(docs.filter("NOT held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    return html_text.extract_main_text(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    )
