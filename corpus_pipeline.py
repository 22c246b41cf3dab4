"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the last preserve
their input columns. Each stage's output is materialized as Parquet before the next stage reads it, so losing an
executor only recomputes the current stage. Nulls, duplicate rows and extra columns are handled as documented by each
operator, and every stage accepts an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length

from plantstack.llm import jaccard, language, mixing, packing, suffixes
from plantstack.llm.corpus import SMALL_ARROW_BATCH_CONF, read_corpus, materialize
from plantstack.llm.queries import sequence_manifest
from plantstack.session import build_session
from plantstack.sources.outputs import resolve_output_folder

# Approximate lower bound on the size of a 50-word passage.
REPEATED_PASSAGE_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident language match, using a model trained on all labelled documents.

    If no document is labelled, none has a confident match. The Python step runs lazily, when the result is written,
    so the small Arrow batch size is left set on the session.
    """
    spark.conf.set(*SMALL_ARROW_BATCH_CONF)
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages, recompute `n_chars`, and drop documents that end up blank."""
    deduplicated_df = suffixes.remove_repeats(docs, REPEATED_PASSAGE_BYTES)
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint")).filter(
        col("text").rlike(r"(?U)\S")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents into shuffled shards using the default mixing recipe, preserving their ids."""
    return mixing.mix_sources(docs, placement=())


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write packed sequences and return their manifest. Defaults to a new directory under the shared one."""
    path = resolve_output_folder(spark, output_dir).path
    packing.write_sequences(docs, path)
    return sequence_manifest(packing.read_sequences(spark, path))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the manifest of the written sequences."""
    docs = read_corpus(spark, sf_dir)
    *preprocessing_stages, (_, packing_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return packing_stage(spark, docs, sf_dir, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    manifest_df = run(build_session("corpus pipeline"), args.data_dir, args.output_dir)
    manifest_df.groupBy("length").agg(count("*").alias("n_sequences")).orderBy(
        "length"
    ).show()


if __name__ == "__main__":
    main()
