from collections import Counter
from random import Random

import corpus_pipeline
from plantstack.llm.corpus import SCHEMAS, read_corpus, materialize
from tests.llm.samples import replace_random_words, random_text, write_table
from tests.support import check_data_dirs


def test_each_stage_processes_previous_stage_output(spark, encode, tmp_path):
    rng = Random(0)
    clean_texts = {n: random_text(rng, 200, ["en", "de"][n % 2]) for n in range(30)}
    passage = random_text(rng, 51)
    prefixes = [random_text(rng, 100) for _ in range(2)]
    duplicates = {30: clean_texts[0], 32: replace_random_words(rng, clean_texts[2], 2)}
    texts = (
        clean_texts
        | duplicates
        | {
            34: f"{prefixes[0]}.{passage}",
            36: f"{prefixes[1]}!{passage}",
            38: "1234 5678",
            40: None,
        }
    )
    rows = [
        (n, text, ["en", "de"][n % 2], f"source {n % 3}", len(text or ""))
        for n, text in texts.items()
    ]
    data_dir = write_table(tmp_path, "documents", SCHEMAS["documents"], rows)

    results = [read_corpus(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)).rows)
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    language_filtered, deduped, repeats_removed, mixed, packed = (
        result.collect() for result in results[1:]
    )

    assert {row.doc_id for row in language_filtered} == set(texts) - {38, 40}
    assert {row.doc_id for row in deduped} == {*clean_texts, 34, 36}
    assert {row.doc_id: row.text for row in repeats_removed} == clean_texts | {
        34: f"{prefixes[0]}.",
        36: f"{prefixes[1]}!",
    }
    assert all(row.n_chars == len(row.text) for row in repeats_removed)
    assert set(mixed) < set(repeats_removed) and set(Counter(mixed).values()) == {1, 2}
    assert sum(chunk.length for chunk in packed) == sum(
        len(encode(row.text)) for row in mixed
    )
    assert Counter(chunk.doc_id for chunk in packed if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_edge_case_and_empty_tables(
    spark, awkward_corpus, empty_corpus
):
    def check(data_dir):
        assert corpus_pipeline.run(spark, data_dir).isEmpty() == (
            data_dir == empty_corpus
        )

    check_data_dirs(spark, [awkward_corpus, empty_corpus], check)
