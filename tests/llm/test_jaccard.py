from random import Random

import duckdb
import pyarrow as pa
import pytest

from plantstack.llm import jaccard, queries, queries_sql
from plantstack.llm.corpus import read_corpus
from tests.llm.brute_force import connected_components
from tests.llm.samples import (
    DOCS_SCHEMA,
    replace_random_words,
    random_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    assert_job_matches_reference,
    collect_rows,
    read_table_rows,
)


def _expected_clusters(docs, n_words=5, percent=80):
    doc_words = [
        tuple(word.encode().lower() for word in split_words(doc["text"]))
        for doc in docs
    ]
    shingle_sets = [
        {words[n : n + n_words] for n in range(max(len(words) - n_words, 0) + 1)} - {()}
        for words in doc_words
    ]

    def is_similar(a, b):
        return shingle_sets[a] and 100 * (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)

    ids = [doc["doc_id"] for doc in docs]
    return [
        (doc_id, len(shingles), *membership)
        for doc_id, shingles, membership in zip(
            ids, shingle_sets, connected_components(ids, is_similar)
        )
    ]


def test_clusters_match_brute_force(spark, awkward_corpus, empty_corpus):
    assert_job_matches_reference(
        spark,
        [awkward_corpus, empty_corpus],
        queries.near_duplicate_classes,
        _expected_clusters,
        "documents",
    )


def test_clusters_match_sql(spark, sample_dir):
    documents = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    expected = documents.query(
        "documents", queries_sql.NEAR_DUPLICATE_CLASSES
    ).fetchall()
    assert_same_rows(queries.near_duplicate_classes(spark, sample_dir), expected)


@pytest.mark.parametrize(("n_words", "percent"), [(5, 80), (2, 50)])
def test_join_handles_dense_clusters_chains_and_borderline_pairs_across_blocks(
    frame, n_words, percent
):
    rng = Random(1)
    base_text = random_text(rng, 150)
    passage = random_text(rng, 100)
    numbered_words = [f"w{n}" for n in range(55)]
    texts = [replace_random_words(rng, base_text, n % 5) for n in range(200)] + [
        base_text.upper()
    ]
    texts += [f"{passage} {random_text(rng, n)}" for n in range(40)]
    texts += [" ".join(numbered_words[:n]) for n in (44, 54, 55)] + [
        "a b",
        "a  b",
        "b a",
        "a b c d e",
        "a b c d e f",
    ]
    # Variants of a template that match each other, are connected only through the template, or match no other variant.
    for n_unique_words, has_template in [(1, False), (8, True), (8, False)]:
        template = random_text(rng, 50)
        texts += [
            " ".join(
                [template, *(f"{len(texts)}-{n}-{k}" for k in range(n_unique_words))]
            )
            for n in [0, *range(6)]
        ]
        texts += [template] * has_template
    texts.append(random_text(rng, 100))
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 2))
    docs = [
        {"doc_id": n, "text": text}
        for n, text in zip(rng.sample(range(10**6), len(texts)), texts)
    ]
    result_df = jaccard.jaccard_join(
        frame(DOCS_SCHEMA, docs), jaccard.JaccardConfig(n_words, percent, block_rows=25)
    )
    assert_same_rows(result_df, _expected_clusters(docs, n_words, percent))


def test_overlap_counts_handles_dense_and_sparse_columns():
    rng = Random(2)
    sets = [
        {*rng.sample(range(40), 30), *rng.sample(range(5000), n % 70)}
        for n in range(220)
    ]
    left, right = sets[:100], sets[100:]
    counts = jaccard.overlap_counts(
        *(pa.chunked_array([list(map(list, side))]) for side in (left, right))
    )
    assert counts.tolist() == [[len(a & b) for b in right] for a in left]


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark, awkward_corpus):
    docs_df = read_corpus(spark, awkward_corpus)
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    clusters = _expected_clusters(read_table_rows(awkward_corpus, "documents"))
    singletons = [(doc_id,) for doc_id, _, _, degree in clusters if not degree]
    representatives = {
        (component_id,) for _, _, component_id, degree in clusters if degree
    }
    output_rows = collect_rows(deduped_df)
    input_rows = collect_rows(docs_df)
    assert deduped_df.columns == docs_df.columns and all(
        row in input_rows for row in output_rows
    )
    assert_same_rows([row[:1] for row in output_rows], [*singletons, *representatives])
