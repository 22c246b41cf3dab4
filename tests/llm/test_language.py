import zlib
from collections import Counter
from random import Random

import pytest

from plantstack.llm import language, queries
from plantstack.llm.corpus import SCHEMAS
from tests.llm.samples import SYLLABLES, random_text, write_table
from tests.support import (
    assert_same_rows,
    check_data_dirs,
    collect_rows,
    read_table_rows,
)


def _is_held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_predicts_language_of_held_out_documents(spark, corpora):
    def check(data_dir):
        docs = read_table_rows(data_dir, "documents")
        predictions = queries.predicted_languages(spark, data_dir).collect()
        letter_flags = [
            (doc["doc_id"], any(map(str.isalpha, doc["text"] or ""))) for doc in docs
        ]
        expected = [
            (doc_id, _is_held_out(doc_id), has_letter)
            for doc_id, has_letter in letter_flags
        ]
        assert Counter(
            (row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions
        ) == Counter(expected)
        assert all(0 <= row.score <= 1 for row in predictions)
        labels = {
            doc["doc_id"]: doc["lang"]
            for doc in docs
            if doc["lang"] and len(doc["text"] or "") > 20
        }
        is_correct = [
            row.lang_pred == labels[row.doc_id]
            for row in predictions
            if row.held_out and row.doc_id in labels
        ]
        assert sum(is_correct) >= 0.98 * len(is_correct)

    check_data_dirs(spark, corpora, check)


def test_held_out_documents_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, random_text(Random(n), 20), "leaked" if _is_held_out(n) else "en")
        for n in range(40)
    ]
    predictions_df = queries.predicted_languages(
        spark, write_table(tmp_path, "documents", SCHEMAS["documents"], rows)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"en"}


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (lang, random_text(Random(n), 50, lang))
        for lang in SYLLABLES
        for n in range(20)
    ]
    return language.train_language_model(frame("lang string, text string", rows))


def test_prediction_uses_full_text_and_ignores_adjacent_rows(frame, model):
    english_then_german = (
        f"{random_text(Random(0), 20_000)} {random_text(Random(0), 60_000, 'de')}"
    )
    docs_df = frame(
        "text string", [("q",), (english_then_german,), ("q",), ("я",), ("q",)]
    ).coalesce(1)
    predictions = language.identify_language(docs_df, model).collect()
    assert (predictions[1].lang_pred, predictions[3].lang_pred) == (
        "de",
        "ru",
    ) and predictions[0] == predictions[2] == predictions[4]


def test_filter_drops_only_low_confidence_documents(frame, model):
    rows = [
        ("thering whed", "a", "b"),
        ("12 34", "c", "d"),
        (None, None, None),
        ("水力", "e", "f"),
    ]
    assert (
        collect_rows(
            language.filter_by_language_score(
                frame("text string, score string, row string", rows), model
            )
        )
        == rows[:1]
    )


def test_model_scales_to_hundreds_of_languages(frame):
    docs_df = frame(
        "lang string, text string", [(f"l{n}", chr(0x4E00 + n) * 9) for n in range(300)]
    )
    large_model = language.train_language_model(docs_df)
    assert large_model.log_likelihoods.size <= language.MAX_WEIGHTS
    assert_same_rows(
        language.identify_language(docs_df, large_model).select("lang_pred", "text"),
        collect_rows(docs_df),
    )
