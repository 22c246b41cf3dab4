import hashlib
import re
from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantstack.llm import queries, suffixes
from plantstack.llm.multikey import ByteStrings
from tests.llm.samples import DOCS_SCHEMA, random_text, split_words, write_table
from tests.support import assert_same_rows, assert_job_matches_reference


def _expected_spans(texts, length):
    """Yield each text's maximal spans covered by repeated n-grams, found by counting every n-gram."""

    def ngram_hashes(text):
        return (
            hash(text[start : start + length])
            for start in range(len(text) - length + 1)
        )

    counts = Counter(ngram_hash for text in texts for ngram_hash in ngram_hashes(text))
    for text in texts:
        covered = bytearray(len(text))
        for start, ngram_hash in enumerate(ngram_hashes(text)):
            if counts[ngram_hash] > 1:
                covered[start : start + length] = b"x" * length
        yield [run.span() for run in re.finditer(b"x+", covered)]


def _word_spans(texts, length):
    return list(_expected_spans([tuple(split_words(text)) for text in texts], length))


def _report(docs):
    texts = [(doc["text"] or "").encode() for doc in docs]
    repeated_word_counts = [
        sum(stop - start for start, stop in spans)
        for spans in _word_spans([doc["text"] for doc in docs], 51)
    ]
    for doc, text, spans, n_repeated in zip(
        docs, texts, _expected_spans(texts, 400), repeated_word_counts
    ):
        remaining = bytearray(text)
        for start, stop in reversed(spans):
            del remaining[start:stop]
        yield doc["doc_id"], len(text), len(text) - len(remaining), len(
            spans
        ), hashlib.sha256(remaining).hexdigest(), n_repeated


def test_removed_bytes_match_brute_force(spark, corpora):
    assert_job_matches_reference(
        spark, corpora, queries.repeated_passages, _report, "documents"
    )


def test_reports_passages_over_fifty_words_even_if_too_short_to_remove(spark, tmp_path):
    long_passage, short_passage = (
        [f"{letter}{n}" for n in range(n_words)]
        for letter, n_words in (("a", 51), ("b", 50))
    )
    texts = [
        " ".join(["x", *long_passage, "y"]),
        "\n\t".join(long_passage),
        " ".join(["x", *short_passage]),
        *[" ".join(short_passage)] * 2,
        " " * 60,
    ]
    report_df = queries.repeated_passages(
        spark, write_table(tmp_path, "documents", DOCS_SCHEMA, list(enumerate(texts)))
    )
    expected = [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0)]
    assert_same_rows(
        report_df.select("doc_id", "n_removed", "n_repeated_words"), expected
    )


def _small_alphabet_texts(random):
    return [
        "".join(random.choices("a\0é", [8, 8, 1], k=random.randrange(120)))
        for _ in range(150)
    ]


def _shared_passage_texts(random):
    passage = random_text(random, 30)
    substrings = [
        passage[random.randrange(40) :][: random.randrange(30, 90)] for _ in range(300)
    ]
    return [
        random_text(random, 8) + substring + random_text(random, 8)
        for substring in substrings
    ] + ["ab" * 3000, "c" * 61, "d" * 60]


def _long_run_texts(random):
    runs = [
        unit * random.randrange(400)
        for unit in ("a", "ab", "a ", "\0", "abc")
        for _ in range(4)
    ]
    return [
        *runs,
        *(random_text(random, 1).join(random.sample(runs, 3)) for _ in range(20)),
        "z" * 500_000,
    ]


@pytest.mark.parametrize(
    ("make_texts", "length"),
    [(_small_alphabet_texts, 13), (_shared_passage_texts, 60), (_long_run_texts, 40)],
)
def test_finds_repeats_across_bucket_boundaries(frame, make_texts, length):
    texts = make_texts(Random(3))
    repeats_df = suffixes.find_repeats(
        frame(DOCS_SCHEMA, list(enumerate(texts))), length, bucket_rows=120
    )
    spans = [
        [tuple(span) for span in row.spans] for row in sorted(repeats_df.collect())
    ]
    assert spans == list(_expected_spans([text.encode() for text in texts], length))


def _small_vocabulary_texts(random):
    return [
        "".join(random.choices("aé \n", [4, 1, 6, 1], k=random.randrange(120)))
        for _ in range(150)
    ]


def _long_word_run_texts(random):
    runs = [
        unit * random.randrange(200)
        for unit in ("a ", "a b ", "ab\n", "a b c ")
        for _ in range(4)
    ]
    return [
        *runs,
        *(random_text(random, 2).join(random.sample(runs, 3)) for _ in range(20)),
        "z " * 100_000,
    ]


def _blank_texts(random):
    return [None, "", " " * 500]


@pytest.mark.parametrize(
    ("make_texts", "length"),
    [
        (_small_vocabulary_texts, 6),
        (_shared_passage_texts, 9),
        (_long_word_run_texts, 24),
        (_blank_texts, 1),
    ],
)
def test_repeated_word_spans_match_brute_force(frame, make_texts, length):
    texts = make_texts(Random(3))
    repeats_df = suffixes.find_repeats(
        frame(DOCS_SCHEMA, list(enumerate(texts))), bucket_rows=120, min_words=length
    )
    spans = [
        [tuple(span) for span in row.word_spans] for row in sorted(repeats_df.collect())
    ]
    assert spans == _word_spans(texts, length)


def test_remove_repeats_preserves_valid_utf8_and_other_columns(frame):
    # The characters on either side of the passage differ in only one of their two UTF-8 bytes.
    rows = [
        (1, "xé-passage-äy", "a"),
        (2, "zĩ-passage-öw", "b"),
        (3, None, "c"),
        (4, "� short", None),
    ]
    result_df = suffixes.remove_repeats(
        frame(f"{DOCS_SCHEMA}, spans string", rows), min_bytes=9
    )
    assert_same_rows(result_df, [(1, "xy", "a"), (2, "zw", "b"), *rows[2:]])


def test_remove_repeats_drops_only_characters_overlapping_a_span(frame):
    rng = Random(5)
    # These characters share leading or trailing UTF-8 bytes. The replacement character must get no special treatment.
    texts = [
        "".join(rng.choices("aéĩ€₭Ⴌ🔆🔇🕆�", k=rng.randrange(30))) for _ in range(60)
    ]

    def remove_spans(text, spans):
        removed_offsets = {
            offset for start, stop in spans for offset in range(start, stop)
        }
        byte_ranges = pairwise(
            accumulate((len(char.encode()) for char in text), initial=0)
        )
        return "".join(
            char
            for char, byte_range in zip(text, byte_ranges)
            if removed_offsets.isdisjoint(range(*byte_range))
        )

    expected = map(
        remove_spans, texts, _expected_spans([text.encode() for text in texts], 13)
    )
    assert_same_rows(
        suffixes.remove_repeats(frame(DOCS_SCHEMA, list(enumerate(texts))), 13),
        enumerate(expected),
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"same eight"]), max_size=6).map(
            b"".join
        ),
        max_size=40,
    )
)
def test_multikey_quicksort_sorts_lexicographically(strings):
    assert [strings[n] for n in ByteStrings(strings).sorted_order()] == sorted(strings)
