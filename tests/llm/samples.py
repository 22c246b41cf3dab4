"""Small test corpora. All text is synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from plantstack.llm.corpus import SCHEMAS
from tests.support import make_arrow_table

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with columns the operators add.
CONFLICTING_COLUMNS = "row size shard digest node key range_no tie spans score epoch term count n_rows length start".split()
EDGE_CASE_SCHEMA = ", ".join(
    [
        SCHEMAS["documents"],
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
        "`a.b` map<string,int>",
    ]
)

SYLLABLES = {
    "en": ["th", "er", "ing", "wh", "ed", "and"],
    "de": ["sch", "ung", "keit", "ü", "ein", "ß"],
    "ru": ["ст", "ов", "ни", "ра", "ть", "я"],
}


def random_text(rng: Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text after `n_edits` random word replacements."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls, empty and very long texts, extreme ids, duplicate ids and rows, and conflicting columns."""
    rng = Random(7)
    shared_text = random_text(rng, 150)
    long_text = random_text(rng, 90_000)
    texts = [
        None,
        "",
        " \n\t",
        "12 345",
        "one",
        "ONE",
        "a\0b 🔆 é x <|endoftext|>",
        long_text,
        shared_text,
    ]
    texts += [
        shared_text,
        replace_random_words(rng, shared_text, 1),
        f"{random_text(rng, 200)} {shared_text} ü",
        "ü" * 1500,
    ]
    langs = ["en"] * 6 + [None] + ["en"] * 5 + [None]
    rows = [
        (n, text, langs[n], ["web", "books", None][n % 3])
        for n, text in enumerate(texts)
    ]
    rows += [
        (100 + n, random_text(rng, 60, lang), lang, "web")
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    rows += [
        (doc_id, random_text(rng, 30), None, "wiki")
        for doc_id in (None, None, 50, 50, -(2**63), 2**63 - 2)
    ]
    rows += [(60, random_text(rng, 80), "en", "books")] * 3 + [(None, None, None, None)]
    extra_columns = {**dict.fromkeys(CONFLICTING_COLUMNS, "extra"), "a.b": [("k", 1)]}
    return [
        {
            **dict(zip(["doc_id", "text", "lang", "source"], row)),
            "n_chars": None,
            **extra_columns,
        }
        for row in rows
    ]


def write_table(data_dir: Path, table_name: str, schema: str, rows: list) -> str:
    pq.write_table(make_arrow_table(schema, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)
