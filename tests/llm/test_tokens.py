import os
import struct
import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from plantstack.llm import packing, queries
from plantstack.llm.corpus import read_corpus
from plantstack.llm.token_store import read_token_store, write_token_store
from plantstack.llm.tokens import TokenizerConfig
from tests.llm.samples import DOCS_SCHEMA
from tests.support import check_data_dirs, collect_rows, read_table_rows


def _crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_store_contains_all_documents_in_id_order(spark, corpora, encode):
    def check(data_dir):
        rows = sorted(
            queries.stored_token_ids(spark, data_dir).collect(),
            key=lambda row: row.start,
        )
        encoded = [
            (doc["doc_id"], encode(doc["text"]))
            for doc in read_table_rows(data_dir, "documents")
        ]
        expected = Counter((doc_id, len(ids), _crc32(ids)) for doc_id, ids in encoded)
        assert (
            Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows)
            == expected
        )
        assert [row.start for row in rows] == list(
            accumulate((row.n_tokens for row in rows), initial=0)
        )[:-1]
        doc_ids = [row.doc_id for row in rows]
        assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))

    check_data_dirs(spark, corpora, check)


def test_word_by_word_encoding_matches_reference_tokenizer(
    spark, frame, encode, tmp_path
):
    rng = Random(0)
    fragments = [
        *" \t\n\v\f\r\x1c\x85\xa0 aZİΣßé'.7\0🔆水",
        "́",
        "ᄀ",
        "ᅡ",
        "'ll",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    write_token_store(frame(DOCS_SCHEMA, list(enumerate(texts))), f"{tmp_path}/store")
    stored = dict(
        read_token_store(spark, f"{tmp_path}/store").select("doc_id", "ids").collect()
    )
    assert stored == {n: encode(text) for n, text in enumerate(texts)}


def test_whitespace_preserving_tokenizer_round_trips_text(spark, frame, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " Two  words,\nÖl 🔆"
    with pytest.raises(ValueError, match="word_by_word"):
        TokenizerConfig(path).load()
    write_token_store(
        frame(DOCS_SCHEMA, [(1, text)]),
        f"{tmp_path}/store",
        TokenizerConfig(path, 50256, word_by_word=False),
    )
    *ids, eos_id = read_token_store(spark, f"{tmp_path}/store").first().ids
    assert (Tokenizer.from_file(path).decode(ids), eos_id) == (text, 50256)


def test_point_lookup_uses_orc_stripes_and_bloom_filters(
    spark, frame, tmp_path, plan_of
):
    rng = Random(0)
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (2 * n, " ".join(str(rng.random()) for _ in range(20)))
            for n in range(24_000)
        ],
    )
    write_token_store(docs_df, str(tmp_path), stripe_bytes=2**16, index_stride=1000)
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(0, 48_000, 2))
    assert "EqualTo(doc_id,1000)" in plan_of(
        read_token_store(spark, str(tmp_path)).filter("doc_id = 1000")
    )

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(1000) <= 1000 and count_scanned_rows(1001) == 0


def test_each_token_is_packed_into_one_power_of_two_length_sequence(
    spark, corpora, encode
):
    def check(data_dir):
        expected = Counter()
        for doc in read_table_rows(data_dir, "documents"):
            ids, start = encode(doc["text"]), 0
            while start < len(ids):
                length = max(2**bit for bit in range(13) if 2**bit <= len(ids) - start)
                expected[
                    doc["doc_id"],
                    start,
                    length,
                    _crc32(ids[start : start + length]),
                    len(ids),
                ] += 1
                start += length
        chunks = sorted(
            queries.packed_sequences(spark, data_dir).collect(),
            key=lambda chunk: chunk.sequence_id,
        )
        assert Counter(chunk[:5] for chunk in chunks) == expected
        assert [chunk[5:] for chunk in chunks] == [(n, 0) for n in range(len(chunks))]
        sort_keys = [
            (-chunk.length, chunk.doc_id is None, chunk.doc_id) for chunk in chunks
        ]
        assert sort_keys == sorted(sort_keys)

    check_data_dirs(spark, corpora, check)


def test_sequences_are_partitioned_by_length(spark, awkward_corpus, encode, tmp_path):
    docs_df = read_corpus(spark, awkward_corpus).filter("doc_id BETWEEN 100 AND 199")
    packing.write_sequences(docs_df, str(tmp_path), max_length=8)
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        f"length={n}" for n in (1, 2, 4, 8)
    }
    chunks = collect_rows(
        packing.read_sequences(spark, str(tmp_path))
        .filter("doc_id = 100")
        .orderBy("start")
        .select("ids")
    )
    assert np.frombuffer(b"".join(ids for (ids,) in chunks), "<u4").tolist() == encode(
        docs_df.first().text
    )
    with pytest.raises(ValueError, match="power of two"):
        packing.write_sequences(docs_df, str(tmp_path), max_length=100)
