"""Store token ids in ORC files that support both stripe-by-stripe scans and point lookups by document.

A store is a directory with two ORC tables. `tokens` has one row per document and one file per `doc_id` range; read in
filename order, the files are sorted by ascending `doc_id`. `ranges` stores the number of tokens preceding each file.
It is written last, so its presence marks the store as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from plantstack.llm import ordering
from plantstack.llm.batches import list_array, lengths_to_offsets
from plantstack.llm.corpus import lean_settings
from plantstack.llm.tokens import (
    TOKEN_ID_DTYPE,
    EncodedBatches,
    TokenizerConfig,
    map_encoded,
)

_TOKEN_SCHEMA = "range_no int, doc_id bigint, start_in_range bigint, n_tokens bigint, ids array<int>"
_RANGE_SCHEMA = "range_no int, range_start bigint"


def _to_token_rows(encoded: EncodedBatches) -> Iterator[pa.RecordBatch]:
    batch_offset = 0
    for batch, token_ids in encoded:
        lengths = np.array(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in token_ids], np.int64
        )
        offsets = lengths_to_offsets(lengths)
        yield (
            batch.append_column("start_in_range", pa.array(batch_offset + offsets[:-1]))
            .append_column("n_tokens", pa.array(lengths))
            .append_column(
                "ids", list_array(offsets, np.frombuffer(b"".join(token_ids), np.int32))
            )
        )
        batch_offset += offsets[-1]


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_config: TokenizerConfig | None = None,
    stripe_bytes: int = 32 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each document without truncation, append the EOS token, and write the token ids to a new store.

    Token ids are stored as run-length encoded integers. A stripe is the unit read by one task. Each row group of
    `index_stride` documents has an index entry and a Bloom filter on `doc_id`, which let readers skip it.

    A null or empty text is stored as just the EOS token. Duplicate rows are kept; ties on `doc_id` are broken by a hash
    of the text, and null ids sort last. Other columns are ignored. Empty input produces an empty store.
    """
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": "true",
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens = map_encoded(
        docs, tokenizer_config or TokenizerConfig(), _to_token_rows, _TOKEN_SCHEMA
    )
    with lean_settings(docs.sparkSession):
        tokens.write.options(**options).orc(f"{path}/tokens")
    stored_tokens = docs.sparkSession.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")
    ordering.range_offsets(stored_tokens, {"range_start": col("n_tokens")}).write.orc(
        f"{path}/ranges"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the `doc_id`, `start` (global token offset), `n_tokens` and `ids` of every document in a store.

    Filters on `doc_id` are pushed down to the files, where statistics and Bloom filters prune stripes and row groups.
    """
    # Safe to broadcast: one row per file, and the file count is bounded by the writer's shuffle partitions.
    ranges = broadcast(spark.read.schema(_RANGE_SCHEMA).orc(f"{path}/ranges"))
    tokens = (
        spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens").join(ranges, "range_no")
    )
    return tokens.selectExpr(
        "doc_id", "range_start + start_in_range AS start", "n_tokens", "ids"
    )
