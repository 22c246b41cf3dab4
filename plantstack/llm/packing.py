"""Pack documents into training sequences that never cross document boundaries and need no padding.

Each document is split into full-length chunks, and the remainder is split by its binary decomposition, so every
chunk length is a power of two. Each chunk is one sequence, and sequences of equal length form a bucket from which
batches are sampled (Pouransari et al., "Dataset Decomposition", 2024).

The output directory contains two Parquet tables. `buckets` has one `length=<n>` partition per bucket. `ranges` stores
the first sequence id of each file in `buckets`; it is written last, so its presence marks the output as complete.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.pandas.types import from_arrow_schema

from plantstack.llm.corpus import lean_settings
from plantstack.llm.ordering import exclusive_prefix_sum
from plantstack.llm.tokens import (
    TOKEN_ID_DTYPE,
    EncodedBatches,
    TokenizerConfig,
    map_encoded,
)

_INT_COLUMNS = (
    "range_no",
    "doc_id",
    "start",
    "doc_tokens",
    "number_in_range",
    "length",
)
_CHUNK_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_RANGE_SCHEMA = "length bigint, range_no bigint, first_sequence bigint"


def chunk_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Decompose `n_tokens` into the fewest powers of two of at most `max_length`, in descending order."""
    n_full, remainder = divmod(n_tokens, max_length)
    return [max_length] * n_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def _split_into_chunks(
    encoded: EncodedBatches, max_length: int
) -> Iterator[pa.RecordBatch]:
    bucket_counts = Counter()
    for batch, token_ids in encoded:
        rows = []
        for range_no, doc_id, ids in zip(
            batch["range_no"].to_pylist(), batch["doc_id"].to_pylist(), token_ids
        ):
            start = 0
            n_tokens = len(ids) // TOKEN_ID_DTYPE.itemsize
            for length in chunk_lengths(n_tokens, max_length):
                chunk = ids[
                    start
                    * TOKEN_ID_DTYPE.itemsize : (start + length)
                    * TOKEN_ID_DTYPE.itemsize
                ]
                rows.append(
                    (
                        range_no,
                        doc_id,
                        start,
                        n_tokens,
                        bucket_counts[length],
                        length,
                        chunk,
                    )
                )
                bucket_counts[length] += 1
                start += length
        yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CHUNK_SCHEMA)).parquet(
        f"{path}/buckets"
    )


def write_sequences(
    docs: DataFrame,
    path: str,
    tokenizer_config: TokenizerConfig | None = None,
    max_length: int = 4096,
) -> None:
    """Tokenize each document without truncation, append the EOS token, and write the sequences to a new directory.

    Every token belongs to exactly one sequence. Sequence ids are consecutive from 0, ordered by descending length,
    then by `doc_id` and start offset. A null or empty text produces one sequence containing only the EOS token.
    Duplicate rows are kept; ties on `doc_id` are broken by a hash of the text, and null ids sort last. Other columns
    are ignored. Empty input produces no sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    split_fn = partial(_split_into_chunks, max_length=max_length)
    chunks = map_encoded(
        docs,
        tokenizer_config or TokenizerConfig(),
        split_fn,
        from_arrow_schema(_CHUNK_SCHEMA).toDDL(),
    )
    with lean_settings(docs.sparkSession):
        chunks.write.partitionBy("length").parquet(
            f"{path}/buckets", compression="zstd"
        )

    counts_per_file = (
        _read_chunks(docs.sparkSession, path).groupBy("length", "range_no").count()
    )
    first_sequence = exclusive_prefix_sum("count", [desc("length"), "range_no"]).alias(
        "first_sequence"
    )
    counts_per_file.select("length", "range_no", first_sequence).write.parquet(
        f"{path}/ranges"
    )


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per sequence: `sequence_id`, `length`, `ids`, `doc_id`, `start` and `doc_tokens`.

    `start` is the token offset within the source document. `ids` holds little-endian unsigned 32-bit integers.
    Filtering on `length` prunes partitions, so only the matching bucket is read.
    """
    # Safe to broadcast: one row per file, with at most one file per bucket and writer shuffle partition.
    ranges = broadcast(spark.read.schema(_RANGE_SCHEMA).parquet(f"{path}/ranges"))
    chunks = _read_chunks(spark, path).join(ranges, ["length", "range_no"])
    sequence_id = "first_sequence + number_in_range AS sequence_id"
    return chunks.selectExpr(
        sequence_id, "length", "ids", "doc_id", "start", "doc_tokens"
    )
