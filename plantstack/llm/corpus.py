"""Corpus table schemas, row hashing, and materialization of intermediate results."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, md5, struct, unhex, xxhash64

from plantstack.functions.columns import quoted_col
from plantstack.sources.scratch import (
    MaterializedFrame,
    materialize_with_stats,
    get_shared_folder,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

# Rows hold entire documents, and by default Spark sends Python workers Arrow batches of up to 64 MiB.
SMALL_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")

# These settings only limit disk and memory usage; they do not affect results.
_LOW_FOOTPRINT_SETTINGS = {
    # Shuffle files aren't needed once a result is materialized, but Spark would keep them until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep the range partitioning sample small, since sort keys can be entire passages.
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "10",
    **dict([SMALL_ARROW_BATCH_CONF]),
}

# One stack per session, shared across threads, so the last context to exit restores the original settings.
_saved_settings: WeakKeyDictionary[SparkSession, list[dict[str, str]]] = (
    WeakKeyDictionary()
)
_settings_lock = threading.Lock()


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the tables in `SCHEMAS`, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def text_digest() -> Column:
    """Return a 16-byte MD5 `digest` of the text for use as a join key. Null is treated as the empty string."""
    return unhex(md5(text_or_empty())).alias("digest")


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, regardless of type, to distinguish rows that share an id."""
    columns = [quoted_col(name) for name in df.columns]
    return xxhash64(
        *(column.isNull() for column in columns),
        *(column.cast("string") for column in columns),
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct so their names cannot collide with an operator's internal columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns packed by `pack_row`, followed by `extra_columns`, which replace any of the same name."""
    row_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in row_fields), *extra_columns
    )


def _apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Apply low-footprint Spark settings suited to long texts, and restore the previous values on exit."""
    with _settings_lock:
        settings_stack = _saved_settings.setdefault(spark, [])
        settings_stack.append(
            {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_SETTINGS}
        )
        _apply_settings(spark, _LOW_FOOTPRINT_SETTINGS)
    try:
        yield
    finally:
        with _settings_lock:
            _apply_settings(spark, settings_stack.pop())


def materialize(df: DataFrame, path: str | None = None) -> MaterializedFrame:
    """Write an intermediate result to the shared folder, so it survives executor loss, and free its shuffle files."""
    with lean_settings(df.sparkSession):
        return materialize_with_stats(df, path)


Materializer = Callable[[DataFrame], MaterializedFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes temporary results in a new staging folder, which is deleted on exit."""
    with get_shared_folder(spark).staging() as folder:
        yield lambda df: materialize(df, f"{folder.path}/{uuid.uuid4().hex}")
