"""Parse stored web pages into table headers and rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from plantstack.sources import html_table

# Pickle the parser module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(html_table)

_STRING_ARRAY = ArrayType(StringType())
_ROW_SCHEMA = (
    StructType()
    .add("texts", _STRING_ARRAY)
    .add("numeric_texts", _STRING_ARRAY)
    .add("first_link", StringType())
    .add("last_link", StringType())
)
_TABLE_SCHEMA = (
    StructType().add("headers", _STRING_ARRAY).add("rows", ArrayType(_ROW_SCHEMA))
)

# Maximum number of pages a task holds in memory as Python objects at once.
_PAGES_PER_SLICE = 64


def parse_pages(
    pages_df: DataFrame, keep: Sequence[str] = ("page_id",), headers_only: bool = False
) -> DataFrame:
    """Parse each page's `html` into `table`, a struct of `headers` and `rows` that is null if the page has no table.

    Pages are parsed within their input partitions, without a shuffle. The columns in `keep` are passed through.
    """
    keep = list(keep)
    read_first_table = html_table.read_first_table
    table_type = to_arrow_type(_TABLE_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _PAGES_PER_SLICE):
                chunk = batch.slice(offset, _PAGES_PER_SLICE)
                pages = zip(chunk["html"].to_pylist(), chunk["url"].to_pylist())
                tables = [
                    read_first_table(html, url, headers_only) for html, url in pages
                ]
                yield chunk.select(keep).append_column(
                    "table", pa.array(tables, table_type)
                )

    schema = StructType(
        [*(pages_df.schema[name] for name in keep), StructField("table", _TABLE_SCHEMA)]
    )
    return pages_df.select(*dict.fromkeys([*keep, "url", "html"])).mapInArrow(
        parse_batches, schema
    )
