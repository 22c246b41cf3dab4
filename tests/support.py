"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantstack.session import run_concurrently
from plantstack.sources.tables import SCHEMAS


def make_arrow_table(ddl: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Sequence[tuple | dict]) -> str:
    """Append one Parquet file to each given table, atomically so that a running stream never reads a partial file."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), table_dir / "_new")
        (table_dir / "_new").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a data directory and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS and path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], context: str = ""
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from a different summation order."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{context}: got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"{context}: got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected, data_dir)


def check_data_dirs(
    spark: SparkSession, data_dirs: Sequence[str], check: Callable[[str], None]
) -> None:
    """Run a check on several data directories concurrently."""
    run_concurrently(spark, [partial(check, data_dir) for data_dir in data_dirs])


def assert_job_matches_reference(
    spark: SparkSession,
    data_dirs: Sequence[str],
    job: Callable,
    reference: Callable,
    *tables: str,
) -> None:
    """Assert that a job matches a pure Python reference run on the named tables' rows, for each data directory."""

    def check(data_dir: str) -> None:
        assert_same_rows(
            job(spark, data_dir),
            reference(*(read_table_rows(data_dir, name) for name in tables)),
            data_dir,
        )

    check_data_dirs(spark, data_dirs, check)
