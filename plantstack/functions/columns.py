"""Small helpers for building column expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit, trunc

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, quoting it because file headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def typed_literal(value: dict | list, data_type: str) -> Column:
    """Build a map or array literal of the given type, which is constant-folded during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def with_optimizer_barrier(value: ColumnOrName) -> Column:
    """Wrap an expensive expression in a generator so Catalyst does not inline it into downstream filters."""
    return explode(array(value))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month, regardless of the session time zone."""
    return trunc(as_column(timestamp).cast("date"), "month")


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to duplicate or empty names, ignoring case as Spark and most Parquet readers do."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())
