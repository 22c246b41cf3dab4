"""Exploratory queries on a plant table: searches, counts and previews.

Search terms are Java regular expressions. They match anywhere in a value, use Unicode-aware case-insensitive
matching, and never match a null.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    when,
)

from plantstack.functions.columns import typed_literal, quoted_col
from plantstack.functions.numeric import plain_decimal
from plantstack.operators.quality import capacity_stats
from plantstack.operators.ranking import ordered_window, top_per_group

PREVIEW_COLUMNS = ("name", "output_raw", "output_mw", "source")
SEARCH_RESULT_COLUMNS = (*PREVIEW_COLUMNS, "operator")

# These columns describe a row's lineage rather than the plant, so they are excluded from searches.
METADATA_COLUMNS = (
    "row_id",
    "area",
    "page_id",
    "row_no",
    "scrape_id",
    "scraped_at",
    "loaded_at",
)

# Maximum number of saved searches compiled into query expressions for a single scan.
SEARCHES_PER_SCAN = 500

# Unicode-aware case-insensitive matching, with line feed as the only line terminator.
_REGEX_FLAGS = "(?iUd)"


def select_existing_columns(
    df: DataFrame, columns: Sequence[str] = PREVIEW_COLUMNS
) -> DataFrame:
    """Select `columns` in the given order, skipping any that are missing."""
    return df.select(*(quoted_col(name) for name in columns if name in df.columns))


def preview(df: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows of each group in source order, numbered by `rank_no`."""
    return top_per_group(df, by, ["row_id"], n)


def source_counts(
    plants: DataFrame, column: str = "source", by: Sequence[str] = ()
) -> DataFrame:
    """Count all rows and rows with a capacity per exact non-null value of `column`, ranked by row count."""
    return (
        plants.filter(isnotnull(column))
        .groupBy(*by, column)
        .agg(count("*").alias("n_rows"), count("output_mw").alias("n_valid"))
        .withColumn(
            "rank_no", row_number().over(ordered_window(by, desc("n_rows"), column))
        )
    )


def text_matches(text: Column, term: str) -> Column:
    """Return a boolean column indicating whether the search term matches `text`."""
    return text.rlike(_REGEX_FLAGS + term)


def _searchable_columns(df: DataFrame, by: Sequence[str] = ()) -> dict[str, Column]:
    """Map each searchable column name to a string expression, formatted as a user would type the value."""
    return {
        name: (
            plain_decimal(quoted_col(name))
            if data_type == "double"
            else quoted_col(name).cast("string")
        )
        for name, data_type in df.dtypes
        if name not in (*METADATA_COLUMNS, *by)
    }


def _is_match(text_columns: dict[str, Column], term: str, column: str | None) -> Column:
    target_columns = (
        [text_columns[column]] if column in text_columns else text_columns.values()
    )
    return reduce(or_, (text_matches(text, term) for text in target_columns))


def search_column(df: DataFrame, term: str, column: str | None) -> DataFrame:
    """The rows that match in the column of exactly that name or, if there is no such column, in any."""
    return df.filter(_is_match(_searchable_columns(df), term, column))


def search_any(df: DataFrame, term: str) -> DataFrame:
    """Return rows that match in any searchable column, including links and capacities."""
    return search_column(df, term, None)


def match_count(
    df: DataFrame, term: str, column: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count the total rows and the rows that `search_column` matches."""
    is_match = _is_match(_searchable_columns(df, by), term, column)
    return df.groupBy(*by).agg(
        count("*").alias("total_rows"), count_if(is_match).alias("n_matches")
    )


def explore(
    plants: DataFrame, term: str | None = None, column: str | None = None
) -> dict[str, DataFrame]:
    """Return `matches` and their `count` if a term is given; otherwise capacity `stats`, `sources` and a `preview`."""
    if term:
        matches = select_existing_columns(
            search_column(plants, term, column), SEARCH_RESULT_COLUMNS
        )
        return {"matches": matches, "count": match_count(plants, term, column)}
    frames = {
        "preview": select_existing_columns(
            preview(plants), ("rank_no", *PREVIEW_COLUMNS)
        )
    }
    if "output_mw" in plants.columns:
        frames["stats"] = capacity_stats(plants)
    if "source" in plants.columns:
        frames["sources"] = source_counts(
            plants if "stats" in frames else plants.withColumn("output_mw", lit(None))
        )
    return frames


def _validate_search_term(spark: SparkSession, term: str | None) -> str:
    if not term:
        return "empty"
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(term)
    except IllegalArgumentException:
        return "invalid"
    return "ok"


def _count_in_one_scan(plants: DataFrame, searches: Sequence[Row]) -> DataFrame:
    text_columns = _searchable_columns(plants)
    search_indexes: dict[tuple[str, str | None], int] = {}
    search_metadata = []
    for search_id, term, column in searches:
        status = _validate_search_term(plants.sparkSession, term)
        index = (
            search_indexes.setdefault(
                (term, column if column in text_columns else None), len(search_indexes)
            )
            if status == "ok"
            else None
        )
        search_metadata.append(
            {"search_id": search_id, "status": status, "slot": index}
        )

    text_df = plants.select(
        "row_id", *(text.alias(name) for name, text in text_columns.items())
    )
    text_columns, row_id = {name: quoted_col(name) for name in text_columns}, col(
        "row_id"
    )
    hits_df = text_df.select(
        *(
            when(_is_match(text_columns, *search), row_id).alias(f"hit_{i}")
            for search, i in search_indexes.items()
        )
    )
    result_exprs = [
        f"struct(count({hit}) AS n_matches, min({hit}) AS first_row_id)"
        for hit in hits_df.columns
    ]
    result_exprs.append("CAST(NULL AS struct<n_matches: bigint, first_row_id: bigint>)")
    return (
        hits_df.selectExpr(
            "count(*) AS total_rows", f"array({', '.join(result_exprs)}) AS results"
        )
        .select(
            "*",
            inline(
                typed_literal(
                    search_metadata,
                    "array<struct<search_id: bigint, status: string, slot: int>>",
                )
            ),
        )
        .selectExpr("search_id", "status", "total_rows", "inline(array(results[slot]))")
    )


def saved_search_counts(plants: DataFrame, saved_searches: DataFrame) -> DataFrame:
    """Run saved searches in batches, one scan each, and return every search's `status`, match count and first match.

    Each search is compiled into the query as an expression. Empty or invalid terms are reported but not run.
    """
    searches = saved_searches.select("search_id", "term", "column_name").collect()
    batches = [
        searches[start : start + SEARCHES_PER_SCAN]
        for start in range(0, len(searches) or 1, SEARCHES_PER_SCAN)
    ]
    return reduce(
        DataFrame.union, (_count_in_one_scan(plants, batch) for batch in batches)
    )
