"""Derive fuels, hydro types and merit-order blocks from a plant's `source` and `method` tags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring_index, when

from plantstack.functions.columns import ColumnOrName, as_column
from plantstack.functions.text import empty_to_null, fold

# Maps substrings of a hydro plant's method to hydro types. The first match wins.
HYDRO_METHODS = {
    "run-of-the-river": "run_of_river",
    "water-storage": "reservoir",
    "water-pumped-storage": "pumped_storage",
}
UNKNOWN_HYDRO = "unknown_hydro"

# Fuels that have a dedicated column in the capacity mix.
MAIN_FUELS = ("hydro", "solar", "wind", "nuclear", "gas")


def primary_tag(tags: ColumnOrName) -> Column:
    """Return the first `;`-separated tag, stripped and lower-cased."""
    return fold(substring_index(tags, ";", 1))


def fuel_or_unknown(source: ColumnOrName = "source") -> Column:
    """Return the source's primary tag, or `unknown` if it is null or empty."""
    return coalesce(empty_to_null(primary_tag(source)), lit("unknown"))


def hydro_type(fuel: ColumnOrName, method: ColumnOrName) -> Column:
    """Classify a hydro plant from the primary tags of its source and method. Return null for other fuels."""
    method = as_column(method)
    matches = [
        when(method.contains(substring), type_name)
        for substring, type_name in HYDRO_METHODS.items()
    ]
    return when(as_column(fuel) == "hydro", coalesce(*matches, lit(UNKNOWN_HYDRO)))


def merit_order_block_key(fuel: ColumnOrName, hydro: ColumnOrName) -> Column:
    """Return a plant's merit-order block key: its hydro type if present, otherwise its fuel."""
    return coalesce(hydro, fuel)
