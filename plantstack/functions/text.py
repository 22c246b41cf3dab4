"""Column expressions for cleaning and normalizing scraped and hand-edited text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    concat,
    initcap,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    trim,
    when,
)

from plantstack.functions.columns import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's built-in `trim` only removes plain spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Strip and lower-case the text. Used to compare sources and operators."""
    return lower(strip(text))


def normalize_for_matching(text: ColumnOrName) -> Column:
    """Strip and lower-case the text and collapse inner whitespace to single spaces. Used to compare names."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def missing_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings and exact matches of `MISSING_MARKERS` with null."""
    text = as_column(text)
    return when(~text.isin("", *MISSING_MARKERS), text)


def is_not_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Return null for null input."""
    return strip(text) != ""


def title_case(text: ColumnOrName) -> Column:
    """Capitalise every run of letters, so `gas;oil` becomes `Gas;Oil` where `initcap` gives `Gas;oil`."""

    def capitalise(token: Column) -> Column:
        first = substring(token, 1, 1)
        rest = substr(lower(token), length(lower(first)) + 1)
        return concat(initcap(first), rest)

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalise), "")


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into distinct lower-cased words (runs of letters)."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0))
