"""Parse free-text capacities, such as `1,220 MW` or `500 kW`, into megawatts.

The rules are simple heuristics and must not change, because published figures depend on them: `0.125 MW` parses as
125, `1,5 MW` as 15 and `5 MW (500 kW)` as 0.005. `misparse_risk` flags values that may be parsed incorrectly.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    when,
)

from plantstack.functions.columns import ColumnOrName, as_column
from plantstack.functions.text import is_not_blank

_NUMBER_TOKEN_PATTERN = "[0-9.,]+"

# The first number token must contain a digit and at most one dot.
_VALID_FIRST_NUMBER_PATTERN = (
    r"^[^0-9.,]*+(?=[.,]*+[0-9])[0-9,]*+(?:\.[0-9,]*+)?+(?![0-9.,])"
)
_THOUSANDS_DOT_PATTERN = r"\.(?=(?:,*+[0-9]){3},*+$)"

# Shorter strings cannot overflow a double, so they are known to be finite without parsing.
_MAX_FINITE_NUMBER_BYTES = 300

# Matches a line up to its first digit. Anchoring here, rather than retrying at every digit, keeps matching linear.
_LINE_WITH_DIGIT_PATTERN = r"(?dm)^[^0-9\n]*+[0-9]"


def _extract_number_token(text: ColumnOrName) -> Column:
    return regexp_extract(text, _NUMBER_TOKEN_PATTERN, 0)


def _parse_number(text: ColumnOrName) -> Column:
    digits = regexp_replace(
        _extract_number_token(text), f",|{_THOUSANDS_DOT_PATTERN}", ""
    )
    return when(
        as_column(text).rlike(_VALID_FIRST_NUMBER_PATTERN), digits.try_cast("double")
    )


def _infinity_to_null(number: Column) -> Column:
    return nullif(number, lit(math.inf))


def has_quantity(text: ColumnOrName) -> Column:
    """Check whether `to_megawatts` would return a value, at a third of its cost. Return null for null input."""
    may_overflow = octet_length(text) >= _MAX_FINITE_NUMBER_BYTES
    return when(may_overflow, to_megawatts(text).isNotNull()).otherwise(
        as_column(text).rlike(_VALID_FIRST_NUMBER_PATTERN)
    )


def extract_quantity(text: ColumnOrName) -> Column:
    """Parse the first run of ASCII digits, dots and commas, of any length. Return null unless it is a finite number.

    Commas are treated as thousands separators, as is a single dot followed by exactly three digits.
    """
    return _infinity_to_null(_parse_number(text))


def to_megawatts(text: ColumnOrName) -> Column:
    """Convert `extract_quantity` to MW. The unit may appear anywhere: kW, then GW, then a bare W, defaulting to MW."""
    lowered = lower(text)
    has_kw = lowered.contains("kw")
    has_gw = lowered.contains("gw")
    is_watts = ~lowered.contains("mw") & ~has_gw & lowered.contains("w")
    multiplier = when(has_gw & ~has_kw, 1e3).otherwise(1.0)
    divisor = when(has_kw, 1e3).when(is_watts, 1e6).otherwise(1.0)
    return _infinity_to_null(_parse_number(text) * multiplier / divisor)


def rejection_reason(text: ColumnOrName) -> Column:
    """Return the failure reason for unparseable text: `missing`, `no_digits` or `bad_number`."""
    text = as_column(text)
    return (
        when(text.rlike("[0-9]"), "bad_number")
        .when(is_not_blank(text), "no_digits")
        .otherwise("missing")
    )


def misparse_risk(text: ColumnOrName) -> Column:
    """Return the first reason a successfully parsed capacity may be wrong, or `none`."""
    text = as_column(text)
    number_token = _extract_number_token(text)
    lowered = lower(text)
    return (
        when(number_token.rlike(_THOUSANDS_DOT_PATTERN), "dot_dropped")
        .when(number_token.rlike(",(?![0-9]{3}(?![0-9]))"), "decimal_comma")
        .when(text.rlike("^[^0-9.,]*+[0-9.,]++[^0-9]*+[0-9]"), "more_numbers")
        .when(lowered.contains("wh"), "energy_unit")
        .when(~lowered.contains("w"), "no_unit")
        .otherwise("none")
    )


def looks_like_power(text: ColumnOrName) -> Column:
    """Check whether a digit is followed by `w` or `W` on the same line. Also matches names like `Unit 2 West`."""
    text = as_column(text)
    has_w = text.contains("W") | text.contains("w")
    return has_w & text.rlike(_LINE_WITH_DIGIT_PATTERN + ".*[wW]")


def has_power_unit(text: ColumnOrName) -> Column:
    """Check whether a digit is followed by MW, kW or GW (case-insensitive) on the same line."""
    return as_column(text).rlike(_LINE_WITH_DIGIT_PATTERN + ".*(?iu:[mkg]w)")
