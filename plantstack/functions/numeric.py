"""Column expressions for summing, rounding, parsing and formatting capacities."""

import math
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    greatest,
    least,
    length,
    lit,
    log10,
    overlay,
    regexp_replace,
    repeat,
    rint,
    rpad,
    substring_index,
    when,
)

from plantstack.functions.columns import ColumnOrName, as_column

_DOUBLE_SAFE_DIGITS = 15
_DECIMAL_SCALE = 18
_LIMB_BASE = 10**6
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def exact_sum(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the decimal sum as a double, independent of row order, or null if there are no non-null values.

    The last digits of a floating-point sum vary with partitioning, which is enough to flip a tie between two sources
    or a label rounded at x.5. Here each value is taken to the 15 significant digits a double guarantees, up to 18
    decimal places, and split into an integer part and three six-digit fractional limbs. All are integers, which
    doubles add exactly up to 2**53. Per-row work therefore uses primitive arithmetic, and the parts are combined as
    decimals once per result. Sums of 1e18 or more fall back to the sum of the integer parts.
    """
    value = as_column(value)
    integer_part = rint(value)
    places = least(
        greatest(_DOUBLE_SAFE_DIGITS - 1 - floor(log10(F.abs(value))), lit(0)),
        lit(_DECIMAL_SCALE),
    )
    fraction_digits = rint((value - integer_part) * F.pow(10.0, places)).try_cast(
        "long"
    )
    scaled_fraction = fraction_digits * F.pow(10.0, _DECIMAL_SCALE - places).cast(
        "long"
    )
    limbs = [
        call_function("div", scaled_fraction, lit(_LIMB_BASE**n)) % _LIMB_BASE
        for n in (2, 1, 0)
    ]
    sums = [F.sum(part.cast("double")) for part in (integer_part, *limbs)]
    if window is not None:
        sums = [part.over(window) for part in sums]
    scaled_sum = reduce(
        lambda acc, limb: acc * _LIMB_BASE + limb,
        (part.try_cast("decimal(18)") for part in sums),
    )
    return coalesce(
        concat(scaled_sum.cast("string"), lit(f"E-{_DECIMAL_SCALE}")).cast("double"),
        sums[0],
    )


def total(value: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return `exact_sum`, or 0 if there are no non-null values."""
    return coalesce(exact_sum(value, window), lit(0.0))


def round_mw(megawatts: ColumnOrName) -> Column:
    """Round megawatts to six decimal places (one watt), the precision used to compare sums."""
    return F.round(megawatts, 6)


def round_half_even(value: ColumnOrName, places: int = 2) -> Column:
    """Scale in double arithmetic, round half to even and scale back: 0.125 gives 0.12 and 1.015 gives 1.01."""
    scale = 10.0**places
    return rint(as_column(value) * scale) / scale


def coerce_numeric(text: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double. Return null otherwise, e.g. for `1,220`, `5 MW`, `7d` or `NaN`."""
    text = as_column(text).cast("string")
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a double without scientific notation, e.g. `1220.0`, or `0.00075` where a cast would give `7.5E-4`."""
    value = as_column(value)
    text = value.cast("string")
    digits = regexp_replace(text, r"\.0E.*|E.*|[-.]", "")
    point_pos = substring_index(text, "E", -1).try_cast("int") + 1
    small = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    large = overlay(
        rpad(digits, greatest(length(digits), point_pos + 1), "0"),
        lit("."),
        point_pos + 1,
        0,
    )
    expanded = concat(
        when(value < 0, "-").otherwise(""), when(point_pos < 0, small).otherwise(large)
    )
    return when(text.contains("E"), expanded).otherwise(text)
