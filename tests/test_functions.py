from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from plantstack.functions import fuel, numeric, quantity, text, trigrams

EXPECTED_MW = {
    "1,220 MW": 1220,
    "21.00 MW": 21,
    "1,234.56 MW": 1234.56,
    "500 kW": 0.5,
    "1.5 GW": 1500,
    "750 W": 0.00075,
    "1220": 1220,
    "1.220": 1220,
    ".5 MW": 0.5,
    "5. MW": 5,
    "0 MW": 0,
    "0.125 MW": 125,
    "1,234.567 MW": 1234567,
    "1,5 MW": 15,
    "1.234,56 MW": 1.23456,
    "1 220 MW": 1,
    "1'220 MW": 1,
    "-5 MW": 5,
    "1e3 MW": 1,
    "10-20 MW": 10,
    "5 MW (500 kW)": 0.005,
    "2 GW or kW": 0.002,
    "500 kWp": 0.5,
    "10 MWh": 10,
    "2 GWh": 2000,
    "1 TW": 0.000001,
    "5 megawatt": 0.000005,
    "1 MW" + " + 1 MW" * 5000 + " + 1 kW": 0.001,
    "0" * 300 + "5 MW": 5,
    "1" + ",000" * 75: 1e225,
    "9" * 307 + " GW": None,
    **dict.fromkeys(
        [
            None,
            "",
            ".",
            ",",
            "-",
            "—",
            "yes",
            "ca. 5 MW",
            "1.220.000 W",
            "５ MW",
            "9" * 400,
        ]
    ),
}


@pytest.fixture(scope="module")
def apply(frame):
    """Return a helper that applies a column function to values and returns an input-to-output dict."""

    def run(column_fn, values, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in values]).select(
            "value", column_fn(col("value"))
        )
        return dict(df.collect())

    return run


def test_parses_capacity_strings_to_megawatts(apply):
    assert apply(quantity.to_megawatts, EXPECTED_MW) == EXPECTED_MW
    is_parseable = {raw: mw is not None for raw, mw in EXPECTED_MW.items()}
    assert apply(quantity.has_quantity, EXPECTED_MW) == {**is_parseable, None: None}


def test_extract_quantity_ignores_unit(apply):
    assert apply(quantity.extract_quantity, ["500 kW", "1.5 GW"]) == {
        "500 kW": 500,
        "1.5 GW": 1.5,
    }


def test_power_unit_must_follow_digit_on_same_line(apply):
    expected = {
        "5 MW": [True, True],
        "note\n5\rkw": [True, True],
        "Unit 2 West": [True, False],
        "5\nMW": [False, False],
        "MW 5": [False, False],
        "1" * 100_000: [False, False],
    }
    results = apply(
        lambda value: array(
            quantity.looks_like_power(value), quantity.has_power_unit(value)
        ),
        expected,
    )
    assert results == expected


def test_only_finite_decimal_numbers_are_coerced(apply):
    invalid = [
        "1,220",
        "5 MW",
        "7d",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "5\n",
        "",
        None,
    ]
    expected = {
        "12.5": 12.5,
        " +3 ": 3,
        "-4.": -4,
        ".5E1": 5,
        "7.5E-4": 0.00075,
        **dict.fromkeys(invalid),
    }
    assert apply(numeric.coerce_numeric, expected) == expected


def test_rounding_is_half_to_even_after_scaling(apply):
    assert apply(numeric.round_half_even, [0.125, 0.135, 1.015], "double") == {
        0.125: 0.12,
        0.135: 0.14,
        1.015: 1.01,
    }


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-99999, 99999), st.integers(-20, 10)),
        min_size=50,
        max_size=200,
    )
)
def test_doubles_are_formatted_without_scientific_notation(apply, parts):
    values = [float(f"{digits}e{exponent}") for digits, exponent in parts] + [
        1e7,
        1e-4,
        12345678.9,
        1220.0,
    ]
    for value, formatted in apply(numeric.plain_decimal, values, "double").items():
        expected = format(Decimal(repr(value)), "f")
        assert formatted == (expected if "." in expected else expected + ".0")


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(frame):
    rng = Random(0)
    values = [round(rng.lognormvariate(0, 3), rng.randrange(10)) for _ in range(5000)]
    df = frame("mw double", [(value,) for value in values])
    expected = float(sum(Decimal(repr(value)) for value in values))
    assert {
        df.repartition(n).select(numeric.exact_sum("mw")).first()[0] for n in (1, 7)
    } == {expected}


def test_exact_sum_is_exact_for_very_large_and_very_small_values(frame):
    groups = [
        [577204907.0, 0.065],
        [999999999999.125, -0.1, 0.7],
        [4e-10, 4e-10],
        [1e300, 0.5],
        [0.0],
        [1e15, 0.25],
    ]
    df = frame(
        "n int, mw double",
        [(n, value) for n, values in enumerate(groups) for value in values],
    )
    expected = {
        n: float(sum(Decimal(repr(value)) for value in values))
        for n, values in enumerate(groups)
    }
    assert dict(df.groupBy("n").agg(numeric.exact_sum("mw")).collect()) == expected


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "aÜ🔆;\u200b", max_size=8), min_size=50, max_size=200
    )
)
def test_text_functions_handle_unicode_whitespace(apply, values):
    results = apply(
        lambda value: array(
            text.strip(value),
            text.normalize_for_matching(value),
            fuel.primary_tag(value),
        ),
        values,
    )
    assert results == {
        v: [v.strip(), " ".join(v.lower().split()), v.split(";")[0].strip().lower()]
        for v in values
    }


def test_title_case_matches_python_str_title(apply):
    values = [
        "gas;oil",
        "NATURAL gas",
        "waste_heat",
        "éolien",
        "h2o",
        "d'eau",
        "ßß",
        "",
        " ;",
        "水力 hydro",
    ]
    assert apply(text.title_case, values) == {value: value.title() for value in values}


def test_missing_to_null_requires_exact_marker_match(apply):
    expected = {
        **dict.fromkeys(["", *text.MISSING_MARKERS]),
        "none": "none",
        " NA": " NA",
        " ": " ",
    }
    assert apply(text.missing_to_null, expected) == expected


def test_trigram_similarity_uses_distinct_code_point_trigrams(frame):
    expected = [
        ("a🔆🔆b", "a🔆🔆", 0.5),
        ("aaaa", "aaa", 1.0),
        ("a\nbc", "a\nbd", 1 / 3),
        ("abc", "xyz", 0.0),
        ("ab" * 200_000 + "c", "abab", 2 / 3),
        ("🔆🔆", "🔆🔆", None),
        ("abc", None, None),
    ]
    pairs_df = frame("a string, b string", [row[:2] for row in expected]).coalesce(1)
    assert (
        pairs_df.select("a", "b", trigrams.trigram_similarity("a", "b")).collect()
        == expected
    )
