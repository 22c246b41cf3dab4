"""End-to-end tests from raw rows to output tables, using sixteen synthetic plants and hand-computed results."""

import pytest

from plantstack.operators import clean, explore, merit, quality
from plantstack.plans import pricing
from plantstack.sources.tables import SCHEMAS, MissingColumnsError
from tests.support import collect_rows

RAW_ROWS = [
    ("Alder", "1,220 MW", "nuclear", "fission"),
    ("Birch", "1.5 GW", "Hydro", "water-pumped-storage"),
    ("Cedar", "300 MW", "hydro", "Water-Storage"),
    ("Dogwood", "21.00 MW", "hydro", "run-of-the-river"),
    ("Elm", "500 kW", "Solar", "photovoltaic"),
    ("Fir", "12.5 MW", "wind", "wind_turbine"),
    ("Gorse", "40 MW", "hydro;solar", "water-storage;run-of-the-river"),
    ("Hazel", "9 MW", "hydro", ""),
    ("Ivy", "20 MW", "waste", "combustion"),
    ("Juniper", "55 MW", "gas;oil", "combustion"),
    ("Kapok", "18 MW", "battery", "lithium-ion"),
    ("Larch", "7 MW", "", ""),
    ("Maple", "-", "geothermal", ""),
    ("Nettle", "yes", "solar", "photovoltaic"),
    ("Oak", "125 kW", "oil", "combustion"),
    ("Pine", "-", "hydro", "run-of-the-river"),
]


@pytest.fixture(scope="module")
def plants(frame):
    rows = [
        {
            "row_id": n,
            "area": "North",
            "col_1": "Op A",
            **dict(zip(["col_0", "col_3", "col_4", "col_5"], cells)),
        }
        for n, cells in enumerate(RAW_ROWS)
    ]
    return clean.clean_known_layout(frame(SCHEMAS["raw_plants"], rows[::-1]))


def test_merit_order_and_supply_curve_steps(plants):
    curve = merit.sort_by_cost(merit.supply_curve_steps(merit.merit_order(plants)))
    columns = [
        "source",
        "output_mw",
        "marginal_cost",
        "start_mw",
        "cum_capacity",
        "next_cum_capacity",
    ]
    assert collect_rows(curve.select(columns)) == [
        ("solar", 0.5, 0, 0, 0.5, 13),
        ("wind", 12.5, 0, 0.5, 13, 34),
        ("run-of-river hydro", 21, 10, 13, 34, 43),
        ("hydro (unspecified)", 9, 25, 34, 43, 63),
        ("waste", 20, 25, 43, 63, 1283),
        ("nuclear", 1220, 30, 63, 1283, 1623),
        ("reservoir hydro", 340, 35, 1283, 1623, 3123),
        ("pumped-storage hydro", 1500, 45, 1623, 3123, 3123.125),
        ("oil", 0.125, 50, 3123, 3123.125, 3123.125),
        ("geothermal", 0, 60, 3123.125, 3123.125, 3178.125),
        ("gas", 55, 90, 3123.125, 3178.125, None),
    ]


def test_costs_and_exclusions_can_be_overridden(plants):
    costs = merit.CostTable(hydro={"reservoir": -1}, fuels={"gas": 1}, default=7)
    blocks = merit.exclude_blocks(
        merit.block_capacity(merit.price_plants(plants, costs)), ["geothermal"]
    )
    cheapest = collect_rows(merit.sort_by_cost(blocks))[:4]
    assert cheapest == [
        ("reservoir", -1, 340),
        ("gas", 1, 55),
        ("battery", 7, 18),
        ("nuclear", 7, 1220),
    ]


def test_pricing_raises_on_missing_columns(spark, plants, tmp_path):
    with pytest.raises(MissingColumnsError, match="method"):
        merit.merit_order(plants.drop("method"))
    plants.drop("output_mw").write.parquet(f"{tmp_path}/plants.parquet")
    with pytest.raises(MissingColumnsError, match="output_mw"):
        pricing.merit_order(spark, str(tmp_path))


def test_data_quality_metrics(plants):
    assert collect_rows(quality.capacity_stats(plants)) == [
        (13, 3203.125, 3203.125 / 13, 0.125, 1500)
    ]
    assert quality.parse_coverage(plants).first()[:5] == (16, 13, 3, 16, 15)
    assert collect_rows(quality.column_profile(plants)) == [(16, 15)]
    assert sorted(
        row.row_id for row in quality.filter_rejected_rows(plants).collect()
    ) == [12, 13, 15]
    assert collect_rows(quality.top_failed_values(plants)) == [
        ("-", 2, 1),
        ("yes", 1, 2),
    ]


@pytest.mark.parametrize(
    ("term", "column", "row_ids"),
    [
        ("nuclear", None, [0]),
        ("hydro", "source", [1, 2, 3, 6, 7, 15]),
        ("CEDAR", "name", [2]),
        ("CEDAR", "source", []),
        ("1220", "no such column", [0]),
        (r"^1500\.0$", "output_mw", [1]),
        ("^solar$", "source", [4, 13]),
        ("nan|null|north", None, []),
    ],
)
def test_search(plants, term, column, row_ids):
    assert (
        sorted(
            row.row_id for row in explore.search_column(plants, term, column).collect()
        )
        == row_ids
    )


def test_explore_returns_search_results_or_summary(plants):
    search_results = explore.explore(plants, "fission")
    summary = explore.explore(plants)
    assert collect_rows(search_results["matches"]) == [
        ("Alder", "1,220 MW", 1220, "nuclear", "Op A")
    ]
    assert collect_rows(search_results["count"]) == [(16, 1)]
    assert [row.name for row in summary["preview"].collect()] == [
        name for name, *_ in RAW_ROWS[:10]
    ]
    assert collect_rows(summary["sources"])[:3] == [
        ("hydro", 5, 4, 1),
        ("solar", 2, 1, 2),
        ("", 1, 1, 3),
    ]
    assert set(explore.explore(plants.drop("source"))) == {"preview", "stats"}
    assert explore.explore(plants.drop("output_mw"))["sources"].first()[:2] == (
        "hydro",
        5,
    )
