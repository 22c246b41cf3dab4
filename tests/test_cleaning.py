from plantstack.operators import clean, layouts
from plantstack.sources.tables import SCHEMAS
from tests.support import collect_rows

POSITIONAL_COLUMNS = [f"col_{i}" for i in range(7)]


def _positional_layout(capacities, name="Alder", legal_name="Op Ltd"):
    return POSITIONAL_COLUMNS, [
        [name, "Op", legal_name, capacity, "Hydro", "dam", "K1"]
        for capacity in capacities
    ]


def _named_layout(header, capacities):
    return ["Name", header], [["Alder", capacity] for capacity in capacities]


# One scrape per case: ((field names, rows), expected capacity field, expected reason).
CASES = [
    (_positional_layout(["5 MW"]), "Power_Output", "name"),
    (_positional_layout(["x"], legal_name="5 MW"), "Operator_Name", "content"),
    (_named_layout("Output", ["5 MW"]), "Output", "content"),
    (_named_layout("Output", ["5"]), "Output", "fallback"),
    (_named_layout("Capacity", ["5"]), None, "none"),
    (_positional_layout(["5 MW"] * 5 + ["-"] * 25), "Power_Output", "name"),
    (_positional_layout(["5 MW"] * 4 + [""] * 6 + ["5 MW"] * 20), None, "none"),
    (_positional_layout([None] * 30 + ["5 MW"]), "Power_Output", "name"),
    (_positional_layout(["5 MW"], name="Unit 2 West"), None, "none"),
    (_named_layout("Size", ["-"] * 14 + ["5 MW"] * 6), "Size", "content"),
    (_named_layout("Size", ["-"] * 15 + ["5 MW"] * 15), None, "none"),
    (_named_layout("Size", ["5 W"]), None, "none"),
]


def _records(scrapes):
    return [
        (1000 * scrape_id + n, scrape_id, "North", names, values)
        for scrape_id, (names, rows) in enumerate(scrapes)
        for n, values in enumerate(rows)
    ][::-1]


def test_capacity_field_is_resolved_per_layout(frame):
    records_df = frame(SCHEMAS["raw_records"], _records(scrape for scrape, *_ in CASES))
    resolved_df = layouts.resolve_capacity_column(records_df).orderBy("scrape_id")
    assert collect_rows(resolved_df.select("capacity_field", "reason")) == [
        case[1:] for case in CASES
    ]


def test_detection_rules_can_be_configured_or_bypassed(frame):
    records_df = frame(
        SCHEMAS["raw_records"], _records([_named_layout("Size", ["5 MW"] + ["7"] * 9)])
    )
    lenient_df = layouts.resolve_capacity_column(
        records_df, layouts.DetectionRules(second_share=0.1)
    )
    explicit_df = layouts.resolve_capacity_column(records_df, capacity_column="Size")
    assert collect_rows(lenient_df.select("capacity_field", "reason")) == [
        ("Size", "content")
    ]
    assert (
        sorted(
            row.output_mw
            for row in clean.clean_plants(records_df, explicit_df).collect()
        )
        == [5] + [7] * 9
    )


def test_first_non_null_samples_each_field_independently(frame):
    records_df = frame(
        SCHEMAS["raw_records"],
        _records([(["A", "B"], [["a", None], ["", None], ["c", "d"]])]),
    )
    samples_df = layouts.first_non_null(records_df, 2).select(
        "pos", "sample_no", "value"
    )
    assert sorted(collect_rows(samples_df)) == [(0, 1, "a"), (0, 2, ""), (1, 1, "d")]


def test_positional_column_names_depend_on_capacity_column(frame):
    raw_df = frame(", ".join(f"{name} string" for name in POSITIONAL_COLUMNS), [])
    assert clean.rename_positional(raw_df, "col_3").columns[3:] == [
        "power_output",
        "source",
        "method",
        "col_6",
    ]
    assert clean.rename_positional(raw_df, None).columns[3:] == [
        "source",
        "method",
        "col_5",
        "col_6",
    ]
    assert clean.derive_capacity(raw_df, None).dtypes[-2:] == [
        ("output_raw", "string"),
        ("output_mw", "double"),
    ]
