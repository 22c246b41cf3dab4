"""Small edge-case input tables that still satisfy the input constraints. All data is synthetic.

Values are drawn from small pools, so ties, duplicate keys and skew (one key on a third of the rows) are common.
"""

import csv
import io
from datetime import datetime, timedelta
from random import Random

AREAS = ["North", "North", "South", "East/West", "Öst", "no plants"]
SOURCES = [
    *["hydro"] * 6,
    *[
        " Hydro\xa0",
        "hydro;solar",
        "SOLAR",
        "wind",
        "wind; wind;",
        "gas; oil;Oil",
        "gas;oil",
        "nuclear",
        "waste",
    ],
    *[
        "battery",
        " Battery;wind",
        "reservoir",
        "éolien",
        "combustion",
        "biomass",
        "coal",
        "unknown",
        "waste_heat",
    ],
    *[
        None,
        "",
        " ",
        ";gas",
        "N/A",
        " n/a",
        "nan",
        "NAN",
        "None",
        "none",
        "\u2003wind\u3000",
    ],
]
METHODS = [
    *[
        "run-of-the-river",
        " Water-Storage\t",
        "water-pumped-storage",
        "thermal;water-storage",
    ],
    *["water-storage, run-of-the-river", "combustion", "NULL", "", None],
]
OPERATORS = [
    *["Big Power"] * 5,
    *[
        " BIG POWER\n",
        "Ålder",
        "ålder",
        "Birch",
        "Cedar",
        "Dune",
        "𝒵ed",
        "ｚed",
        "",
        "\xa0",
        None,
    ],
]
LEGAL_NAMES = ["One Ltd", " one ltd", "Two SA", "birch", *[None] * 60, *["", " "] * 10]
NAMES = [
    *[
        "Upper Alder Hydro Station",
        "upper  alder hydro station ",
        "Upper Alder Hydro Stations",
    ],
    "Upper Alder Hydro Station 2",
    *[
        "aaa",
        "aaaa",
        "ab",
        "Mühle 🔆 am Fluss",
        "MÜHLE 🔆 am Fluss 2",
        "Nuclear Lane",
        "Unit 2 West",
        "#1",
        "nan",
    ],
    *[
        'say "dam", twice',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "lone\r",
        " ",
        "",
        None,
    ],
]
CAPACITIES = [
    None,
    None,
    0.0,
    0.00075,
    0.1,
    0.2,
    0.3,
    0.5,
    1.0,
    2.5,
    10.0,
    10.0,
    12.5,
    100.0,
    1000.0,
    1220.0,
]
CAPACITY_TEXTS = [
    *[
        "1,220 MW",
        "21.00 MW",
        "125 kW",
        "1015 kW",
        "1.5 GW",
        "750 W",
        "0 MW",
        "1.220",
        "0.125 MW",
        "1,5 MW",
        "-5 MW",
    ],
    *[
        "5 MW (500 kW)",
        "2 GWh",
        "10-20 MW",
        "1,220,5 kW",
        "12,345,678 W",
        ".500",
        "5. MW",
        "7",
        "3\nMW",
        ",5,",
    ],
    *[
        "ca. 5 MW",
        "1.220.000 W",
        "a, 5",
        "５ MW",
        "yes",
        "-",
        ".",
        " ",
        "\xa0",
        "",
        None,
    ],
]
LAYOUTS = [
    *[[f"col_{i}" for i in range(width)] for width in (1, 4, 6, 7, 7, 7)],
    ["Name", "Output", "Source", "source"],
    ["Name", "Operator", "col_2", "col_3", "Source", "Method"],
    ["Source", "col_1", "Operator_Name", "col_2", "Size", "row_id"],
    ["Name", "Peak", "Power_Output", "Output_MW"],
    ["Installed Capacity", "a.b `c`", "Output"],
]
CELLS = [
    *[
        "Alder",
        " 21.00\n MW ",
        "<span>500</span> kW",
        "<b>about</b> 5 MW",
        "1.5&nbsp;GW",
        "hydro",
        "Solar",
        "",
        "-",
    ],
    *[
        '<a href="/p/1?a=1&amp;b=2">P &amp; Q</a>',
        "<a name=x>mark</a><a href=later>1</a>",
        "<A HREF='../up'>up</A>",
    ],
    *[
        "one<br>two <BR/> ",
        "<!-- <td>9 MW</td> -->7 MW",
        '<script>x("</td>")</script>wind',
        "<i><b>3</b> x</i> 4 MW",
    ],
    *[
        '<span title="a > b">gas</span>',
        "<table><tr><td>in </td><td>8 kW</td></tr></table> out",
        "5 < 6 MW",
    ],
]
HEADERS = [
    [],
    ["Name", "", "Output", "Source"],
    ["A", "B", "A", "plant_url"],
    ["Name", "Size<br>(MW)", "Source", "source"],
]
PAGES_WITHOUT_ROWS = [
    None,
    "",
    "<p>Slow down</p>",
    "<!-- <table><td>1 -->",
    "<table>",
    "<table><thead><th>Only",
]
CSV_HEADERS = [
    *[["Name", "Operator", "Source", "Method", "plant_url", "Output_MW"]] * 3,
    *[
        ["Output_MW", "Method", "Source"],
        ["Source", "Method", "Source", "Output_MW", "Output"],
    ],
    *[["Name", "source", "Output_MW"], ["Name", "Source"]],
]
CSV_NUMBERS = [
    *["12.5", "0", " +3 ", "1E3", "2.5e-1", ".5", "7.", "-4"],
    *["1,220", "5 MW", "7d", "1e999", "inf", "NaN", "５", ""],
]

# Start of daylight saving time in the test session's time zone: 01:00 jumps to 02:00.
START_TIME = datetime(2025, 3, 30, 1)
FIRST_ID = 2**60


def _random_ids(rng: Random, n: int) -> list[int]:
    return [FIRST_ID + offset for offset in rng.sample(range(3 * n), n)]


def _make_plant(rng: Random) -> dict:
    return {
        "area": rng.choice(AREAS[:-1]),
        "name": rng.choice(NAMES),
        "operator": rng.choice(OPERATORS),
        "operator_name": rng.choice(LEGAL_NAMES),
        "source": rng.choice(SOURCES),
        "method": rng.choice(METHODS),
        "plant_url": rng.choice(
            ["u/hot", "u/hot", None, "", *(f"u/{rng.randrange(n)}" for n in (60, 9))]
        ),
        "wikidata_url": rng.choice(
            [None, None, None, None, "", f"u/{rng.randrange(80)}"]
        ),
        "output_mw": rng.choice(CAPACITIES),
    }


def _make_history(rng: Random) -> list[dict]:
    rows = []
    for row_id in _random_ids(rng, 500):
        row = _make_plant(rng)
        if rng.random() < 0.7:
            row = {
                **_make_plant(Random(row["plant_url"] or "")),
                "area": row["area"],
                "plant_url": row["plant_url"],
            }
        days = rng.choice(
            [0, 1, 33, 95, 120, 130] if row["area"] != "South" else [1, 33]
        )
        scraped_at = START_TIME + timedelta(days=days)
        loaded_at = scraped_at + timedelta(hours=rng.choice([0, 1, 24, 25, 24 * 40]))
        plant_url = (
            None
            if (row["area"], days) in (("Öst", 33), ("East/West", 130))
            else row["plant_url"]
        )
        rows.append(
            {
                **row,
                "row_id": row_id,
                "scraped_at": scraped_at,
                "loaded_at": loaded_at,
                "plant_url": plant_url,
            }
        )
    return rows + rng.sample(rows, 50) + rows[:1] * 250


def _make_grid_load(rng: Random, plants: list[dict]) -> list[dict]:
    rows = []
    for meter_id, area in enumerate(AREAS[1:] * 2):
        capacity = sum(
            plant["output_mw"] or 0 for plant in plants if plant["area"] == area
        )
        loads = [
            None,
            0.0,
            -0.1,
            0.1,
            12.5,
            *(round(capacity * share, 6) for share in (0.2, 0.45, 0.5, 1, 1)),
        ]
        for hour in rng.sample(range(-3, 60), 50):
            load = rng.choice(loads)
            ts = START_TIME + timedelta(hours=hour)
            rows.append(
                {
                    "meter_id": meter_id,
                    "area": area,
                    "hour_at": ts,
                    "load_mw": load,
                    "received_at": ts,
                }
            )
    return rows + rng.sample(rows, 60) + rows[:1] * 250


def _make_raw_plant(rng: Random, row_id: int) -> dict:
    plant = _make_plant(rng)
    plant["output"] = rng.choice(
        CAPACITY_TEXTS if plant["area"] != "Öst" else ["-", None]
    )
    cells = [
        plant[name]
        for name in ("name", "operator", "operator_name", "output", "source", "method")
    ]
    scraped_at = START_TIME + timedelta(minutes=rng.randrange(-90, 90))
    return {
        **plant,
        **{f"col_{i}": cell for i, cell in enumerate(cells)},
        "row_id": row_id,
        "scraped_at": scraped_at,
    }


def _make_raw_record(rng: Random, row_id: int) -> dict:
    scrape_id = rng.choice([0, 1, rng.randrange(30)])
    layouts = {0: LAYOUTS[3:7], 1: LAYOUTS[6:10]}.get(scrape_id, LAYOUTS)
    names = [*rng.choice(layouts), "plant_url", "wikidata_url"]
    pools = Random(f"{scrape_id}{names}").choices(
        [CAPACITY_TEXTS, CAPACITY_TEXTS[:12], SOURCES, NAMES, [None]], k=9
    )
    values = [rng.choice(pool) for pool in pools[: len(names)]]
    return {
        "row_id": row_id,
        "scrape_id": scrape_id,
        "area": "North",
        "field_names": names,
        "field_values": values,
    }


def _make_html(rng: Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(PAGES_WITHOUT_ROWS)
    cell_end_tag, row_end_tag = rng.choice(
        [("</td>", "</tr>"), ("", ""), ("</TD>", "")]
    )
    header = "".join(f"<th>{text}</th>" for text in rng.choice(HEADERS))
    grid = [
        rng.choices(CELLS, k=rng.choice([0, 1, 4, 4, 7]))
        for _ in range(rng.randrange(30))
    ]
    rows = [
        "<tr>" + "".join(f"<td>{cell}{cell_end_tag}" for cell in cells) + row_end_tag
        for cells in grid
    ]
    body = rng.choice(["", "</tbody><tbody>", "<tr><th>group</tr>"]).join(rows)
    suffix = rng.choice(
        [
            "",
            "</table>",
            "<tfoot><tr><td>9 MW</table>",
            "</table><table><tr><td>second</table>",
        ]
    )
    return f"<html><body><table><thead><tr>{header}</tr></thead>{body}{suffix}"


def _make_page(rng: Random, page_id: int) -> dict:
    run_no = rng.randrange(4)
    run_at = START_TIME + timedelta(days=run_no)
    return {
        "page_id": page_id,
        "url": f"https://plants.example/list/{rng.choice([0, 0, 1, 2, 3])}",
        "area": rng.choice(AREAS),
        "run_at": run_at,
        "fetched_at": run_at + timedelta(minutes=rng.choice([0, 0, 5, 70])),
        "html": {
            2: "<p>Closed today</p>",
            3: "<table><tr><td>Alder<td>unknown</table>",
        }.get(run_no)
        or _make_html(rng),
    }


def _make_csv(rng: Random) -> str | None:
    header = rng.choice(CSV_HEADERS)
    pools = {
        "Source": SOURCES,
        "source": SOURCES,
        "Method": METHODS,
        "Output_MW": CSV_NUMBERS,
    }
    records = [
        [rng.choice(pools.get(name, NAMES)) for name in header]
        for _ in range(rng.choice([0, 3, 25, 25]))
    ]
    buffer = io.StringIO()
    line_ending, quoting = rng.choice(
        [("\n", csv.QUOTE_ALL), ("\r\n", csv.QUOTE_MINIMAL)]
    )
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerows(
        [header, *(record[: rng.choice([0, 1, 9, 9, 9, 9])] for record in records)]
    )
    content = rng.choice(["", "", "\ufeff", "\n"]) + buffer.getvalue()
    malformed = [
        None,
        "",
        "\ufeff\r\n",
        content + 'a,"never closed\nb',
        content + "," * len(header),
    ]
    return rng.choice([*[content, content.removesuffix(line_ending)] * 10, *malformed])


def _make_snapshot_file(rng: Random, file_id: int) -> dict:
    prefix = rng.choice(
        [
            "plants_full_",
            "plants_full_",
            "plants_valid_",
            "power_stack_",
            "Plants_full_",
        ]
    )
    suffix = rng.choice([f"20250330_{file_id % 10**6:06}", f"copy{file_id}"])
    return {
        "file_id": file_id,
        "folder": rng.choice(
            ["hot", f"folder {rng.randrange(30)}", f"folder {rng.randrange(30)}"]
        ),
        "file_name": prefix + suffix + rng.choice([*[".csv"] * 8, ".CSV", ".csv.tmp"]),
        "modified_at": START_TIME + timedelta(hours=rng.randrange(3)),
        "content": _make_csv(rng),
    }


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    plants = [
        {**_make_plant(rng), "row_id": row_id} for row_id in _random_ids(rng, 400)
    ]
    plants += [
        {"row_id": -1, "area": "only gaps", "source": "tidal"},
        {"row_id": 0, "area": "zero", "output_mw": 0.0},
    ]
    terms = [
        "HYDRO",
        "mühle",
        r"^\D",
        r"^0\.00075$",
        r"^1220\.0",
        "lines$",
        "(dam",
        "[",
        "",
        None,
        "nan",
        "^$",
        "🔆",
    ]
    tables = {
        "plants": plants,
        "plant_history": _make_history(rng),
        "grid_load": _make_grid_load(rng, plants),
        "raw_plants": [
            _make_raw_plant(rng, row_id) for row_id in _random_ids(rng, 400)
        ],
        "raw_records": [
            _make_raw_record(rng, row_id) for row_id in _random_ids(rng, 500)
        ],
        "listing_pages": [_make_page(rng, page_id) for page_id in _random_ids(rng, 90)],
        "snapshot_files": [
            _make_snapshot_file(rng, file_id) for file_id in _random_ids(rng, 150)
        ],
        "fuel_costs": [
            *[
                ("low", "hydro", "reservoir", -5),
                ("low", "gas", None, 50),
                ("low", "wind", None, -5),
            ],
            *[
                ("high", "hydro", "unknown_hydro", 70),
                ("high", "reservoir", None, 1),
                ("unused", "fusion", None, 9),
            ],
        ],
        "saved_searches": [
            (len(terms) * i + j, term, column)
            for i, column in enumerate([None, "name", "Source", "output_mw"])
            for j, term in enumerate(terms)
        ],
        "areas": [
            *[
                ("North", "South"),
                ("South", "Ring"),
                ("Ring", "North"),
                ("Öst", "Öst"),
                ("zero", "Ring"),
            ],
            *[
                ("East/West", "level 0"),
                *((f"level {i}", f"level {i + 1}") for i in range(9)),
                ("unused", None),
            ],
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
