import csv
import logging
from collections import defaultdict
from pathlib import Path

import pytest

from plantstack.operators import extract
from plantstack.plans import cleaning_sql, pricing_sql, scrape
from plantstack.sources.outputs import load_report
from tests import brute_force
from tests.support import (
    assert_same_rows,
    check_data_dirs,
    assert_job_matches_reference,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def _parse_tables(pages):
    return [
        (page, table)
        for page in pages
        if (table := brute_force.parse_first_table(page["html"]))
    ]


def _parse_rows(pages):
    return [
        (page, row_no, cells)
        for page, (_, rows) in _parse_tables(pages)
        for row_no, cells in enumerate(rows)
    ]


def _expected_headers(pages):
    return [
        (page["page_id"], *header)
        for page, (headers, _) in _parse_tables(pages)
        for header in enumerate(headers)
    ]


def _expected_cells(pages):
    return [
        (page["page_id"], row_no, [cell.value() for cell in cells])
        for page, row_no, cells in _parse_rows(pages)
    ]


def _expected_links(pages):
    for page, row_no, cells in _parse_rows(pages):
        yield page["page_id"], row_no, cells[0].link(page["url"]), cells[-1].link(
            page["url"]
        )


def _expected_cell_values(pages):
    return [
        (page["page_id"], row_no, pos, cell.text(), cell.value())
        for page, row_no, cells in _parse_rows(pages)
        for pos, cell in enumerate(cells)
    ]


def _expected_header_drift(pages):
    previous_by_url = {}
    for page, (headers, _) in _parse_tables(
        sorted(pages, key=lambda page: (page["fetched_at"], page["page_id"]))
    ):
        if (
            page["url"] in previous_by_url
            and previous_by_url[page["url"]][1] != headers
        ):
            yield page["page_id"], page["url"], *previous_by_url[page["url"]], headers
        previous_by_url[page["url"]] = page["page_id"], headers


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (scrape.extract_plants, brute_force.extracted_rows),
        (scrape.html_table_headers, _expected_headers),
        (scrape.html_table_rows, _expected_cells),
        (scrape.html_row_links, _expected_links),
        (scrape.html_cell_values, _expected_cell_values),
        (scrape.header_drift, _expected_header_drift),
    ],
)
def test_job_matches_reference_parser(spark, data_dirs, job, expected):
    assert_job_matches_reference(spark, data_dirs, job, expected, "listing_pages")


def test_extraction_reports_rows_with_mismatched_column_count(spark, tmp_path):
    html = "<table><thead><th>A<th>B<th>A<tbody><tr><td>x<td>y<td>z<tr><td>short"
    data_dir = write_tables(
        tmp_path / "in",
        listing_pages=[{"page_id": 1, "url": "https://a.example", "html": html}],
    )
    assert sorted(
        collect_rows(scrape.extract_plants(spark, data_dir, str(tmp_path)))
    ) == [
        (1, 0, ["A", "B", "plant_url", "wikidata_url"], ["z", "y", None, None]),
        (1, 1, ["col_0", "plant_url", "wikidata_url"], ["short", None, None]),
    ]
    assert load_report(spark, f"{tmp_path}/raw_records") == {
        "n_records": 2,
        "n_mismatched": 1,
    }


def test_disabling_prefer_numeric_child_returns_full_cell_text(frame):
    pages = frame(
        "page_id bigint, url string, html string",
        [(1, "https://a.example", "<table><td><b>500</b> kW")],
    )
    assert extract.html_table_rows(pages, prefer_numeric_child=False).first().cells == [
        "500 kW"
    ]


def test_lost_units_reports_capacity_with_and_without_unit(frame):
    cells = [
        "<b>500</b> kW",
        "<b>5</b> MW",
        "500 kW",
        "Unit <b>2</b> West",
        "<b>750</b> W",
        "<b>2 GW</b>",
    ]
    pages = frame(
        "page_id bigint, url string, html string",
        [(1, "", "<td>".join(["<table>", *cells]))],
    )
    expected = [
        (1, 0, 0, "500 kW", "500", 0.5, 500.0),
        (1, 0, 4, "750 W", "750", 0.00075, 750.0),
    ]
    assert_same_rows(extract.lost_units(pages), expected)


def _expected_clean_plants(pages, scratch_dir):
    """Yield plant records extracted from the pages by the reference parser and cleaned in SQL."""
    pages = sorted(pages, key=lambda page: page["page_id"])
    records = [
        (page, record)
        for page in pages
        for record in brute_force.extract_page_records(page)
    ]
    raw_rows = [
        (n, page["page_id"], "", list(record), list(record.values()))
        for n, (page, record) in enumerate(records)
    ]
    columns, rows = run_sql(
        write_tables(scratch_dir, raw_records=raw_rows), cleaning_sql.CLEAN_PLANTS
    )
    for row in rows:
        page, _ = records[row[0]]
        yield {
            **dict(zip(columns, row)),
            "stamp": f"{page['run_at']:%Y%m%d_%H%M%S}",
            "area": page["area"],
        }


def test_pages_to_merit_order_matches_reference_sql(spark, data_dirs, tmp_path):
    sql = f"SELECT area[:15], area[16:], * EXCLUDE (area) FROM ({pricing_sql.MERIT_ORDER})"

    def check(data_dir):
        scratch_dir = tmp_path / Path(data_dir).name
        plants = _expected_clean_plants(
            read_table_rows(data_dir, "listing_pages"), scratch_dir
        )
        keyed_plants = [
            {**plant, "area": plant["stamp"] + plant["area"]} for plant in plants
        ]
        _, expected = run_sql(write_tables(scratch_dir, plants=keyed_plants), sql)
        assert_same_rows(
            scrape.pages_to_merit_order(spark, data_dir), expected, data_dir
        )

    check_data_dirs(spark, data_dirs, check)


def _expected_datasets(pages, scratch_dir):
    plants_by_run = defaultdict(list)
    for plant in _expected_clean_plants(pages, scratch_dir):
        plants_by_run[plant["stamp"]].append((plant["source"], plant["output_mw"]))
    for run_timestamp, plants in plants_by_run.items():
        valid_mw = [mw for _, mw in plants if mw is not None]
        stack_rows = [(source, mw) for source, mw in plants if None not in (source, mw)]
        yield run_timestamp, "full", len(plants), float(sum(valid_mw))
        yield run_timestamp, "valid", len(valid_mw), float(sum(valid_mw))
        if stack_rows:
            yield run_timestamp, "stack", len(dict(stack_rows)), sum(
                mw for _, mw in stack_rows
            )


def _read_csv_files(snapshot_dir: Path):
    for part in sorted(snapshot_dir.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as file:
            yield list(csv.reader(file))


def test_published_snapshots_match_reported_datasets(spark, data_dirs, tmp_path):
    prefixes = {
        "full": "plants_full_",
        "valid": "plants_valid_",
        "stack": "power_stack_",
    }

    def check(data_dir):
        root = tmp_path / Path(data_dir).name
        datasets = collect_rows(
            scrape.publish_snapshot(spark, data_dir, str(root / "out"))
        )
        assert_same_rows(
            datasets,
            _expected_datasets(
                read_table_rows(data_dir, "listing_pages"), root / "raw"
            ),
            data_dir,
        )
        assert len(list(root.glob("out/*.csv"))) == len(datasets)
        for run_timestamp, kind, n_rows, _ in datasets:
            files = list(
                _read_csv_files(root / "out" / f"{prefixes[kind]}{run_timestamp}.csv")
            )
            assert files and all("Source" in lines[0] for lines in files)
            assert sum(len(lines) - 1 for lines in files) == n_rows
            if kind == "stack":
                [[header, *lines]] = files
                assert header == ["Source", "Total_MW", "Plant_Count", "Avg_MW"]
                assert lines == sorted(
                    lines, key=lambda line: (-float(line[1]), line[0])
                )
            else:
                sort_keys = [
                    [(int(line[1]), int(line[2])) for line in lines[1:]]
                    for lines in files
                ]
                assert files[0][0][1:3] == ["page_id", "row_no"] and sort_keys == list(
                    map(sorted, sort_keys)
                )

    check_data_dirs(spark, data_dirs, check)
