"""Tables that are kept up to date end up the same however their rows arrive, and wherever a job is stopped."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from plantstack.plans import changes, changes_sql, streams, streams_sql
from plantstack.sources.folders import Location
from plantstack.sources.tables import stream_table
from plantstack.streaming import upserts
from plantstack.streaming.snapshots import HistoryDeduplicator
from tests import brute_force
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    assert_job_matches_reference,
    collect_rows,
    write_tables,
)

TABLES = make_edge_case_tables(seed=2)


@contextmanager
def stopped_before(path_ending):
    """Make a job fail just before it publishes the folder whose path ends like this."""
    move_to = Location.move_to

    def move_or_stop(source, target):
        if target.path.endswith(path_ending):
            raise OSError("stopped for the test")
        move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="stopped for"
    ):
        patch.setattr(Location, "move_to", move_or_stop)
        yield


def _run_incrementally_with_crash(spark, job, table, last_write, folder):
    """Run a job after each third of a shuffled table. The second run is stopped with its batch half written."""
    rows, output = TABLES[table], str(folder / "out")
    data_dir = write_tables(
        folder / "in", plants=TABLES["plants"], **{table: rows[0::3]}
    )
    job(spark, data_dir, output)
    write_tables(folder / "in", **{table: rows[1::3]})
    with stopped_before(last_write):
        job(spark, data_dir, output)
    write_tables(folder / "in", **{table: rows[2::3]})
    return job(spark, data_dir, output), data_dir


def _read_stored_ids(spark, path, column="row_id"):
    return sorted(
        row[0] for row in spark.read.parquet(str(path)).select(column).collect()
    )


def _ledger(pages):
    for page in pages:
        table = brute_force.parse_first_table(page["html"])
        headers, rows = table or ([], [])
        status = "ok" if rows else "no_rows" if table else "no_table"
        yield page["page_id"], page["area"], status, len(rows), sum(
            len(row) != len(headers) for row in rows
        )


def test_page_ledger(spark, data_dirs):
    assert_job_matches_reference(
        spark, data_dirs, streams.stream_page_ingest, _ledger, "listing_pages"
    )


def test_pages_are_ingested_once(spark, tmp_path):
    pages = TABLES["listing_pages"]
    ledger, _ = _run_incrementally_with_crash(
        spark,
        streams.stream_page_ingest,
        "listing_pages",
        "page_ledger/batch=1",
        tmp_path,
    )
    assert_same_rows(ledger, _ledger(pages))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/records").drop("batch"),
        brute_force.extracted_rows(pages),
    )
    without_table = sorted(
        page_id for page_id, _, status, *_ in _ledger(pages) if status == "no_table"
    )
    assert (
        _read_stored_ids(spark, tmp_path / "out/quarantined_pages", "page_id")
        == without_table
    )


def test_history_rows_are_appended_once(spark, tmp_path):
    runs, data_dir = _run_incrementally_with_crash(
        spark,
        streams.stream_history_dedup,
        "plant_history",
        "deliveries/batch=1",
        tmp_path,
    )
    assert_matches_sql(runs, data_dir, streams_sql.STREAM_HISTORY_DEDUP)
    assert _read_stored_ids(spark, tmp_path / "out/history") == sorted(
        {row["row_id"] for row in TABLES["plant_history"]}
    )


@pytest.mark.parametrize(
    ("job", "table", "last_write"),
    [
        (streams.stream_current_stack, "plant_history", "current_stack/version=1"),
        (
            streams.stream_capacity_changes,
            "plant_history",
            "capacity_changes/changes/batch=1",
        ),
        (streams.stream_tight_supply, "grid_load", "tight_spells/version=1"),
    ],
)
def test_result_is_that_of_one_pass(spark, tmp_path, job, table, last_write):
    result, data_dir = _run_incrementally_with_crash(
        spark, job, table, last_write, tmp_path
    )
    assert_matches_sql(result, data_dir, getattr(streams_sql, job.__name__.upper()))


def test_a_running_stream_takes_in_files_as_they_come(spark, tmp_path):
    history = TABLES["plant_history"]
    data_dir = write_tables(tmp_path / "in", plant_history=history[:400])
    dedup = HistoryDeduplicator(Location(spark, tmp_path / "out"))
    query = dedup.start(
        stream_table(spark, data_dir, "plant_history", files_per_batch=1),
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        write_tables(tmp_path / "in", plant_history=history[400:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(dedup.read(), data_dir, streams_sql.STREAM_HISTORY_DEDUP)


def test_late_readings_join_and_withdraw_spells(spark, tmp_path):
    def spells_after(meter_id, loads):
        readings = [
            (meter_id, "North", datetime(2025, 1, 1, hour), mw)
            for hour, mw in loads.items()
        ]
        data_dir = write_tables(tmp_path / "in", grid_load=readings)
        spells = streams.stream_tight_supply(spark, data_dir, f"{tmp_path}/out")
        return sorted(
            (spell.first_hour.hour, spell.last_hour.hour) for spell in spells.collect()
        )

    write_tables(
        tmp_path / "in", plants=[{"row_id": 1, "area": "North", "output_mw": 100.0}]
    )
    assert spells_after(1, {0: 95.0, 1: 90.0, 2: 95.0, 5: 91.0}) == [
        (0, 0),
        (2, 2),
        (5, 5),
    ]
    assert spells_after(2, {1: 0.1, 5: -1.0}) == [(0, 2)]


def test_a_late_row_withdraws_a_capacity_change(spark, tmp_path):
    def changes_after(*sightings):
        rows = [
            {
                "row_id": n,
                "area": "North",
                "plant_url": "u",
                "scraped_at": datetime(2025, month, 1),
                "output_mw": mw,
            }
            for n, month, mw in sightings
        ]
        data_dir = write_tables(tmp_path / "in", plant_history=rows)
        found = streams.stream_capacity_changes(spark, data_dir, f"{tmp_path}/out")
        return collect_rows(found.select("n_changes", "old_mw", "new_mw"))

    write_tables(
        tmp_path / "in",
        plant_history=[(9, "North", datetime(2025, 1, 1), None, "untouched")],
    )
    assert changes_after((1, 1, 5.0), (2, 2, 7.0)) == [(1, 5.0, 7.0)]
    assert changes_after((3, 2, None)) == []
    assert _read_stored_ids(
        spark, tmp_path / "out/capacity_changes/changes/batch=1", "plant_url"
    ) == ["u"]


@pytest.mark.parametrize(
    ("job", "table", "third_month"),
    [
        (changes.upsert_plant_register, "plant_register/sighted/changes", "batch=2"),
        (changes.refresh_run_summaries, "run_summaries", "batch=2"),
    ],
)
def test_monthly_job_resumes_and_takes_in_a_month_again_if_it_grows(
    spark, tmp_path, job, table, third_month
):
    history = TABLES["plant_history"]
    output = tmp_path / "out"
    held_back = [row for row in history if row["loaded_at"].month == 5][::2]
    early = [row for row in history if row not in held_back]
    data_dir = write_tables(
        tmp_path / "in", plants=TABLES["plants"], plant_history=early
    )

    def last_number():
        return max(int(path.name.split("=")[1]) for path in (output / table).iterdir())

    with stopped_before(f"{table}/{third_month}"):
        job(spark, data_dir, str(output))
    at_stop = last_number()
    job(spark, data_dir, str(output))
    finished = last_number()
    assert finished - at_stop == len({row["loaded_at"].month for row in early}) - 2
    job(spark, data_dir, str(output))
    assert last_number() == finished

    write_tables(tmp_path / "in", plant_history=held_back)
    assert_matches_sql(
        job(spark, data_dir, str(output)),
        data_dir,
        getattr(changes_sql, job.__name__.upper()),
    )
    assert last_number() == finished + 1


def test_a_month_replaces_only_the_runs_it_touches_and_unlinked_rows_are_set_aside(
    spark, tmp_path
):
    plant = {"scraped_at": datetime(2025, 1, 1), "source": "wind", "output_mw": 1.0}
    arrivals = [(1, "North", 1, "u/1"), (2, "South", 1, "u/2"), (3, "North", 2, None)]
    history = [
        {
            **plant,
            "row_id": row_id,
            "area": area,
            "loaded_at": datetime(2025, month, 2),
            "plant_url": url,
        }
        for row_id, area, month, url in arrivals
    ]
    data_dir = write_tables(tmp_path / "in", plants=[], plant_history=history)
    changes.refresh_run_summaries(spark, data_dir, str(tmp_path))
    february = spark.read.parquet(f"{tmp_path}/run_summaries/batch=1")
    assert collect_rows(february.select("area", "plant_count")) == [("North", 2)]
    changes.upsert_plant_register(spark, data_dir, str(tmp_path))
    assert _read_stored_ids(spark, tmp_path / "rows_without_link") == [3]

    march = {**history[0], "loaded_at": datetime(2025, 3, 2)}
    write_tables(
        tmp_path / "in",
        plant_history=[
            {**march, "row_id": 4},
            {**march, "row_id": 5, "plant_url": None},
        ],
    )
    assert changes.upsert_plant_register(spark, data_dir, str(tmp_path)).count() == 2
    assert _read_stored_ids(
        spark, tmp_path / "plant_register/sighted/changes/batch=2"
    ) == [4]
    assert _read_stored_ids(spark, tmp_path / "rows_without_link/batch=1") == [5]


def test_changes_are_merged_into_a_base_now_and_then(
    spark, frame, tmp_path, monkeypatch
):
    def greatest(rows):
        return rows.groupBy("key").max("value").toDF(*rows.columns)

    monkeypatch.setattr(upserts, "CHANGES_PER_BASE", 2)
    schema = "key int, value int"
    table = upserts.UpsertTable(Location(spark, tmp_path), schema, greatest)
    for rows in ([(1, 1), (2, 1)], [(1, 2), (2, 0)], [(1, 3)], [(3, 4)]):
        table.upsert(frame(schema, rows))
    assert table.base.numbers == [2]
    assert_same_rows(table.read(), [(1, 3), (2, 1), (3, 4)])
