import csv
import os

import pytest
from plantstack.plans import capacity

PLANTS_SCHEMA = "row_id bigint, source string, output_mw double"


def _write_snapshot_file(folder, name, source="hydro", mtime=0):
    path = folder / name
    path.write_text(f"Source,Output_MW\n{source},1\n")
    os.utime(path, (mtime, mtime))
    return path


def test_stack_summary_writes_one_csv_per_area_in_rank_order(spark, odd_dir, tmp_path):
    summary = capacity.publish_stack_summary(
        spark, odd_dir, str(tmp_path), "20250101_000000"
    )
    summary = summary.orderBy("rank_no").collect()
    snapshot_dir = tmp_path / "power_stack_20250101_000000.csv"
    assert (
        len(list(snapshot_dir.glob("area=*/*.csv")))
        == len({row.area for row in summary})
        == 3
    )
    [north_csv] = snapshot_dir.glob("area=North/*.csv")
    header, *lines = csv.reader(north_csv.read_text(encoding="utf-8").splitlines())
    assert header == ["Source", "Total_MW", "Plant_Count", "Avg_MW"]
    assert [
        (source, float(mw), int(n), float(avg)) for source, mw, n, avg in lines
    ] == [tuple(row)[1:5] for row in summary if row.area == "North"]
