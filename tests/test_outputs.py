from types import SimpleNamespace

import pytest
from pyspark.sql.functions import count

from plantstack.sources import scratch
from plantstack.sources.folders import Location
from plantstack.sources.outputs import (
    BatchTable,
    load_report,
    load_table,
    resolve_output_folder,
    save_table,
)
from tests.support import assert_same_rows


def test_save_table_adds_version_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for n in (2, 3):
        save_table(spark.range(n), Location(spark, tmp_path), count("*").alias("n"))
    assert (
        load_table(spark, str(tmp_path)).count()
        == load_report(spark, str(tmp_path))["n"]
        == 3
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "version=0",
        "version=1",
    ]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    def failing_write(staging):
        (staging / "part-0").write_text("half")
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        Location(spark, tmp_path).publish("version=0", failing_write)
    assert not list(tmp_path.iterdir())
    with pytest.raises(FileNotFoundError):
        load_table(spark, str(tmp_path))


def test_batch_append_is_idempotent_and_latest_batch_wins_per_key(
    spark, frame, tmp_path
):
    schema = "key string, value int"
    table = BatchTable(Location(spark, tmp_path), schema)
    assert table.read().isEmpty()
    table.append(frame(schema, [("a", 1), ("a", 2), ("b", 3)]), 0)
    table.append(frame(schema, [("a", 4)]), 1)
    frame(schema, [("left by a killed job", 0)]).write.parquet(f"{tmp_path}/_staging-0")

    reopened = BatchTable(Location(spark, tmp_path), schema)
    assert_same_rows(reopened.append(frame(schema, [("never", 0)]), 1), [("a", 4)])
    assert_same_rows(reopened.read_newest(["key"]), [("a", 4), ("b", 3)])
    assert (reopened.read(before=1).count(), reopened.read().count()) == (3, 4)


def test_scratch_and_default_output_paths_are_under_shared_folder(spark):
    shared_path = scratch.get_shared_folder(spark).path
    assert scratch.new_scratch_path(spark).startswith(
        shared_path
    ) and resolve_output_folder(spark, None).path.startswith(shared_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
