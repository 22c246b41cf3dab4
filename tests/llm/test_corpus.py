from plantstack.llm.corpus import (
    SMALL_ARROW_BATCH_CONF,
    lean_settings,
    materialize,
    workspace,
)
from plantstack.sources.folders import Location


def test_workspace_deletes_its_temp_files_and_restores_conf(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "5m")
    with workspace(session) as materialize_temp:
        temp_df = materialize_temp(session.range(5)).rows
        result_df = materialize(temp_df.filter("id < 2")).rows
    assert not any(Location(session, path).exists() for path in temp_df.inputFiles())
    assert (
        result_df.count() == 2
        and session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "5m"
    )


def test_conf_is_restored_only_after_last_overlapping_job_exits(spark):
    session, (conf_key, override_value) = spark.newSession(), SMALL_ARROW_BATCH_CONF
    session.conf.set(conf_key, "5m")
    first_context = lean_settings(session)
    second_context = lean_settings(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert session.conf.get(conf_key) == override_value
    assert session.conf.get(conf_key) == "5m"
