import os

import pytest

from plantstack.session import build_session
from plantstack.sources.tables import SCHEMAS
from tests.odd_tables import make_edge_case_tables
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Europe/Lisbon",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("plantstack-tests", spark_conf)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a function that builds a DataFrame from a DDL schema and a list of tuples or dicts."""
    return lambda schema, rows: spark.createDataFrame(make_arrow_table(schema, rows))


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir, empty_dir):
    return [sample_dir, odd_dir, empty_dir]


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
