import os
from pathlib import Path

import pytest

from cuadre.session import create_session
from cuadre.sources.lake import Lake
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_books


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that splits even tiny tables into several partitions, in a DST time zone."""
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_books(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_books(tmp_path_factory):
    return write_books(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_books(tmp_path_factory):
    return write_books(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def make_books(tmp_path_factory):
    """Return a factory that writes a source directory from rows per table. Omitted tables are empty."""
    return lambda **tables: write_books(tmp_path_factory.mktemp("books"), tables)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def embedded_database(spark, tmp_path):
    """Return the JDBC URL of an empty in-memory Derby database, which needs no server."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path}"
    spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return url
