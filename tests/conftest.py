import os
from pathlib import Path

import pytest

from gridmart import cleaning
from gridmart.session import build_session
from gridmart.warehouse.store import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone, which must not affect any result."""
    session = build_session(
        master="local[*]",
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Tests run a lot of cold code on few rows, so the JVM's C1 compiler works best.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.driver.memory": "6g",
            "spark.shuffle.compress": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def discos(spark):
    return made_up.make_dataframe(spark, "discos", made_up.discos())


@pytest.fixture
def outages(spark):
    return lambda *reports: cleaning.clean_outages(
        made_up.make_dataframe(spark, "outages", list(reports))
    )


@pytest.fixture
def warehouse(spark, discos, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse")).prepare(discos)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
