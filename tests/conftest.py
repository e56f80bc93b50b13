"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import made_up
from tripyard.session import SETTINGS
from tripyard.sinks.tables import create_database
from tripyard.sources.landing import Landing
from tripyard.sources.literal import create_literal_df

# Use a time zone with DST so that any step that treats wall-clock times as instants fails.
TIME_ZONE = "America/New_York"


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Duser.timezone={TIME_ZONE}")
        .config("spark.sql.session.timeZone", TIME_ZONE)
        .config(map=SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the sample, edge-case and empty dataset directories, keyed by name."""
    dataset_dirs = {
        name: os.path.join(os.environ["TEST_DATA_DIR"], name)
        for name in ("sf0.001", "sf0.01", "sf0.1")
    }
    for name, tables in {"odd": made_up.make_edge_case_tables(), "empty": {}}.items():
        dataset_dirs[name] = made_up.write_dataset(
            tmp_path_factory.mktemp(name), tables
        )
    return dataset_dirs


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, called as ``frame(schema, *rows)``."""
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def database(spark: SparkSession, tmp_path) -> str:
    """Create a database at a path that requires quoting and that Spark would redact."""
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "the team's 100% hourly warehouse"))
    return name


@pytest.fixture
def table(database: str) -> str:
    return f"{database}.subject"


@pytest.fixture
def landing(tmp_path) -> Landing:
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    return Landing(str(landing_dir))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield ``setting(key, value)``, which overrides a session config until the test ends."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
