"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from windrow import settings
from windrow.session import build_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "windrow-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            # Let streaming queries reuse generated code from earlier tests.
            "spark.sql.artifact.isolation.enabled": "false",
            # Skipping checksum files halves the time spent on the tests' many small writes.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override session config for one test and restore it afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_data_paths(configure) -> None:
    """Lower thresholds so small tables use the large-data slicing, salting and iterative paths."""
    configure(settings.HOT_KEY_MIN_ROWS.key, 5)
    configure(settings.GROUP_MAX_VALUES.key, 20)
    configure(settings.BROADCAST_MAX_BYTES.key, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["small_data_paths", "large_data_paths"])
def any_paths(request) -> None:
    """Run a test with both the default and the lowered thresholds."""
    if request.param == "large_data_paths":
        request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_folder(spark, awkward_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward"])
def folder(request, configure) -> str:
    """Provide the sample data, then edge-case data with low thresholds and a non-UTC time zone."""
    if request.param == "awkward":
        request.getfixturevalue("large_data_paths")
        configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    return request.getfixturevalue(f"{request.param}_folder")
