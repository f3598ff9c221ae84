from __future__ import annotations

import os

import pytest

from lensmill.schemas import TABLE_SCHEMAS
from lensmill.session import CLUSTER_DEFAULTS, FULL_HISTORY_DEFAULTS, build_session
from tests.awkward_tables import edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Expose charset-dependent results too: executors started without a locale default to ASCII.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def wide_spark(spark):
    """Return a session with eight shuffle partitions and AQE coalescing disabled, to mimic a large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def cluster_spark(spark):
    """Return a session configured with the library's cluster defaults."""
    session = spark.newSession()
    for key, value in (CLUSTER_DEFAULTS | FULL_HISTORY_DEFAULTS).items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def generated_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in edge_case_tables().items():
        write_table(data_dir, name, rows, files=3)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)
