import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from guichet.session import BROADCAST_SETTING, overridden
from guichet.sources.logs import FolderLog
from guichet.storage import CHECKPOINT_SETTING
from tests import awkward

pytest.register_assert_rewrite("tests.comparison")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # A suite of many small queries runs faster without the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A zone with DST and a half-hour offset exposes results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
}


def recordings() -> Path:
    if not (folder := os.getenv("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the recording sf0.01", False
        )
    return Path(folder)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]").config(map=_SETTINGS).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def recorded_data() -> str:
    """Return the path to a recorded dataset of 10,000 messages."""
    return str(recordings() / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write a small edge-case dataset and return its path."""
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["recorded_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def log(spark, tmp_path) -> FolderLog:
    """Create an empty message log."""
    (tmp_path / "log").mkdir()
    return FolderLog(spark, str(tmp_path / "log"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test twice: with broadcast joins enabled, then disabled to force shuffle joins."""
    with overridden(
        spark, {BROADCAST_SETTING: "-1"} if request.param == "shuffled" else {}
    ):
        yield request.param
