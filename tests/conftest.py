from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from driftline.plans import sizing
from driftline.queries.workspace import Workspace
from driftline.session import session_defaults
from driftline.storage import CHECKPOINT_DIR
from tests.support import odd_data

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone, so test with an unusual one.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.conf.set(CHECKPOINT_DIR, str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture
def work(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def no_broadcast(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins so that every join uses its large-data strategy."""
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request) -> None:
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def recorded_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return odd_data.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["odd_dir", "recorded_dir"])
def data_dir(request) -> Path:
    """Parametrize over both datasets: handwritten edge cases and recorded traffic."""
    return request.getfixturevalue(request.param)
