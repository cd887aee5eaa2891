from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bookhouse import DropFolder, Warehouse
from bookhouse.settings import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, session_settings
from tests import snapshots
from tests.support import get_sample_snapshot_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.executorEnv.PYTHONPATH", str(Path(__file__).resolve().parents[1])
        )
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Load timestamps are timezone-naive, so a time zone with DST must not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        # Codegen dominates runtime on small data; these two settings let tests share compiled code.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def drop(tmp_path) -> Path:
    path = tmp_path / "drop"
    path.mkdir()
    return path


@pytest.fixture
def folder(spark, drop) -> DropFolder:
    return DropFolder(spark, str(drop), known_as="/drop")


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold and disable broadcast joins to exercise the large-data plans."""
    overrides = {
        HOT_KEY_ROWS: 3,
        MAX_BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture(params=["plain", "hot"])
def either_plan(request):
    if request.param == "hot":
        request.getfixturevalue("hot_keys")


@pytest.fixture(scope="session")
def odd_snapshot(spark, tmp_path_factory) -> str:
    return snapshots.write(
        tmp_path_factory.mktemp("odd"), snapshots.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_snapshot(spark, tmp_path_factory) -> str:
    return snapshots.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def snapshot_dir(request) -> str:
    """Parametrize over sample data, edge-case rows (with hot-key plans), and empty tables."""
    if request.param == "sample":
        return get_sample_snapshot_path("sf0.01")
    if request.param == "odd":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(f"{request.param}_snapshot")
