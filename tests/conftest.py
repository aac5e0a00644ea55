"""Shared fixtures for the Spark session and test extracts."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from addrecon.session import build_session, overridden
from tests.compare import get_physical_plan
from tests.extracts import ExtractBuilder, make_fuzzed_extract


@pytest.fixture(scope="session")
def spark():
    # Python workers need to import the library and the tests' fake service.
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        # A zone with DST exposes any time zone conversion of the register's wall-clock timestamps.
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("addrecon-tests", "local[*]", conf)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the shared sample extract."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Write a small extract with many nulls, duplicates, collisions and dangling foreign keys."""
    return make_fuzzed_extract(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an extract in which every table is empty."""
    return ExtractBuilder().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    """Parametrize a test over the non-empty extracts."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the Spark session config for one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def many_partitions(configure):
    """Spread even small inputs across many shuffle partitions to simulate large tables."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )


@pytest.fixture
def no_broadcasts(configure):
    """Disable automatic broadcast joins and avoid truncating metadata in plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.fixture
def plans(no_broadcasts, monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return captured_plans
