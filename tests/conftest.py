"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from tests.messy_data import generate_messy_tables
from tests.support import write_inputs
from viewledger.session import build_session
from viewledger.sources.inputs import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session configured to expose implicit cross joins and UTC time zone assumptions."""
    temp_dir = tmp_path_factory.mktemp("spark")
    # The suite runs thousands of tiny jobs, which are faster with only the JVM's C1 compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        f"-XX:+UseTransparentHugePages -Dderby.stream.error.file={temp_dir / 'derby.log'}"
    )
    session = build_session(
        "viewledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": jvm_options,
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on input tables passed by name, forwarding other keyword arguments to the job."""

    def run_job(job, **kwargs):
        tables = {name: kwargs.pop(name) for name in SCHEMAS if name in kwargs}
        return job(
            spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables), **kwargs
        )

    return run_job


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
