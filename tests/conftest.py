import os
from pathlib import Path

import pytest

from airtally.session import build_session
from airtally.specs import FeedSpecs
from airtally.storage.lake import Lake
from tests.rough_tables import write_empty_copy, write_dirty_copy

# The tables are tiny, so the JVM's optimizing compiler would cost more time than it saves.
JVM_OPTIONS = (
    "-Xms2g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a DST time zone far from UTC, with `_SUCCESS` markers disabled. Neither may affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Disable checksum files, because Hadoop spawns a process for each local file that it writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake", runs_per_lot=2)


@pytest.fixture(scope="session")
def specs():
    return FeedSpecs.built_in()


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    """A dirty copy of the small tables, with edge-case values, duplicate rows and scrambled keys."""
    return write_dirty_copy(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    """A copy of the tables in which all but the client settings are empty."""
    return write_empty_copy(tiny_dir, tmp_path_factory.mktemp("empty"))
