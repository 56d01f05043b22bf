"""Scratch storage for intermediate results, kept in the cluster's shared directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airtally.storage.filesystem import TempDirectory

_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **_SMALL_ARROW_BATCH_CONF,
}

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="airtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return (
        f"{_scratch_scope.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block so that long-running jobs do not accumulate them."""
    temp_dir = TempDirectory(spark, get_shared_dir(spark))
    token = _scratch_scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        temp_dir.discard()


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Compute `rows` now and truncate their lineage. The result stays readable while the application runs."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Like `checkpoint_eagerly`, but writes Parquet, which enables column pruning and accurate size statistics."""
    path = path or new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Like `materialize_to_parquet`, but limits disk and memory use for one step of a long pipeline.

    Python workers receive small Arrow batches, and the step's shuffle files are deleted immediately. Spark otherwise
    keeps those until the next garbage collection, so disk usage accumulates across steps.
    """
    with _override_conf(rows.sparkSession, _LOW_RESOURCE_CONF):
        return materialize_to_parquet(rows, path)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python workers to a few megabytes inside the block, regardless of row size."""
    return _override_conf(spark, _SMALL_ARROW_BATCH_CONF)


@contextmanager
def _override_conf(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` to Parquet until the block exits. Unlike caching, this keeps their plan out of later tasks."""
    temp_dir = TempDirectory(rows.sparkSession, get_shared_dir(rows.sparkSession))
    try:
        yield materialize_to_parquet(rows, temp_dir.path)
    finally:
        temp_dir.discard()
