"""Hadoop FileSystem helpers for operations that Spark's readers and writers lack, on any storage Spark supports."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

# Writer options that force the `_SUCCESS` marker checked by `is_committed`, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def existing(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    paths = list(paths)
    fs = _get_filesystem_and_path(spark, paths[0] if paths else "/")[0]
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    return [path for path in paths if fs.exists(path_cls(path))]


def partition_folder(spark: SparkSession, column: str, value: str) -> str:
    """Return the escaped `column=value` directory name that Spark uses for a partition."""
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(
        column, value
    )


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Qualify `path` with the scheme and authority of the file system that Spark resolves it to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether the job that wrote the directory committed, based on its `_SUCCESS` marker."""
    return exists(spark, f"{directory}/_SUCCESS")


def create_directory(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small config file as text."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small config file. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


class TempDirectory:
    """A uniquely named temporary directory. It is the only kind of directory that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._spark = spark

    def discard(self) -> None:
        """Delete the directory, `_SUCCESS` marker first, so that a crash cannot leave partial data marked committed."""
        for path in (f"{self.path}/_SUCCESS", self.path):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
                raise OSError(f"Could not remove {path}")
