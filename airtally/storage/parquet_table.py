"""A plain partitioned Parquet table whose writes can be retried after a crash."""

import math
import posixpath
import secrets
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cache, partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from airtally.functions.text import or_empty
from airtally.operators.rows import conform_to_schema, empty_dataframe
from airtally.schemas import Schema, to_ddl
from airtally.sources.task_files import copy_file
from airtally.storage import filesystem

# A partition of up to this many rows is written by one task, as one file.
_ROWS_PER_TASK = 2_000_000
# Smaller partitions are packed into tasks of about this many rows, which can be sorted without spilling.
_ROWS_PER_WRITE_TASK = 250_000
_FILES_PER_COPY_TASK = 16
_MAX_FRAGMENTS = 4

# A partition is identified by its column values as strings, with an empty string for null.
Partition = tuple[str, ...]
PartitionSizes = Mapping[Partition, int]


class ParquetTable:
    """A single-writer table stored as a Parquet directory that any engine can read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self._backups = f"{path}.backups"

    def exists(self) -> bool:
        return filesystem.exists(self.spark, self.path)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows (empty if never written). With `partitions`, only those directories are listed."""
        paths = [self.path] if partitions is None else self._folders(partitions)
        paths = filesystem.existing(self.spark, paths)
        return (
            self._scan(self.path, paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def partition_sizes(self, rows: DataFrame) -> PartitionSizes:
        """Count `rows` per partition. The collected result is no larger than a listing of the table."""
        sizes = rows.groupBy(*self.partition_by).count()
        partition_values = (
            or_empty(F.col(name).cast("string")) for name in self.partition_by
        )
        return {
            tuple(values): count
            for *values, count in sizes.select(*partition_values, "count").collect()
        }

    def within(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches the rows in the given partitions."""
        partition_values = (
            or_empty(F.col(name).cast("string")) for name in self.partition_by
        )
        return F.concat_ws("\0", *partition_values).isin(
            ["\0".join(values) for values in partitions]
        )

    def tasks_for(self, sizes: PartitionSizes | None) -> int | None:
        """Return the task count for writing these partitions unsplit, or None if one may be too large for a task."""
        if not sizes or max(sizes.values()) > _ROWS_PER_TASK:
            return None
        required_tasks = math.ceil(sum(sizes.values()) / _ROWS_PER_WRITE_TASK)
        return min(
            len(sizes), max(required_tasks, self.spark.sparkContext.defaultParallelism)
        )

    def is_fragmented(self, stored: DataFrame, sizes: PartitionSizes) -> bool:
        """Return whether `stored`, a result of `read`, has several times more files than its partition sizes need."""
        expected_files = sum(
            math.ceil(size / _ROWS_PER_WRITE_TASK) for size in sizes.values()
        )
        return len(stored.inputFiles()) > _MAX_FRAGMENTS * expected_files

    def laid_out(
        self, rows: DataFrame, sizes: PartitionSizes | None = None
    ) -> DataFrame:
        """Repartition by the partition columns to avoid small files. Large partitions are split across tasks."""
        rows = conform_to_schema(rows, self.schema)
        if num_tasks := self.tasks_for(sizes):
            return rows.repartition(num_tasks, *self.partition_by)
        return rows.hint("rebalance", *self.partition_by)

    def append(self, rows: DataFrame, sizes: PartitionSizes | None = None) -> None:
        self._writer(self.laid_out(rows, sizes)).mode("append").parquet(self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Use only for tables that can be rebuilt from others."""
        writer = self._writer(self.laid_out(rows))
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path
        )

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Like `overwrite`, but only for the partitions present in `rows` (dynamic partition overwrite)."""
        self._swap_in(self.laid_out(rows))

    def revise(
        self, old_df: DataFrame, new_df: DataFrame, is_laid_out: bool = False
    ) -> None:
        """Replace the partitions in `old_df`, a result of `read`, with `new_df`, which may be derived from it.

        Spark overwrites a partition by deleting it and then renaming its replacement, so a crash in between would lose
        rows. Tasks therefore first copy the old files, byte for byte, to a backup that `recover` can restore.
        Set `is_laid_out` to skip the shuffle if `new_df` already has each partition in few tasks.
        """
        file_parts = [
            unquote(uri).split("/")[-len(self.partition_by) - 1 :]
            for uri in old_df.inputFiles()
        ]
        backup = filesystem.TempDirectory(self.spark, self._backups)
        if file_parts:
            self._copy(["/".join(parts) for parts in file_parts], backup.path)
            filesystem.create_marker_file(self.spark, f"{backup.path}/_SUCCESS")
        self._swap_in(
            conform_to_schema(new_df, self.schema)
            if is_laid_out
            else self.laid_out(new_df)
        )
        # Dynamic overwrite skips partitions that receive no rows, so any that still holds an old file must be emptied.
        old_file_by_partition = {
            tuple(dirs): "/".join([self.path, *dirs, name])
            for *dirs, name in file_parts
        }
        for stale_file in filesystem.existing(
            self.spark, old_file_by_partition.values()
        ):
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet(posixpath.dirname(stale_file))
        backup.discard()

    def recover(self) -> None:
        """Roll back an interrupted `revise` from its backup. Writers call this before they read the table."""
        for name in filesystem.list_directory(self.spark, self._backups):
            backup = f"{self._backups}/{name}"
            restored_marker = f"{backup}/_RESTORED"
            if filesystem.is_committed(self.spark, backup) and not filesystem.exists(
                self.spark, restored_marker
            ):
                self._swap_in(self._scan(backup, [backup]))
                filesystem.create_marker_file(self.spark, restored_marker)

    def _copy(self, files: Sequence[str], target: str) -> None:
        source = self.path

        def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch["id"].to_pylist():
                    copy_file(f"{source}/{files[index]}", f"{target}/{files[index]}")
                yield batch

        num_tasks = min(
            math.ceil(len(files) / _FILES_PER_COPY_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        file_indices = self.spark.range(len(files), numPartitions=num_tasks)
        file_indices.mapInArrow(copy_files, file_indices.schema).write.format(
            "noop"
        ).mode("append").save()

    def _swap_in(self, rows: DataFrame) -> None:
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def _scan(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        rows = (
            self.spark.read.schema(to_ddl(self.schema))
            .option("basePath", base_path)
            .parquet(*paths)
        )
        if "client_id" in self.partition_by:
            # Spark reads an empty partition value back as null, and client ids are never null.
            rows = rows.withColumn("client_id", or_empty("client_id"))
        return rows.selectExpr(*self.schema)

    def _folders(self, partitions: Collection[Partition]) -> list[str]:
        get_dir_name = cache(partial(filesystem.partition_folder, self.spark))
        return [
            "/".join([self.path, *map(get_dir_name, self.partition_by, values)])
            for values in partitions
        ]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        # Jobs share attempt id 0 by default, so a new job would commit the task files that a crashed job left behind.
        attempt_id = secrets.randbelow(2**31)
        writer = rows.write.partitionBy(*self.partition_by).option(
            "compression", "zstd"
        )
        return writer.option("mapreduce.job.application.attempt.id", attempt_id)
