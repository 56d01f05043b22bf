"""Shared building blocks for streaming jobs: checkpoint locations, query startup and tables that support upserts.

No job sets a watermark, because files and corrections must be processed no matter how late they arrive. State
therefore never expires, and is kept per file, batch or fact rather than per raw row.
"""

import sys
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.operators.joins import null_safe_join
from airtally.operators.rows import (
    conform_to_schema,
    last_per_group,
    empty_dataframe,
    union_all,
)
from airtally.schemas import Schema, to_ddl
from airtally.storage import filesystem
from airtally.storage.lake import Lake

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return a stream's earliest row per key, for update mode. `is_new` flags keys first seen in this trigger.

    Unlike `dropDuplicates`, an aggregation collapses duplicates before the shuffle. In a streaming query the current
    timestamp is that of the trigger, so a key is new as long as it has been seen at only one timestamp.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.withColumn("trigger_time", F.current_timestamp()).groupBy(*keys)
    return grouped.agg(
        F.min(F.struct(*order_by, *value_cols)).alias("first"),
        (F.min("trigger_time") == F.max("trigger_time")).alias("is_new"),
    ).select(*keys, "first.*", "is_new")


class KeyedTable:
    """A merge-on-read table with one row per key, which a stream upserts into on each trigger.

    Each trigger writes only its changed rows to its own directory, so the write cost is independent of the table size
    and replays are idempotent. Every `full_every` triggers, a full snapshot is written instead. Readers start from
    the latest snapshot, so older directories can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        full_every: int = 50,
    ):
        self.spark = spark
        self.path = path
        self.schema = {**schema, "trigger_no": "bigint"}
        self.keys = keys
        self.full_every = full_every

    def update(self, updates_df: DataFrame, trigger_no: int) -> None:
        df = conform_to_schema(
            updates_df.drop("trigger_no"), self.schema, {"trigger_no": trigger_no}
        )
        if trigger_no > 0 and trigger_no % self.full_every == 0:
            df = self._newest(union_all(self._written(before=trigger_no), df))
        df.write.mode("overwrite").options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{trigger_no}"
        )

    def read(self) -> DataFrame:
        """Return the latest row per key, with the `trigger_no` that last updated it."""
        return self._newest(self._written(before=None))

    def look_up(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the latest rows for the given keys, optionally as they were before trigger `before`.

        Looking up a small number of keys does not shuffle the table.
        """
        distinct_keys = keys_df.select(*self.keys).distinct()
        return self._newest(
            null_safe_join(self._written(before), distinct_keys, self.keys, "left_semi")
        )

    def keys_with(self, values_df: DataFrame) -> DataFrame:
        """Return the keys whose current or previous row matches a row of `values_df` on that DataFrame's columns."""
        matched_df = null_safe_join(
            self._written(before=None),
            values_df.distinct(),
            values_df.columns,
            "left_semi",
        )
        return matched_df.select(*self.keys).distinct()

    def changed_by(self, trigger_no: int) -> DataFrame:
        return self._scan([trigger_no]).filter(F.col("trigger_no") == trigger_no)

    def _written(self, before: int | None) -> DataFrame:
        triggers_to_read = []
        for trigger_no in sorted(
            map(int, filesystem.list_directory(self.spark, self.path)), reverse=True
        ):
            is_in_range = before is None or trigger_no < before
            if is_in_range and filesystem.is_committed(
                self.spark, f"{self.path}/{trigger_no}"
            ):
                triggers_to_read.append(trigger_no)
                if trigger_no % self.full_every == 0:
                    break
        return (
            self._scan(triggers_to_read)
            if triggers_to_read
            else empty_dataframe(self.spark, self.schema)
        )

    def _scan(self, triggers: Sequence[int]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *(f"{self.path}/{trigger_no}" for trigger_no in triggers)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_group(df, self.keys, ["trigger_no"]).selectExpr(*self.schema)


class AppendOnlyTable(KeyedTable):
    """A `KeyedTable` whose stream writes each key only once. It is never compacted, and reads need no shuffle."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, keys, full_every=sys.maxsize)

    def _newest(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema)


class StreamJob:
    """A streaming job that stores its checkpoints and tables in a lake, and resumes from them on restart.

    If `every` is set to a trigger interval such as "1 minute", the job keeps running. Otherwise it processes the
    available data and stops. `state_partitions` is fixed at the first start and defaults to the session's number of
    shuffle partitions.
    """

    name: ClassVar[str]

    def __init__(
        self, lake: Lake, every: str | None = None, state_partitions: int | None = None
    ):
        self.lake = lake
        self.folder = f"{lake.root}/streams/{self.name}"
        self._state_partitions = state_partitions
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def _keyed_table(
        self, name: str, schema: Schema, keys: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.lake.spark, f"{self.folder}/{name}", schema, keys)

    def _on_each_trigger(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None], output_mode: str
    ) -> StreamingQuery:
        return self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(handler), "triggers"
        )

    def _append_to(self, df: DataFrame, table_name: str) -> StreamingQuery:
        """Append a stream to a table. The commit log of Spark's file sink guarantees exactly-once writes."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table_name}"
        )
        return self._start(writer, table_name)

    def _appended(self, table_name: str, schema: Schema) -> DataFrame:
        spark = self.lake.spark
        path = f"{self.folder}/{table_name}"
        if not filesystem.exists(spark, path):
            return empty_dataframe(spark, schema)
        return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)

    def _start(self, writer: DataStreamWriter, checkpoint_name: str) -> StreamingQuery:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{checkpoint_name}"
        ).trigger(**self._trigger)
        if self._state_partitions is None:
            return writer.start()
        # There is no per-query option for shuffle partitions, but a query copies the session config when it starts.
        conf = self.lake.spark.conf
        original_partitions = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, self._state_partitions)
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, original_partitions)
