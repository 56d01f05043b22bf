"""The two gold fact tables that reports query."""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.facts import target_table
from airtally.functions.text import ColumnOrName, as_column
from airtally.operators.merge import (
    PartitionSpec,
    merge_late_runs,
    merge_runs,
    keep_latest_runs,
    split_restated,
)
from airtally.operators.rows import conform_to_schema, union_all
from airtally.schemas import AD_TABLE, GOLD, UPLOADS_TABLE
from airtally.storage.catalog import create_database, register_table
from airtally.storage.parquet_table import ParquetTable, PartitionSizes

PERIODS = ("day", "week", "month")

# Up to this many stored rows, a full shuffle is cheaper than splitting out the rows that a load does not affect.
_FEW_STORED_ROWS = 200_000

_MergeFunction = Callable[
    [DataFrame, DataFrame, Sequence[str], PartitionSpec | None], DataFrame
]


class GoldTables:
    """`fact_uploads` and `fact_adscribe`, stored under one directory so that a single job can load both.

    Each is partitioned by client and `period`. A load reads and rewrites only the periods that it has facts for; a
    period longer than a day reduces the file count in a small lake. Staged rows are read more than once, so they should
    be materialized first.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        self.period = period
        schema = {"target_table": "string", **GOLD, "period_start": "date"}
        partition_by = ["target_table", "client_id", "period_start"]
        self.table = ParquetTable(
            spark, path, schema, partition_by, ["fact_date", "run_id"]
        )

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read both tables, including `target_table`. `start` and `end` prune the periods outside that range."""
        df = self.table.read()
        if start:
            df = df.filter(F.col("period_start") >= self._period_start(F.lit(start)))
        if end:
            df = df.filter(F.col("period_start") <= F.lit(end))
        return df.drop("period_start")

    def register(self, database: str) -> dict[str, DataFrame]:
        """Create the database and both catalog tables if they do not exist, and add any missing partitions."""
        spark, path = self.table.spark, self.table.path
        create_database(spark, database, path)
        schema = {**GOLD, "period_start": "date"}
        partition_by = ["client_id", "period_start"]
        return {
            name: register_table(
                spark,
                f"{database}.{name}",
                f"{path}/target_table={name}",
                schema,
                partition_by,
            )
            for name in (UPLOADS_TABLE, AD_TABLE)
        }

    def import_facts(self, facts: DataFrame) -> None:
        """Seed new tables with facts that were loaded elsewhere, without merging."""
        self.table.append(self._placed(facts))

    def load(self, staged: DataFrame, date_clients: Sequence[str]) -> PartitionSizes:
        """Merge complete runs over the stored rows in ascending `run_no` and return the rewritten partitions."""
        overwrite_clients = date_clients if self.period == "day" else ()
        return self._merge(staged, date_clients, merge_runs, overwrite_clients)

    def load_in_any_order(
        self, staged: DataFrame, date_clients: Sequence[str]
    ) -> PartitionSizes:
        """Like `load`, but handles late-arriving runs: an older run never overwrites a newer one."""
        return self._merge(staged, date_clients, merge_late_runs)

    def load_part(
        self, staged: DataFrame, date_clients: Sequence[str], load_id: str
    ) -> PartitionSizes:
        """Like `load_in_any_order`, but accepts partial runs and adds them to the parts already stored.

        Retrying a `load_id` first rolls back the rows that it previously inserted.
        """

        def merge_partial_runs(
            stored: DataFrame, incoming: DataFrame, *args
        ) -> DataFrame:
            return keep_latest_runs(union_all(stored, incoming), *args)

        return self._merge(
            staged.withColumn("load_id", F.lit(load_id)),
            date_clients,
            merge_partial_runs,
            taken_back=load_id,
        )

    def _merge(
        self,
        staged: DataFrame,
        date_clients: Sequence[str],
        merge_fn: _MergeFunction,
        overwrite_clients: Sequence[str] = (),
        taken_back: str | None = None,
    ) -> PartitionSizes:
        """Rewrite the affected partitions. Those of `overwrite_clients` are overwritten without being read.

        `taken_back` is a load id whose stored rows are dropped before the merge.

        Stored rows that are not restated are copied to new files without a shuffle. That adds a file to each
        partition, so once partitions are fragmented, a load shuffles all rows to compact them.
        """
        table = self.table
        table.recover()
        incoming = self._placed(staged.withColumn("loaded_at", F.current_timestamp()))
        if not (incoming_sizes := table.partition_sizes(incoming)):
            return incoming_sizes
        stored = table.read(
            [
                partition
                for partition in incoming_sizes
                if partition[1] not in overwrite_clients
            ]
        )
        stored_sizes = table.partition_sizes(stored)
        merge_target = (
            stored
            if taken_back is None
            else stored.filter(~F.equal_null("load_id", F.lit(taken_back)))
        )
        unaffected = []
        if sum(stored_sizes.values()) > _FEW_STORED_ROWS and not table.is_fragmented(
            stored, stored_sizes
        ):
            merge_target, *unaffected = split_restated(
                merge_target, incoming, date_clients
            )
        if num_tasks := table.tasks_for(
            Counter(incoming_sizes) + Counter(stored_sizes)
        ):
            merged = merge_fn(
                merge_target,
                incoming,
                date_clients,
                PartitionSpec(table.partition_by, num_tasks),
            )
        else:
            merged = table.laid_out(
                merge_fn(merge_target, incoming, date_clients, None)
            )
        table.revise(stored, union_all(merged, *unaffected), is_laid_out=True)
        return incoming_sizes

    def _placed(self, facts: DataFrame) -> DataFrame:
        partition_columns = {
            "target_table": target_table(),
            "period_start": self._period_start("fact_date"),
        }
        return conform_to_schema(facts, GOLD).withColumns(partition_columns)

    def _period_start(self, day: ColumnOrName) -> Column:
        return as_column(day) if self.period == "day" else F.trunc(day, self.period)
