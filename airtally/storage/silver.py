"""Silver layer storage: tables that store each feed run idempotently, and the curated history of all runs."""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.text import or_empty
from airtally.operators.joins import broadcast_if_small, null_safe_join
from airtally.operators.rows import conform_to_schema, union_all
from airtally.schemas import RUN_FACT, Schema
from airtally.storage.catalog import register_table
from airtally.storage.parquet_table import ParquetTable
from airtally.storage.scratch import materialized

CATALOG_PREFIX = "silver_"


class RunStore:
    """Stores rows by client and run. Writing a run again replaces it. Used for snapshots and the quarantine.

    Runs are numerous and mostly small, so partitioning by run would create many small files. Instead, runs written
    together are hashed into new partitions ("lots") of about `runs_per_lot` runs, and an index maps each run to its
    lot. Reading or replacing a run touches only that partition, regardless of the size of the history. `run_key`
    identifies a run within its client.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        runs_per_lot: int,
        run_key: str = "run_id",
    ):
        self.schema = schema
        self.runs_per_lot = runs_per_lot
        self.run_key = run_key
        self.table = ParquetTable(
            spark, path, {**schema, "lot": "string"}, ["client_id", "lot"], [run_key]
        )
        self._run = ["client_id", run_key]
        index_schema = {name: self.table.schema[name] for name in (*self._run, "lot")}
        self._index = ParquetTable(spark, f"{path}.index", index_schema)

    def read(self) -> DataFrame:
        return self.table.read().drop("lot")

    def read_run(self, client_id: str, run: str | int) -> DataFrame:
        if run is None or run == "":
            raise ValueError(
                f"A {self.run_key} is required to read a run of client {client_id!r}"
            )
        is_run = (F.col("client_id") == client_id) & (
            F.col(self.run_key) == F.lit(run).cast(self.schema[self.run_key])
        )
        return (
            self.table.read(
                self.table.partition_sizes(self._index.read().filter(is_run))
            )
            .filter(is_run)
            .drop("lot")
        )

    def replace(self, df: DataFrame, runs: DataFrame | None = None) -> None:
        """Overwrite each run in `df` with its rows. Pass `runs` explicitly if some runs may now be empty.

        New runs are appended. Only lots that contain a previous attempt of one of the runs are rewritten. `df` is
        read twice, so it should be materialized.
        """
        self.table.recover()
        df = conform_to_schema(df, self.schema)
        index_df = self._index.read()
        incoming_runs = df.select(*self._run).distinct()
        existing_runs = null_safe_join(
            index_df,
            incoming_runs if runs is None else runs.select(*self._run),
            self._run,
            "left_semi",
        )
        affected_partitions = (
            self.table.partition_sizes(existing_runs) if self._index.exists() else {}
        )
        new_lot = self._enter(
            null_safe_join(incoming_runs, index_df, self._run, "left_anti")
        )
        if affected_partitions:
            existing_runs = broadcast_if_small(
                existing_runs, sum(affected_partitions.values())
            )
            assigned_df = null_safe_join(
                df, existing_runs, self._run, "left"
            ).withColumn("lot", F.coalesce("lot", new_lot))
            existing_df = self.table.read(affected_partitions)
            self.table.revise(
                existing_df,
                union_all(
                    null_safe_join(
                        existing_df, existing_runs.drop("lot"), self._run, "left_anti"
                    ),
                    assigned_df,
                ),
            )
        else:
            self.table.append(df.withColumn("lot", new_lot))

    def _enter(self, runs: DataFrame) -> Column:
        """Assign new runs to new lots, and index them before writing any data so that a retry can find them."""
        max_runs_per_client = (
            runs.groupBy("client_id").count().agg(F.max("count")).first()[0]
        )
        bucket = F.pmod(
            F.xxhash64(self.run_key),
            math.ceil((max_runs_per_client or 1) / self.runs_per_lot),
        )
        lot = F.concat_ws("-", F.lit(uuid.uuid4().hex[:12]), bucket)
        if max_runs_per_client:
            self._index.append(runs.withColumn("lot", lot))
        return lot


class CuratedHistory:
    """The facts of every run, partitioned by client and date. Restated days are appended, not overwritten."""

    def __init__(self, spark: SparkSession, path: str, run_key: str = "run_id"):
        self.table = ParquetTable(spark, path, RUN_FACT, ["client_id", "fact_date"])
        self._run = ["client_id", run_key]
        self._run_day = ["client_id", "fact_date", run_key]

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, facts: DataFrame) -> None:
        """Append complete runs, skipping days already written by a previous attempt. Reads `facts` multiple times."""
        self.table.recover()
        facts = conform_to_schema(facts, RUN_FACT)
        partition_sizes = self.table.partition_sizes(facts)
        if not self.table.exists():
            self.table.append(facts, partition_sizes)
            return
        incoming_counts = facts.groupBy(*self._run_day).agg(
            F.count("*").alias("offered")
        )
        existing_counts = (
            self.table.read(partition_sizes)
            .groupBy(*self._run_day)
            .agg(F.count("*").alias("found"))
        )
        with materialized(
            null_safe_join(incoming_counts, existing_counts, self._run_day, "left")
        ) as day_counts:
            self.table.append(self._unstored(facts, day_counts), partition_sizes)

    def register(self, name: str = "curated") -> DataFrame:
        """Register the history as catalog table `silver_<name>`. Call it again to pick up new partitions."""
        table = self.table
        df = register_table(
            table.spark,
            CATALOG_PREFIX + name,
            table.path,
            table.schema,
            table.partition_by,
        )
        return df.withColumn("client_id", or_empty("client_id"))

    def _unstored(self, facts: DataFrame, day_counts: DataFrame) -> DataFrame:
        """Repair the partially written days of each run, and return the facts for the days not yet written.

        Only a crash leaves a partial run, so facts can usually be excluded by run, which avoids shuffling them.
        """
        run_counts = day_counts.groupBy(*self._run).agg(
            F.count("*").alias("days"), F.count("found").alias("found_days")
        )
        is_complete = F.col("found_days") == F.col("days")
        num_started, num_complete = run_counts.agg(
            F.count_if(F.col("found_days") > 0), F.count_if(is_complete)
        ).first()
        if not num_started:
            return facts
        self._repair(facts, day_counts)
        if num_complete < num_started:
            return null_safe_join(
                facts,
                day_counts.filter(F.isnotnull("found")),
                self._run_day,
                "left_anti",
            )
        return null_safe_join(
            facts,
            broadcast_if_small(run_counts.filter(is_complete), num_complete),
            self._run,
            "left_anti",
        )

    def _repair(self, facts: DataFrame, day_counts: DataFrame) -> None:
        """Rewrite the partitions where an interrupted append left a run's day partially written."""
        incomplete_partitions = self.table.partition_sizes(
            day_counts.filter(F.col("found") < F.col("offered"))
        )
        if incomplete_partitions:
            existing_df = self.table.read(incomplete_partitions)
            other_runs_df = null_safe_join(
                existing_df, day_counts, self._run_day, "left_anti"
            )
            self.table.revise(
                existing_df,
                union_all(
                    other_runs_df,
                    facts.filter(self.table.within(incomplete_partitions)),
                ),
            )
