"""Streaming jobs that update the gold tables. In both, a late-arriving older run never overwrites a newer one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtally.intake.notifications import parse_storage_events
from airtally.jobs.ingestion import Ingestion
from airtally.sources.landing_zone import LandingZone
from airtally.storage import filesystem
from airtally.storage.parquet_table import ParquetTable
from airtally.storage.scratch import materialized
from airtally.streaming.base import StreamJob


class GoldLoadStream(StreamJob):
    """Merges a stream of staged facts into gold, and keeps a daily summary per client in sync."""

    name = "gold_load"
    _SUMS = ("revenue", "order_count", "impressions")
    _SUMMARY = {
        "client_id": "string",
        "fact_date": "date",
        "row_count": "bigint",
        "staged_rows": "bigint",
        **dict.fromkeys(_SUMS, "double"),
    }

    @property
    def _summary(self) -> ParquetTable:
        schema = {**self._SUMMARY, "period_start": "date"}
        return ParquetTable(
            self.lake.spark,
            f"{self.folder}/summary",
            schema,
            ["client_id", "period_start"],
        )

    def summary(self) -> DataFrame:
        return self._summary.read().drop("period_start")

    def start(
        self, staged_df: DataFrame, date_clients: Sequence[str]
    ) -> list[StreamingQuery]:
        seed_marker_path = f"{self.folder}/_SUMMARY_SEEDED"
        if not filesystem.exists(self.lake.spark, seed_marker_path):
            self._summary.overwrite(self._summarise(self.lake.gold.table.read()))
            filesystem.create_marker_file(self.lake.spark, seed_marker_path)
        return [
            self._on_each_trigger(
                staged_df,
                lambda df, trigger_no: self.load(df, trigger_no, date_clients),
                "append",
            )
        ]

    def load(
        self, staged_df: DataFrame, trigger_no: int, date_clients: Sequence[str]
    ) -> None:
        """Load one micro-batch idempotently, rewriting only the period partitions that it has facts for."""
        affected_partitions = self.lake.gold.load_part(
            staged_df, date_clients, f"{self.name}-{trigger_no}"
        )
        if affected_partitions:
            self._summary.overwrite_partitions(
                self._summarise(self.lake.gold.table.read(affected_partitions))
            )

    def _summarise(self, gold_df: DataFrame) -> DataFrame:
        return gold_df.groupBy("client_id", "period_start", "fact_date").agg(
            F.count("*").alias("row_count"),
            F.count("load_id").alias("staged_rows"),
            *(F.sum(name).alias(name) for name in self._SUMS),
        )


class RestatementStream(StreamJob):
    """Event-driven ingestion: validates, transforms and merges a batch on a notification for one of its inputs."""

    name = "restatement"

    def start(
        self, notifications: DataFrame, landing_zone: LandingZone, **plan_kwargs
    ) -> list[StreamingQuery]:
        """Start the job. `plan_kwargs` go to `Ingestion.plan`, except `check_widths`, which goes to `Ingestion`.

        By default a batch is skipped if its files were already loaded as another batch, which depends on notification
        order. For order-independent results, pass a snapshot of the ledger from the first start as `entries`.
        """
        object_keys = parse_storage_events(notifications).select("object_key")
        return [
            self._on_each_trigger(
                object_keys,
                lambda df, trigger_no: self.ingest(
                    df, trigger_no, landing_zone, **plan_kwargs
                ),
                "append",
            )
        ]

    def ingest(
        self,
        object_keys: DataFrame,
        trigger_no: int,
        landing_zone: LandingZone,
        check_widths: bool = False,
        **plan_kwargs,
    ) -> None:
        """Run one ingestion per micro-batch, so that a replay resumes its stored plan without repeating any work."""
        ingestion = Ingestion(
            self.lake,
            landing_zone,
            f"{self.name}-{trigger_no}",
            check_widths=check_widths,
        )
        with materialized(object_keys) as materialized_keys:
            ingestion.plan(materialized_keys, **plan_kwargs)
        ingestion.run()
