"""The data lake: all job outputs under one root directory."""

import json
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.text import ColumnOrName, as_column
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import conform_to_schema
from airtally.schemas import NOTICE, QUARANTINE, RUN_FACT
from airtally.storage import filesystem
from airtally.storage.gold import PERIODS, GoldTables
from airtally.storage.ledger import LedgerStore
from airtally.storage.parquet_table import ParquetTable
from airtally.storage.scratch import new_scratch_path
from airtally.storage.silver import CuratedHistory, RunStore

_LAYOUT_FILE = "layout.json"
_DEFAULT_LAYOUT = {"runs_per_lot": 256, "gold_period": "day", "run_key": "run_id"}
_SMALL_GOLD_MAX_ROWS = 1_000_000


class Lake:
    """The output tables. Only one job may write to a lake at a time.

    The options set the partition layout of a new lake and are persisted with it: `runs_per_lot` is the number of runs
    whose snapshots or rejected rows share a directory, gold is partitioned by `gold_period`, and `run_key` is the
    column that identifies a client's runs in the snapshots and the curated history.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        runs_per_lot: int | None = None,
        gold_period: str | None = None,
        run_key: str | None = None,
    ):
        self.spark = spark
        self.root = root = filesystem.get_qualified_uri(spark, str(root))
        layout = self._layout(
            runs_per_lot=runs_per_lot, gold_period=gold_period, run_key=run_key
        )
        runs_per_lot, gold_period, run_key = (layout[name] for name in _DEFAULT_LAYOUT)
        self.snapshots = RunStore(
            spark, f"{root}/silver/snapshots", RUN_FACT, runs_per_lot, run_key
        )
        self.curated = CuratedHistory(spark, f"{root}/silver/curated", run_key)
        self.quarantine = RunStore(
            spark, f"{root}/quarantine", QUARANTINE, runs_per_lot
        )
        self.recovered = RunStore(
            spark,
            f"{root}/recovered",
            {**RUN_FACT, "released_by": "bigint"},
            runs_per_lot,
        )
        self.gold = GoldTables(spark, f"{root}/gold", gold_period)
        self.ledger = LedgerStore(spark, f"{root}/ledger")
        self.notices = ParquetTable(spark, f"{root}/notices", NOTICE)

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing lake for reading. A mistyped root raises an error instead of creating an empty lake."""
        if not filesystem.exists(spark, f"{root}/{_LAYOUT_FILE}"):
            raise ValueError(f"There is no lake at {root}")
        return cls(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> Self:
        """Create an empty lake in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, "lake"), **options)

    @classmethod
    def scratch_for(cls, gold: DataFrame) -> Self:
        """Create a scratch lake sized for `gold`: partitioned by day, or by month if daily files would be too small."""
        return cls.scratch(
            gold.sparkSession,
            gold_period="day" if gold.count() > _SMALL_GOLD_MAX_ROWS else "month",
        )

    def notify(
        self,
        df: DataFrame,
        kind: str | Column,
        subject: ColumnOrName,
        detail: ColumnOrName,
    ) -> None:
        """Append one operator notice per row for that row's `client_id`, skipping duplicate notices."""
        fields = {
            "kind": F.lit(kind),
            "subject": as_column(subject),
            "detail": as_column(detail),
        }
        notices = conform_to_schema(df.withColumns(fields), NOTICE).distinct()
        self.notices.append(
            null_safe_join(notices, self.notices.read(), list(NOTICE), "left_anti")
        )

    def _layout(self, **options) -> dict:
        """Load or create the stored layout. Conflicting options raise, as reads would target the wrong partitions."""
        overrides = {
            name: value for name, value in options.items() if value is not None
        }
        path = f"{self.root}/{_LAYOUT_FILE}"
        if not filesystem.exists(self.spark, path):
            layout = {**_DEFAULT_LAYOUT, **overrides}
            if (
                layout["runs_per_lot"] < 1
                or layout["gold_period"] not in PERIODS
                or layout["run_key"] not in RUN_FACT
            ):
                raise ValueError(f"Not a possible layout: {layout}")
            filesystem.write_text(self.spark, path, json.dumps(layout))
        stored = json.loads(filesystem.read_text(self.spark, path))
        if (
            stored.keys() != _DEFAULT_LAYOUT.keys()
            or not overrides.items() <= stored.items()
        ):
            raise ValueError(
                f"The lake at {self.root} has the layout {stored}, not {_DEFAULT_LAYOUT | overrides}"
            )
        return stored
