"""Storage for the processing ledger: an append-only log and the two tables derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.intake.ledger import (
    FILE_TYPE_KEY,
    FILE_VERSION_KEY,
    get_latest_entry_per_file_type,
    get_latest_entry_per_version,
    filter_successful,
)
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import empty_dataframe, union_all
from airtally.schemas import LEDGER
from airtally.session import run_concurrently
from airtally.storage import filesystem
from airtally.storage.parquet_table import ParquetTable
from airtally.storage.scratch import materialized


class LedgerStore:
    """`log` records every processed file version. `pointers` and `versions` can be rebuilt from it at any time."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = ParquetTable(spark, f"{path}/log", LEDGER)
        self.pointers = ParquetTable(spark, f"{path}/pointers", LEDGER)
        self.versions = ParquetTable(
            spark, f"{path}/versions", {**LEDGER, "write_count": "bigint"}
        )
        self._pointers_marker = f"{self.pointers.path}/_WHOLE"

    def entries(self) -> DataFrame:
        return self.log.read()

    def import_entries(self, entries: DataFrame) -> None:
        """Seed a new ledger with entries that already have an `entry_no`."""
        self.log.append(entries)

    def last_batch_id(self) -> int:
        """Return the highest committed `batch_id`, or 0 if there is none."""
        return self.entries().agg(F.max("batch_id")).first()[0] or 0

    def uncommitted(self, entries: DataFrame) -> DataFrame:
        """Return the entries not yet logged as successful under their run id. Older batches in the log are not read."""
        min_batch_id = entries.agg(F.min("batch_id")).first()[0]
        committed = filter_successful(self.entries()).filter(
            F.col("batch_id") >= F.lit(min_batch_id).cast("bigint")
        )
        join_keys = [*FILE_VERSION_KEY, "run_id"]
        return null_safe_join(
            entries, committed.select(*join_keys).distinct(), join_keys, "left_anti"
        )

    def commit(self, entries: DataFrame) -> None:
        """Append the uncommitted entries to the end of the log in ascending `batch_id` and update the latest pointers.

        The pointers summarize the log up to their highest `entry_no`, so only entries after that watermark are read.
        """
        pointers_committed = filesystem.exists(self.log.spark, self._pointers_marker)
        pointers = (
            self.pointers.read()
            if pointers_committed
            else empty_dataframe(self.log.spark, LEDGER)
        )
        watermark = pointers.agg(F.max("entry_no")).first()[0]
        is_new = F.lit(True) if watermark is None else F.col("entry_no") > watermark
        max_entry_no = (
            self.entries().filter(is_new).agg(F.max("entry_no")).first()[0]
            or watermark
            or 0
        )
        # The ids follow the sort order without a shuffle to a single partition. Gaps in the sequence are harmless.
        log_columns = {
            "entry_no": F.monotonically_increasing_id() + (max_entry_no + 1),
            "updated_at": F.current_timestamp(),
        }
        self.log.append(
            self.uncommitted(entries)
            .orderBy("batch_id", *FILE_TYPE_KEY)
            .withColumns(log_columns)
        )
        with materialized(
            get_latest_entry_per_file_type(
                union_all(pointers, self.entries().filter(is_new))
            )
        ) as latest:
            self._write_pointers(latest)

    def compact(self) -> None:
        """Rebuild `versions` (the latest entry per file version) and `pointers` from the log, which is not modified."""
        run_concurrently(
            self.log.spark,
            lambda: self.versions.overwrite(
                get_latest_entry_per_version(self.entries())
            ),
            lambda: self._write_pointers(
                get_latest_entry_per_file_type(self.entries())
            ),
        )

    def with_latest_flag(self, entries: DataFrame) -> DataFrame:
        """Add an `is_latest` column that is true for entries referenced by a stored pointer."""
        latest_flags = self.pointers.read().select(
            "entry_no", F.lit(True).alias("is_latest")
        )
        return null_safe_join(entries, latest_flags, ["entry_no"], "left").fillna(
            {"is_latest": False}
        )

    def _write_pointers(self, latest: DataFrame) -> None:
        self.pointers.overwrite(latest)
        filesystem.create_marker_file(self.log.spark, self._pointers_marker)
