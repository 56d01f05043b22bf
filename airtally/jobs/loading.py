"""Load run snapshots into the gold tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.facts import exceeds_column_width, target_table
from airtally.operators.joins import null_safe_join
from airtally.operators.merge import RUN_KEY, find_failed_runs
from airtally.session import run_concurrently
from airtally.specs import FeedSpecs
from airtally.storage.lake import Lake
from airtally.storage.scratch import materialized

LOADED = "loaded"
SKIPPED_NO_ROWS = "skipped_no_load_rows"
VALUE_TOO_WIDE = "value_too_wide"


def stage_snapshots(snapshots: DataFrame) -> DataFrame:
    """Stage snapshot rows for loading by adding a `loaded_at` timestamp."""
    return snapshots.withColumn("loaded_at", F.current_timestamp())


def summarize_runs(staged: DataFrame) -> DataFrame:
    """Return each staged run's row count, date range and revenue, and whether it fits the gold column widths."""
    runs = staged.groupBy(*RUN_KEY, target_table().alias("target_table")).agg(
        F.count("*").alias("row_count"),
        F.min("fact_date").alias("first_date"),
        F.max("fact_date").alias("last_date"),
        F.sum("revenue").alias("revenue"),
        F.count_if(exceeds_column_width()).alias("too_wide_rows"),
    )
    return runs.withColumn("loadable", F.col("too_wide_rows") == 0)


def load_staged(lake: Lake, staged: DataFrame, date_clients: Sequence[str]) -> bool:
    """Load runs in ascending `run_no` order, skipping and reporting any run with a value that exceeds a column width.

    Returns whether any run was loaded.
    """
    with materialized(find_failed_runs(staged)) as failed_runs:
        detail = F.format_string(
            "%d rows of run %d exceed a column width", "too_wide_rows", "run_no"
        )
        loaded, _ = run_concurrently(
            lake.spark,
            lambda: lake.gold.load(
                null_safe_join(staged, failed_runs, RUN_KEY, "left_anti"), date_clients
            ),
            lambda: lake.notify(failed_runs, VALUE_TOO_WIDE, "run_id", detail),
        )
    return bool(loaded)


def load_run(lake: Lake, specs: FeedSpecs, client_id: str, run_id: str) -> str:
    """Load the snapshot of one run and return its status: `LOADED`, `SKIPPED_NO_ROWS` or `VALUE_TOO_WIDE`."""
    snapshot = lake.snapshots.read_run(client_id, run_id)
    if snapshot.isEmpty():
        return SKIPPED_NO_ROWS
    return (
        LOADED
        if load_staged(lake, stage_snapshots(snapshot), specs.date_clients)
        else VALUE_TOO_WIDE
    )
