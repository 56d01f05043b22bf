"""Audit how staged runs change the gold facts: load previews, version history and point-in-time totals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.facts import exceeds_column_width
from airtally.functions.measures import total
from airtally.functions.text import or_empty
from airtally.operators.joins import null_safe_join, with_group_aggregates
from airtally.operators.merge import (
    RUN_KEY,
    MERGE_KEY,
    filter_loadable_runs,
    with_merge_key,
)
from airtally.operators.rows import first_matching_label, rollup, union_all
from airtally.schemas import FACT_KEY, GOLD_WIDTHS


def _normalize_fact_keys(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumns(
        {name: or_empty(name) for name in ("discount_code", "show_name")}
    )


def preview_changes(
    gold_df: DataFrame, staged_df: DataFrame, date_clients: Sequence[str]
) -> DataFrame:
    """Return each fact key the staged runs would insert, replace or delete, with old and new row counts and revenue."""
    runs_df = with_merge_key(filter_loadable_runs(staged_df), date_clients)
    latest_runs_df = runs_df.groupBy(*MERGE_KEY).agg(F.max("run_no").alias("winner"))
    affected_df = null_safe_join(
        union_all(with_merge_key(gold_df.drop("run_no"), date_clients), runs_df),
        latest_runs_df,
        MERGE_KEY,
    )
    is_old = F.isnull("run_no")
    is_new = F.col("run_no") == F.col("winner")
    changes_df = (
        _normalize_fact_keys(affected_df.filter(is_old | is_new))
        .groupBy(*FACT_KEY)
        .agg(
            F.count_if(is_old).alias("old_rows"),
            F.count_if(is_new).alias("new_rows"),
            F.sum(F.when(is_old, F.col("revenue"))).alias("old_revenue"),
            F.sum(F.when(is_new, F.col("revenue"))).alias("new_revenue"),
        )
    )
    change_kind = first_matching_label(
        {"insert": F.col("old_rows") == 0, "delete": F.col("new_rows") == 0},
        otherwise="replace",
    )
    return changes_df.select(
        *FACT_KEY,
        change_kind.alias("change_kind"),
        "old_rows",
        "new_rows",
        "old_revenue",
        "new_revenue",
    )


def build_restatement_history(staged_df: DataFrame) -> DataFrame:
    """Return one version per fact key and run, with the previous version's values and the run that superseded it.

    Rows are pre-aggregated by run, so the window partition for a hot key holds only one row per run.
    """
    versions_df = rollup(
        _normalize_fact_keys(staged_df),
        [*FACT_KEY, "run_no"],
        ["revenue", "order_count"],
    )
    version_window = Window.partitionBy(*FACT_KEY).orderBy("run_no")
    return versions_df.select(
        *FACT_KEY,
        "run_no",
        F.row_number().over(version_window).alias("version_no"),
        "revenue",
        "order_count",
        F.lag("revenue").over(version_window).alias("previous_revenue"),
        F.lag("order_count").over(version_window).alias("previous_order_count"),
        F.lead("run_no").over(version_window).alias("superseded_by"),
    )


def compute_totals_as_of(
    gold_df: DataFrame,
    staged_df: DataFrame,
    date_clients: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Compute monthly client totals after applying the runs fully staged before `as_of`, and after applying all runs.

    Both snapshots are computed in one pass: a row belongs to a snapshot if it comes from that snapshot's latest run
    for the row's merge key.
    """
    runs_df = with_merge_key(
        with_group_aggregates(
            filter_loadable_runs(staged_df), RUN_KEY, complete_at=F.max("staged_at")
        ),
        date_clients,
    )
    latest_runs_df = runs_df.groupBy(*MERGE_KEY).agg(
        F.max(F.when(F.col("complete_at") < F.lit(as_of), F.col("run_no"))).alias(
            "winner_then"
        ),
        F.max("run_no").alias("winner_now"),
    )
    facts_df = null_safe_join(
        with_merge_key(union_all(gold_df.drop("run_no"), staged_df), date_clients),
        latest_runs_df,
        MERGE_KEY,
        "left",
    )
    snapshot_filters = {
        snapshot: F.equal_null("run_no", f"winner_{snapshot}")
        for snapshot in ("then", "now")
    }
    return (
        facts_df.filter(snapshot_filters["then"] | snapshot_filters["now"])
        .groupBy("client_id", F.trunc("fact_date", "month").alias("month_start"))
        .agg(
            *(
                F.count_if(condition).alias(f"rows_{snapshot}")
                for snapshot, condition in snapshot_filters.items()
            ),
            *(
                total("revenue", where=condition).alias(f"revenue_{snapshot}")
                for snapshot, condition in snapshot_filters.items()
            ),
            *(
                total("order_count", where=condition).alias(f"orders_{snapshot}")
                for snapshot, condition in snapshot_filters.items()
            ),
        )
    )


def find_oversized_values(staged_df: DataFrame) -> DataFrame:
    """Return the distinct oversized values that block a staged run, with column name, byte length and column width."""
    width_violations = [
        F.when(
            F.octet_length(name) > width,
            F.struct(F.lit(name), F.col(name).alias("value"), F.lit(width)),
        )
        for name, width in GOLD_WIDTHS.items()
    ]
    exploded_violations = F.inline(F.array_compact(F.array(*width_violations))).alias(
        "column_name", "value", "width"
    )
    return (
        staged_df.filter(exceeds_column_width())
        .select(*RUN_KEY, exploded_violations)
        .groupBy(
            *RUN_KEY,
            "column_name",
            "value",
            F.octet_length("value").alias("value_bytes"),
            "width",
        )
        .agg(F.count("*").alias("row_count"))
    )
