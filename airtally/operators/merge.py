"""Upsert staged runs into existing facts.

A run overwrites the facts it restates rather than adding to them. The merge key is the client and date for
`date_clients`, and the full fact key for all other clients. Applying any number of runs in order therefore reduces
to one rule: for each merge key, keep the rows of the latest run that contains it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.facts import exceeds_column_width
from airtally.functions.text import or_empty
from airtally.operators.joins import null_safe_join, with_prefilter_flag
from airtally.operators.rows import union_all

RUN_KEY = ("client_id", "run_no")
MERGE_KEY = ("client_id", "fact_date", "unit_code", "unit_show")


class PartitionSpec(NamedTuple):
    """Output partitioning for a merge: hash-partition by `columns` into `tasks` partitions.

    The merge reuses this shuffle. Rows with the same merge key must have the same values in `columns`, and each such
    group must fit in a single task.
    """

    columns: Sequence[str]
    tasks: int


def with_merge_key(facts_df: DataFrame, date_clients: Sequence[str]) -> DataFrame:
    """Add the derived `MERGE_KEY` columns. Keys are case-sensitive, and a null code or show is treated as empty."""
    uses_fact_key = ~F.col("client_id").isin(list(date_clients))
    return facts_df.withColumns(
        {
            "unit_code": F.when(uses_fact_key, or_empty("discount_code")),
            "unit_show": F.when(uses_fact_key, or_empty("show_name")),
        }
    )


def split_restated(
    existing: DataFrame, staged: DataFrame, date_clients: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `existing`, without shuffling it, into rows whose merge key may be in `staged` and rows whose key is not."""
    flagged_df = with_prefilter_flag(
        with_merge_key(existing, date_clients),
        with_merge_key(staged, date_clients),
        MERGE_KEY,
        "_restated",
    )
    maybe_restated = F.col("_restated")
    columns = existing.columns
    return flagged_df.filter(maybe_restated).select(*columns), flagged_df.filter(
        ~maybe_restated
    ).select(*columns)


def _select_top_ranked_rows(keyed_df: DataFrame, by_date: bool) -> DataFrame:
    """Keep the rows with the highest `_rank` per merge key. Unranked rows are kept only if the key has no ranked row.

    Dates have low cardinality and would skew the join, so with `by_date` the maximum ranks, one per configured client
    and calendar day, are broadcast.
    """
    max_ranks_df = (
        keyed_df.filter(F.isnotnull("_rank"))
        .groupBy(*MERGE_KEY)
        .agg(F.max("_rank").alias("_winner"))
    )
    ranked_df = null_safe_join(
        keyed_df,
        F.broadcast(max_ranks_df) if by_date else max_ranks_df,
        MERGE_KEY,
        "left",
    )
    return ranked_df.filter(F.equal_null("_rank", "_winner")).drop(
        "unit_code", "unit_show", "_rank", "_winner"
    )


def _keep_highest_rank(
    facts_df: DataFrame, date_clients: Sequence[str], gathering: PartitionSpec | None
) -> DataFrame:
    keyed_df = with_merge_key(facts_df, date_clients)
    is_date_client = F.col("client_id").isin(list(date_clients))
    by_key_df = keyed_df.filter(~is_date_client)
    by_date_df = _select_top_ranked_rows(keyed_df.filter(is_date_client), True)
    if gathering is None:
        return union_all(_select_top_ranked_rows(by_key_df, False), by_date_df)
    # Rows already merged by date have a null `_rank`, so they all tie in the window and are kept.
    repartitioned_df = union_all(
        by_key_df.drop("unit_code", "unit_show"), by_date_df
    ).repartition(gathering.tasks, *gathering.columns)
    merge_key_window = Window.partitionBy(
        *dict.fromkeys([*gathering.columns, *MERGE_KEY])
    ).orderBy(F.desc_nulls_last("_rank"))
    ranked_df = with_merge_key(repartitioned_df, ()).withColumn(
        "_place", F.rank().over(merge_key_window)
    )
    return ranked_df.filter(F.col("_place") == 1).select(*by_date_df.columns)


def replace_dates(existing: DataFrame, staged: DataFrame, client_id: str) -> DataFrame:
    """Return one client's facts after each staged run overwrites the dates it contains. Facts are not shuffled."""
    combined_df = union_all(
        existing, staged.withColumn("_rank", F.col("run_no"))
    ).filter(F.col("client_id") == client_id)
    return _select_top_ranked_rows(
        with_merge_key(combined_df, [client_id]), by_date=True
    )


def merge_runs(
    existing: DataFrame,
    staged: DataFrame,
    date_clients: Sequence[str] = (),
    gathering: PartitionSpec | None = None,
) -> DataFrame:
    """Upsert the staged runs into `existing` in ascending `run_no` order. Duplicate rows are preserved."""
    return _keep_highest_rank(
        union_all(existing, staged.withColumn("_rank", F.col("run_no"))),
        date_clients,
        gathering,
    )


def keep_latest_runs(
    facts_df: DataFrame,
    date_clients: Sequence[str] = (),
    gathering: PartitionSpec | None = None,
) -> DataFrame:
    """Keep the rows with the highest `run_no` per merge key. A null `run_no` counts as older than any run."""
    return _keep_highest_rank(
        facts_df.withColumn("_rank", F.col("run_no")), date_clients, gathering
    )


def merge_late_runs(
    existing: DataFrame,
    staged: DataFrame,
    date_clients: Sequence[str] = (),
    gathering: PartitionSpec | None = None,
) -> DataFrame:
    """Like `merge_runs`, but a staged run never overwrites rows with a higher `run_no`."""
    combined_df = union_all(
        existing.withColumn("_staged", F.lit(False)),
        staged.withColumn("_staged", F.lit(True)),
    )
    rank = F.when(F.isnotnull("run_no"), F.struct("run_no", "_staged"))
    return _keep_highest_rank(
        combined_df.withColumn("_rank", rank), date_clients, gathering
    ).drop("_staged")


def find_failed_runs(staged: DataFrame) -> DataFrame:
    """Return the runs that cannot be loaded, each with its `run_id` and `too_wide_rows` count."""
    oversized_by_run = staged.filter(exceeds_column_width()).groupBy(*RUN_KEY)
    return oversized_by_run.agg(
        F.min("run_id").alias("run_id"), F.count("*").alias("too_wide_rows")
    )


def filter_loadable_runs(staged: DataFrame) -> DataFrame:
    """Keep the rows of runs that fit the gold column widths. A single oversized value fails its whole run."""
    return null_safe_join(staged, find_failed_runs(staged), RUN_KEY, "left_anti")
