"""Audit ingestion from the landing zone to the ledger: completeness, file type matching and commit latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.dates import to_utc_timestamp_ntz
from airtally.functions.object_keys import (
    extract_client_id,
    extract_etag_hash,
    is_csv_key,
)
from airtally.intake.batches import BATCH_KEY, select_batch_inputs
from airtally.intake.ledger import filter_successful
from airtally.operators.joins import null_safe_join, with_match_count
from airtally.operators.ordered import exact_percentiles, with_next_marker
from airtally.operators.rows import first_matching_label, last_per_group, union_all
from airtally.specs import FeedSpecs
from airtally.storage.scratch import checkpoint_eagerly

_CLIENT_HASH_KEY = ("client_id", "file_hash")


def _select_commits(ledger_df: DataFrame) -> DataFrame:
    return filter_successful(ledger_df).select(
        "client_id", F.col("content_hash").alias("file_hash"), "updated_at"
    )


def find_file_type_conflicts(files_df: DataFrame, specs: FeedSpecs) -> DataFrame:
    """Return the batch inputs that would resolve to a different file, or to none, under longest-pattern matching."""
    join_keys = [*BATCH_KEY, "file_type"]
    chosen_df = select_batch_inputs(files_df, specs).select(
        *join_keys, F.col("object_key").alias("chosen_key")
    )
    intended_df = select_batch_inputs(files_df, specs, match="longest").select(
        *join_keys, F.col("object_key").alias("intended_key")
    )
    return null_safe_join(chosen_df, intended_df, join_keys, "left").filter(
        ~F.equal_null("chosen_key", "intended_key")
    )


def reconcile_files(
    files_df: DataFrame,
    notifications_df: DataFrame,
    ledger_df: DataFrame,
    specs: FeedSpecs,
) -> DataFrame:
    """Reconcile stored files, notifications and the ledger, returning one row per CSV key of a configured client."""
    stored_df = files_df.select(
        "object_key",
        extract_etag_hash("etag").alias("file_hash"),
        F.lit(True).alias("is_stored"),
    )
    notified_df = notifications_df.select(
        "object_key", "file_hash", F.lit(False).alias("is_stored")
    )
    object_keys_df = (
        union_all(stored_df, notified_df)
        .filter(is_csv_key("object_key"))
        .groupBy("object_key", "file_hash")
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.count_if(~F.col("is_stored")).alias("announcements"),
        )
        .groupBy("object_key")
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.max(F.when(F.col("is_stored"), F.col("file_hash"))).alias("file_hash"),
            F.bool_or(F.col("is_stored") & (F.col("announcements") > 0)).alias(
                "is_version_announced"
            ),
            F.sum("announcements").alias("announcements"),
        )
        .withColumn("client_id", extract_client_id("object_key", specs))
        .filter(F.isnotnull("client_id"))
    )
    file_state = first_matching_label(
        {
            "vanished": ~F.col("is_stored"),
            "unannounced": F.col("announcements") == 0,
            "no_hash": F.isnull("file_hash"),
            "other_version": ~F.col("is_version_announced"),
        },
        otherwise="announced",
    )
    return with_match_count(
        object_keys_df, _select_commits(ledger_df), _CLIENT_HASH_KEY, "commits"
    ).select(
        "object_key",
        "client_id",
        file_state.alias("file_state"),
        "announcements",
        (F.col("commits") > 0).alias("in_ledger"),
    )


def measure_commit_latency(arrivals_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Compute exact latency percentiles from file arrival to the next commit of its hash, per client and UTC day."""
    daily_key = ["client_id", "arrival_date"]
    arrival_times_df = arrivals_df.select(
        *_CLIENT_HASH_KEY,
        to_utc_timestamp_ntz("received_at").cast("date").alias("arrival_date"),
        F.unix_micros("received_at").alias("at"),
    )
    commits_df = _select_commits(ledger_df).withColumn(
        "at", F.unix_micros("updated_at")
    )
    matched_df = with_next_marker(
        checkpoint_eagerly(arrival_times_df),
        commits_df,
        _CLIENT_HASH_KEY,
        "at",
        "committed",
    )
    latencies_df = checkpoint_eagerly(
        matched_df.select(*daily_key, (F.col("committed") - F.col("at")).alias("wait"))
    )

    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    counts_df = latencies_df.groupBy(*daily_key).agg(
        F.count("*").alias("arrivals"), F.count("wait").alias("committed_arrivals")
    )
    stats_micros_df = null_safe_join(
        counts_df,
        exact_percentiles(latencies_df, daily_key, "wait", percentiles),
        daily_key,
        "left",
    )
    return stats_micros_df.withColumns(
        {name: F.col(name) / 1e6 for name in percentiles}
    )


def find_unprocessed_folders(replay_df: DataFrame) -> DataFrame:
    """Return the complete folders whose final set of files was never processed together in a replay of the arrivals.

    File-level deduplication skips an unchanged code list, even when it completes a folder of new orders.
    `Ingestion` deduplicates whole batches, so it does process these folders.
    """
    runnable_df = replay_df.filter("runnable").select(
        "client_id", "folder", "run_id", "received_at", "hashes", "position"
    )
    latest_df = last_per_group(runnable_df, ["client_id", "folder"], ["position"])
    loaded_df = replay_df.filter("ran").select("client_id", "hashes").distinct()
    return null_safe_join(latest_df, loaded_df, loaded_df.columns, "left_anti").select(
        "client_id", "folder", F.col("run_id").alias("skipped_run_id"), "received_at"
    )
