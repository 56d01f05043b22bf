"""Intake plans: derive ingestion decisions from notifications and the landing zone listing, and update the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.audits import landing
from airtally.intake import backfill, batches, ledger, notifications, rebuild
from airtally.intake.batches import BATCH_KEY
from airtally.jobs.dispatch import dispatch
from airtally.jobs.ingestion import report_failed_batches
from airtally.sources.tables import Tables
from airtally.storage.lake import Lake
from airtally.storage.scratch import checkpoint_eagerly


def _assess_batches(tables: Tables) -> DataFrame:
    return batches.validate_batches(tables["landing_files"], tables.specs)


def _read_arrivals(tables: Tables) -> DataFrame:
    return notifications.arrivals(tables["notifications"], tables.specs)


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the storage notifications into one typed record per file event."""
    return notifications.parse_unique_notifications(
        Tables(spark, data_dir)["notifications"]
    ).drop("received_at")


def dispatch_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route file events to their clients, assign a run id to each file version, and deduplicate redeliveries."""
    tables = Tables(spark, data_dir)
    file_cols = (
        "folder",
        "bucket_name",
        "object_key",
        "file_hash",
        "object_version_id",
        "object_size",
    )
    dispatched = dispatch(Lake.scratch(spark), tables["notifications"], tables.specs)
    return dispatched.select(
        "run_id", "client_id", *file_cols, "event_time", "received_at", "deliveries"
    )


def pair_aware_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag arrivals that the ledger records as already processed with their current companion files."""
    tables = Tables(spark, data_dir)
    return ledger.with_dedup_decisions(
        _read_arrivals(tables), tables["ledger_entries"], tables.specs
    ).select(
        "run_id",
        "client_id",
        "object_key",
        "file_type",
        "file_hash",
        "dedup_reason",
        "already_processed",
    )


def check_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and classify every landing file, flagging unroutable files, wrong prefixes, unknown types and empty files."""
    tables = Tables(spark, data_dir)
    return batches.validate_files(tables["landing_files"], tables.specs)


def latest_file_per_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each batch's inputs: the latest file for every required and optional pattern."""
    tables = Tables(spark, data_dir)
    inputs = batches.select_batch_inputs(tables["landing_files"], tables.specs)
    return inputs.select(
        *BATCH_KEY,
        "file_type",
        "is_required",
        "object_key",
        "size_bytes",
        "modified_at",
        "file_hash",
    )


def header_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of every input file against its client's required columns."""
    tables = Tables(spark, data_dir)
    validated = batches.validate_headers(
        batches.select_batch_inputs(tables["landing_files"], tables.specs), tables.specs
    )
    return validated.filter(F.isnotnull("required_columns")).select(
        *BATCH_KEY,
        "file_type",
        "object_key",
        F.array_size("header_names").alias("header_count"),
        F.array_join("missing_columns", ",").alias("missing_columns"),
        (F.array_size("missing_columns") == 0).alias("passed"),
    )


def check_batch_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every batch is complete and well-formed, and write a notice for each failed batch."""
    validated = checkpoint_eagerly(_assess_batches(Tables(spark, data_dir)))
    report_failed_batches(Lake.scratch(spark), validated)
    return validated.select(
        *BATCH_KEY,
        "batch_status",
        F.array_join("missing_patterns", ",").alias("missing_patterns"),
        F.array_size("inputs").alias("input_count"),
        F.array_max("inputs.modified_at").alias("last_input_at"),
    )


def batch_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each batch by its required files and identify duplicates of earlier batches."""
    return batches.find_duplicate_batches(_assess_batches(Tables(spark, data_dir)))


def plan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify ready batches whose exact set of files is not yet recorded in the ledger."""
    tables = Tables(spark, data_dir)
    planned = backfill.plan_batches(
        _assess_batches(tables), tables["ledger_entries"], tables.specs
    )
    return planned.select(
        *BATCH_KEY, "decision", "pending_inputs", "total_bytes", "strategy"
    )


def commit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the backfill batches to the ledger as loaded and return their stored entries."""
    tables = Tables(spark, data_dir)
    store = Lake.scratch(spark).ledger
    store.import_entries(tables["ledger_entries"])
    store.commit(
        backfill.build_ledger_entries(
            backfill.plan_runs(_assess_batches(tables), store.entries(), tables.specs)
        )
    )
    new_entries = store.with_latest_flag(
        store.entries().filter(F.isnotnull("batch_id"))
    )
    version_cols = ("file_type", "content_hash", "source_object")
    return new_entries.select(
        *BATCH_KEY, *version_cols, "run_status", "processed_with", "is_latest", "run_id"
    )


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger to the current row per file version, flagging rows referenced by the latest-version pointers."""
    store = Lake.scratch(spark).ledger
    store.import_entries(Tables(spark, data_dir)["ledger_entries"])
    store.compact()
    entry_cols = ("entry_no", "run_id", "source_object", "processed_with", "updated_at")
    return store.with_latest_flag(store.versions.read()).select(
        *ledger.FILE_VERSION_KEY, *entry_cols, "write_count", "is_latest"
    )


def rebuild_ledger_from_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost ledger by replaying the notifications, and return the outcome of each arrival."""
    tables = Tables(spark, data_dir)
    replayed = rebuild.replay_arrivals(_read_arrivals(tables), tables.specs)
    Lake.scratch(spark).ledger.import_entries(
        rebuild.rebuild_ledger_entries(replayed, tables.specs)
    )
    return replayed.select(
        "run_id", "client_id", "folder", "file_type", "dedup_reason", "outcome"
    )


def role_mixup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches where substring matching selects the wrong input, such as a CRM export instead of the sales file."""
    tables = Tables(spark, data_dir)
    return landing.find_file_type_conflicts(tables["landing_files"], tables.specs)


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that have no notification, are missing from the landing zone, or were never processed."""
    tables = Tables(spark, data_dir)
    file_events = notifications.parse_unique_notifications(tables["notifications"])
    return landing.reconcile_files(
        tables["landing_files"], file_events, tables["ledger_entries"], tables.specs
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency from file arrival to ledger commit, per client and day."""
    tables = Tables(spark, data_dir)
    return landing.measure_commit_latency(
        _read_arrivals(tables), tables["ledger_entries"]
    )


def failed_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that cause a batch to fail and that the client must redeliver."""
    return batches.find_invalid_files(_assess_batches(Tables(spark, data_dir)))


def stranded_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complete folders that per-file deduplication skips because the last file to arrive was unchanged."""
    tables = Tables(spark, data_dir)
    return landing.find_unprocessed_folders(
        rebuild.replay_arrivals(_read_arrivals(tables), tables.specs)
    )
