"""Process manual correction requests, each submitted as a folder of files in the landing zone.

A request goes through the same validation and into the same tables as any upload. However, it needs no client prefix,
is never skipped by the ledger, and is treated as newer than everything delivered before it was run.
"""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.feeds.runs import make_run_number
from airtally.functions.object_keys import MANUAL_PREFIX, extract_folder
from airtally.intake.batches import (
    BATCH_KEY,
    READY,
    UNKNOWN_CLIENT,
    WAITING,
    validate_batches,
    delivery_order,
)
from airtally.jobs.ingestion import Ingestion, with_stored_totals
from airtally.jobs.loading import LOADED, SKIPPED_NO_ROWS
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import empty_dataframe
from airtally.schemas import LEDGER
from airtally.sources.landing_zone import CsvLandingZone
from airtally.specs import FeedSpecs
from airtally.storage.lake import Lake
from airtally.storage.scratch import materialize_to_parquet


def list_pending_requests(zone: CsvLandingZone) -> DataFrame:
    """Return the `folder` and `client_id` of each folder that contains files under `manual/<client>/`."""
    client_pattern = rf"\A{MANUAL_PREFIX}([^/]*)/"
    client_id = F.lower(F.regexp_extract("object_key", client_pattern, 1)).alias(
        "client_id"
    )
    files = zone.files().filter(F.col("object_key").rlike(client_pattern))
    return files.select(
        extract_folder("object_key").alias("folder"), client_id
    ).distinct()


def run_requests(
    lake: Lake, zone: CsvLandingZone, requests: DataFrame, name: str
) -> DataFrame:
    """Ingest each `folder` (relative to the zone root, with a trailing slash) for its `client_id`, in delivery order.

    Returns each request with its `run_status` and the totals it stored in the lake. A failed request triggers a
    notification and does not block the others. To recover from a crash, rerun the same requests with the same `name`.
    """
    requests = materialize_to_parquet(requests.select("folder", "client_id").distinct())
    is_known_client = F.col("client_id").isin(zone.specs.client_ids)
    files = zone.files_in(requests.filter(is_known_client)).withColumn(
        "folder", extract_folder("object_key")
    )
    unprefixed_specs = FeedSpecs(replace(spec, key_prefix="") for spec in zone.specs)
    batches = validate_batches(
        null_safe_join(files, requests.filter(is_known_client), ["folder"]),
        unprefixed_specs,
    )

    # Manual requests are low volume, so a single task can sort all of a client's requests.
    delivery_rank = F.row_number().over(
        Window.partitionBy("client_id").orderBy(*delivery_order())
    )
    base_batch_id = F.greatest(
        make_run_number(F.lit(datetime.now(UTC))), F.lit(lake.ledger.last_batch_id())
    )
    batches = materialize_to_parquet(
        batches.withColumns(
            {"batch_id": base_batch_id + delivery_rank, "folder": delivery_order()[1]}
        )
    )
    ingestion = Ingestion(lake, zone, name, zone.transforms, check_widths=True)
    ingestion.plan_batches(batches, empty_dataframe(lake.spark, LEDGER)).run()

    failures = (
        ingestion.failures().groupBy(*BATCH_KEY).agg(F.min("kind").alias("failure"))
    )
    folder = extract_folder(zone.key_of("source_file")).alias("folder")
    runs = null_safe_join(
        with_stored_totals(lake, ingestion.planned()), failures, BATCH_KEY, "left"
    ).select("*", folder)
    request_key = ["folder", "client_id"]
    validated = null_safe_join(
        requests, batches.select(*request_key, "batch_status"), request_key, "left"
    )
    status = F.coalesce(
        F.when(~is_known_client, UNKNOWN_CLIENT),
        F.nullif(F.coalesce("batch_status", F.lit(WAITING)), F.lit(READY)),
        "failure",
        F.when(F.col("fact_rows") > 0, LOADED).otherwise(SKIPPED_NO_ROWS),
    )
    results = materialize_to_parquet(
        null_safe_join(validated, runs, request_key, "left").withColumn(
            "run_status", status
        )
    )
    # Ingestion has already sent a notification for every request with an invalid file.
    unreported = results.filter(F.col("run_status").isin(UNKNOWN_CLIENT, WAITING))
    lake.notify(
        unreported, F.col("run_status"), "folder", F.lit("the request was not run")
    )
    metric_columns = (
        "fact_rows",
        "quarantined_rows",
        "ledger_rows",
        "gold_rows",
        "gold_revenue",
    )
    return results.select(*request_key, "run_status", *metric_columns).fillna(0)
