"""Backfill planning: select the ready batches that still need to run and build their ledger entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.feeds.runs import make_batch_run_id
from airtally.intake.batches import BATCH_KEY, READY
from airtally.intake.ledger import (
    SUCCESS,
    FILE_VERSION_KEY,
    get_partner_hashes,
    get_partner_types,
    get_recorded_partner_hashes,
    filter_successful,
)
from airtally.operators.joins import with_match_count
from airtally.schemas import to_ddl
from airtally.specs import FeedSpecs

RUN = "run"
SKIP = "skip"

_RUN_COLUMNS = ("run_id", "source_file", "fingerprint", "trigger_hash")
_PLANNED_INPUT_SCHEMA = dict.fromkeys(
    ("file_type", "content_hash", "source_object", "processed_with"), "string"
)

PLANNED_RUN_SCHEMA = {
    "client_id": "string",
    "batch_id": "bigint",
    **dict.fromkeys(_RUN_COLUMNS, "string"),
    "inputs": f"array<struct<{to_ddl(_PLANNED_INPUT_SCHEMA)}>>",
}


def _explode_ready_inputs(batches_df: DataFrame, specs: FeedSpecs) -> DataFrame:
    """Return one row per input of each ready batch, with metadata for the run that would process it."""
    # A corrected file gives its batch a new run ID, while a retry with the same files keeps the old one.
    digest = F.substring(
        F.sha1(F.to_json(F.sort_array(F.map_entries("hashes")))), 1, 16
    )
    sources_by_type = F.map_from_arrays("inputs.file_type", "inputs.source_object")
    main_type = F.get(
        F.array_intersect(specs.setting("patterns"), "inputs.file_type"), 0
    )
    inputs_df = batches_df.filter(F.col("batch_status") == READY).select(
        *BATCH_KEY,
        F.concat_ws("-", make_batch_run_id("client_id"), digest).alias("run_id"),
        F.try_element_at(sources_by_type, main_type).alias("source_file"),
        "fingerprint",
        F.try_element_at("inputs.file_hash", F.lit(-1)).alias("trigger_hash"),
        "hashes",
        F.inline("inputs"),
    )
    return (
        inputs_df.withColumnRenamed("file_hash", "content_hash")
        .withColumn("partners", get_partner_hashes("hashes", specs))
        .withColumn(
            "processed_with",
            F.to_json(F.map_from_arrays(get_partner_types(specs), "partners")),
        )
    )


def plan_batches(
    batches_df: DataFrame, ledger_df: DataFrame, specs: FeedSpecs
) -> DataFrame:
    """Return each ready batch with `decision`, `pending_inputs`, `total_bytes`, `strategy` and `PLANNED_RUN_SCHEMA` columns.

    A batch is skipped only if the ledger shows that each of its inputs was processed with exactly this batch's
    other required files. Batches are evaluated independently.
    """
    processed_df = filter_successful(ledger_df).select(
        *FILE_VERSION_KEY, get_recorded_partner_hashes(specs).alias("partners")
    )
    inputs_df = with_match_count(
        _explode_ready_inputs(batches_df, specs),
        processed_df,
        [*FILE_VERSION_KEY, "partners"],
        "times_processed",
    )
    planned_df = inputs_df.groupBy(*BATCH_KEY).agg(
        F.count_if(F.col("times_processed") == 0).cast("int").alias("pending_inputs"),
        F.sum("size_bytes").alias("total_bytes"),
        *(F.any_value(name).alias(name) for name in _RUN_COLUMNS),
        F.collect_list(F.struct(*_PLANNED_INPUT_SCHEMA)).alias("inputs"),
    )
    decision = F.when(F.col("pending_inputs") > 0, RUN).otherwise(SKIP)
    return planned_df.withColumns(
        {"decision": decision, "strategy": specs.setting("strategy")}
    )


def plan_runs(
    batches_df: DataFrame, ledger_df: DataFrame, specs: FeedSpecs
) -> DataFrame:
    """Return the batches that need to run."""
    return (
        plan_batches(batches_df, ledger_df, specs)
        .filter(F.col("decision") == RUN)
        .select(*PLANNED_RUN_SCHEMA)
    )


def build_ledger_entries(runs_df: DataFrame) -> DataFrame:
    """Build one success ledger entry per input of each planned run. Entries are not yet numbered."""
    return runs_df.select(
        *BATCH_KEY,
        *_RUN_COLUMNS,
        F.inline("inputs"),
        F.lit(SUCCESS).alias("run_status"),
    )
