"""Rebuild a lost ledger by replaying arrivals.

Whether an arrival runs depends on which of the client's earlier arrivals ran, so replay is inherently sequential. To
avoid processing a client's entire history in one task, the sorted arrivals are range-partitioned into blocks of
bounded size, which are replayed in parallel. Each block starts from the ledger state implied by the current decisions
for earlier blocks, and this is iterated to a fixed point. An iteration replays only the blocks whose initial state
changed and finalizes at least one more block, so the result is exact. Most files are new and run regardless of
history, so two or three iterations are typical. Each iteration is materialized as a table to give Spark accurate size
statistics; otherwise every join would inflate its estimate.
"""

import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.object_keys import (
    UNKNOWN,
    infer_file_type,
    has_client_prefix,
    build_object_uri,
)
from airtally.intake.ledger import (
    NEW_OR_CHANGED,
    PARTNER_CHANGED,
    SAME_PARTNERS,
    SUCCESS,
    get_partner_hashes,
    get_partner_types,
)
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import first_matching_label, union_all
from airtally.specs import FeedSpecs
from airtally.storage.scratch import materialize_to_parquet

BLOCK_ROWS = 100_000


def replay_arrivals(
    arrivals: DataFrame, specs: FeedSpecs, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each arrival with its `file_type`, `dedup_reason`, `outcome` and its folder's `files` at that time."""
    arrivals = materialize_to_parquet(
        arrivals.select(
            "run_id",
            "client_id",
            "folder",
            "bucket_name",
            "object_key",
            "file_hash",
            "received_at",
        )
    )
    num_blocks = max(1, math.ceil(arrivals.count() / block_rows))
    initial_state = {
        "dedup_reason": F.lit(None).cast("string"),
        "judged_from": F.lit(""),
        "ran": F.col("runnable"),
    }
    replay_state = materialize_to_parquet(
        _with_folder_state(_assign_blocks(arrivals, num_blocks), specs).withColumns(
            initial_state
        )
    )
    for iteration in range(1, num_blocks + 1):
        replay_state = materialize_to_parquet(_replay_blocks(replay_state))
        if (
            iteration == num_blocks
            or replay_state.where(F.col("ran") != F.col("guessed")).isEmpty()
        ):
            break
    outcome = first_matching_label(
        {
            "skipped": F.col("dedup_reason") == SAME_PARTNERS,
            "failed": ~F.col("acceptable"),
            "ran": F.col("ran"),
        },
        otherwise="waiting",
    )
    return replay_state.withColumn("outcome", outcome)


def rebuild_ledger_entries(replayed_arrivals: DataFrame, specs: FeedSpecs) -> DataFrame:
    """Build ledger entries from a replay, one for each file of each arrival that ran."""
    files = replayed_arrivals.where("ran").select(
        "client_id",
        "run_id",
        "position",
        F.col("received_at").alias("updated_at"),
        F.map_from_arrays(specs.setting("patterns"), "hashes").alias("hashes"),
        F.posexplode("files").alias("slot", "file"),
    )
    typed_files = files.where(F.isnotnull("file")).withColumn(
        "file_type", F.get(specs.setting("patterns"), "slot")
    )
    return typed_files.select(
        (F.col("position") * _slot_count(specs) + F.col("slot") + 1).alias("entry_no"),
        "client_id",
        "file_type",
        "file.content_hash",
        F.lit(SUCCESS).alias("run_status"),
        "file.source_object",
        "run_id",
        F.to_json(
            F.map_from_arrays(
                get_partner_types(specs), get_partner_hashes("hashes", specs)
            )
        ).alias("processed_with"),
        "updated_at",
    )


def _slot_count(specs: FeedSpecs) -> int:
    """Return the maximum slots per client. A slot is an index into the client's patterns, required ones first."""
    return max((len(spec.patterns) for spec in specs), default=1)


def _assign_blocks(arrivals: DataFrame, num_blocks: int) -> DataFrame:
    """Add `block` and `position`, both monotonically increasing in replay order."""
    sort_keys = ["client_id", "received_at", "run_id"]
    sorted_arrivals = arrivals.repartitionByRange(
        num_blocks, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index_columns = {
        "block": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return materialize_to_parquet(sorted_arrivals.withColumns(index_columns))


def _forward_fill_from_earlier_blocks(
    arrivals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add to each arrival the last non-null `values` from events with the same keys in earlier blocks."""
    block_keys = [*keys, "block"]
    event_values = events.select(
        *block_keys, "position", *(value.alias(name) for name, value in values.items())
    )
    last_per_block = (
        union_all(arrivals.select(*block_keys), event_values)
        .groupBy(*block_keys)
        .agg(
            *(
                F.max_by(name, F.when(F.isnotnull(name), F.col("position"))).alias(name)
                for name in values
            )
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = last_per_block.withColumns(
        {name: F.last(name, ignorenulls=True).over(preceding_window) for name in values}
    )
    return null_safe_join(arrivals, forward_filled, block_keys, "left")


def _with_folder_state(arrivals: DataFrame, specs: FeedSpecs) -> DataFrame:
    """Add the ledger-independent columns, chiefly the file in each of the folder's slots after the arrival."""
    patterns = specs.setting("patterns")
    file_metadata = F.struct(
        F.col("file_hash").alias("content_hash"),
        build_object_uri("bucket_name", "object_key").alias("source_object"),
    )
    slot_updates = {
        f"slot_{slot}": F.when(
            F.contains(F.lower("object_key"), F.get(patterns, slot)), file_metadata
        )
        for slot in range(_slot_count(specs))
    }
    running_window = Window.partitionBy("client_id", "folder", "block").orderBy(
        "position"
    )
    latest_files = F.array(
        *(
            F.coalesce(F.last(update, ignorenulls=True).over(running_window), name)
            for name, update in slot_updates.items()
        )
    )
    is_complete = F.forall(F.slice("hashes", 1, F.col("required_slots")), F.isnotnull)
    return (
        _forward_fill_from_earlier_blocks(
            arrivals, arrivals, ["client_id", "folder"], slot_updates
        )
        .withColumn("files", F.slice(latest_files, 1, F.array_size(patterns)))
        .withColumn("file_type", infer_file_type("object_key", specs))
        .withColumns(
            {
                "hashes": F.col("files.content_hash"),
                "slot": (F.array_position(patterns, F.col("file_type")) - 1).cast(
                    "int"
                ),
                "required_slots": F.array_size(specs.setting("required_patterns")),
                "acceptable": has_client_prefix("object_key", specs)
                & (F.col("file_type") != UNKNOWN),
            }
        )
        .withColumn("runnable", F.col("acceptable") & is_complete)
        .drop("bucket_name", "object_key", *slot_updates)
    )


def _replay_blocks(replay_state: DataFrame) -> DataFrame:
    """Run one iteration: recompute `ran`, assuming it is correct for earlier blocks. Its old value becomes `guessed`.

    `judged_from` stores a hash of the earlier-block state that each decision was based on. A block is skipped if none
    of its hashes changed.
    """

    def replay_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        latest_hashes, hashes_by_version, reasons = block["latest_run"].iloc[0], {}, []
        for arrival in block.itertuples():
            recorded_hashes = hashes_by_version.get(
                (arrival.slot, arrival.file_hash), arrival.version_run
            )
            if recorded_hashes is None:
                reasons.append(NEW_OR_CHANGED)
            elif all(
                recorded_hashes[slot] == latest_hashes[slot]
                for slot in range(arrival.required_slots)
                if slot != arrival.slot
            ):
                reasons.append(SAME_PARTNERS)
            else:
                reasons.append(PARTNER_CHANGED)
            if arrival.runnable and reasons[-1] != SAME_PARTNERS:
                latest_hashes = arrival.hashes
                hashes_by_version.update(
                    dict.fromkeys(enumerate(arrival.hashes), arrival.hashes)
                )
        return block[["position", "assumed"]].assign(reason=reasons)

    runs = replay_state.where("ran").select("client_id", "block", "position", "hashes")
    committed_versions = runs.select(
        "*", F.posexplode("hashes").alias("slot", "file_hash")
    )
    arrivals = replay_state.select(
        *runs.columns, "slot", "file_hash", "required_slots", "runnable", "judged_from"
    )
    with_latest_run = _forward_fill_from_earlier_blocks(
        arrivals, runs, ["client_id"], {"latest_run": F.col("hashes")}
    )
    with_prior_state = _forward_fill_from_earlier_blocks(
        with_latest_run,
        committed_versions,
        ["client_id", "slot", "file_hash"],
        {"version_run": F.col("hashes")},
    )
    with_prior_state = materialize_to_parquet(
        with_prior_state.withColumn(
            "assumed", F.md5(F.to_json(F.struct("latest_run", "version_run")))
        )
    )
    stale_blocks = (
        with_prior_state.where(F.col("assumed") != F.col("judged_from"))
        .select("client_id", "block")
        .distinct()
    )
    grouped_blocks = null_safe_join(
        with_prior_state, stale_blocks, stale_blocks.columns, "left_semi"
    ).groupBy(*stale_blocks.columns)
    dedup_reasons = grouped_blocks.applyInPandas(
        replay_block, "position bigint, assumed string, reason string"
    )
    updated_state = null_safe_join(
        replay_state, dedup_reasons, ["position"], "left"
    ).withColumns(
        {
            "dedup_reason": F.coalesce("reason", "dedup_reason"),
            "judged_from": F.coalesce("assumed", "judged_from"),
        }
    )
    decision_columns = {
        "guessed": F.col("ran"),
        "ran": F.col("runnable") & (F.col("dedup_reason") != SAME_PARTNERS),
    }
    return updated_state.withColumns(decision_columns).drop("assumed", "reason")
