"""Query the processing ledger for processed file versions and the partner files they were processed with."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.object_keys import infer_file_type
from airtally.functions.text import ColumnOrName, parse_json
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import first_matching_label, last_per_group
from airtally.specs import FeedSpecs

SUCCESS = "SUCCESS"

NEW_OR_CHANGED = "new_or_changed"
SAME_PARTNERS = "same_file_hash_and_same_partner_hashes"
PARTNER_CHANGED = "same_file_hash_but_partner_changed"

FILE_TYPE_KEY = ("client_id", "file_type")
FILE_VERSION_KEY = (*FILE_TYPE_KEY, "content_hash")


def filter_successful(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("run_status") == SUCCESS)


def get_latest_entry_per_version(entries: DataFrame) -> DataFrame:
    """Return the latest successful entry for each file version, with the version's `write_count`."""
    return last_per_group(
        filter_successful(entries),
        FILE_VERSION_KEY,
        ["entry_no"],
        count_as="write_count",
    )


def get_latest_entry_per_file_type(entries: DataFrame) -> DataFrame:
    """Return the latest successful entry for each client and file type."""
    return last_per_group(filter_successful(entries), FILE_TYPE_KEY, ["entry_no"])


def get_partner_types(specs: FeedSpecs) -> Column:
    """Return the client's required patterns, excluding the row's own `file_type`, in ascending order."""
    return F.array_sort(
        F.array_except(specs.setting("required_patterns"), F.array("file_type"))
    )


def get_partner_hashes(hashes: ColumnOrName, specs: FeedSpecs) -> Column:
    """Look up each type from `get_partner_types` in a map of file type to hash. Missing types yield null."""
    return F.transform(
        get_partner_types(specs),
        lambda partner_type: F.try_element_at(hashes, partner_type),
    )


def get_recorded_partner_hashes(specs: FeedSpecs) -> Column:
    """Return a ledger entry's partner hashes. A `processed_with` that is not a JSON object is treated as empty."""
    return get_partner_hashes(
        parse_json("processed_with", "map<string, string>"), specs
    )


def with_dedup_decisions(
    arrivals: DataFrame, entries: DataFrame, specs: FeedSpecs
) -> DataFrame:
    """Add `file_type`, `dedup_reason` and `already_processed` to each arrival, based on the current ledger state.

    A previously processed file must be reprocessed if a partner file has changed, e.g. old orders with a new code list.
    """
    entries = entries.select(
        *FILE_VERSION_KEY, "entry_no", "run_status", "processed_with"
    )
    processed_versions = get_latest_entry_per_version(entries).select(
        *FILE_TYPE_KEY,
        F.col("content_hash").alias("file_hash"),
        get_recorded_partner_hashes(specs).alias("partners_then")
    )
    required_entries = entries.filter(
        F.array_contains(specs.setting("required_patterns"), F.col("file_type"))
    )
    latest_hashes = (
        get_latest_entry_per_file_type(required_entries)
        .groupBy("client_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("file_type", "content_hash"))
            ).alias("latest_hashes")
        )
    )
    typed_arrivals = arrivals.withColumn(
        "file_type", infer_file_type("object_key", specs)
    )
    # `latest_hashes` is safe to broadcast: it has at most one row per configured client.
    joined = null_safe_join(
        typed_arrivals, processed_versions, [*FILE_TYPE_KEY, "file_hash"], "left"
    ).join(F.broadcast(latest_hashes), "client_id", "left")
    dedup_reason = first_matching_label(
        {
            NEW_OR_CHANGED: F.isnull("partners_then"),
            SAME_PARTNERS: F.col("partners_then")
            == get_partner_hashes("latest_hashes", specs),
        },
        otherwise=PARTNER_CHANGED,
    )
    decisions = joined.select(
        *typed_arrivals.columns, dedup_reason.alias("dedup_reason")
    )
    return decisions.withColumn(
        "already_processed", F.col("dedup_reason") == SAME_PARTNERS
    )
