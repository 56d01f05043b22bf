"""Parse, route and deduplicate storage notifications into one arrival per file version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.dates import parse_iso_timestamp
from airtally.functions.measures import or_zero
from airtally.functions.object_keys import (
    UNKNOWN,
    make_arrival_run_id,
    extract_client_id,
    decode_key,
    file_hash,
    extract_folder,
)
from airtally.functions.text import or_empty, parse_json
from airtally.operators.rows import filter_without_pushdown, first_per_group
from airtally.specs import FeedSpecs

STORAGE_SOURCE = "aws:s3"

# The storage event fields used here. All are read as strings so that one malformed value does not affect the others.
_RECORD_SCHEMA = """
    eventSource string,
    eventTime string,
    s3 struct<bucket: struct<name: string>, object: struct<key: string, size: string, eTag: string, versionId: string>>
"""

DELIVERY_ORDER = ("received_at", "message_id", "record_no")


def parse_storage_events(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages into one row per storage event. Malformed payloads produce no rows."""
    raw_events = parse_json("payload", "struct<Records: array<string>>")["Records"]
    # When read as a string, a JSON object looks the same as a string containing JSON. Only the variant type differs.
    variants = F.from_json("payload", "Records array<variant>")["Records"]
    is_string_flags = F.transform(
        variants, lambda value: F.schema_of_variant(value) == "STRING"
    )
    flagged_events = F.arrays_zip(
        raw_events.alias("event"),
        F.coalesce(is_string_flags, F.array()).alias("is_string"),
    )
    exploded = messages.select(
        "message_id",
        "received_at",
        F.posexplode(flagged_events).alias("record_no", "element"),
    )
    event = F.from_json(
        F.when(~F.equal_null("element.is_string", F.lit(True)), F.col("element.event")),
        _RECORD_SCHEMA,
    )
    records = exploded.select(
        "message_id", "received_at", "record_no", F.inline(F.array(event))
    )
    storage_events = records.filter(F.col("eventSource") == STORAGE_SOURCE).select(
        "message_id",
        "record_no",
        F.col("s3.bucket.name").alias("bucket_name"),
        decode_key("s3.object.key").alias("object_key"),
        F.col("s3.object.eTag").alias("file_hash"),
        or_empty("s3.object.versionId").alias("object_version_id"),
        or_zero(
            F.col("s3.object.size").try_cast("decimal(38, 9)").try_cast("bigint")
        ).alias("object_size"),
        parse_iso_timestamp("eventTime").alias("event_time"),
        "received_at",
    )
    valid_events = filter_without_pushdown(
        storage_events, F.isnotnull("bucket_name") & F.isnotnull("object_key")
    )
    return valid_events.withColumn(
        "file_hash", file_hash("file_hash", "bucket_name", "object_key", "object_size")
    )


def parse_unique_notifications(notifications: DataFrame) -> DataFrame:
    """Drop duplicate messages from a table, then parse the rest with `parse_storage_events`."""
    return parse_storage_events(notifications.distinct())


def route_records(records: DataFrame, specs: FeedSpecs) -> DataFrame:
    """Add `client_id` (null if unknown), `folder`, the file version's `identity_token` and the derived `run_id`."""
    routed_records = records.withColumns(
        {
            "client_id": extract_client_id("object_key", specs),
            "folder": extract_folder("object_key"),
            "identity_token": F.coalesce(
                F.nullif("object_version_id", F.lit("")), "file_hash"
            ),
        }
    )
    client_id = F.coalesce("client_id", F.lit(UNKNOWN))
    return routed_records.withColumn(
        "run_id", make_arrival_run_id(client_id, "object_key", "identity_token")
    )


def deduplicate_deliveries(notifications: DataFrame, specs: FeedSpecs) -> DataFrame:
    """Return the earliest record for each file version, with its `deliveries` count. Includes unknown clients."""
    records = route_records(parse_unique_notifications(notifications), specs)
    return first_per_group(records, ["run_id"], DELIVERY_ORDER, count_as="deliveries")


def arrivals(notifications: DataFrame, specs: FeedSpecs) -> DataFrame:
    """Return one row per file version delivered by a configured client."""
    return deduplicate_deliveries(notifications, specs).filter(F.isnotnull("client_id"))
