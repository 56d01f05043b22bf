"""Group a landing zone listing into batches, select their input files, and validate that they can run.

The `match` parameter sets how file names are matched against patterns; see `match_file_patterns`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.dates import to_utc_timestamp_ntz
from airtally.functions.object_keys import (
    UNKNOWN,
    extract_client_id,
    file_hash,
    infer_file_type,
    extract_folder,
    has_client_prefix,
    build_object_uri,
    match_file_patterns,
)
from airtally.functions.text import (
    ColumnOrName,
    as_column,
    is_non_empty,
    or_empty,
    strip_whitespace,
)
from airtally.operators.joins import null_safe_join, with_group_aggregates
from airtally.operators.rows import first_per_group, first_matching_label
from airtally.specs import FeedSpecs

READY = "ready"
WAITING = "waiting"
BAD_PREFIX = "bad_prefix"
BAD_HEADER = "bad_header"
ZERO_BYTES = "zero_bytes"
UNKNOWN_CLIENT = "unknown_client"
UNKNOWN_TYPE = "unknown_type"

# Header validation reads at most this many bytes from the start of a file.
HEADER_BYTES = 16_385

BATCH_KEY = ("client_id", "batch_id")


def route_files(files: DataFrame, specs: FeedSpecs) -> DataFrame:
    """Drop folder markers from the listing and add `client_id` (null if unknown) unless the column already exists."""
    data_files = files.filter(~F.endswith("object_key", F.lit("/")))
    return (
        data_files
        if "client_id" in files.columns
        else data_files.withColumn("client_id", extract_client_id("object_key", specs))
    )


def _is_required(specs: FeedSpecs) -> Column:
    return F.array_contains(specs.setting("required_patterns"), F.col("file_type"))


def validate_files(
    files: DataFrame, specs: FeedSpecs, match: str = "substring"
) -> DataFrame:
    """Validate each file independently and return its client, folder, type and first `violation`, if any."""
    typed_files = route_files(files, specs).withColumn(
        "file_type", infer_file_type("object_key", specs, match)
    )
    violation = first_matching_label(
        {
            UNKNOWN_CLIENT: F.isnull("client_id"),
            BAD_PREFIX: ~has_client_prefix("object_key", specs),
            UNKNOWN_TYPE: F.col("file_type") == UNKNOWN,
            ZERO_BYTES: _is_required(specs) & (F.col("size_bytes") == 0),
        }
    )
    return typed_files.select(
        "object_key",
        F.coalesce("client_id", F.lit(UNKNOWN)).alias("client_id"),
        extract_folder("object_key").alias("folder"),
        "file_type",
        violation.alias("violation"),
    )


def newest_first() -> list[Column]:
    """Return the sort order for files that match the same pattern: latest first, with ties broken by object key."""
    return [-F.unix_micros("modified_at"), F.col("object_key")]


def _get_latest_file_per_pattern(
    files: DataFrame, specs: FeedSpecs, match: str
) -> DataFrame:
    """Return the latest file per batch and pattern. A batch's unmatched files yield one row with a null `file_type`."""
    routed_files = route_files(files, specs).filter(F.isnotnull("client_id"))
    candidates = routed_files.withColumn(
        "file_type", F.explode_outer(match_file_patterns("object_key", specs, match))
    )
    modified_at_utc = F.concat(
        to_utc_timestamp_ntz("modified_at").cast("string"), F.lit("+00:00")
    )
    return first_per_group(
        candidates, [*BATCH_KEY, "file_type"], newest_first()
    ).withColumns(
        {
            "is_required": _is_required(specs),
            "file_hash": file_hash(
                "etag", "bucket_name", "object_key", "size_bytes", modified_at_utc
            ),
        }
    )


def select_batch_inputs(
    files: DataFrame, specs: FeedSpecs, match: str = "substring"
) -> DataFrame:
    """Return the latest matching file for each batch and client pattern, with `is_required` and `file_hash`."""
    return _get_latest_file_per_pattern(files, specs, match).filter(
        F.isnotnull("file_type")
    )


def split_header(first_line: ColumnOrName, lenient: bool = False) -> Column:
    """Split a file's first line on commas and strip the whitespace around each column name.

    Quotes and a byte-order mark are treated as part of the name unless `lenient` is set.
    """
    header = F.make_valid_utf8(
        F.substring(as_column(first_line).cast("binary"), 1, HEADER_BYTES).cast(
            "string"
        )
    )
    extra_chars = '"\N{BYTE ORDER MARK}' if lenient else ""
    names = F.transform(
        F.split(header, ","), lambda name: strip_whitespace(name, extra_chars)
    )
    return F.when(is_non_empty(first_line), names).otherwise(F.array())


def validate_headers(
    inputs: DataFrame, specs: FeedSpecs, lenient: bool = False
) -> DataFrame:
    """Add `header_names`, `required_columns` (null if there are none) and `missing_columns` to each input file."""
    required_columns = F.nullif(
        F.try_element_at(specs.setting("required_columns"), "file_type"), F.array()
    )
    with_headers = inputs.withColumns(
        {
            "header_names": split_header("first_line", lenient),
            "required_columns": required_columns,
        }
    )
    return with_headers.withColumn(
        "missing_columns", F.array_except("required_columns", "header_names")
    )


def validate_batches(
    files: DataFrame,
    specs: FeedSpecs,
    match: str = "substring",
    lenient_headers: bool = False,
) -> DataFrame:
    """Return one row per batch, with its `batch_status`, `missing_patterns`, `inputs`, `hashes` and `fingerprint`.

    `inputs` has at most one entry per configured pattern, regardless of how many files the batch has. `hashes` maps
    each input's file type to its hash, and `fingerprint` serializes that mapping for the required types.
    """
    validation_error = first_matching_label(
        {
            BAD_PREFIX: ~has_client_prefix("object_key", specs),
            BAD_HEADER: F.array_size("missing_columns") > 0,
            ZERO_BYTES: F.col("is_required") & (F.col("size_bytes") == 0),
        }
    )
    input_metadata = F.struct(
        "modified_at",
        "file_type",
        "file_hash",
        "size_bytes",
        "missing_columns",
        "object_key",
        build_object_uri("bucket_name", "object_key").alias("source_object"),
        validation_error.alias("fault"),
    )
    batches = (
        validate_headers(
            _get_latest_file_per_pattern(files, specs, match), specs, lenient_headers
        )
        .groupBy(*BATCH_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.isnotnull("file_type"), input_metadata))
            ).alias("inputs")
        )
        .withColumn("hashes", F.map_from_arrays("inputs.file_type", "inputs.file_hash"))
        .withColumn(
            "missing_patterns",
            F.array_except(specs.setting("required_patterns"), "inputs.file_type"),
        )
    )
    status = first_matching_label(
        {
            BAD_PREFIX: F.array_contains("inputs.fault", BAD_PREFIX),
            WAITING: F.array_size("missing_patterns") > 0,
            BAD_HEADER: F.array_contains("inputs.fault", BAD_HEADER),
            ZERO_BYTES: F.array_contains("inputs.fault", ZERO_BYTES),
        },
        otherwise=READY,
    )
    fingerprint_parts = F.transform(
        F.sort_array(specs.setting("required_patterns")),
        lambda pattern: F.concat_ws(
            ":", pattern, or_empty(F.try_element_at("hashes", pattern))
        ),
    )
    return batches.withColumns(
        {"batch_status": status, "fingerprint": F.array_join(fingerprint_parts, "|")}
    )


def filter_batches_by_input(batches: DataFrame, object_keys: DataFrame) -> DataFrame:
    """Return the batches with at least one input whose `object_key` is in `object_keys`."""
    inputs = batches.select(
        *BATCH_KEY, F.explode("inputs.object_key").alias("object_key")
    )
    matched_inputs = null_safe_join(
        inputs, object_keys.select("object_key").distinct(), ["object_key"], "left_semi"
    )
    return null_safe_join(batches, matched_inputs, BATCH_KEY, "left_semi")


def delivery_order() -> list[Column]:
    """Return a validated batch's sort keys: latest input modification time and folder. Both are null without inputs."""
    return [
        F.array_max("inputs.modified_at"),
        extract_folder(F.get("inputs.object_key", 0)),
    ]


def find_invalid_files(batches: DataFrame) -> DataFrame:
    """Return each invalid input of a failed batch, with its `fault` and `detail`. Waiting batches are excluded."""
    non_waiting_batches = batches.filter(F.col("batch_status") != WAITING)
    invalid_inputs = non_waiting_batches.select(
        *BATCH_KEY, "batch_status", F.inline("inputs")
    ).filter(F.isnotnull("fault"))
    header_error = F.when(
        F.col("fault") == BAD_HEADER,
        F.concat(F.lit("lacks "), F.array_join("missing_columns", ",")),
    )
    detail = F.concat_ws(" ", F.lit("batch"), "batch_id", "file_type", header_error)
    return invalid_inputs.select(
        *BATCH_KEY,
        "batch_status",
        "file_type",
        "source_object",
        "fault",
        detail.alias("detail"),
    )


def find_duplicate_batches(batches: DataFrame) -> DataFrame:
    """Return each batch that has inputs, with the ID of the client's first batch that has the same fingerprint."""
    fingerprints = batches.filter(F.array_size("inputs") > 0).select(
        *BATCH_KEY,
        "fingerprint",
        (F.array_size("missing_patterns") == 0).alias("is_complete"),
    )
    with_first_batch = with_group_aggregates(
        fingerprints, ["client_id", "fingerprint"], first_batch_id=F.min("batch_id")
    )
    return with_first_batch.withColumn(
        "is_resend", F.col("first_batch_id") != F.col("batch_id")
    )
