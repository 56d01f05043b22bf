"""Metadata derived from a landed file's object key, normally `raw/<client>/<folder>/<name>`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.text import ColumnOrName
from airtally.specs import FeedSpecs

UNKNOWN = "unknown"

# Prefix for files an operator submits manually for a given client. These skip the client prefix and pattern checks.
MANUAL_PREFIX = "manual/"

# Maximum lengths of an arrival run ID's components and of the full ID.
_SLUG_LENGTH = 28
_DIGEST_LENGTH = 28
_RUN_ID_LENGTH = 80


def decode_key(encoded_key: ColumnOrName) -> Column:
    """URL-decode the key once, preserving percent signs that do not start a valid escape sequence."""
    return F.url_decode(F.regexp_replace(encoded_key, "%(?![0-9A-Fa-f]{2})", "%25"))


def extract_folder(key: ColumnOrName) -> Column:
    """Return the key up to and including its last slash, or an empty string if it has none."""
    return F.regexp_extract(key, r"(?s)\A.*/", 0)


def is_csv_key(key: ColumnOrName) -> Column:
    return F.endswith(key, F.lit(".csv"))


def extract_client_id(key: ColumnOrName, specs: FeedSpecs) -> Column:
    """Return the lowercased path segment after `raw/` if it is a configured client ID, otherwise null."""
    client_id = F.lower(F.regexp_extract(key, r"\Araw/([^/]*)", 1))
    return F.when(client_id.isin(specs.client_ids), client_id)


def has_client_prefix(key: ColumnOrName, specs: FeedSpecs) -> Column:
    """Check whether the key starts with the prefix for the row's `client_id` or the manual prefix. Case-sensitive."""
    return F.startswith(key, specs.setting("key_prefix")) | F.startswith(
        key, F.lit(MANUAL_PREFIX)
    )


def match_file_patterns(
    key: ColumnOrName, specs: FeedSpecs, match: str = "substring"
) -> Column:
    """Return the file patterns for the row's `client_id` that match the key, required before optional.

    With `match="substring"`, every pattern contained in the lowercased key matches, so `salesforce.csv`
    also matches `sales`. With `match="longest"`, only the longest of them is returned.
    """
    matched_patterns = F.filter(
        specs.setting("patterns"), lambda pattern: F.contains(F.lower(key), pattern)
    )
    if match == "substring":
        return matched_patterns
    if match == "longest":
        return F.slice(
            F.array_sort(
                matched_patterns, lambda left, right: F.length(right) - F.length(left)
            ),
            1,
            1,
        )
    raise ValueError(f"match must be 'substring' or 'longest', not {match!r}")


def infer_file_type(
    key: ColumnOrName, specs: FeedSpecs, match: str = "substring"
) -> Column:
    """Return the first matching pattern, or "unknown". A manual file is treated as its client's main input."""
    is_manual = F.startswith(F.lower(key), F.lit(MANUAL_PREFIX))
    matched_patterns = F.when(is_manual, specs.setting("patterns")).otherwise(
        match_file_patterns(key, specs, match)
    )
    return F.coalesce(F.get(matched_patterns, 0), F.lit(UNKNOWN))


def extract_etag_hash(etag: ColumnOrName) -> Column:
    """Extract the content hash from an ETag, or return null if it is empty."""
    return F.nullif(F.replace(etag, F.lit('"')), F.lit(""))


def file_hash(etag: ColumnOrName, *fallback_cols: ColumnOrName) -> Column:
    """Identify a file version by its content hash, or by the concatenated `fallback_cols` if it has none."""
    return F.coalesce(extract_etag_hash(etag), F.concat_ws(":", *fallback_cols))


def build_object_uri(bucket: ColumnOrName, key: ColumnOrName) -> Column:
    """Build a file's URI. `bucket` is an S3 bucket name or the URI of any other landing root."""
    root = F.regexp_replace(bucket, r"\A(?![a-z][a-z0-9]*:/)", "s3://")
    return F.concat(root, F.lit("/"), key)


def make_arrival_run_id(
    client_id: ColumnOrName, key: ColumnOrName, version: ColumnOrName
) -> Column:
    """Build a readable run ID shared by all notifications for one file version: `<client>-<file name>-<digest>`."""
    sanitized_name = F.regexp_replace(
        F.lower(F.substring_index(key, "/", -1)), "[^a-z0-9-]", "-"
    )
    slug = F.nullif(
        F.substring(F.btrim(sanitized_name, F.lit("-")), 1, _SLUG_LENGTH), F.lit("")
    )
    digest = F.substring(
        F.sha1(F.concat_ws(":", client_id, key, version)), 1, _DIGEST_LENGTH
    )
    return F.substring(
        F.concat_ws("-", client_id, F.coalesce(slug, F.lit("file")), digest),
        1,
        _RUN_ID_LENGTH,
    )
