"""Dispatch a log of storage notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.object_keys import build_object_uri
from airtally.intake.batches import UNKNOWN_CLIENT
from airtally.intake.notifications import deduplicate_deliveries
from airtally.operators.rows import first_matching_label
from airtally.specs import FeedSpecs
from airtally.storage.lake import Lake
from airtally.storage.scratch import checkpoint_eagerly

DUPLICATE_IGNORED = "duplicate_ignored"


def dispatch(lake: Lake, notifications: DataFrame, specs: FeedSpecs) -> DataFrame:
    """Return one arrival per file version of a configured client. Record notices for unknown clients and duplicates."""
    file_versions = checkpoint_eagerly(deduplicate_deliveries(notifications, specs))
    notice_kind = first_matching_label(
        {
            UNKNOWN_CLIENT: F.isnull("client_id"),
            DUPLICATE_IGNORED: F.col("deliveries") > 1,
        }
    )
    detail = F.format_string("%s was announced %d times", "run_id", "deliveries")
    lake.notify(
        file_versions.filter(F.isnotnull(notice_kind)),
        notice_kind,
        build_object_uri("bucket_name", "object_key"),
        detail,
    )
    return file_versions.filter(F.isnotnull("client_id"))
