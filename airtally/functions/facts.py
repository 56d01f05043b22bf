"""Row-level column expressions for facts."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.schemas import AD_CLIENT, AD_TABLE, GOLD_WIDTHS, UPLOADS_TABLE


def is_ad() -> Column:
    """Check whether a fact comes from the ad feed rather than from a client's sales."""
    return F.col("client_id") == AD_CLIENT


def target_table() -> Column:
    """Return the name of the gold table for the row's client."""
    return F.when(is_ad(), AD_TABLE).otherwise(UPLOADS_TABLE)


def exceeds_column_width() -> Column:
    """Check whether any value exceeds the byte width of its gold column. Nulls never do."""
    overflows = (F.octet_length(name) > width for name, width in GOLD_WIDTHS.items())
    return F.coalesce(reduce(or_, overflows), F.lit(False))
