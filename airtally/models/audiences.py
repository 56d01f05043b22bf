"""Audience clustering of shows by their mix of new, lapsed and active customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.measures import total
from airtally.functions.text import clean_key, is_non_empty
from airtally.operators.clustering import with_clusters
from airtally.reporting.trends import SEGMENT_SHARES, segment_shares
from airtally.schemas import SEGMENT_ORDERS

NUM_AUDIENCE_CLUSTERS = 4


def cluster_audiences(facts: DataFrame) -> DataFrame:
    """Return the three segment shares and the `cluster_no` of each show that has orders.

    k-means is initialized by grouping shows by their largest segment, so the result is never worse than that baseline.
    """
    shows = (
        facts.groupBy(clean_key("show_name").alias("show_key"))
        .agg(*(total(column).alias(column) for column in SEGMENT_ORDERS))
        .withColumns(segment_shares())
        .filter(is_non_empty("show_key") & F.isnotnull("new_share"))
        .select("show_key", *SEGMENT_SHARES)
    )
    largest_segment = F.array_position(
        F.array(*SEGMENT_SHARES), F.greatest(*SEGMENT_SHARES)
    )
    return with_clusters(
        shows, SEGMENT_SHARES, NUM_AUDIENCE_CLUSTERS, start=largest_segment
    )
