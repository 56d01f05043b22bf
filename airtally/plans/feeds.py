"""Transform and quarantine jobs for the four feeds, covering all batches in the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.audits.feed_rows import sample_rejected_rows
from airtally.feeds import TRANSFORMS, alpha
from airtally.feeds.runs import FeedOutput, make_batch_run_id
from airtally.functions.text import join_with_pipes
from airtally.jobs.publishing import publish, store_rejects
from airtally.jobs.quarantine import count_rejects_by_reason, release_orders
from airtally.schemas import AD_CLIENT, RATIOS, SEGMENT_ORDERS
from airtally.sources.tables import FEED_TABLES, Tables
from airtally.storage.lake import Lake


def transform_all_batches(tables: Tables, client_id: str) -> FeedOutput:
    """Transform all of a client's batches, producing one run per batch."""
    output = FeedOutput.of(client_id, TRANSFORMS[client_id], tables.feed(client_id))
    return output.with_lineage(
        make_batch_run_id("client_id"), F.lit(tables.main_input(client_id))
    )


def _publish_facts(tables: Tables, client_id: str, *columns: str) -> DataFrame:
    """Write a client's snapshots, curated history and quarantine, and return the stored snapshots."""
    lake = Lake.scratch(tables.spark)
    publish(lake, transform_all_batches(tables, client_id))
    return lake.snapshots.read().select(
        F.col("run_no").alias("batch_id"), "fact_date", "discount_code", *columns
    )


def _get_rejects(tables: Tables, client_id: str) -> DataFrame:
    return TRANSFORMS[client_id].rejects(tables.feed(client_id))


def alpha_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alpha's orders into daily facts per promo code, validated against each batch's code list."""
    return _publish_facts(
        Tables(spark, data_dir), "alpha", "revenue", "order_count", "revenue_per_order"
    )


def beta_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate beta's show sales into daily facts per code, with orders split by customer segment."""
    columns = (
        "show_name",
        "revenue",
        "order_count",
        *SEGMENT_ORDERS,
        "revenue_per_order",
    )
    return _publish_facts(Tables(spark, data_dir), "beta", *columns)


def gamma_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gamma's unit sales into daily facts per promo code, validated against each batch's CRM export."""
    columns = ("show_name", "revenue", "order_count", "revenue_per_order")
    return _publish_facts(Tables(spark, data_dir), "gamma", *columns)


def ad_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ad exports into daily facts per code and show, with their efficiency ratios."""
    columns = ("show_name", "revenue", "order_count", "impressions", *RATIOS)
    return _publish_facts(Tables(spark, data_dir), AD_CLIENT, *columns)


def alpha_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected alpha orders with their raw values."""
    return _get_rejects(Tables(spark, data_dir), "alpha")


def beta_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected beta sales, each with the first validation check it failed."""
    return _get_rejects(Tables(spark, data_dir), "beta")


def gamma_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected gamma sales, each with the first validation check it failed."""
    return _get_rejects(Tables(spark, data_dir), "gamma")


def ad_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ad rows with no parseable date, with their headers and cells as pipe-delimited strings."""
    return _get_rejects(Tables(spark, data_dir), AD_CLIENT).select(
        "batch_id",
        "reason",
        join_with_pipes("headers").alias("header_text"),
        join_with_pipes("cells").alias("cell_text"),
    )


def quarantine_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejects of all feeds to one quarantine table, and count the stored rows by batch and reason."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch(spark)
    output = FeedOutput.union(
        transform_all_batches(tables, client_id) for client_id in FEED_TABLES
    )
    store_rejects(lake, output)
    return count_rejects_by_reason(lake.quarantine.read())


def replay_quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay alpha's quarantined orders against the code lists of later batches, and aggregate those that now pass."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch(spark)
    store_rejects(lake, transform_all_batches(tables, "alpha"))
    release_orders(
        lake, alpha.get_allowed_codes_for_order_batches(tables.feed("alpha"))
    )
    return lake.recovered.read().select(
        F.col("run_no").alias("batch_id"),
        "fact_date",
        "discount_code",
        "order_count",
        "revenue",
        "released_by",
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 100 rejects per reason for manual review."""
    return sample_rejected_rows(Tables(spark, data_dir).feeds())
