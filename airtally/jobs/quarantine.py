"""Summarize quarantined rows and release orders whose discount code is allowed by a later batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.feeds import alpha
from airtally.feeds.runs import extract_batch_id
from airtally.functions.measures import sales_ratios
from airtally.operators.joins import null_safe_join
from airtally.operators.ordered import with_next_marker
from airtally.operators.rows import rollup
from airtally.schemas import QUARANTINE
from airtally.specs import DEFAULT_OPTIONS, FeedOptions
from airtally.storage.lake import Lake
from airtally.storage.scratch import materialized


def count_rejects_by_reason(quarantine: DataFrame) -> DataFrame:
    """Count rejected rows per client, batch and reason, with each reason's share of the batch's rejects."""
    counts = quarantine.groupBy(
        "client_id", extract_batch_id().alias("batch_id"), "reason"
    ).agg(F.count("*").alias("rejected_rows"))
    batch_total = F.sum("rejected_rows").over(
        Window.partitionBy("client_id", "batch_id")
    )
    return counts.withColumn("reason_share", F.col("rejected_rows") / batch_total)


def parse_quarantined_orders(
    quarantined: DataFrame, options: FeedOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return quarantined alpha orders with their `batch_id` and the columns parsed from `raw_payload`."""
    payload = F.from_json(
        "raw_payload", "code string, order_date string, subtotal_price string"
    )
    orders = alpha.parse(quarantined.select("*", F.inline(F.array(payload))), options)
    parsed_columns = ("fact_date", "discount_code", "revenue", "order_count")
    return orders.select(
        *QUARANTINE, extract_batch_id().alias("batch_id"), *parsed_columns
    )


def _find_releasing_batches(orders: DataFrame, allowed_codes: DataFrame) -> DataFrame:
    """For each batch and code in `orders`, return the first later batch that allows the code as `released_by`."""
    pending_codes = (
        orders.select(*alpha.BATCH_CODE_KEY)
        .distinct()
        .withColumn("position", F.try_add("batch_id", F.lit(1)))
    )
    markers = allowed_codes.withColumnRenamed("batch_id", "position")
    return with_next_marker(
        pending_codes.dropna(), markers, ["discount_code"], "position", "released_by"
    ).drop("position")


def release_orders(
    lake: Lake,
    allowed_codes: DataFrame,
    client_id: str = "alpha",
    options: FeedOptions = DEFAULT_OPTIONS,
) -> None:
    """Move valid orders whose code is allowed by a later batch into `lake.recovered`, aggregated as daily facts.

    All other orders stay in quarantine. The facts are written first, so an interrupted replay is safe to retry.
    """
    lake.quarantine.table.recover()
    quarantined = lake.quarantine.read().filter(F.col("client_id") == client_id)
    with (
        materialized(parse_quarantined_orders(quarantined, options)) as orders,
        materialized(
            _find_releasing_batches(
                orders.filter(alpha.is_valid_order()), allowed_codes
            )
        ) as releasing_batches,
    ):
        joined = null_safe_join(orders, releasing_batches, alpha.BATCH_CODE_KEY, "left")
        is_releasable = alpha.is_valid_order() & F.isnotnull("released_by")
        group_keys = [
            "client_id",
            "source_file",
            "run_id",
            "batch_id",
            "fact_date",
            "discount_code",
            "released_by",
        ]
        facts = rollup(
            joined.filter(is_releasable), group_keys, ["revenue", "order_count"]
        ).withColumns(sales_ratios())
        release_id = F.concat_ws("-", "run_id", F.lit("released-by"), "released_by")
        lake.recovered.replace(
            facts.withColumns({"run_id": release_id, "run_no": F.col("batch_id")})
        )

        changed_runs = (
            joined.filter(is_releasable).select("client_id", "run_id").distinct()
        )
        still_failing = null_safe_join(
            joined.filter(~is_releasable),
            changed_runs,
            changed_runs.columns,
            "left_semi",
        )
        lake.quarantine.replace(still_failing, changed_runs)
