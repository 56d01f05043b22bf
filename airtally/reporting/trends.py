"""Monthly, weekly and rolling-window performance trends for codes and shows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.measures import or_zero, safe_divide, total
from airtally.functions.text import clean_key, or_not_available
from airtally.operators.joins import null_safe_join, with_group_aggregates
from airtally.schemas import SEGMENT_ORDERS

SEGMENT_SHARES = ("new_share", "lapsed_share", "active_share")


def _total_segment_orders() -> Column:
    return F.expr(" + ".join(SEGMENT_ORDERS))


def segment_shares() -> dict[str, Column]:
    """Return expressions for each customer segment's share of a row's orders; null unless the total is positive."""
    return {
        share: safe_divide(orders, _total_segment_orders())
        for share, orders in zip(SEGMENT_SHARES, SEGMENT_ORDERS)
    }


def rank_top_codes(gold: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` codes by revenue per client and month, with their share of the client's monthly revenue."""
    month_keys = ["client_id", "month_start"]
    code_totals = gold.groupBy(
        "client_id",
        F.trunc("fact_date", "month").alias("month_start"),
        or_not_available("discount_code").alias("discount_code"),
    ).agg(
        F.round(total("revenue"), 2).alias("revenue"),
        total("order_count").alias("order_count"),
    )
    month_totals = code_totals.groupBy(*month_keys).agg(
        F.sum("revenue").alias("month_revenue")
    )
    # Spark pushes the rank limit into each task before the shuffle; a sum over the same window would prevent that.
    rank = F.row_number().over(
        Window.partitionBy(*month_keys).orderBy(F.desc("revenue"), "discount_code")
    )
    top_codes = code_totals.withColumn("code_rank", rank).filter(
        F.col("code_rank") <= places
    )
    share = safe_divide("revenue", "month_revenue").alias("revenue_share")
    return null_safe_join(top_codes, month_totals, month_keys).select(
        *month_keys, "code_rank", "discount_code", "revenue", "order_count", share
    )


def compute_weekly_segment_mix(facts: DataFrame) -> DataFrame:
    """Compute the customer segment mix per show and week. `new_index` is `new_share` relative to the week's overall share."""
    weekly_orders = facts.groupBy(
        or_not_available(clean_key("show_name")).alias("show_key"),
        F.trunc("fact_date", "week").alias("week_start"),
    ).agg(*(total(orders).alias(orders) for orders in SEGMENT_ORDERS))
    week_share = safe_divide(F.sum("new_orders"), F.sum(_total_segment_orders()))
    return (
        with_group_aggregates(weekly_orders, ["week_start"], week_new_share=week_share)
        .withColumns(segment_shares())
        .withColumn("new_index", safe_divide("new_share", "week_new_share"))
        .drop("week_new_share")
    )


def compute_rolling_revenue(gold: DataFrame) -> DataFrame:
    """Compute trailing 7-day, prior 7-day and trailing 31-day revenue for each client, code and day with facts."""
    code = or_not_available("discount_code").alias("discount_code")
    daily_totals = gold.groupBy("client_id", code, "fact_date").agg(
        total("revenue").alias("revenue"), total("order_count").alias("order_count")
    )
    code_window = Window.partitionBy("client_id", "discount_code").orderBy("day_no")

    def rolling_sum(measure: str, start_offset: int, end_offset: int) -> Column:
        return or_zero(
            F.sum(measure).over(code_window.rangeBetween(start_offset, end_offset))
        )

    rolling_cols = {
        "revenue_7d": rolling_sum("revenue", -6, 0),
        "revenue_prior_7d": rolling_sum("revenue", -13, -7),
        "revenue_31d": rolling_sum("revenue", -30, 0),
        "orders_31d": rolling_sum("order_count", -30, 0),
    }
    rolling_totals = (
        daily_totals.withColumn("day_no", F.unix_date("fact_date"))
        .withColumns(rolling_cols)
        .drop("day_no", "order_count")
    )
    return rolling_totals.withColumn(
        "revenue_per_order_31d", safe_divide("revenue_31d", "orders_31d")
    )
