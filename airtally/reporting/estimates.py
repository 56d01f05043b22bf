"""Approximate metrics built on fixed-size, mergeable sketches, so a skewed code costs no more than any other."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.feeds import alpha
from airtally.feeds.transform import Inputs
from airtally.functions.text import clean_key, is_non_empty
from airtally.operators.rows import filter_without_pushdown

# Log2 of the approximate number of entries or registers per sketch. Gives a standard error near 1%.
_SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000

# With this many counters, the error in a code's count is below 0.05% of the month's rows.
_MAX_TRACKED_CODES = 10_000


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Return the exact row count and the approximate distinct order count per code.

    A theta sketch depends only on the set of ids, so redelivered rows never change the estimate.
    """
    normalized = orders.select(
        clean_key("code").alias("discount_code"), F.trim("order_id").alias("order_id")
    )
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg("order_id", _SKETCH_BITS))
    return (
        filter_without_pushdown(
            normalized, is_non_empty("discount_code") & is_non_empty("order_id")
        )
        .groupBy("discount_code")
        .agg(F.count("*").alias("row_count"), estimate.alias("distinct_orders"))
    )


def estimate_order_value_quantiles(alpha_inputs: Inputs) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 of valid order values per code."""
    quantiles = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
    estimates = F.percentile_approx(
        "revenue", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        filter_without_pushdown(alpha.screen(alpha_inputs), F.isnull("reason"))
        .groupBy("discount_code")
        .agg(
            F.count("*").alias("order_count"),
            F.min("revenue").alias("min_value"),
            F.max("revenue").alias("max_value"),
            *(
                F.get(estimates, index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def find_heavy_hitter_codes(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every code with at least `min_share` of a month's dated orders, and none with less than half that share."""
    if not 0.002 <= min_share <= 1:
        raise ValueError(f"The sketch resolves shares from 0.002 to 1, not {min_share}")
    # The threshold is midway between the two guaranteed bounds, allowing for sketch error in either direction.
    threshold = 0.75 * min_share
    dated_orders = filter_without_pushdown(
        alpha.parse(orders), F.isnotnull("fact_date") & is_non_empty("discount_code")
    )
    monthly_top_k = dated_orders.groupBy(
        F.trunc("fact_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("month_rows"),
        F.expr(
            f"approx_top_k(discount_code, {int(2 / min_share)}, {_MAX_TRACKED_CODES})"
        ).alias("leaders"),
    )
    code_counts = monthly_top_k.select(
        "month_start",
        "month_rows",
        F.inline("leaders").alias("discount_code", "estimated_rows"),
    )
    heavy_hitters = code_counts.filter(
        F.col("estimated_rows") >= F.col("month_rows") * threshold
    )
    return heavy_hitters.select(
        "month_start", "discount_code", "month_rows", "estimated_rows"
    )


def estimate_active_codes(gold: DataFrame, window_days: int = 31) -> DataFrame:
    """Per client and day, count the rows with orders in the trailing window and estimate their distinct codes and shows.

    One HLL sketch is built per day and column, and each window merges its daily sketches.
    """
    is_active = F.col("order_count") > 0

    def build_sketch(col_name: str) -> Column:
        return F.hll_sketch_agg(
            F.when(is_active & is_non_empty(col_name), F.col(col_name)), _SKETCH_BITS
        )

    daily_sketches = gold.groupBy("client_id", "fact_date").agg(
        F.unix_date("fact_date").alias("day_no"),
        F.count_if(is_active).alias("active_rows"),
        build_sketch("discount_code").alias("active_codes"),
        build_sketch("show_name").alias("active_shows"),
    )
    trailing_window = (
        Window.partitionBy("client_id")
        .orderBy("day_no")
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "client_id",
        "fact_date",
        F.sum("active_rows").over(trailing_window).alias("active_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(trailing_window)).alias(
                name
            )
            for name in ("active_codes", "active_shows")
        ),
    )
