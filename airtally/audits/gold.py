"""Data quality checks on the gold facts: duplicate keys, stale labels, date gaps and revenue outliers.

Facts are aggregated by day first, so window functions run over one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.measures import safe_divide, total
from airtally.functions.text import is_non_empty, or_empty
from airtally.operators.joins import null_safe_join

SERIES_KEY = ("client_id", "discount_code")

# Scale factor and conventional outlier threshold for the modified z-score (Iglewicz and Hoaglin).
_MODIFIED_Z_SCORE_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def find_duplicate_keys(gold_df: DataFrame) -> DataFrame:
    """Return duplicate fact keys in gold. The tables have no unique constraint, and reports sum every row."""
    key_counts_df = gold_df.groupBy(
        "fact_date",
        "client_id",
        *(or_empty(name).alias(name) for name in ("discount_code", "show_name")),
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("run_id").alias("run_count"),
        F.sum("revenue").alias("revenue"),
        F.max("revenue").alias("largest_row_revenue"),
    )
    return key_counts_df.filter(F.col("row_count") > 1)


def find_stale_labels(
    gold_df: DataFrame, client_ids: Sequence[str] = ("beta", "gamma")
) -> DataFrame:
    """Return date and code pairs with multiple show labels, for clients whose show name is purely descriptive.

    The label is part of the fact key, so a restatement under a new label leaves a stale row behind.
    """
    daily_key = ["client_id", "fact_date", "discount_code"]
    daily_labels_df = (
        gold_df.filter(
            F.col("client_id").isin(list(client_ids)) & is_non_empty("discount_code")
        )
        .groupBy(*daily_key, or_empty("show_name").alias("label"))
        .agg(
            F.max("loaded_at").alias("loaded_at"),
            F.count("*").alias("rows"),
            total("revenue").alias("revenue"),
        )
        .groupBy(*daily_key)
        .agg(
            F.count("*").alias("label_count"),
            F.max(F.struct("loaded_at", "label", "rows", "revenue")).alias("current"),
            F.sum("rows").alias("rows"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return daily_labels_df.filter(F.col("label_count") > 1).select(
        *daily_key,
        "label_count",
        F.col("current.label").alias("current_show"),
        F.col("current.revenue").alias("current_revenue"),
        (F.col("rows") - F.col("current.rows")).alias("stale_rows"),
        (F.col("revenue") - F.col("current.revenue")).alias("stale_revenue"),
    )


def find_coverage_gaps(gold_df: DataFrame) -> DataFrame:
    """Return the date gaps in each code's time series, counting the days on which the client had no facts at all."""
    client_days_df = (
        gold_df.select("client_id", "fact_date")
        .distinct()
        .withColumn(
            "client_day_no",
            F.row_number().over(Window.partitionBy("client_id").orderBy("fact_date")),
        )
    )
    series_days_df = (
        gold_df.filter(is_non_empty("discount_code"))
        .select(*SERIES_KEY, "fact_date")
        .distinct()
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("fact_date")
    days_elapsed = F.datediff("fact_date", F.lag("fact_date").over(series_window))
    client_days_elapsed = F.col("client_day_no") - F.lag("client_day_no").over(
        series_window
    )
    intervals_df = null_safe_join(
        series_days_df, client_days_df, ["client_id", "fact_date"]
    ).select(
        *SERIES_KEY,
        F.date_add(F.lag("fact_date").over(series_window), 1).alias("gap_start"),
        F.date_sub("fact_date", 1).alias("gap_end"),
        (days_elapsed - 1).alias("gap_days"),
        (days_elapsed - client_days_elapsed).alias("client_silent_days"),
    )
    return intervals_df.filter(F.col("gap_days") > 0)


def find_revenue_outliers(
    gold_df: DataFrame, min_days: int = 14, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return daily revenue outliers in each series, using the modified z-score (median absolute deviation)."""
    series_window = Window.partitionBy(*SERIES_KEY)
    deviation = F.col("revenue") - F.col("median_revenue")
    return (
        gold_df.filter(is_non_empty("discount_code") & F.isnotnull("revenue"))
        .groupBy(*SERIES_KEY, "fact_date")
        .agg(F.round(F.sum("revenue"), 2).alias("revenue"))
        .withColumns(
            {
                "days": F.count("*").over(series_window),
                "median_revenue": F.median("revenue").over(series_window),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumn("median_deviation", F.median(F.abs(deviation)).over(series_window))
        .withColumn(
            "score",
            safe_divide(deviation * _MODIFIED_Z_SCORE_SCALE, "median_deviation"),
        )
        .filter(F.abs("score") > threshold)
        .drop("days")
    )
