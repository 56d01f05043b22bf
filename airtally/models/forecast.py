"""Short-term forecast of daily revenue per discount code, modelled as the series level times a day factor.

Weekday and ad seasonality affect all codes together, so day factors are estimated across all series, and each forecast
date uses the factor of the same weekday in the last known week. The level of a series is a median, which is robust to
revenue spikes and refunds.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.dates import explode_date_range
from airtally.functions.facts import is_ad
from airtally.functions.measures import safe_divide, total
from airtally.functions.text import is_non_empty
from airtally.operators.joins import null_safe_join
from airtally.storage.scratch import checkpoint_eagerly

SERIES_KEY = ("client_id", "discount_code")

# A series is forecast if it has values on at least MIN_RECENT_VALUES of the last RECENT_DAYS.
RECENT_DAYS = 28
MIN_RECENT_VALUES = 14

# For day factors, each value's ratio to its series median is clipped to between this bound and its reciprocal.
_MIN_DAY_FACTOR = 0.4


def forecast_revenue(
    gold: DataFrame, last_known: date, horizon_days: int = 7
) -> DataFrame:
    """Forecast each active series for the days after `last_known`, using all history up to and including that date.

    Each row also includes the recent mean of the series as `baseline_revenue`, and `actual_revenue` where available.
    """

    def aggregate_daily_revenue(date_filter: Column) -> DataFrame:
        sales = gold.filter(~is_ad() & is_non_empty("discount_code") & date_filter)
        return sales.groupBy(*SERIES_KEY, "fact_date").agg(
            total("revenue").alias("revenue")
        )

    history = aggregate_daily_revenue(F.col("fact_date") <= F.lit(last_known))
    horizon = last_known + timedelta(1), last_known + timedelta(horizon_days)
    # Safe to broadcast: there is at most one factor per calendar day.
    factors = F.broadcast(checkpoint_eagerly(_compute_day_factors(history)))
    levels = _estimate_levels(
        history.join(factors, "fact_date", "left").fillna({"factor": 1.0}), last_known
    )

    same_weekday = F.date_sub(
        F.lit(last_known), F.pmod(F.datediff(F.lit(last_known), "forecast_date"), 7)
    )
    forecasts = (
        levels.withColumn("forecast_date", explode_date_range(*map(F.lit, horizon)))
        .withColumn("fact_date", same_weekday)
        .join(factors, "fact_date", "left")
        .fillna({"factor": 1.0})
    )
    actuals = aggregate_daily_revenue(F.col("fact_date").between(*horizon)).toDF(
        *SERIES_KEY, "forecast_date", "actual_revenue"
    )
    predicted = F.greatest(F.round(F.col("level") * F.col("factor"), 2), F.lit(0.0))
    return null_safe_join(
        forecasts, actuals, [*SERIES_KEY, "forecast_date"], "left"
    ).select(
        *SERIES_KEY,
        "forecast_date",
        predicted.alias("predicted_revenue"),
        "baseline_revenue",
        "actual_revenue"
    )


def _compute_day_factors(history: DataFrame) -> DataFrame:
    """Compute each day's factor: the clipped ratio of revenue to the series median, averaged over all series."""
    ratio = safe_divide(
        "revenue", F.median("revenue").over(Window.partitionBy(*SERIES_KEY))
    )
    clipped_ratio = F.least(
        F.greatest("relative", F.lit(_MIN_DAY_FACTOR)), F.lit(1 / _MIN_DAY_FACTOR)
    )
    ratios_df = history.withColumn("relative", ratio).dropna(subset="relative")
    return ratios_df.groupBy("fact_date").agg(
        F.round(F.avg(clipped_ratio), 6).alias("factor")
    )


def _estimate_levels(history: DataFrame, last_known: date) -> DataFrame:
    """Estimate the `level` and `baseline_revenue` of each active series."""
    recent_revenue = F.when(
        F.col("fact_date") > F.lit(last_known - timedelta(RECENT_DAYS)),
        F.col("revenue"),
    )
    series = history.groupBy(*SERIES_KEY).agg(
        F.median(F.col("revenue") / F.col("factor")).alias("level"),
        F.avg(recent_revenue).alias("baseline_revenue"),
        F.count(recent_revenue).alias("recent_values"),
    )
    return series.filter(F.col("recent_values") >= MIN_RECENT_VALUES)
