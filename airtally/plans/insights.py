"""Attribution, trends, estimates and models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.models import ad_effects, audiences, forecast
from airtally.reporting import attribution, estimates, trends
from airtally.sources.tables import Tables

LAST_KNOWN_DAY = date(2024, 4, 23)


def _read_gold_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["gold_facts"]


def _read_segmented_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gold facts for beta, the only client that reports orders by customer segment."""
    return _read_gold_facts(spark, data_dir).filter(F.col("client_id") == "beta")


def code_ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily ad delivery with client-reported sales for each code."""
    return attribution.aggregate_ads_and_sales(_read_gold_facts(spark, data_dir))


def show_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute client sales to the shows that advertised their code within a one-week lookback window."""
    return attribution.attribute_sales_to_shows(_read_gold_facts(spark, data_dir))


def show_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shows that share codes, directly or transitively, since their sales cannot be distinguished by code."""
    return attribution.find_code_families(Tables(spark, data_dir)["code_lookups"])


def top_codes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each client's top ten codes per month."""
    return trends.rank_top_codes(_read_gold_facts(spark, data_dir))


def segment_mix_by_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each show's weekly mix of new, lapsed and active customers."""
    return trends.compute_weekly_segment_mix(_read_segmented_facts(spark, data_dir))


def rolling_code_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's rolling revenue over the last week, the week before and the last 31 days."""
    return trends.compute_rolling_revenue(_read_gold_facts(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct order count per code across all deliveries, to measure double counting."""
    return estimates.distinct_orders(Tables(spark, data_dir)["alpha_orders"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of order value for each code."""
    return estimates.estimate_order_value_quantiles(
        Tables(spark, data_dir).feed("alpha")
    )


def approx_heavy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter codes in each month's orders, such as one that leaked to coupon sites."""
    return estimates.find_heavy_hitter_codes(Tables(spark, data_dir)["alpha_orders"])


def approx_active_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, how many codes and shows had orders in the trailing 31 days."""
    return estimates.estimate_active_codes(_read_gold_facts(spark, data_dir))


def ad_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-show model of incremental orders per thousand impressions."""
    return ad_effects.fit_response(_read_gold_facts(spark, data_dir))


def ad_carryover_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-code model of how long ads continue to lift sales after they air."""
    return ad_effects.fit_carryover(_read_gold_facts(spark, data_dir))


def forecast_code_revenue(
    spark: SparkSession, data_dir: str, last_known: date = LAST_KNOWN_DAY
) -> DataFrame:
    """Forecast the next week's daily revenue for every active code of each client."""
    return forecast.forecast_revenue(_read_gold_facts(spark, data_dir), last_known)


def cluster_show_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shows into four audience types by their mix of new, lapsed and active customers."""
    return audiences.cluster_audiences(_read_segmented_facts(spark, data_dir))
