"""Plans for the performance report and the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airtally.jobs.reports import refresh_and_report
from airtally.plans.feeds import transform_all_batches
from airtally.reporting.performance import (
    ReportRequest,
    ad_view,
    limit_report,
    compute_kpis,
    build_performance_report,
    uploads_view,
)
from airtally.schemas import AD_CLIENT
from airtally.sources.tables import Tables
from airtally.storage.lake import Lake

# Default as-of date for reports: the last day of the 2024 ad season.
REPORT_DAY = date(2024, 4, 15)

DateLike = date | str | None


def _build_full_report(spark: SparkSession, data_dir: str, **request) -> DataFrame:
    return build_performance_report(
        Tables(spark, data_dir)["gold_facts"], ReportRequest.of(**request)
    )


def performance_report(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = None,
    end: DateLike = None,
    client_id: str | None = None,
    today: DateLike = REPORT_DAY,
) -> DataFrame:
    """Report daily performance by client, promo code and show, limited to the latest 1,000 rows in the date range."""
    return limit_report(
        _build_full_report(
            spark, data_dir, start=start, end=end, client_id=client_id, today=today
        )
    )


def client_report(
    spark: SparkSession,
    data_dir: str,
    client_id: str = "beta",
    start: DateLike = "2024-01-01",
    end: DateLike = None,
    today: DateLike = REPORT_DAY,
) -> DataFrame:
    """Report one client's performance over the given date range."""
    return performance_report(spark, data_dir, start, end, client_id, today)


def refresh_report(
    spark: SparkSession, data_dir: str, today: DateLike = REPORT_DAY
) -> DataFrame:
    """Reload the full ad feed into gold, then build the report from the refreshed tables."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch_for(tables["gold_facts"])
    lake.gold.import_facts(tables["gold_facts"])
    return refresh_and_report(
        lake, transform_all_batches(tables, AD_CLIENT), ReportRequest.of(today=today)
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, today: DateLike = REPORT_DAY
) -> DataFrame:
    """Compute the four dashboard KPIs for both the displayed rows and the full date range."""
    report = _build_full_report(spark, data_dir, today=today)
    return compute_kpis({"shown": limit_report(report), "all": report})


def dashboard_uploads_view(
    spark: SparkSession, data_dir: str, today: DateLike = REPORT_DAY
) -> DataFrame:
    """Return all client sales in the report's date range with their customer segments."""
    return uploads_view(_build_full_report(spark, data_dir, today=today))


def dashboard_ad_view(
    spark: SparkSession, data_dir: str, today: DateLike = REPORT_DAY
) -> DataFrame:
    """Return all ad results in the report's date range with their efficiency ratios."""
    return ad_view(_build_full_report(spark, data_dir, today=today))
