"""The performance report and the dashboard views derived from it."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.measures import ad_ratios, total
from airtally.functions.text import or_not_available
from airtally.operators.rows import rollup, union_all
from airtally.schemas import AD_CLIENT, MEASURES, SEGMENT_ORDERS

DEFAULT_LOOK_BACK = timedelta(days=30)
MAX_REPORT_ROWS = 1_000


def _parse_date(value: date | str | None, param_name: str) -> date | None:
    if isinstance(value, datetime):
        return value.date()
    if value is None or isinstance(value, date):
        return value
    try:
        return date.fromisoformat(value) if value != "" else None
    except (TypeError, ValueError):
        raise ValueError(
            f"{param_name} must be a date like 2024-03-15, not {value!r}"
        ) from None


@dataclass(frozen=True)
class ReportRequest:
    """A report's inclusive date range and optional client filter. Passed to Spark as literals, never as SQL text."""

    start: date
    end: date
    client_id: str | None = None

    @classmethod
    def of(
        cls,
        start: date | str | None = None,
        end: date | str | None = None,
        client_id: str | None = None,
        today: date | str | None = None,
    ) -> Self:
        """Validate user input. Missing or empty bounds default independently: `start` to 30 days ago, `end` to today."""
        today = _parse_date(today, "today") or datetime.now(UTC).date()
        start_date = _parse_date(start, "start") or today - DEFAULT_LOOK_BACK
        return cls(start_date, _parse_date(end, "end") or today, client_id or None)


def build_performance_report(facts: DataFrame, request: ReportRequest) -> DataFrame:
    """Sum the six measures by day, client, code and show over the requested range. Null codes and shows become "n/a"."""
    filtered = facts.filter(F.col("fact_date").between(request.start, request.end))
    if request.client_id:
        filtered = filtered.filter(F.col("client_id") == request.client_id)
    dimension_cols = [
        or_not_available(name).alias(name) for name in ("discount_code", "show_name")
    ]
    return rollup(filtered, ["fact_date", "client_id", *dimension_cols], MEASURES)


def limit_report(report: DataFrame, limit: int = MAX_REPORT_ROWS) -> DataFrame:
    """Return the rows to display, latest date first. The sort key is unique, so the limit is deterministic."""
    return report.orderBy(
        F.desc("fact_date"), "client_id", "discount_code", "show_name"
    ).limit(limit)


def compute_kpis(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the four dashboard KPIs for each named report. All are 0 for an empty report."""
    kpi_cols = [
        F.count("*").alias("row_count"),
        total("revenue").alias("total_revenue"),
        total("order_count").alias("total_orders"),
        F.count_distinct(F.nullif("client_id", F.lit(""))).alias("client_count"),
    ]
    return union_all(
        *(
            report.agg(F.lit(scope).alias("kpi_scope"), *kpi_cols)
            for scope, report in reports.items()
        )
    )


def uploads_view(report: DataFrame) -> DataFrame:
    """Return the client sales rows with their customer segments."""
    return report.filter(F.col("client_id") != AD_CLIENT).drop("impressions")


def ad_view(report: DataFrame) -> DataFrame:
    """Return the ad rows with ratios computed from the summed measures."""
    return (
        report.filter(F.col("client_id") == AD_CLIENT)
        .drop("client_id", *SEGMENT_ORDERS)
        .withColumns(ad_ratios())
    )
