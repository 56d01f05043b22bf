"""Run the performance report against a lake."""

from pyspark.sql import DataFrame

from airtally.feeds.runs import FeedOutput
from airtally.jobs.publishing import publish
from airtally.reporting.performance import (
    MAX_REPORT_ROWS,
    ReportRequest,
    limit_report,
    build_performance_report,
)
from airtally.schemas import AD_CLIENT
from airtally.storage.lake import Lake


def run_report(
    lake: Lake, request: ReportRequest, limit: int | None = MAX_REPORT_ROWS
) -> DataFrame:
    """Build the performance report from the current gold tables. Return all rows if `limit` is None."""
    report = build_performance_report(
        lake.gold.read(request.start, request.end), request
    )
    return report if limit is None else limit_report(report, limit)


def refresh_and_report(
    lake: Lake,
    ad_runs: FeedOutput,
    request: ReportRequest,
    limit: int | None = MAX_REPORT_ROWS,
) -> DataFrame:
    """Re-ingest the given ad feed runs regardless of ledger state, then run the report."""
    publish(lake, ad_runs, lambda facts: lake.gold.load(facts, [AD_CLIENT]))
    return run_report(lake, request, limit)
