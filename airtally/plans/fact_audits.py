"""Audits of gold facts and staged runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.audits import gold, restatements
from airtally.sources.tables import Tables

AS_OF = datetime(2024, 5, 11, tzinfo=UTC)


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview, per key, what loading the staged runs would insert, replace and delete."""
    tables = Tables(spark, data_dir)
    return restatements.preview_changes(
        tables["gold_facts"], tables["staged_facts"], tables.specs.date_clients
    )


def fact_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each fact was restated from run to run."""
    return restatements.build_restatement_history(
        Tables(spark, data_dir)["staged_facts"]
    )


def report_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Compare monthly client totals as of a past timestamp with the totals after all runs."""
    tables = Tables(spark, data_dir)
    return restatements.compute_totals_as_of(
        tables["gold_facts"], tables["staged_facts"], tables.specs.date_clients, moment
    )


def stale_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that are double-counted because a restatement changed the show label and left a stale row."""
    return gold.find_stale_labels(Tables(spark, data_dir)["gold_facts"])


def fact_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a code has no facts, which indicate missed uploads or pulls."""
    return gold.find_coverage_gaps(Tables(spark, data_dir)["gold_facts"])


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily revenue outliers per code, such as those caused by a misparsed amount or a duplicate load."""
    return gold.find_revenue_outliers(Tables(spark, data_dir)["gold_facts"])


def repeated_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fact keys in gold, which are counted more than once in reports."""
    return gold.find_duplicate_keys(Tables(spark, data_dir)["gold_facts"])


def overlong_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that exceed the gold column widths and block their whole run from loading."""
    return restatements.find_oversized_values(Tables(spark, data_dir)["staged_facts"])
