"""Audits of the raw feed rows."""

from pyspark.sql import DataFrame, SparkSession

from airtally.audits import cells, feed_rows, headers
from airtally.sources.tables import Tables


def _load_sales_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return cells.select_sales_cells(
        {
            "alpha": tables["alpha_orders"],
            "beta": tables["beta_sales"],
            "gamma": tables["gamma_sales"],
        }
    )


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parsed date and matching format for every date cell in the client feeds."""
    return cells.profile_date_parsing(_load_sales_cells(spark, data_dir))


def clean_feed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parsed value of every amount cell in the client feeds."""
    return cells.profile_amount_parsing(_load_sales_cells(spark, data_dir))


def ambiguous_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches whose day-first dates are parsed as month-first, which assigns sales to the wrong dates."""
    return cells.find_ambiguous_dates(_load_sales_cells(spark, data_dir))


def ambiguous_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify revenue that is likely misparsed: thousands commas, European grouping and refunds in parentheses."""
    return cells.find_ambiguous_amounts(_load_sales_cells(spark, data_dir))


def resolve_ad_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the column-to-field mapping of each ad export, including unmapped columns."""
    return headers.summarize_header_usage(Tables(spark, data_dir)["ad_rows"])


def infer_ad_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new header aliases for the ad feed by profiling the values in unrecognized columns."""
    return headers.suggest_aliases(Tables(spark, data_dir)["ad_rows"])


def feed_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the input rows of every batch as accepted, rejected, dropped or duplicated."""
    return feed_rows.reconcile_row_counts(Tables(spark, data_dir).feeds())


def beta_silent_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the beta sales that are silently dropped: neither loaded nor quarantined."""
    return feed_rows.find_dropped_sales(Tables(spark, data_dir).feed("beta"))


def lookup_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much join fan-out from duplicate lookup and CRM keys inflates beta and gamma revenue."""
    return feed_rows.measure_lookup_fanout(
        Tables(spark, data_dir).feeds("beta", "gamma")
    )


def unknown_code_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the alpha revenue that is rejected only because its code is missing from the batch's code list."""
    return feed_rows.find_unknown_codes(Tables(spark, data_dir).feed("alpha"))


def repeated_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate alpha orders and report whether the duplicates match."""
    return feed_rows.find_duplicate_orders(Tables(spark, data_dir)["alpha_orders"])


def unmatched_show_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended show for beta sales whose show is missing from the batch's lookup."""
    tables = Tables(spark, data_dir)
    return feed_rows.suggest_show_matches(tables["beta_sales"], tables["code_lookups"])
