"""Profile date and amount parsing in the client feeds and flag values that are likely misparsed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.amounts import parse_amount, strip_symbols
from airtally.functions.dates import DATE_FORMATS, detect_date_format, parse_date
from airtally.functions.measures import total
from airtally.operators.rows import (
    filter_without_pushdown,
    first_matching_label,
    union_all,
)

# The (date, amount) column names in each client's sales table.
SALES_CELLS = {
    "alpha": ("order_date", "subtotal_price"),
    "beta": ("sale_date", "sales_amount"),
    "gamma": ("sale_date", "value_eur"),
}

# Formats that `parse_amount` misparses: the regex, then the `translate` arguments that recover the intended number.
_MISPARSED_AMOUNT_PATTERNS = {
    "thousands_comma": (r"-?[1-9]\d{0,2},\d{3}", ",", ""),
    "european_grouping": (r"-?[1-9]\d{0,2}(?:\.\d{3})++,\d\d", ",.", "."),
    "bracketed": (r"\(\d++(?:\.\d++)?\)", "()", "-"),
}


def select_sales_cells(sales_by_client: Mapping[str, DataFrame]) -> DataFrame:
    """Union the clients' sales tables or streams as `client_id`, `batch_id`, `date_text` and `amount_text`."""
    client_dfs = (
        df.select(F.lit(client_id), "batch_id", *SALES_CELLS[client_id])
        for client_id, df in sales_by_client.items()
    )
    return union_all(
        *(
            df.toDF("client_id", "batch_id", "date_text", "amount_text")
            for df in client_dfs
        )
    )


def profile_date_parsing(cells_df: DataFrame) -> DataFrame:
    """Return each client's distinct date strings with their parsed date, detected format and row count."""
    return cells_df.groupBy("client_id", "date_text").agg(
        parse_date("date_text").alias("parsed_date"),
        detect_date_format("date_text").alias("date_format"),
        F.count("*").alias("row_count"),
    )


def profile_amount_parsing(cells_df: DataFrame) -> DataFrame:
    """Return each client's distinct amount strings with their parsed value and row count."""
    return cells_df.groupBy("client_id", "amount_text").agg(
        parse_amount("amount_text").alias("amount"), F.count("*").alias("row_count")
    )


def find_ambiguous_dates(cells_df: DataFrame) -> DataFrame:
    """Count the day-first, month-first and ambiguous slash-separated dates in each batch.

    Ambiguous dates are parsed month-first, so a batch is `suspect` if it has any and its unambiguous dates are
    mostly day-first.
    """
    slash_formats = [
        date_format for date_format in DATE_FORMATS if "/yyyy" in date_format
    ]
    slash_dates_df = cells_df.filter(
        F.isnotnull(parse_date("date_text", slash_formats))
    )
    first_part, second_part = (
        F.substring(F.trim("date_text"), start, 2).try_cast("int") for start in (1, 4)
    )
    counts_df = slash_dates_df.groupBy("client_id", "batch_id").agg(
        F.count("*").alias("slash_rows"),
        F.count_if(first_part > 12).alias("day_first_rows"),
        F.count_if(second_part > 12).alias("month_first_rows"),
        F.count_if(
            (F.greatest(first_part, second_part) <= 12) & (first_part != second_part)
        ).alias("ambiguous_rows"),
    )
    is_mostly_day_first = F.col("day_first_rows") > F.col("month_first_rows")
    return counts_df.withColumn(
        "suspect", is_mostly_day_first & (F.col("ambiguous_rows") > 0)
    )


def find_ambiguous_amounts(cells_df: DataFrame) -> DataFrame:
    """Compare the parsed total with the likely intended total for each batch and misparsed amount format."""
    amount_format = first_matching_label(
        {
            name: F.col("bare").rlike(rf"\A{pattern}\z")
            for name, (pattern, *_) in _MISPARSED_AMOUNT_PATTERNS.items()
        }
    )
    intended_amount = F.coalesce(
        *(
            F.when(F.col("shape") == name, F.translate("bare", from_chars, to_chars))
            for name, (_, from_chars, to_chars) in _MISPARSED_AMOUNT_PATTERNS.items()
        )
    )
    candidates_df = cells_df.filter(
        F.col("amount_text").contains(",") | F.col("amount_text").contains("(")
    )
    classified_df = candidates_df.withColumn(
        "bare", strip_symbols("amount_text")
    ).withColumn("shape", amount_format)
    return (
        filter_without_pushdown(classified_df, F.isnotnull("shape"))
        .groupBy("client_id", "batch_id", "shape")
        .agg(
            F.count("*").alias("row_count"),
            total(parse_amount("amount_text")).alias("amount_read"),
            total(intended_amount.try_cast("double")).alias("amount_meant"),
        )
    )
