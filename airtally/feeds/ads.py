"""Ad feed transform: ad spot results from exports whose headers vary in name, case, order and presence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.feeds.transform import Inputs, Transform
from airtally.functions.amounts import parse_amount_or_default, parse_amount
from airtally.functions.dates import parse_first_valid_date
from airtally.functions.fields import find_field_position, get_field_value, header_names
from airtally.functions.measures import ad_ratios
from airtally.functions.text import clean_key, clean_label
from airtally.operators.rows import filter_without_pushdown, rollup
from airtally.specs import DEFAULT_OPTIONS, FeedOptions

AD_FILE_TYPE = "adscribe"
MISSING_DATE = "ADSCRIBE_MISSING_CANONICAL_DATE"

# Candidate date headers in priority order. Each row uses the first one that parses.
DATE_HEADERS = ("date", "report_date", "period_start", "created_at", "sale_date")

# Header aliases for the other fields, in priority order. The first one in the file is used, regardless of its values.
FIELD_HEADERS = {
    "revenue": ("revenue", "sales", "earnings"),
    "orders": ("orders", "units"),
    "impressions": ("impressions",),
    "code": ("discount_code", "code"),
    "show": ("show_name", "show"),
}


def parse(raw_df: DataFrame, options: FeedOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Add parsed ad spot columns. Revenue is 0 if the file has no revenue column, but null if the cell is invalid."""
    extracted_df = raw_df.withColumn("names", header_names()).withColumns(
        {
            "has_revenue": F.isnotnull(
                find_field_position("names", FIELD_HEADERS["revenue"])
            ),
            **{
                f"{header}_cell": get_field_value("names", [header])
                for header in DATE_HEADERS
            },
            **{
                f"{field}_cell": get_field_value("names", aliases)
                for field, aliases in FIELD_HEADERS.items()
            },
        }
    )
    revenue = F.when(
        F.col("has_revenue"), parse_amount("revenue_cell", options.single_comma)
    ).otherwise(0.0)
    return extracted_df.select(
        *raw_df.columns,
        parse_first_valid_date(
            [f"{header}_cell" for header in DATE_HEADERS], options.date_formats
        ).alias("fact_date"),
        clean_key("code_cell").alias("discount_code"),
        clean_label("show_cell").alias("show_name"),
        revenue.alias("revenue"),
        parse_amount_or_default("orders_cell", 0.0, options.single_comma).alias(
            "order_count"
        ),
        parse_amount_or_default("impressions_cell", 0.0, options.single_comma).alias(
            "impressions"
        ),
    )


def parse_valid_spots(
    raw_df: DataFrame, options: FeedOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Parse ad rows and keep those with a valid date, the only required field."""
    return filter_without_pushdown(parse(raw_df, options), F.isnotnull("fact_date"))


def aggregate_daily_facts(spots_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate valid spots by the `per` columns, date, code and show. Show names are case-sensitive."""
    group_keys = [*per, "fact_date", "discount_code", "show_name"]
    return rollup(
        spots_df, group_keys, ["revenue", "order_count", "impressions"]
    ).withColumns(ad_ratios())


def facts(inputs: Inputs, options: FeedOptions = DEFAULT_OPTIONS) -> DataFrame:
    return aggregate_daily_facts(
        parse_valid_spots(inputs[AD_FILE_TYPE], options), per=["batch_id"]
    )


def screen(inputs: Inputs, options: FeedOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Return every ad row with its validation result."""
    validation_columns = {
        "reason": F.when(F.isnull("fact_date"), MISSING_DATE),
        "copies": F.lit(1).cast("bigint"),
    }
    return parse(inputs[AD_FILE_TYPE], options).withColumns(validation_columns)


TRANSFORM = Transform(
    layouts={AD_FILE_TYPE: None}, make_facts=facts, make_verdicts=screen
)
