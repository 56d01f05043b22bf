"""Beta feed transform: daily sales per show, attributed to the show's codes in the batch's lookup table.

A sale counts once per combination of matching lookup row and CRM row. This join fan-out is carried as a weight
and never materialized, so duplicate join keys on both sides add no cost.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.feeds.crm import CRM_FILE_TYPE, with_crm_match_count
from airtally.feeds.transform import Inputs, Transform, filter_reject_candidates
from airtally.functions.amounts import (
    parse_amount_or_default,
    parse_amount,
    is_positive_amount,
)
from airtally.functions.dates import parse_date
from airtally.functions.measures import split_equally, sales_ratios
from airtally.functions.text import clean_key, clean_label
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import (
    filter_without_pushdown,
    first_matching_label,
    rollup,
)
from airtally.schemas import SEGMENT_ORDERS
from airtally.specs import DEFAULT_OPTIONS, FeedOptions

SHOW_NOT_LISTED = "BETA_SHOWS_AND_CODES_NO_MATCH"
SHOW_NOT_IN_CRM = "BETA_SALESFORCE_NO_MATCH"
NO_ACTIVE_SEGMENT = "BETA_NO_ACTIVE_SEGMENT_FOR_ORDER_SPLIT"
DATE_REVENUE_OR_CODE_INVALID = "BETA_INVALID_DATE_REVENUE_OR_CODE"

# Header aliases for the show name in a CRM export, in priority order.
CRM_KEY_HEADERS = ("show", "show_name", "omaha showname")

BATCH_SHOW_KEY = ("batch_id", "lookup_key")
_SEGMENTS = ("new", "lapsed", "active")


def parse(sales_df: DataFrame, options: FeedOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Add parsed sales columns, splitting orders equally among the customer segments with positive sales."""
    parsed_df = sales_df.withColumns(
        {
            "fact_date": parse_date("sale_date", options.date_formats),
            "lookup_key": clean_key("show_name"),
            "label": clean_label("show_name"),
            "own_code": clean_key("promo_code"),
            "revenue": parse_amount("sales_amount", options.single_comma),
            "orders": parse_amount_or_default("order_count", 0.0, options.single_comma),
            **{
                f"{segment}_bought": is_positive_amount(f"{segment}_sales")
                for segment in _SEGMENTS
            },
        }
    )
    segment_flags = {
        f"{segment}_orders": F.col(f"{segment}_bought") for segment in _SEGMENTS
    }
    return parsed_df.withColumns(
        {
            **split_equally("orders", segment_flags),
            "has_segment": F.greatest(*segment_flags.values()),
        }
    )


def _build_show_code_lookup(inputs: Inputs, options: FeedOptions) -> DataFrame:
    """Count lookup rows (`listings`) per batch, show and `listed_code`, and add the show's `crm_copies`."""
    lookup_df = inputs["shows_and_codes"].select(
        "batch_id",
        clean_key("show_name").alias("lookup_key"),
        clean_key("code").alias("listed_code"),
    )
    counts_df = (
        lookup_df.dropna(subset=["lookup_key"])
        .groupBy(*lookup_df.columns)
        .agg(F.count("*").alias("listings"))
    )
    return with_crm_match_count(
        counts_df,
        inputs.get(CRM_FILE_TYPE),
        "lookup_key",
        CRM_KEY_HEADERS,
        options.distinct_crm,
    )


def facts(inputs: Inputs, options: FeedOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Build daily facts per code, falling back to the sale's own code when the lookup code is null."""
    measures = ["revenue", "orders", *SEGMENT_ORDERS]
    is_valid = F.col("has_segment") & F.isnotnull("fact_date") & F.isnotnull("revenue")
    valid_df = filter_without_pushdown(parse(inputs["sales"], options), is_valid)
    subtotals_df = rollup(
        valid_df, [*BATCH_SHOW_KEY, "label", "fact_date", "own_code"], measures
    )
    attributed_df = (
        null_safe_join(
            subtotals_df,
            _build_show_code_lookup(inputs, options).filter(F.col("crm_copies") > 0),
            BATCH_SHOW_KEY,
        )
        .withColumn("discount_code", F.coalesce("listed_code", "own_code"))
        .withColumn("copies", F.col("listings") * F.col("crm_copies"))
        .dropna(subset=["discount_code"])
    )
    daily_df = rollup(
        attributed_df,
        ["batch_id", "fact_date", "discount_code"],
        measures,
        ["label"],
        weight="copies",
    )
    return daily_df.withColumnsRenamed(
        {"label": "show_name", "orders": "order_count"}
    ).withColumns(sales_ratios())


def screen(
    inputs: Inputs, options: FeedOptions = DEFAULT_OPTIONS, only_suspects: bool = False
) -> DataFrame:
    """Return every sale with its validation result, or just a superset of the rejects if `only_suspects` is set.

    A sale can pass all checks and still be unusable, with `cause` set to "date", "revenue" or "code". It then has a
    null reason and 0 copies, so it is neither loaded nor quarantined, unless `options.quarantine_unusable` is set.
    """
    shows_df = (
        _build_show_code_lookup(inputs, options)
        .withColumn("copies", F.col("listings") * F.col("crm_copies"))
        .groupBy(*BATCH_SHOW_KEY)
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("copies").alias("show_copies"),
            F.sum(F.when(F.isnotnull("listed_code"), F.col("copies"))).alias(
                "coded_copies"
            ),
        )
    )
    copies_with_code = F.nvl2("own_code", "show_copies", "coded_copies")
    cause = first_matching_label(
        {
            "date": F.isnull("fact_date"),
            "revenue": F.isnull("revenue"),
            "code": F.isnull(copies_with_code),
        }
    )
    reason = first_matching_label(
        {
            SHOW_NOT_LISTED: F.isnull("show_copies"),
            SHOW_NOT_IN_CRM: F.col("show_copies") == 0,
            NO_ACTIVE_SEGMENT: ~F.col("has_segment"),
            DATE_REVENUE_OR_CODE_INVALID: F.isnotnull("cause")
            & F.lit(options.quarantine_unusable),
        }
    )
    copies = (
        F.when(F.isnotnull("reason"), F.greatest("show_copies", "listings", F.lit(1)))
        .when(F.isnull("cause"), copies_with_code)
        .otherwise(0)
    )
    parsed_df = parse(inputs["sales"], options)
    if only_suspects:
        is_valid_show = F.col("show_copies") > 0
        is_invalid_row = ~F.col("has_segment")
        if options.quarantine_unusable:
            is_valid_show &= F.isnotnull("coded_copies")
            is_invalid_row |= F.isnull("fact_date") | F.isnull("revenue")
        unmatched_keys_df = null_safe_join(
            parsed_df.select(*BATCH_SHOW_KEY).distinct(),
            shows_df.filter(is_valid_show),
            BATCH_SHOW_KEY,
            "left_anti",
        )
        parsed_df = filter_reject_candidates(
            parsed_df, unmatched_keys_df, BATCH_SHOW_KEY, is_invalid_row
        )
    sales_df = null_safe_join(parsed_df, shows_df, BATCH_SHOW_KEY, "left")
    return (
        sales_df.withColumn("cause", cause)
        .withColumn("reason", reason)
        .withColumn("copies", copies)
    )


TRANSFORM = Transform(
    layouts={
        "sales": {
            "sale_date": "date",
            "show_name": "Show",
            "promo_code": "Promo Code",
            "sales_amount": "Sales",
            "order_count": "Orders",
            "new_sales": "New",
            "lapsed_sales": "Lapsed",
            "active_sales": "Active",
        },
        "shows_and_codes": {"show_name": "OMAHA SHOWNAME", "code": "CODE"},
        CRM_FILE_TYPE: None,
    },
    make_facts=facts,
    make_verdicts=screen,
    make_suspects=partial(screen, only_suspects=True),
)
