"""Gamma feed transform: one sale with a unit count per row, validated against the batch's CRM export if present."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.feeds.crm import CRM_FILE_TYPE, with_crm_match_count
from airtally.feeds.transform import Inputs, Transform, filter_reject_candidates
from airtally.functions.amounts import parse_amount_or_default, parse_amount
from airtally.functions.dates import parse_date
from airtally.functions.measures import sales_ratios
from airtally.functions.text import clean_key, clean_label
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import (
    filter_without_pushdown,
    first_matching_label,
    rollup,
)
from airtally.specs import DEFAULT_OPTIONS, FeedOptions

ID_NOT_IN_CRM = "GAMMA_SALESFORCE_NO_MATCH"
DATE_OR_REVENUE_INVALID = "GAMMA_INVALID_DATE_OR_REVENUE"

# Header aliases for the show ID in a CRM export, in priority order.
CRM_KEY_HEADERS = ("id", "showid")

_BATCH_SHOW_KEY = ("batch_id", "lookup_key")


def parse(sales_df: DataFrame, options: FeedOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Add parsed sales columns. Revenue stays in euros."""
    return sales_df.withColumns(
        {
            "fact_date": parse_date("sale_date", options.date_formats),
            "lookup_key": clean_key("id"),
            "discount_code": clean_key("code"),
            "show_name": clean_label("item_id"),
            "revenue": parse_amount("value_eur", options.single_comma),
            "order_count": parse_amount_or_default("units", 0.0, options.single_comma),
        }
    )


def _apply_crm_check(df: DataFrame, inputs: Inputs, options: FeedOptions) -> DataFrame:
    """Add CRM match counts. This takes two joins, one on `batch_id` alone, so do not pass it raw sales."""
    return with_crm_match_count(
        df,
        inputs.get(CRM_FILE_TYPE),
        "lookup_key",
        CRM_KEY_HEADERS,
        options.distinct_crm,
    )


def screen(
    inputs: Inputs, options: FeedOptions = DEFAULT_OPTIONS, only_suspects: bool = False
) -> DataFrame:
    """Return every sale with its validation result, or just a superset of the rejects if `only_suspects` is set.

    A failed CRM check takes precedence over an invalid date or amount.
    """
    parsed_df = parse(inputs["sales"], options)
    shows_df = _apply_crm_check(
        parsed_df.select(*_BATCH_SHOW_KEY).distinct(), inputs, options
    )
    is_unmatched = F.col("crm_copies") == 0
    is_invalid = F.isnull("fact_date") | F.isnull("revenue")
    if only_suspects:
        parsed_df = filter_reject_candidates(
            parsed_df, shows_df.filter(is_unmatched), _BATCH_SHOW_KEY, is_invalid
        )
    sales_df = null_safe_join(parsed_df, shows_df, _BATCH_SHOW_KEY, "left")
    reason = first_matching_label(
        {ID_NOT_IN_CRM: is_unmatched, DATE_OR_REVENUE_INVALID: is_invalid}
    )
    return sales_df.withColumns(
        {"reason": reason, "copies": F.greatest("crm_copies", F.lit(1))}
    )


def facts(inputs: Inputs, options: FeedOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Build daily facts per code, using the maximum item ID as the show name. Null codes form their own group."""
    measures = ["revenue", "order_count"]
    group_keys = ["batch_id", "fact_date", "discount_code"]
    valid_df = filter_without_pushdown(
        parse(inputs["sales"], options),
        F.isnotnull("fact_date") & F.isnotnull("revenue"),
    )
    subtotals_df = rollup(valid_df, [*group_keys, "lookup_key", "show_name"], measures)
    accepted_df = _apply_crm_check(subtotals_df, inputs, options).filter(
        F.col("crm_copies") > 0
    )
    daily_df = rollup(
        accepted_df, group_keys, measures, ["show_name"], weight="crm_copies"
    )
    return daily_df.withColumns(sales_ratios())


TRANSFORM = Transform(
    layouts={
        "sales": {
            name: name
            for name in ("id", "sale_date", "value_eur", "item_id", "units", "code")
        },
        CRM_FILE_TYPE: None,
    },
    make_facts=facts,
    make_verdicts=screen,
    make_suspects=partial(screen, only_suspects=True),
)
