"""Alpha feed transform: one order per row, accepted only if its promo code is in its batch's allowlist."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.feeds.transform import Inputs, Transform, filter_reject_candidates
from airtally.functions.amounts import parse_amount
from airtally.functions.dates import parse_date
from airtally.functions.measures import sales_ratios
from airtally.functions.text import clean_key, is_non_empty
from airtally.operators.joins import null_safe_join, with_match_count
from airtally.operators.rows import filter_without_pushdown, rollup
from airtally.specs import DEFAULT_OPTIONS, FeedOptions

CODE_OR_DATA_INVALID = "ALPHA_CODE_OR_DATA_INVALID"

BATCH_CODE_KEY = ("batch_id", "discount_code")


def parse(orders_df: DataFrame, options: FeedOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Add parsed fact columns. Orders are not deduplicated by `order_id`, so duplicates are counted."""
    return orders_df.withColumns(
        {
            "fact_date": parse_date("order_date", options.date_formats),
            "discount_code": clean_key("code"),
            "revenue": parse_amount("subtotal_price", options.single_comma),
            "order_count": F.lit(1.0),
        }
    )


def is_valid_order() -> Column:
    """Check whether a parsed order has a date and an amount. Zero amounts and refunds are valid."""
    return F.isnotnull("fact_date") & F.isnotnull("revenue")


def get_allowed_codes(codes_df: DataFrame) -> DataFrame:
    """Return the distinct non-blank codes allowed per batch. Already normalized input is returned unchanged."""
    if "discount_code" in codes_df.columns:
        return codes_df
    normalized_df = codes_df.select(
        "batch_id", clean_key("code").alias("discount_code")
    )
    return normalized_df.filter(is_non_empty("discount_code")).distinct()


def get_allowed_codes_for_order_batches(inputs: Inputs) -> DataFrame:
    """Return allowed codes for batches that have orders, for comparing batches when other clients share the table."""
    batches_df = inputs["orders"].select("batch_id").distinct()
    return get_allowed_codes(
        null_safe_join(inputs["codes"], batches_df, ["batch_id"], "left_semi")
    )


def aggregate_daily_totals(
    orders_df: DataFrame, options: FeedOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Aggregate valid orders by batch, date and code, without applying the allowlist."""
    valid_df = filter_without_pushdown(parse(orders_df, options), is_valid_order())
    return rollup(
        valid_df, ["batch_id", "fact_date", "discount_code"], ["revenue", "order_count"]
    )


def facts(inputs: Inputs, options: FeedOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Build daily facts per code. Orders are pre-aggregated, so the allowlist join shuffles only the totals."""
    totals_df = aggregate_daily_totals(inputs["orders"], options)
    return null_safe_join(
        totals_df, get_allowed_codes(inputs["codes"]), BATCH_CODE_KEY, "left_semi"
    ).withColumns(sales_ratios())


def screen(
    inputs: Inputs, options: FeedOptions = DEFAULT_OPTIONS, only_suspects: bool = False
) -> DataFrame:
    """Return every order with its validation result, or just a superset of the rejects if `only_suspects` is set."""
    parsed_df = parse(inputs["orders"], options)
    allowed_codes_df = get_allowed_codes(inputs["codes"])
    if only_suspects:
        unmatched_keys_df = null_safe_join(
            parsed_df.select(*BATCH_CODE_KEY).distinct(),
            allowed_codes_df,
            BATCH_CODE_KEY,
            "left_anti",
        )
        parsed_df = filter_reject_candidates(
            parsed_df,
            unmatched_keys_df,
            BATCH_CODE_KEY,
            F.isnull("discount_code") | ~is_valid_order(),
        )
    orders_df = with_match_count(
        parsed_df, allowed_codes_df, BATCH_CODE_KEY, "listings"
    )
    reason = F.when((F.col("listings") == 0) | ~is_valid_order(), CODE_OR_DATA_INVALID)
    return orders_df.withColumns({"reason": reason, "copies": F.lit(1).cast("bigint")})


TRANSFORM = Transform(
    layouts={
        "orders": {
            name: name
            for name in ("order_id", "code", "order_date", "subtotal_price", "note")
        },
        "codes": {"code": "Promo Code"},
    },
    make_facts=facts,
    make_verdicts=screen,
    make_suspects=partial(screen, only_suspects=True),
)
