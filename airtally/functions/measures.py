"""Sums, ratios and shares of fact measures."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.text import ColumnOrName, as_column

# Refunds can offset sales exactly, so treat the floating-point error left in such a sum as zero.
ZERO_TOLERANCE = 1e-9


def is_positive(value: ColumnOrName) -> Column:
    return as_column(value) > ZERO_TOLERANCE


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(measure: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a measure, optionally filtered by `where`. Return 0 if there are no non-null values."""
    return or_zero(
        F.sum(measure if where is None else F.when(where, as_column(measure)))
    )


def safe_divide(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int | None = None
) -> Column:
    """Divide, returning null unless the divisor is positive. Round half away from zero if `scale` is given."""
    quotient = F.when(is_positive(divisor), F.try_divide(dividend, divisor))
    return quotient if scale is None else F.round(quotient, scale)


def sales_ratios() -> dict[str, Column]:
    """Return the ratio column for client sales facts."""
    return {"revenue_per_order": safe_divide("revenue", "order_count")}


def ad_ratios() -> dict[str, Column]:
    """Return the three efficiency ratio columns for ad facts."""
    return {
        "revenue_per_order": safe_divide("revenue", "order_count", 2),
        "revenue_per_impression": safe_divide("revenue", "impressions", 6),
        "impressions_per_order": safe_divide("impressions", "order_count", 6),
    }


def split_equally(
    amount: ColumnOrName, conditions: Mapping[str, Column]
) -> dict[str, Column]:
    """Split `amount` equally among the output columns whose condition is true; the others get 0."""
    num_shares = reduce(
        add, (F.when(condition, 1).otherwise(0) for condition in conditions.values())
    )
    share = F.try_divide(amount, num_shares)
    return {
        name: F.when(condition, share).otherwise(0.0)
        for name, condition in conditions.items()
    }
