"""Least-squares models of the effect of ads on orders: response per show, and carryover per discount code."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.facts import is_ad
from airtally.functions.measures import is_positive, total
from airtally.functions.text import clean_key, is_non_empty, is_valid_code
from airtally.schemas import to_ddl

DECAY_RATES = tuple(tenths / 10 for tenths in range(10))

# A decay rate is only evaluated if the range of the resulting adstock, in thousands of impressions, exceeds this.
_MIN_ADSTOCK_RANGE = 0.001

# Squared errors within this relative tolerance are tied, and ties go to the smaller decay rate.
_TIE_TOLERANCE = 1e-9

# Near a perfect fit, errors below this fraction of the mean squared orders are floating-point noise and also tie.
_NOISE_TOLERANCE = 1e-24

_CARRYOVER_FIT_SCHEMA = {
    "discount_code": "string",
    "observed_days": "bigint",
    **dict.fromkeys(("decay", "base_orders", "lift", "rmse"), "double"),
}


def _value_range(column: str) -> Column:
    return F.max(column) - F.min(column)


def fit_response(gold: DataFrame, min_days: int = 7) -> DataFrame:
    """Fit a linear regression of daily ad orders on impressions (in thousands) for each show."""
    ads = gold.where(is_ad() & F.isnotnull("impressions")).withColumn(
        "show_key", clean_key("show_name")
    )
    fits = (
        ads.where(is_non_empty("show_key"))
        .groupBy("show_key", "fact_date")
        .agg(
            (F.sum("impressions") / 1000).alias("thousands"),
            total("order_count").alias("orders"),
        )
        .groupBy("show_key")
        .agg(
            F.count("*").alias("observed_days"),
            F.regr_intercept("orders", "thousands").alias("base_orders"),
            F.regr_slope("orders", "thousands").alias("orders_per_thousand"),
            F.when(
                is_positive(_value_range("orders")), F.regr_r2("orders", "thousands")
            ).alias("r_squared"),
            is_positive(_value_range("thousands") * 1000).alias("varies"),
        )
    )
    return fits.where((F.col("observed_days") >= min_days) & F.col("varies")).drop(
        "varies"
    )


def fit_carryover(
    gold: DataFrame, decays: Sequence[float] = DECAY_RATES, min_days: int = 28
) -> DataFrame:
    """For each discount code, find the daily adstock `decay` that gives the best linear fit to client orders.

    A day's adstock is that day's impressions (in thousands) plus `decay` times the previous day's adstock. Spark
    aggregates each code to one entry per calendar day, then the recurrence runs in NumPy, vectorized over decay rates.
    """
    decay_grid = np.sort(np.array(decays, dtype=float))

    def fit_best_decay(
        day_numbers: np.ndarray, impressions: np.ndarray, orders: np.ndarray
    ) -> tuple | None:
        carryover = decay_grid ** np.diff(day_numbers)[:, None]
        adstock = np.tile(impressions[:, None], len(decay_grid))
        for day in range(np.argmax(impressions != 0), len(carryover)):
            adstock[day + 1] += adstock[day] * carryover[day]

        is_observed = ~np.isnan(orders)
        has_variance = np.ptp(adstock[is_observed], axis=0) > _MIN_ADSTOCK_RANGE
        if not has_variance.any():
            return None
        x = adstock[is_observed][:, has_variance]
        y = orders[is_observed]
        dx, dy = x - x.mean(axis=0), y - y.mean()
        lifts = dy @ dx / (dx**2).sum(axis=0)
        mse = ((dy[:, None] - lifts * dx) ** 2).mean(axis=0)
        best = np.argmax(
            mse <= mse.min() * (1 + _TIE_TOLERANCE) + _NOISE_TOLERANCE * (y**2).mean()
        )
        return (
            len(y),
            decay_grid[has_variance][best],
            y.mean() - lifts[best] * x[:, best].mean(),
            lifts[best],
            mse[best] ** 0.5,
        )

    def fit_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = [
                (code, *fit)
                for code, *series in batch.itertuples(index=False)
                if (fit := fit_best_decay(*series))
            ]
            yield pd.DataFrame(fits, columns=list(_CARRYOVER_FIT_SCHEMA))

    return _build_daily_series(gold, min_days).mapInPandas(
        fit_codes, to_ddl(_CARRYOVER_FIT_SCHEMA)
    )


def _build_daily_series(gold: DataFrame, min_days: int) -> DataFrame:
    """Collect arrays of days, impressions (in thousands) and orders per advertised code with enough days of sales."""
    daily = (
        gold.where(is_valid_code("discount_code"))
        .groupBy("discount_code", F.unix_date("fact_date").alias("day_no"))
        .agg(
            (total("impressions", where=is_ad()) / 1000).alias("aired"),
            F.sum(F.when(~is_ad(), F.col("order_count"))).alias("orders"),
        )
    )
    series_by_code = daily.groupBy("discount_code").agg(
        F.sort_array(F.collect_list(F.struct("day_no", "aired", "orders"))).alias(
            "days"
        ),
        ((F.count("orders") >= min_days) & F.bool_or(F.col("aired") != 0)).alias(
            "can_be_fitted"
        ),
    )
    return series_by_code.where("can_be_fitted").select(
        "discount_code", "days.day_no", "days.aired", "days.orders"
    )
