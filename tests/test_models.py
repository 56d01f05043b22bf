"""Tests for the models, using held-out data and synthetic series with known ground truth."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from airtally.audits.headers import KNOWN_HEADERS, suggest_aliases
from airtally.models.ad_effects import fit_carryover, fit_response
from airtally.models.forecast import forecast_revenue
from airtally.plans import feed_audits, insights
from airtally.sources.tables import Tables
from tests.building import make_fact, facts, march_date
from tests.comparing import assert_same_rows, run_sql

BEFORE_SEASON = date(2024, 2, 27)
MID_SEASON = date(2024, 4, 5)
AFTER_SEASON = date(2024, 4, 23)


def make_ad_fact(day, code, impressions, **overrides):
    return make_fact(
        day, code, None, client_id="adscribe", impressions=impressions, **overrides
    )


def test_response_regression_requires_enough_days_and_varying_impressions(spark):
    rows = []
    for day in range(1, 8):
        rows += [
            make_ad_fact(
                day, "a", 1000.0 * day, show_name=" Line", order_count=2.0 + 3 * day
            ),
            make_ad_fact(day, "a", 1000.0 * day, show_name="flat", order_count=0.1),
            make_ad_fact(day, "a", 100.0, show_name="steady", order_count=float(day)),
            make_ad_fact(min(day, 6), "a", 1000.0 * day, show_name="brief"),
        ]
    assert_same_rows(
        fit_response(facts(spark, *rows)),
        [("line", 7, 2.0, 3.0, 1.0), ("flat", 7, 0.1, 0.0, None)],
    )


def test_carryover_recovers_known_decay_with_missing_days(spark):
    rng, rows, adstock = random.Random(10), [], 0.0
    for offset in range(60):
        day, impressions = march_date(1) + timedelta(offset), rng.choice(
            [0.0, 0.0, 500.0, 4000.0]
        )
        adstock = 0.6 * adstock + impressions / 1000
        if impressions:
            rows += [
                make_ad_fact(day, code, impressions) for code in ("lifted", "unmoved")
            ]
        if offset % 5:
            rows += [
                make_fact(day, "lifted", None, order_count=4 + 2.5 * adstock),
                make_fact(day, "unmoved", None),
                make_fact(day, "unaired", None),
            ]
    expected = [("lifted", 48, 0.6, 4.0, 2.5, 0.0), ("unmoved", 48, 0.0, 1.0, 0.0, 0.0)]
    assert_same_rows(fit_carryover(facts(spark, *rows)), expected)


def test_forecast_covers_every_active_series(spark, rough_dir):
    active_series_sql = """
        WITH daily AS (
            SELECT client_id, discount_code, fact_date, sum(coalesce(revenue, 0)) AS revenue
            FROM gold_facts WHERE client_id <> 'adscribe' AND discount_code <> '' GROUP BY ALL
        ),
        active AS (
            SELECT client_id, discount_code, avg(revenue) AS baseline
            FROM daily WHERE fact_date BETWEEN '2024-03-27' AND '2024-04-23' GROUP BY ALL HAVING count(*) >= 14
        )
        SELECT client_id, discount_code, fact_date, baseline, revenue
        FROM (SELECT *, DATE '2024-04-24' + unnest(range(7))::INT AS fact_date FROM active)
        LEFT JOIN daily USING (client_id, discount_code, fact_date)
    """
    forecast_df = insights.forecast_code_revenue(spark, rough_dir).filter(
        F.col("predicted_revenue").between(0, 1e12)
    )
    assert_same_rows(
        forecast_df.drop("predicted_revenue"), run_sql(active_series_sql, rough_dir)
    )


def compute_error_ratio_to_baseline(forecast):
    labeled_rows = [row for row in forecast if row.actual_revenue is not None]
    assert len(labeled_rows) > 200
    absolute_error = sum(
        abs(row.predicted_revenue - row.actual_revenue) for row in labeled_rows
    )
    return absolute_error / sum(
        abs(row.baseline_revenue - row.actual_revenue) for row in labeled_rows
    )


@pytest.mark.parametrize(
    "last_known",
    [
        BEFORE_SEASON,
        pytest.param(
            MID_SEASON,
            marks=pytest.mark.xfail(
                strict=True, reason="Mid-season the gain is only about 6%"
            ),
        ),
        AFTER_SEASON,
    ],
)
def test_forecast_reduces_baseline_error_by_ten_percent(spark, small_dir, last_known):
    assert (
        compute_error_ratio_to_baseline(
            insights.forecast_code_revenue(spark, small_dir, last_known).collect()
        )
        < 0.9
    )


@pytest.mark.parametrize("last_known", [BEFORE_SEASON, MID_SEASON, AFTER_SEASON])
def test_forecast_beats_baseline_without_data_leakage(spark, small_dir, last_known):
    gold_df = Tables(spark, small_dir)["gold_facts"]
    forecast = forecast_revenue(gold_df, last_known).collect()
    assert compute_error_ratio_to_baseline(forecast) < 1

    history_only_forecast = forecast_revenue(
        gold_df.filter(F.col("fact_date") <= F.lit(last_known)), last_known
    ).collect()
    assert sorted(row[:4] for row in history_only_forecast) == sorted(
        row[:4] for row in forecast
    )


def test_audience_clusters_converge_and_beat_largest_share_baseline(spark, rough_dir):
    shares_sql = """
        SELECT show_key, COLUMNS('orders') / (new_orders + lapsed_orders + active_orders)
        FROM (
            SELECT lower(trim(show_name, ' ')) AS show_key, sum(coalesce(COLUMNS('_orders'), 0))
            FROM gold_facts WHERE client_id = 'beta' GROUP BY 1
        )
        WHERE show_key <> '' AND new_orders + lapsed_orders + active_orders > 1e-9
    """
    shows = insights.cluster_show_audiences(spark, rough_dir).collect()
    assert_same_rows([show[:4] for show in shows], run_sql(shares_sql, rough_dir))

    def get_centroids(labels):
        members = defaultdict(list)
        for label, point in zip(labels, points):
            members[label].append(point)
        return [tuple(map(fmean, zip(*members[label]))) for label in labels]

    points = [show[1:4] for show in shows]
    fitted = get_centroids([show.cluster_no for show in shows])
    baseline = get_centroids([p.index(max(p)) for p in points])
    assert {show.cluster_no for show in shows} == {0, 1, 2, 3}
    assert math.hypot(*map(math.dist, points, fitted)) < math.hypot(
        *map(math.dist, points, baseline)
    )
    for point, assigned_centroid in zip(points, fitted):
        assert (
            math.dist(point, assigned_centroid)
            <= min(math.dist(point, centroid) for centroid in set(fitted)) + 0.01
        )


def test_unknown_headers_are_mapped_only_to_fields_they_replace(spark, small_dir):
    proposals_df = feed_audits.infer_ad_header_mapping(spark, small_dir).select(
        "header", "proposed_field"
    )
    assert_same_rows(
        proposals_df,
        [("gross", "revenue"), ("aired", "date"), ("slot", None), ("comment", None)],
    )


def test_held_out_aliases_are_recovered(spark, small_dir):
    held_out = {
        "sale_date": "date",
        "sales": "revenue",
        "earnings": "revenue",
        "units": "orders",
        "code": "code",
        "show": "show",
    }
    known = {
        field: [alias for alias in aliases if alias not in held_out]
        for field, aliases in KNOWN_HEADERS.items()
    }
    proposals_df = suggest_aliases(Tables(spark, small_dir)["ad_rows"], known).select(
        "header", "proposed_field"
    )
    assert held_out.items() <= dict(proposals_df.collect()).items()
