"""Test audits and trends against hand-computed results and check their consistency with the underlying jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from airtally.audits import feed_rows, gold, restatements
from airtally.feeds import TRANSFORMS
from airtally.reporting import attribution, trends
from airtally.schemas import ALPHA_ORDERS, GOLD
from airtally.sources.tables import Tables
from tests.building import (
    make_csv_df,
    make_fact,
    facts,
    march_date,
    timestamp_at_minute,
    table,
)
from tests.comparing import assert_same_rows
from tests.sample_feeds import DELIVERIES


def make_ad_fact(day, code, show, impressions=None, run_no=None):
    return make_fact(
        day,
        code,
        1.0,
        run_no,
        client_id="adscribe",
        show_name=show,
        impressions=impressions,
    )


@pytest.fixture
def feeds(spark):
    return {
        client_id: {
            file_type: make_csv_df(
                spark, text, TRANSFORMS[client_id].layouts[file_type]
            )
            for file_type, text in csv_texts.items()
        }
        for client_id, csv_texts in DELIVERIES.items()
    }


def test_every_row_is_accepted_rejected_or_dropped(feeds):
    assert_same_rows(
        feed_rows.reconcile_row_counts(feeds).drop("batch_id"),
        [
            ("alpha", 7, 3, 4, 0, 0),
            ("beta", 8, 4, 3, 1, 1),
            ("gamma", 5, 3, 2, 0, 1),
            ("adscribe", 4, 3, 1, 0, 0),
        ],
    )
    assert_same_rows(
        feed_rows.find_dropped_sales(feeds["beta"]).select("cause"), [("date",)]
    )
    assert_same_rows(
        feed_rows.find_unknown_codes(feeds["alpha"]),
        [("nope", 1, 10.0, 1, march_date(15), march_date(15), False)],
    )


def test_duplicate_orders_are_compared_on_parsed_values(spark):
    orders = [
        (1, "A", "x", "2024-03-15", "$5"),
        (1, " A", "X ", "03/15/2024", "5,0"),
        (4, "A", "x", "2024-03-15", "6"),
        (1, "a", "x", "2024-03-15", "5"),
        *[(1, " ", "x", "2024-03-15", "5")] * 2,
    ]
    assert_same_rows(
        feed_rows.find_duplicate_orders(table(spark, ALPHA_ORDERS, orders)),
        [("A", 3, 2, 1, 2, 1, 4)],
    )


def test_coverage_gaps_count_days_with_no_client_data(spark):
    facts_df = facts(
        spark,
        *(make_fact(day, "a", 1.0) for day in (1, 2, 6, 8)),
        make_fact(4, None, 1.0),
        make_ad_fact(3, "a", "s")
    )
    expected = [
        ("alpha", "a", march_date(3), march_date(5), 3, 2),
        ("alpha", "a", march_date(7), march_date(7), 1, 1),
    ]
    assert_same_rows(gold.find_coverage_gaps(facts_df), expected)


def test_outliers_are_scored_by_median_absolute_deviation(spark):
    revenues = [*range(1, 14), 100]
    rows = [
        make_fact(day, "a", float(revenue)) for day, revenue in enumerate(revenues, 1)
    ]
    short_history_rows = [
        make_fact(day, "b", float(revenue))
        for day, revenue in enumerate(revenues[1:], 1)
    ]
    expected = ("alpha", "a", march_date(14), 100.0, 7.5, 3.5, 0.6745 * 92.5 / 3.5)
    assert_same_rows(
        gold.find_revenue_outliers(facts(spark, *rows, *short_history_rows)), [expected]
    )


def test_latest_loaded_label_is_current(spark):
    loads = [("Old", 1.0, 0), ("Old", 2.0, 0), ("New", 4.0, 5), (None, None, 1)]
    rows = [
        make_fact(
            1,
            "a",
            revenue,
            client_id="beta",
            show_name=show,
            loaded_at=timestamp_at_minute(minute),
        )
        for show, revenue, minute in loads
    ]
    assert_same_rows(
        gold.find_stale_labels(table(spark, GOLD, rows)),
        [("beta", march_date(1), "a", 3, "New", 4.0, 3, 3.0)],
    )


def test_preview_classifies_inserts_replacements_and_deletes(spark):
    gold_df = facts(
        spark,
        make_fact(1, "a", 1.0),
        make_fact(1, "a", 2.0),
        make_fact(1, "kept", 9.0),
        make_ad_fact(1, "gone", "s"),
    )
    ad_rows = make_ad_fact(1, "brief", "s", run_no=1), make_ad_fact(
        1, "new", "s", run_no=2
    )
    staged_df = facts(
        spark, make_fact(1, "a", 5.0, 1), make_fact(1, None, 6.0, 1), *ad_rows
    )
    assert_same_rows(
        restatements.preview_changes(gold_df, staged_df, ["adscribe"]).drop(
            "fact_date", "client_id", "show_name"
        ),
        [
            ("a", "replace", 2, 1, 3.0, 5.0),
            ("", "insert", 0, 1, None, 6.0),
            ("gone", "delete", 1, 0, 1.0, None),
            ("new", "insert", 0, 1, None, 1.0),
        ],
    )


def test_restatement_history_links_previous_and_next_versions(spark):
    staged_df = facts(
        spark,
        make_fact(1, None, 1.0, 3),
        make_fact(1, "", 2.0, 3),
        make_fact(1, "", None, 8),
        make_fact(1, None, 4.0, 9),
    )
    assert_same_rows(
        restatements.build_restatement_history(staged_df).drop(
            "fact_date", "client_id", "discount_code", "show_name"
        ),
        [
            (3, 1, 3.0, 2.0, None, None, 8),
            (8, 2, None, 1.0, 3.0, 2.0, 9),
            (9, 3, 4.0, 1.0, None, 1.0, None),
        ],
    )


def test_rolling_windows_use_calendar_days(spark):
    facts_df = facts(
        spark,
        make_fact(1, "a", 1.0),
        make_fact(7, "a", 2.0),
        make_fact(8, "a", 4.0),
        make_fact(date(2024, 4, 1), "a", 9.0),
    )
    assert_same_rows(
        trends.compute_rolling_revenue(facts_df).drop(
            "client_id", "discount_code", "fact_date"
        ),
        [
            (1.0, 1.0, 0.0, 1.0, 1.0, 1.0),
            (2.0, 3.0, 0.0, 3.0, 2.0, 1.5),
            (4.0, 6.0, 1.0, 7.0, 3.0, 7 / 3),
            (9.0, 9.0, 0.0, 15.0, 3.0, 5.0),
        ],
    )


def test_top_codes_break_ties_by_name_and_report_share_of_monthly_total(spark):
    facts_df = facts(
        spark,
        make_fact(1, None, 1.0),
        make_fact(2, "n/a", 3.0),
        make_fact(3, "Z", 4.0),
        make_fact(4, "c", 2.0),
    )
    expected = [(1, "Z", 4.0, 1.0, 0.4), (2, "n/a", 4.0, 2.0, 0.4)]
    assert_same_rows(
        trends.rank_top_codes(facts_df, places=2).drop("client_id", "month_start"),
        expected,
    )


def test_show_new_customer_share_is_indexed_to_overall_weekly_share(spark):
    segment_orders = [
        (4, " A", 3.0, 0.0),
        (10, "a", None, 1.0),
        (5, "b", 1.0, 3.0),
        (11, "b", 0.0, 0.0),
    ]
    rows = [
        make_fact(day, "x", 1.0, show_name=show, new_orders=new, active_orders=active)
        for day, show, new, active in segment_orders
    ]
    assert_same_rows(
        trends.compute_weekly_segment_mix(facts(spark, *rows)).select(
            "show_key", "week_start", "new_share", "new_index"
        ),
        [
            ("a", march_date(4), 0.75, 1.5),
            ("b", march_date(4), 0.25, 0.5),
            ("b", march_date(11), None, None),
        ],
    )


def test_sale_is_attributed_to_airings_in_trailing_week(spark):
    airings = [
        make_ad_fact(1, "a", "Early", 900.0),
        make_ad_fact(2, "a", "One", 100.0),
        make_ad_fact(8, "a", " two", 300.0),
        make_ad_fact(9, "a", "Late", 5.0),
    ]
    attributed_df = attribution.attribute_sales_to_shows(
        facts(spark, *airings, make_fact(8, "a", 40.0), make_fact(8, "unaired", 7.0))
    )
    assert_same_rows(
        attributed_df.drop("client_id"),
        [("one", 10.0, 0.25), ("two", 30.0, 0.75), (None, 7.0, 1.0)],
    )


def test_attributed_revenue_sums_to_gold_revenue_per_client(spark, rough_dir):
    gold_df = Tables(spark, rough_dir)["gold_facts"]
    attributed_df = (
        attribution.attribute_sales_to_shows(gold_df)
        .groupBy("client_id")
        .agg(F.sum("attributed_revenue"))
    )
    assert_same_rows(
        attributed_df,
        gold_df.filter("client_id <> 'adscribe'")
        .groupBy("client_id")
        .agg(F.sum("revenue")),
    )


def test_reconciliation_matches_feed_outputs(spark, rough_dir):
    feeds = Tables(spark, rough_dir).feeds("alpha", "beta")
    totals_df = (
        feed_rows.reconcile_row_counts(feeds)
        .groupBy("client_id")
        .sum("accepted_rows", "rejected_rows", "lost_rows")
    )
    alpha_totals, beta_totals = (
        row[1:] for row in totals_df.sort("client_id").collect()
    )
    order_count = (
        TRANSFORMS["alpha"].facts(feeds["alpha"]).agg(F.sum("order_count")).first()[0]
    )
    assert alpha_totals == (
        order_count,
        TRANSFORMS["alpha"].rejects(feeds["alpha"]).count(),
        0,
    )
    assert beta_totals[2] == feed_rows.find_dropped_sales(feeds["beta"]).count() > 0
