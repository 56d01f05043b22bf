"""Test the four feed transforms on small deliveries with hand-computed results."""

import json
from dataclasses import replace

import pytest

from airtally.feeds import TRANSFORMS, get_transform
from airtally.feeds.runs import FeedOutput
from airtally.sources.tables import Tables
from airtally.specs import MAX_CLIENTS, FeedOptions, FeedSpec, FeedSpecs
from tests.building import make_csv_df, march_date
from tests.comparing import assert_same_rows
from tests.sample_feeds import DELIVERIES


@pytest.fixture
def delivery(spark):
    """Return a factory for a client's sample DataFrames. Override a file type with CSV text, or None to omit it."""

    def build_inputs(client_id, **overrides):
        layouts = TRANSFORMS[client_id].layouts
        csv_texts = {**DELIVERIES[client_id], **overrides}
        return {
            file_type: make_csv_df(spark, text, layouts[file_type])
            for file_type, text in csv_texts.items()
            if text
        }

    return build_inputs


def test_alpha_aggregates_valid_orders_and_rejects_the_rest(delivery):
    alpha = TRANSFORMS["alpha"]
    inputs = delivery("alpha")
    expected = [
        (1, march_date(15), "save10", 150.5, 2.0, 75.25),
        (1, march_date(16), "pod20", 1200.0, 1.0, 1200.0),
    ]
    assert_same_rows(alpha.facts(inputs), expected)
    assert_same_rows(
        alpha.rejects(inputs).select("order_id", "reason"),
        [(n, "ALPHA_CODE_OR_DATA_INVALID") for n in "4567"],
    )


def test_alpha_rejects_all_orders_when_code_list_is_empty(delivery):
    inputs = delivery("alpha", codes="Promo Code\n \n")
    assert TRANSFORMS["alpha"].facts(inputs).isEmpty()
    assert TRANSFORMS["alpha"].rejects(inputs).count() == 7


def test_beta_maps_shows_to_codes_and_splits_orders(delivery):
    beta = TRANSFORMS["beta"]
    inputs = delivery("beta")
    columns = (
        "discount_code",
        "show_name",
        "revenue",
        "order_count",
        "new_orders",
        "lapsed_orders",
        "active_orders",
    )
    assert_same_rows(
        beta.facts(inputs).select(*columns, "revenue_per_order"),
        [
            ("am", "morning", 390.0, 9.0, 4.0, 1.0, 4.0, 390 / 9),
            ("own", "Evening", 40.0, 0.0, 0.0, 0.0, 0.0, None),
            ("t1", "Twin", 100.0, 2.0, 0.0, 2.0, 0.0, 50.0),
            ("t2", "Twin", 100.0, 2.0, 0.0, 2.0, 0.0, 50.0),
        ],
    )
    assert_same_rows(
        beta.rejects(inputs).select("show_name", "reason"),
        [
            ("Ghost", "BETA_SHOWS_AND_CODES_NO_MATCH"),
            ("Night", "BETA_SALESFORCE_NO_MATCH"),
            ("Morning", "BETA_NO_ACTIVE_SEGMENT_FOR_ORDER_SPLIT"),
        ],
    )


@pytest.mark.parametrize("export", [None, "Programme\nmorning\n"])
def test_beta_skips_crm_check_when_export_is_missing_or_unusable(delivery, export):
    facts_df = TRANSFORMS["beta"].facts(delivery("beta", salesforce=export))
    assert facts_df.filter("discount_code = 'pm'").count() == 1


def test_beta_rejects_fan_out_per_matching_lookup_and_crm_row(delivery):
    lookup_csv = "OMAHA SHOWNAME,CODE\nMorning,AM\nMorning,AM\nNight,P1\nNight,P2\nEvening,\nTwin,T\n"
    inputs = delivery(
        "beta",
        shows_and_codes=lookup_csv,
        salesforce="Show\nmorning\nmorning\nmorning\nevening\ntwin\n",
    )
    assert_same_rows(
        TRANSFORMS["beta"].rejects(inputs).groupBy("show_name").count(),
        [("Ghost", 1), ("Night", 2), ("Morning", 6)],
    )


def test_gamma_fans_out_sales_per_crm_row_and_checks_crm_first(delivery):
    gamma = TRANSFORMS["gamma"]
    inputs = delivery("gamma")
    assert_same_rows(
        gamma.facts(inputs).select(
            "discount_code", "show_name", "order_count", "revenue", "revenue_per_order"
        ),
        [("g1", "item-2", 5.0, 52.5, 10.5), (None, "item-3", -1.0, -5.0, None)],
    )
    assert_same_rows(
        gamma.rejects(inputs).select("id", "reason"),
        [("A4", "GAMMA_INVALID_DATE_OR_REVENUE"), ("ZZ", "GAMMA_SALESFORCE_NO_MATCH")],
    )


def test_ad_columns_are_resolved_by_alias(delivery):
    ads = TRANSFORMS["adscribe"]
    inputs = delivery("adscribe")
    assert_same_rows(
        ads.facts(inputs).drop("batch_id"),
        [
            (
                march_date(15),
                "ad1",
                "Morning",
                100.0,
                3.0,
                3000.0,
                33.33,
                0.033333,
                1000.0,
            ),
            (march_date(16), None, "Evening", None, 0.0, 500.0, None, None, None),
        ],
    )
    assert_same_rows(
        ads.rejects(inputs).select("reason"), [("ADSCRIBE_MISSING_CANONICAL_DATE",)]
    )


def test_ad_revenue_defaults_to_zero_when_column_is_missing(delivery):
    facts_df = TRANSFORMS["adscribe"].facts(
        delivery("adscribe", adscribe="date\n2024-03-15\n")
    )
    assert_same_rows(
        facts_df.select("discount_code", "revenue", "order_count", "impressions"),
        [(None, 0.0, 0.0, 0.0)],
    )


def test_quarantine_payloads_preserve_raw_values(delivery):
    orders_csv = 'order_id,code,order_date,subtotal_price\n" 1 ","a ""b"" \\",,x\n'
    rejects_df = FeedOutput.of(
        "alpha", TRANSFORMS["alpha"], delivery("alpha", orders=orders_csv)
    ).rejects
    expected_payload = {
        "order_id": " 1 ",
        "code": 'a "b" \\',
        "order_date": None,
        "subtotal_price": "x",
        "note": None,
    }
    assert [json.loads(row.raw_payload) for row in rejects_df.collect()] == [
        expected_payload
    ]


def test_feed_options_override_transform_defaults(delivery, specs):
    def make_transform(client_id, **options):
        return get_transform(replace(specs[client_id], options=FeedOptions(**options)))

    distinct_crm_facts_df = make_transform("gamma", distinct_crm=True).facts(
        delivery("gamma")
    )
    assert_same_rows(distinct_crm_facts_df.select("revenue"), [(32.5,), (-5.0,)])

    quarantined_df = (
        make_transform("beta", quarantine_unusable=True)
        .rejects(delivery("beta"))
        .filter("sale_date = 'soon'")
    )
    assert_same_rows(
        quarantined_df.select("reason"), [("BETA_INVALID_DATE_REVENUE_OR_CODE",)]
    )

    uk_transform = make_transform(
        "alpha", date_formats=["dd/MM/yyyy"], single_comma="thousands"
    )
    inputs = delivery(
        "alpha", orders='code,order_date,subtotal_price\nPOD20,04/03/2024,"£1,250"\n'
    )
    assert_same_rows(
        uk_transform.facts(inputs).select("fact_date", "revenue"),
        [(march_date(4), 1250.0)],
    )


def test_new_client_can_reuse_existing_transform_and_unknown_transform_raises():
    client_config = {
        "client_id": "delta",
        "key_prefix": "raw/delta/",
        "required_patterns": ["sales"],
    }
    custom_specs = FeedSpecs.from_json(
        json.dumps(
            [{**client_config, "transform": "Gamma", "options": {"distinct_crm": True}}]
        )
    )
    assert get_transform(custom_specs["delta"]) == replace(
        TRANSFORMS["gamma"], options=FeedOptions(distinct_crm=True)
    )
    with pytest.raises(ValueError, match="unknown transform 'delta'"):
        get_transform(FeedSpec(**client_config))


def test_feed_specs_are_validated():
    with pytest.raises(ValueError, match="lower-case"):
        FeedSpec("delta", "raw/delta/", ["Sales"])
    with pytest.raises(ValueError, match="At most"):
        FeedSpecs(FeedSpec(f"c{i}", "raw/", ["sales"]) for i in range(MAX_CLIENTS + 1))
    with pytest.raises(ValueError, match="not configured"):
        FeedSpecs.built_in()["delta"]


def test_strategy_is_case_insensitive():
    client_json = '{"client_id": "ads", "key_prefix": "raw/ads/", "required_patterns": ["a"], "strategy": "DELETE_INSERT"}'
    assert FeedSpecs.from_json(f"[{client_json}]").date_clients == ["ads"]


def test_built_in_specs_match_config_table(spark, tiny_dir, specs):
    for spec in Tables(spark, tiny_dir).specs:
        built_in = specs[spec.client_id]
        assert (spec.key_prefix, spec.patterns, spec.strategy) == (
            built_in.key_prefix,
            built_in.patterns,
            built_in.strategy,
        )
        assert {
            file_type: columns
            for file_type, columns in spec.required_columns.items()
            if columns
        } == built_in.required_columns
