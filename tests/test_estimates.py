"""Test sketch-based estimates and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airtally.plans import feeds, insights
from airtally.plans.statements import build_statement
from airtally.reporting import estimates
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def orders(rough_dir):
    return run_sql(build_statement("alpha_verdicts"), rough_dir).to_pylist()


def is_near(estimate, truth):
    return abs(estimate - truth) <= max(0.05 * truth, 2) and (estimate == 0) == (
        truth == 0
    )


def test_distinct_orders(spark, rough_dir, orders):
    order_ids_by_code = defaultdict(list)
    for order in orders:
        if order["discount_code"] and (
            order_id := (order["order_id"] or "").strip(" ")
        ):
            order_ids_by_code[order["discount_code"]].append(order_id)
    result = insights.approx_distinct_orders(spark, rough_dir).collect()
    assert {code: row_count for code, row_count, _ in result} == {
        code: len(order_ids) for code, order_ids in order_ids_by_code.items()
    }
    assert all(
        is_near(estimate, len(set(order_ids_by_code[code])))
        for code, _, estimate in result
    )


def test_duplicates_do_not_change_estimate_when_cardinality_exceeds_sketch_size(spark):
    orders_df = spark.range(200_000).selectExpr(
        "'hot' AS code", "string(id) AS order_id"
    )
    baseline = estimates.distinct_orders(orders_df).first()
    with_duplicates = estimates.distinct_orders(
        orders_df.union(orders_df.limit(90_000)).repartition(5)
    ).first()
    assert baseline.distinct_orders == with_duplicates.distinct_orders and is_near(
        baseline.distinct_orders, 200_000
    )


def test_order_value_quantiles(spark, rough_dir, orders):
    amounts_by_code = defaultdict(list)
    for order in sorted(
        (order for order in orders if order["accepted"]),
        key=lambda order: order["amount"],
    ):
        amounts_by_code[order["discount_code"]].append(order["amount"])
    result = insights.approx_order_value_quantiles(spark, rough_dir).collect()
    assert_same_rows(
        [row[:4] for row in result],
        [
            (code, len(amounts), amounts[0], amounts[-1])
            for code, amounts in amounts_by_code.items()
        ],
    )
    for code, count, _, _, *values in result:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(amounts_by_code[code], value) + 1
            max_rank = bisect_right(amounts_by_code[code], value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitter_codes(spark, rough_dir, orders):
    keys = [
        (o["fact_date"].replace(day=1), o["discount_code"])
        for o in orders
        if o["fact_date"] and o["discount_code"]
    ]
    counts = Counter(keys)
    month_totals = Counter(month for month, _ in keys)
    result = insights.approx_heavy_codes(spark, rough_dir).collect()
    assert {
        key for key, count in counts.items() if count * 100 >= month_totals[key[0]]
    } <= {row[:2] for row in result}
    for month, code, month_rows, estimate in result:
        assert month_rows == month_totals[month]
        assert (
            abs(estimate - counts[month, code])
            <= 0.005 * month_rows
            <= counts[month, code]
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_size(spark):
    code = (
        F.when(F.col("id") % 100 == 0, "leaked")
        .when(F.col("id") % 250 == 1, "common")
        .otherwise(F.hex("id"))
    )
    orders_df = spark.range(200_000).withColumns(
        {"code": code, "order_date": F.lit("2024-03-15"), "subtotal_price": F.lit("1")}
    )
    [heavy_hitter] = estimates.find_heavy_hitter_codes(orders_df).collect()
    assert (
        heavy_hitter.discount_code == "leaked"
        and abs(heavy_hitter.estimated_rows - 2_000) <= 100
    )


def test_active_codes(spark, rough_dir):
    exact_sql = """
        WITH days AS (SELECT DISTINCT client_id, fact_date AS day FROM gold_facts)
        SELECT client_id, day, count(order_count), count(DISTINCT nullif(COLUMNS(['discount_code', 'show_name']), ''))
        FROM (SELECT *, day - unnest(range(31))::INT AS fact_date FROM days)
        LEFT JOIN (SELECT * FROM gold_facts WHERE order_count > 0) USING (client_id, fact_date)
        GROUP BY ALL
    """
    expected_rows = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, rough_dir).to_pylist()
    )
    for row, expected in zip(
        sorted(insights.approx_active_codes(spark, rough_dir).collect()),
        expected_rows,
        strict=True,
    ):
        assert row[:3] == expected[:3] and all(map(is_near, row[3:], expected[3:]))


def test_reject_sample_is_uniform_within_each_reason(spark, rough_dir):
    population = defaultdict(list)
    sample = defaultdict(list)
    for reject in run_sql(build_statement("all_rejects"), rough_dir).to_pylist():
        population[reject["reason"]].append((reject["batch_id"], reject["cell_text"]))
    for row in feeds.quarantine_review_sample(spark, rough_dir).collect():
        sample[row.reason].append(row)
    assert len(sample) == len(population) == 7

    for reason, rejects in population.items():
        sampled_rejects = [(row.batch_id, row.cell_text) for row in sample[reason]]
        assert sorted(row[1:3] for row in sample[reason]) == [
            (n + 1, len(rejects)) for n in range(min(100, len(rejects)))
        ]
        assert Counter(sampled_rejects) <= Counter(rejects)
        for threshold in {batch_id for batch_id, _ in rejects}:
            cdf_values = [
                sum(batch_id <= threshold for batch_id, _ in rows) / len(rows)
                for rows in (sampled_rejects, rejects)
            ]
            assert cdf_values[0] == pytest.approx(cdf_values[1], abs=0.2)
