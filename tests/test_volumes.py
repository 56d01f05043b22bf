"""Tests for the memory usage and shuffle volume of the load jobs."""

import re
import tracemalloc
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from airtally.feeds import TRANSFORMS
from airtally.operators.merge import split_restated
from airtally.operators.rows import conform_to_schema
from airtally.schemas import (
    ALPHA_ORDERS,
    BETA_SALES,
    CODE_LOOKUPS,
    GAMMA_SALES,
    ROWS_WITH_HEADERS,
)
from airtally.specs import FeedOptions
from airtally.storage import gold, parquet_table
from tests.building import list_parquet_files, make_fact, facts, settings, table
from tests.test_scale import LARGE_TABLE_CONF, get_shuffled_columns


def track_shuffles_per_write(monkeypatch, target_table, column):
    """Return a list that records, for each write to the table, how many shuffles include the column."""
    shuffle_counts = []
    original_writer = target_table._writer

    def tracking_writer(df):
        shuffle_counts.append(
            sum(column in columns for columns in get_shuffled_columns(df))
        )
        return original_writer(df)

    monkeypatch.setattr(target_table, "_writer", tracking_writer)
    return shuffle_counts


def test_gold_load_shuffles_facts_once(spark, lake, monkeypatch):
    lake.gold.import_facts(facts(spark, make_fact(1, "a", 1.0), make_fact(1, "b", 2.0)))
    shuffle_counts = track_shuffles_per_write(monkeypatch, lake.gold.table, "revenue")
    with settings(spark, LARGE_TABLE_CONF):
        lake.gold.load_in_any_order(
            facts(spark, make_fact(1, "a", 3.0, 2), make_fact(1, "a", 4.0, 1)),
            ["adscribe"],
        )
    assert sorted(row.revenue for row in lake.gold.read().collect()) == [2, 3]
    assert shuffle_counts == [1]


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_unaffected_rows_bypass_merge_and_are_preserved(
    spark, lake, monkeypatch, rows_per_task
):
    monkeypatch.setattr(gold, "_FEW_STORED_ROWS", 0)
    monkeypatch.setattr(parquet_table, "_ROWS_PER_TASK", rows_per_task)
    adscribe_fields = {"client_id": "adscribe"}
    existing_df = facts(
        spark,
        *[make_fact(1, "A", 1.0)] * 2,
        make_fact(1, None, 2.0),
        make_fact(1, "a", 3.0, 9),
        make_fact(1, "x", 4.0, **adscribe_fields)
    )
    incoming_df = facts(
        spark,
        *[make_fact(1, "", 5.0, 1)] * 2,
        make_fact(1, "a", 6.0, 1),
        make_fact(1, "y", 7.0, 1, **adscribe_fields)
    )
    assert [
        row.revenue
        for row in split_restated(existing_df, incoming_df, ["adscribe"])[1].collect()
    ] == [1, 1]
    lake.gold.import_facts(existing_df)
    lake.gold.load_in_any_order(incoming_df, ["adscribe"])
    assert sorted(row.revenue for row in lake.gold.read().collect()) == [
        1,
        1,
        3,
        5,
        5,
        7,
    ]


def test_repeated_gold_loads_do_not_accumulate_small_files(spark, lake, monkeypatch):
    monkeypatch.setattr(gold, "_FEW_STORED_ROWS", 0)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        for run_no in range(6):
            lake.gold.load(facts(spark, make_fact(1, str(run_no), 1.0, run_no)), [])
    assert (
        lake.gold.read().count(),
        len(list_parquet_files(lake.gold.table.path)),
    ) == (6, 1)


def test_republishing_runs_shuffles_facts_once_per_table(spark, lake, monkeypatch):
    initial_rows = [
        make_fact(1, "a", 1.0, 1),
        make_fact(1, "a", 2.0, 2),
        make_fact(2, "a", 3.0, 2),
    ]
    for store, write in (
        (lake.snapshots, lake.snapshots.replace),
        (lake.curated, lake.curated.append),
    ):
        write(facts(spark, *initial_rows))
        shuffle_counts = track_shuffles_per_write(monkeypatch, store.table, "revenue")
        with settings(spark, LARGE_TABLE_CONF):
            write(facts(spark, *initial_rows[1:], make_fact(2, "a", 4.0, 3)))
        assert sorted(row.revenue for row in store.read().collect()) == [1, 2, 3, 4]
        assert shuffle_counts == [1]


@pytest.mark.parametrize(
    ("client_id", "schema", "key", "day", "amount"),
    [
        ("alpha", ALPHA_ORDERS, "code", "order_date", "subtotal_price"),
        ("beta", BETA_SALES, "show_name", "sale_date", "sales_amount"),
        ("gamma", GAMMA_SALES, "id", "sale_date", "value_eur"),
    ],
)
def test_reject_detection_does_not_shuffle_valid_rows(
    spark, client_id, schema, key, day, amount
):
    transform = replace(
        TRANSFORMS[client_id], options=FeedOptions(quarantine_unusable=True)
    )
    column_exprs = {
        key: F.expr("CASE id WHEN 0 THEN 'unlisted' WHEN 1 THEN NULL ELSE 'a' END"),
        day: F.expr("CASE id WHEN 2 THEN 'never' ELSE '2024-03-15' END"),
        amount: F.col("id"),
    }
    lookup_df = table(spark, CODE_LOOKUPS, [(1, "a", "a")])
    inputs = {
        transform.main_type: conform_to_schema(
            spark.range(500).withColumns(column_exprs),
            schema,
            {"batch_id": 1, "new_sales": "2"},
        ),
        "codes": lookup_df,
        "shows_and_codes": lookup_df,
        "salesforce": table(
            spark, ROWS_WITH_HEADERS, [(1, ["show", "id"], ["a", "a"])]
        ),
    }
    with settings(spark, LARGE_TABLE_CONF):
        rejects_df = transform.counted_rejects(inputs)
        assert sorted(row[amount] for row in rejects_df.collect()) == ["0", "1", "2"]
        plan = spark._jvm.PythonSQLUtils.explainString(
            rejects_df._jdf.queryExecution(), "formatted"
        )
    assert max(map(int, re.findall(r"ShuffleQueryStage.*rowCount=(\d+)", plan))) < 50
