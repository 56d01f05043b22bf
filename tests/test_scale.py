"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from airtally.feeds import TRANSFORMS
from airtally.operators.joins import with_match_count
from airtally.operators.merge import merge_runs
from airtally.operators.rows import conform_to_schema
from airtally.plans import (
    fact_audits,
    feed_audits,
    feeds,
    insights,
    intake,
    loads,
    reports,
)
from airtally.schemas import BETA_SALES, CODE_LOOKUPS, ROWS_WITH_HEADERS, RUN_FACT
from airtally.sources.tables import Tables
from tests.building import get_executed_plan, make_fact, settings, table

# Simulate large tables on both sides of every join: disable auto-broadcast and scale AQE thresholds to the test data.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": 32,
}


def get_file_scans(spark, df):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        return [
            line for line in get_executed_plan(df).splitlines() if "FileScan" in line
        ]


def make_skewed_facts(spark):
    code = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 1_000).cast("string")
    )
    df = spark.range(120_000, numPartitions=8).withColumns(
        {"discount_code": code, "revenue": F.sqrt("id")}
    )
    return conform_to_schema(df, RUN_FACT, make_fact(1, None, None, 1))


def test_hot_key_triggers_skew_join_in_lookups_and_merges(spark):
    with settings(spark, LARGE_TABLE_CONF):
        df = make_skewed_facts(spark)
        for result_df in (
            with_match_count(df, df, ["discount_code"], "found"),
            merge_runs(df, df),
        ):
            totals_df = result_df.groupBy("discount_code").agg(
                F.max(F.hash(*result_df.columns))
            )
            totals_df.collect()
            assert "skew=true" in get_executed_plan(totals_df)


def test_many_to_many_keys_are_weighted_without_join_fanout(spark):
    df = spark.range(100_000)
    sale = {"sale_date": "2024-03-15", "sales_amount": "2", "new_sales": "2"}
    inputs = {
        "sales": conform_to_schema(
            df, BETA_SALES, {"batch_id": 1, "show_name": "Hot", **sale}
        ),
        "shows_and_codes": conform_to_schema(
            df, CODE_LOOKUPS, {"batch_id": 1, "show_name": "Hot", "code": "a"}
        ),
        "salesforce": conform_to_schema(
            df,
            ROWS_WITH_HEADERS,
            {"batch_id": 1, "headers": ["Show"], "cells": ["hot"]},
        ),
    }
    assert TRANSFORMS["beta"].facts(inputs).first().revenue == 2 * 100_000**3


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def test_gamma_shuffles_raw_rows_once_for_rejects_and_never_for_facts(spark, tiny_dir):
    transform = TRANSFORMS["gamma"]
    inputs = Tables(spark, tiny_dir).feed("gamma")
    with settings(spark, LARGE_TABLE_CONF):
        assert (
            sum(
                "value_eur" in columns
                for columns in get_shuffled_columns(transform.counted_rejects(inputs))
            )
            == 1
        )
        pre_join_plan = get_executed_plan(transform.facts(inputs)).rpartition(
            "SortMergeJoin"
        )[2]
        assert pre_join_plan.index("partial_sum(revenue") < pre_join_plan.index(
            "FileScan"
        )


def test_replace_fact_dates_does_not_shuffle_facts(spark, tiny_dir):
    with settings(spark, LARGE_TABLE_CONF):
        assert not any(
            "revenue" in columns
            for columns in get_shuffled_columns(
                loads.replace_fact_dates(spark, tiny_dir)
            )
        )


@pytest.mark.parametrize(
    "job",
    [
        feeds.quarantine_review_sample,
        feed_audits.feed_row_reconciliation,
        feed_audits.unknown_code_losses,
        intake.pair_aware_dedup,
        intake.plan_backfill,
        intake.landing_reconciliation,
        loads.upsert_facts,
        loads.ad_lookback_windows,
        fact_audits.report_as_of,
        insights.show_revenue_attribution,
    ],
)
def test_job_uses_only_equi_joins_and_no_python_udfs(spark, tiny_dir, job):
    with settings(spark, LARGE_TABLE_CONF):
        assert not re.search(
            "CartesianProduct|NestedLoop|Python|Pandas",
            get_executed_plan(job(spark, tiny_dir)),
        )


def test_report_pushes_down_filters_and_avoids_global_sort(spark, tiny_dir):
    report_df = reports.client_report(spark, tiny_dir)
    [scan] = get_file_scans(spark, report_df)
    assert (
        "EqualTo(client_id,beta)" in scan
        and "LessThanOrEqual(fact_date,2024-04-15)" in scan
    )
    assert "source_file" not in scan
    assert "TakeOrderedAndProject(limit=1000" in get_executed_plan(report_df)


def test_ingestion_pushes_down_batch_range_to_every_scan(spark, tiny_dir):
    inputs = Tables(spark, tiny_dir).feed(
        "alpha", table(spark, "batch_id bigint", [(5,), (9,)])
    )
    scans = get_file_scans(spark, TRANSFORMS["alpha"].facts(inputs))
    assert len(scans) == 2 and all(
        "LessThanOrEqual(batch_id,9)" in scan and "note" not in scan for scan in scans
    )


@pytest.mark.parametrize(
    "job", [insights.top_codes_by_month, feeds.quarantine_review_sample]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, tiny_dir, job):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(job(spark, tiny_dir))
    )


@pytest.mark.parametrize("client_id", TRANSFORMS)
def test_feed_codegen_stays_under_jit_method_size_limit(
    spark, tiny_dir, capsys, client_id
):
    transform = TRANSFORMS[client_id]
    inputs = Tables(spark, tiny_dir).feed(client_id)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        transform.facts(inputs).explain("codegen")
        transform.rejects(inputs).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
