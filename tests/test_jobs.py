"""End-to-end tests for the batch jobs, from synthetic CSV files to the report."""

import hashlib
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from airtally.feeds import ads
from airtally.jobs import ad_pulls, loading
from airtally.jobs.dispatch import dispatch
from airtally.jobs.ingestion import Ingestion, compute_ingestion_totals
from airtally.jobs.manual_runs import run_requests, list_pending_requests
from airtally.jobs.reports import run_report
from airtally.plans.loads import create_seeded_lake
from airtally.plans.statements import build_statement
from airtally.reporting.performance import ReportRequest, compute_kpis
from airtally.schemas import NOTIFICATIONS
from airtally.sources.landing_zone import CsvLandingZone
from airtally.sources.tables import Tables
from airtally.storage.filesystem import list_directory
from airtally.storage.gold import GoldTables
from airtally.storage.lake import Lake
from airtally.storage.scratch import get_shared_dir
from tests.building import (
    make_csv_df,
    make_fact,
    facts,
    march_date,
    make_notification,
    timestamp_at_minute,
    table,
    write_files,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.sample_feeds import ADS, ALPHA, DELIVERIES, GAMMA

MARCH_REQUEST = ReportRequest.of("2024-03-01", "2024-03-31")


def upload_batch(zone_root, folder, csv_by_type, at):
    """Write one CSV per file type, modified `at` minutes after the base time. The main input gets the latest mtime."""
    paths = write_files(
        zone_root / folder,
        {f"{file_type}.csv": text for file_type, text in csv_by_type.items()},
    )
    for age_seconds, path in enumerate(paths.values()):
        os.utime(path, (timestamp_at_minute(at).timestamp() - age_seconds,) * 2)


def test_ingestion_is_idempotent_and_corrections_replace_facts(
    spark, tmp_path, specs, lake
):
    root = tmp_path / "landing zone"
    root.mkdir()
    zone = CsvLandingZone(spark, root, specs)
    for client_id, csv_by_type in DELIVERIES.items():
        upload_batch(root, f"raw/{client_id}/first [a]", csv_by_type, at=0)
    upload_batch(
        root,
        "raw/alpha/incomplete",
        {"__orders": "order_id,code,order_date,subtotal_price\n9,new,2024-03-20,7\n"},
        at=0,
    )
    upload_batch(root, "raw/gamma/broken", {"sales": "id,code\n1,a\n"}, at=0)

    assert Ingestion(lake, zone, "monday").plan().run() == 4
    assert_same_rows(
        compute_kpis({"all": run_report(lake, MARCH_REQUEST)}),
        [("all", 10, 2128.0, 23.0, 4)],
    )
    assert run_report(lake, MARCH_REQUEST).first()[:5] == (
        march_date(16),
        "adscribe",
        "n/a",
        "Evening",
        None,
    )
    assert_same_rows(
        lake.quarantine.read().groupBy("client_id").count(),
        [("alpha", 4), ("beta", 3), ("gamma", 2), ("adscribe", 1)],
    )
    assert_same_rows(
        lake.notices.read().select("kind", "subject"),
        [("bad_header", f"{zone.root}/raw/gamma/broken/sales.csv")],
    )

    upload_batch(root, "raw/gamma/resent", GAMMA, at=1)
    upload_batch(
        root,
        "raw/alpha/first [a]",
        {"orders": ALPHA["orders"].replace("$100.00", "1")},
        at=2,
    )
    upload_batch(root, "raw/alpha/incomplete", {"codes": "Promo Code\nNEW\n"}, at=3)
    assert Ingestion(lake, zone, "monday").plan().run() == 0
    assert Ingestion(lake, zone, "tuesday").plan().run(wave_batches=1) == 2
    alpha_df = run_report(
        lake, ReportRequest(MARCH_REQUEST.start, MARCH_REQUEST.end, "alpha")
    )
    assert_same_rows(
        alpha_df.select("discount_code", "revenue"),
        [("save10", 51.5), ("pod20", 1200.0), ("new", 7.0)],
    )
    assert lake.curated.read().filter("discount_code = 'save10'").count() == 2


def test_failed_batch_gets_notice_and_no_ledger_entry_while_others_load(
    spark, tmp_path, specs, lake
):
    def make_sales_csv(code):
        return f'id,sale_date,value_eur,item_id,units,code\nA1,2024-03-15,5,"stray,1,x\nA1,2024-03-15,5,item,1,{code}\n'

    root = tmp_path / "zone"
    for name in ("healthy", "vanished", "changed", "wide"):
        upload_batch(
            root,
            f"raw/gamma/{name}",
            {"sales 10:30": make_sales_csv("x" * 300 if name == "wide" else name)},
            at=0,
        )
    zone = CsvLandingZone(spark, root, specs)
    ingestion = Ingestion(lake, zone, "monday", check_widths=True).plan()
    scratch_before = set(list_directory(spark, get_shared_dir(spark)))
    (root / "raw/gamma/vanished/sales 10:30.csv").unlink()
    upload_batch(
        root, "raw/gamma/changed", {"sales 10:30": make_sales_csv("corrected")}, at=1
    )

    def select_by_folder(df, path_col, *columns):
        return df.select(
            F.regexp_extract(path_col, r"gamma/(\w+)", 1), *columns
        ).distinct()

    assert ingestion.run() == 1
    failures = [
        ("vanished", "unreadable_file"),
        ("changed", "changed_file"),
        ("wide", "too_wide"),
    ]
    warnings = [(name, "broken_quoting") for name in ("healthy", "changed", "wide")]
    assert_same_rows(
        select_by_folder(lake.notices.read(), "subject", "kind"), failures + warnings
    )
    assert_same_rows(
        select_by_folder(lake.ledger.entries(), "source_object"), [("healthy",)]
    )
    assert_same_rows(select_by_folder(lake.gold.read(), "source_file"), [("healthy",)])
    assert {
        name
        for name in list_directory(spark, get_shared_dir(spark))
        if not name.startswith("rdd-")
    } <= scratch_before

    assert Ingestion(lake, zone, "tuesday", check_widths=True).plan().run() == 1
    hashes = [
        (hashlib.md5(make_sales_csv(code).encode()).hexdigest(),)
        for code in ("healthy", "corrected")
    ]
    assert_same_rows(lake.ledger.entries().select("content_hash"), hashes)
    assert_same_rows(lake.ledger.pointers.read().select("content_hash"), hashes[1:])


def test_manual_requests_bypass_dedup_and_each_reports_its_outcome(
    spark, tmp_path, specs, lake
):
    header = GAMMA["sales"].splitlines()[0]
    root = tmp_path / "zone"
    upload_batch(root, "manual/gamma/older", {"sales": GAMMA["sales"]}, at=0)
    upload_batch(root, "manual/GAMMA/newer", {"sales": GAMMA["sales"]}, at=1)
    upload_batch(root, "manual/gamma/empty", {"sales": header}, at=2)
    upload_batch(
        root,
        "manual/gamma/wide",
        {"sales": f"{header}\n1,2024-03-15,1,{'é' * 257},1,g1"},
        at=3,
    )
    upload_batch(root, "manual/gamma/renamed", {"sales": "id"}, at=0)
    upload_batch(root, "manual/alpha/half", {"notes": "x"}, at=0)
    upload_batch(root, "manual/delta/stray", {"sales": "x"}, at=0)
    zone = CsvLandingZone(spark, root, specs)
    zero_metrics = (0, 0, 0, 0, 0.0)
    assert_same_rows(
        run_requests(lake, zone, list_pending_requests(zone), "fixes"),
        [
            ("manual/gamma/older/", "gamma", "loaded", 2, 2, 1, 0, 0.0),
            ("manual/GAMMA/newer/", "gamma", "loaded", 2, 2, 1, 2, 27.5),
            ("manual/gamma/empty/", "gamma", "skipped_no_load_rows", 0, 0, 1, 0, 0.0),
            ("manual/gamma/wide/", "gamma", "too_wide", *zero_metrics),
            ("manual/gamma/renamed/", "gamma", "bad_header", *zero_metrics),
            ("manual/alpha/half/", "alpha", "waiting", *zero_metrics),
            ("manual/delta/stray/", "delta", "unknown_client", *zero_metrics),
        ],
    )
    kinds = sorted(row.kind for row in lake.notices.read().collect())
    assert kinds == ["bad_header", "too_wide", "unknown_client", "waiting"]


def test_ingestion_commits_nothing_and_is_resumable_after_gold_merge_failure(
    spark, tiny_dir, monkeypatch
):
    tables = Tables(spark, tiny_dir)
    failed_ingestion = Ingestion(create_seeded_lake(tables), tables, "nightly").plan()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(GoldTables, "load_in_any_order", lambda *_, **__: 1 / 0)
        failed_ingestion.run()
    assert failed_ingestion.pending().count() == failed_ingestion.planned().count() > 0

    retry = Ingestion(Lake(spark, failed_ingestion.lake.root), tables, "nightly")
    retry.run()
    assert_matches_sql(
        compute_ingestion_totals(retry.lake, tables.specs),
        build_statement("resume_ingest_after_stop"),
        tiny_dir,
    )


def test_ingestion_requires_plan_and_valid_folder_name(spark, tiny_dir, lake):
    with pytest.raises(ValueError, match="no plan"):
        Ingestion(lake, Tables(spark, tiny_dir), "unplanned").run()
    with pytest.raises(ValueError, match="folder name"):
        Ingestion(lake, Tables(spark, tiny_dir), "../gold")


def test_load_run_returns_outcome(spark, specs, lake):
    lake.snapshots.replace(
        facts(
            spark,
            make_fact(1, "a", 1.0, 1),
            make_fact(1, "a", 2.0, 2),
            make_fact(2, "x" * 257, 3.0, 2),
        )
    )
    outcomes = [
        loading.load_run(lake, specs, "alpha", f"run-{run_no}") for run_no in (1, 2, 3)
    ]
    assert outcomes == ["loaded", "value_too_wide", "skipped_no_load_rows"]
    assert_same_rows(lake.gold.read().select("revenue"), [(1.0,)])
    assert_same_rows(
        lake.notices.read().select("kind", "subject"), [("value_too_wide", "run-2")]
    )


def test_dispatch_reports_unknown_clients_and_duplicate_deliveries(spark, specs, lake):
    messages = [
        make_notification(1, 5, "raw/alpha/b/orders.csv", "raw/delta/b/x.csv"),
        make_notification(2, 0, "raw/alpha/b/orders.csv"),
    ]
    arrivals_df = dispatch(lake, table(spark, NOTIFICATIONS, messages * 2), specs)
    assert_same_rows(
        arrivals_df.select("received_at", "deliveries"), [(timestamp_at_minute(0), 2)]
    )
    assert_same_rows(
        lake.notices.read().select("kind", "subject"),
        [
            ("unknown_client", "s3://zone/raw/delta/b/x.csv"),
            ("duplicate_ignored", "s3://zone/raw/alpha/b/orders.csv"),
        ],
    )


def test_pull_windows_are_clamped_to_season(spark):
    windows = [
        (march_date(15), 1, None, None),
        (march_date(16), 7, march_date(15), march_date(15)),
        (date(2024, 4, 1), 0, march_date(31), march_date(31)),
        (date(2024, 4, 1), 30, march_date(25), march_date(31)),
        (date(2024, 12, 1), 3, date(2024, 4, 13), date(2024, 4, 15)),
        (date(2025, 1, 1), 3, None, None),
    ]
    assert_same_rows(
        ad_pulls.with_windows(
            table(spark, "as_of_date date, requested_days int", windows)
        ),
        windows,
    )


def test_ad_pull_overwrites_only_dates_present_in_export(spark, lake):
    lake.gold.import_facts(
        facts(
            spark,
            *(make_fact(day, "old", 1.0, client_id="adscribe") for day in (15, 17)),
            make_fact(15, "old", 2.0),
        )
    )
    spots_df = ads.parse_valid_spots(make_csv_df(spark, ADS["adscribe"]))
    requests_df = ad_pulls.build_pull_requests(
        spark, march_date(15), march_date(18), [2]
    )
    for _ in range(2):
        ad_pulls.pull_ads(lake, spots_df, requests_df, "export.csv")
        assert_same_rows(
            lake.gold.read().select(
                "fact_date", "revenue", ad_pulls.extract_pull_date()
            ),
            [
                (march_date(15), 100.0, march_date(17)),
                (march_date(16), None, march_date(18)),
                (march_date(17), 1.0, None),
                (march_date(15), 2.0, None),
            ],
        )
    assert_same_rows(
        lake.notices.read().select("kind", "subject"),
        [("pull_out_of_season", "2024-03-15")],
    )


def test_report_bounds_default_independently_and_must_be_dates():
    today = date(2024, 4, 15)
    assert ReportRequest.of("", None, "", today) == ReportRequest(march_date(16), today)
    assert ReportRequest.of(None, "2024-03-20", "beta", today) == ReportRequest(
        march_date(16), march_date(20), "beta"
    )
    # The first value simulates a SQL injection attempt.
    for bound in ("2024-03-01' OR '1'='1", "2024-02-30", 7):
        with pytest.raises(ValueError, match="must be a date"):
            ReportRequest.of(bound)
