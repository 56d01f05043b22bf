"""Tests for the streaming jobs. Each step restarts the queries from their checkpoints."""

import itertools

import pyarrow.parquet as pq
import pytest

from airtally.schemas import CODE_LOOKUPS
from airtally.sources.landing_zone import CsvLandingZone
from airtally.sources.tables import TABLE_SCHEMAS, read_stream
from airtally.streaming.arrivals import (
    ArrivalStream,
    BatchReadinessStream,
    StalledArrivalMonitor,
)
from airtally.streaming.base import KeyedTable
from airtally.streaming.feed_rows import AlphaFactStream, RejectMonitor
from airtally.streaming.gold import GoldLoadStream, RestatementStream
from tests.building import (
    make_arrow_table,
    list_parquet_files,
    make_fact,
    facts,
    march_date,
    make_notification,
    timestamp_at_minute,
    table,
    write_files,
)
from tests.comparing import assert_same_rows
from tests.sample_feeds import ALPHA

ORDERS = "raw/alpha/b1/orders.csv"
CODES = "raw/alpha/b1/codes.csv"
MINUTES_PER_YEAR = 365 * 24 * 60


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that writes rows to a table's source directory and returns its streaming DataFrame."""
    file_counter = itertools.count()

    def append_rows(table_name, *rows):
        (tmp_path / table_name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[table_name], rows),
            tmp_path / table_name / f"{next(file_counter)}.parquet",
        )
        return read_stream(spark, table_name, str(tmp_path / table_name))

    return append_rows


def await_queries(queries):
    for query in queries:
        query.awaitTermination()


def test_keyed_table_tolerates_replays_and_reads_from_latest_full_snapshot(
    spark, tmp_path
):
    schema = {"key": "string", "value": "int"}
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], full_every=2)
    for trigger_no, row in [
        (0, ("a", 1)),
        (1, ("b", 2)),
        (2, ("a", 3)),
        (2, ("a", 3)),
        (3, ("c", 4)),
    ]:
        keyed_table.update(table(spark, schema, [row]), trigger_no)
    write_files(
        tmp_path,
        {"4/unfinished.parquet": "made up: what a trigger that died may leave"},
    )
    assert_same_rows(keyed_table.read(), [("a", 3, 2), ("b", 2, 1), ("c", 4, 3)])
    assert_same_rows(keyed_table.changed_by(2), [("a", 3, 2)])
    assert {path.split("/")[-2] for path in keyed_table.read().inputFiles()} == {
        "2",
        "3",
    }


def test_arrival_stream_deduplicates_late_redeliveries_and_keeps_late_events(
    lake, specs, arrive
):
    job = ArrivalStream(lake, state_partitions=2)
    first_notification = make_notification(
        1, 0, ORDERS, ORDERS, "raw/alpha/b1/notes.txt", "raw/delta/b1/x.csv"
    )
    await_queries(
        job.start(
            arrive(
                "notifications",
                first_notification,
                {**make_notification(2, 0), "payload": "{"},
            ),
            specs,
        )
    )
    await_queries(
        job.start(
            arrive(
                "notifications",
                make_notification(3, MINUTES_PER_YEAR, ORDERS),
                make_notification(4, -MINUTES_PER_YEAR, CODES),
            ),
            specs,
        )
    )
    assert_same_rows(
        job.arrivals().select("object_key", "received_at"),
        [
            (ORDERS, timestamp_at_minute(0)),
            (CODES, timestamp_at_minute(-MINUTES_PER_YEAR)),
        ],
    )
    assert_same_rows(
        job.arrivals().select("object_key", "trigger_no"), [(ORDERS, 0), (CODES, 1)]
    )
    assert_same_rows(job.set_aside().select("object_key"), [("raw/delta/b1/x.csv",)])


def test_run_is_requested_once_and_only_when_batch_is_complete(lake, specs, arrive):
    job = BatchReadinessStream(lake, state_partitions=2)
    state_columns = ("gate_state", "missing_patterns", "file_count", "ready_at")
    await_queries(
        job.start(arrive("notifications", make_notification(1, 0, ORDERS)), specs)
    )
    assert_same_rows(
        job.gates().select(*state_columns), [("waiting", "codes", 1, None)]
    )
    assert job.run_requests.read().isEmpty()

    await_queries(
        job.start(
            arrive(
                "notifications", make_notification(2, MINUTES_PER_YEAR, CODES, ORDERS)
            ),
            specs,
        )
    )
    await_queries(
        job.start(arrive("notifications", make_notification(3, 5, CODES)), specs)
    )
    assert_same_rows(
        job.gates().select(*state_columns), [("ready", "", 2, timestamp_at_minute(5))]
    )
    assert_same_rows(
        job.run_requests.read().select("folder", "trigger_no"), [("raw/alpha/b1/", 1)]
    )


def test_stalled_arrival_is_reevaluated_when_either_stream_updates(lake, specs, arrive):
    job = StalledArrivalMonitor(lake, state_partitions=2)

    def run_trigger(notifications=(), commit_minutes=()):
        ledger_entries = [
            (
                0,
                "alpha",
                "orders",
                "h",
                "SUCCESS",
                "",
                "",
                None,
                timestamp_at_minute(minute),
            )
            for minute in commit_minutes
        ]
        await_queries(
            job.start(
                arrive("notifications", *notifications),
                arrive("ledger_entries", *ledger_entries),
                specs,
            )
        )
        return job.stalled().select("object_key", "arrival_state", "committed_at")

    assert_same_rows(
        run_trigger(notifications=[make_notification(1, 40, ORDERS)]),
        [(ORDERS, "open", None)],
    )
    assert_same_rows(run_trigger(commit_minutes=[100, 500]), [])
    assert_same_rows(
        run_trigger(
            notifications=[
                make_notification(2, 39, ORDERS),
                make_notification(3, 900, CODES),
            ]
        ),
        [(ORDERS, "late", timestamp_at_minute(100))],
    )


def test_alpha_facts_accumulate_across_triggers(spark, lake, arrive):
    job = AlphaFactStream(lake, state_partitions=2)
    codes_df = table(spark, CODE_LOOKUPS, [(1, None, "A")])
    valid_row = (1, "o1", " a", "2024-03-15", "$10")
    unmatched_row = (2, "o2", "a", "2024-03-15", "$10")
    for _ in range(2):
        await_queries(
            job.start(
                arrive("alpha_orders", valid_row, unmatched_row), codes_df, "inbox"
            )
        )
    assert_same_rows(
        job.facts.read().drop("trigger_no"), [(1, march_date(15), "a", 20.0, 2.0, 10.0)]
    )
    assert_same_rows(
        job.quarantine().select("run_id", "source_file"),
        [("alpha-batch-2", "inbox")] * 2,
    )


def test_valid_rows_clear_reject_alert(lake, arrive):
    job = RejectMonitor(lake, state_partitions=2)
    await_queries(job.start({"gamma": arrive("gamma_sales", (1, "x", "soon", None))}))
    assert_same_rows(
        job.status.read().drop("trigger_no"), [("gamma", 1, 1, 1, 1, 1, True)]
    )
    await_queries(
        job.start({"gamma": arrive("gamma_sales", *[(1, "x", "2024-03-15", "1")] * 19)})
    )
    assert_same_rows(
        job.status.read().drop("trigger_no"), [("gamma", 1, 20, 1, 1, 1, False)]
    )


def test_gold_stream_handles_partial_out_of_order_and_replayed_runs(
    spark, lake, arrive
):
    job = GoldLoadStream(lake)
    lake.gold.import_facts(
        facts(
            spark,
            make_fact(1, "a", 1000.0),
            make_fact(1, "b", 100.0),
            make_fact(2, "a", 5.0, client_id="beta"),
        )
    )
    last_batch = [
        make_fact(1, "a", 1.0, 2),
        make_fact(1, "a", 50.0, 1),
        make_fact(1, "c", 10.0, 1),
    ]
    for rows in ([make_fact(1, "a", 1.0, 2)], last_batch):
        await_queries(job.start(arrive("staged_facts", *rows), []))
    job.load(facts(spark, *last_batch), 1, [])
    summary_df = job.summary().select(
        "client_id", "row_count", "staged_rows", "revenue"
    )
    assert_same_rows(summary_df, [("alpha", 4, 3, 112.0), ("beta", 1, 0, 5.0)])


def test_files_landing_after_startup_are_ingested_on_notification(
    spark, tmp_path, lake, specs, arrive
):
    write_files(
        tmp_path / "zone",
        {
            ORDERS: ALPHA["orders"],
            "raw/adscribe/unannounced/ads.csv": "date\n2024-03-15\n",
        },
    )
    job = RestatementStream(lake)
    landing_zone = CsvLandingZone(spark, tmp_path / "zone", specs)
    await_queries(
        job.start(
            arrive("notifications", make_notification(1, 0, ORDERS)), landing_zone
        )
    )
    assert lake.gold.read().isEmpty()

    write_files(tmp_path / "zone", {CODES: ALPHA["codes"]})
    await_queries(
        job.start(arrive("notifications", make_notification(2, 1, CODES)), landing_zone)
    )
    assert_same_rows(lake.gold.read().select("revenue"), [(150.5,), (1200.0,)])
    assert lake.ledger.entries().count() == 2

    files_before = list_parquet_files(lake.gold.table.path)
    job.ingest(table(spark, "object_key string", [(CODES,)]), 1, landing_zone)
    assert list_parquet_files(lake.gold.table.path) == files_before
