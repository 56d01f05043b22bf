"""Tests for file intake logic that the reference SQL cannot express or the sample tables do not cover."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airtally.audits.landing import find_unprocessed_folders
from airtally.intake.backfill import build_ledger_entries, plan_batches, plan_runs
from airtally.intake.batches import validate_batches, validate_files, find_invalid_files
from airtally.intake.ledger import (
    NEW_OR_CHANGED,
    PARTNER_CHANGED,
    SAME_PARTNERS,
    with_dedup_decisions,
)
from airtally.intake.notifications import parse_storage_events, arrivals
from airtally.intake.rebuild import rebuild_ledger_entries, replay_arrivals
from airtally.plans import intake
from airtally.schemas import LANDING_FILES, NOTIFICATIONS
from airtally.sources.tables import Tables
from tests.building import (
    get_estimated_bytes,
    make_notification,
    timestamp_at_minute,
    table,
)
from tests.comparing import assert_same_rows


def replay_sequentially(rows, specs):
    """Process arrivals one at a time and return the expected decisions, ledger entries and unprocessed folders."""
    decisions = []
    ledger = []
    folders = defaultdict(dict)
    last_complete = {}
    loaded = []
    for row in sorted(
        rows, key=lambda row: (row["client_id"], row["received_at"], row["run_id"])
    ):
        client_id, key, files = (
            row["client_id"],
            row["object_key"],
            folders[row["folder"]],
        )
        required = specs[client_id].required_patterns
        matched = [
            pattern for pattern in specs[client_id].patterns if pattern in key.lower()
        ]
        files.update(dict.fromkeys(matched, row["file_hash"]))
        file_type = matched[0] if matched else "unknown"

        latest_hashes = {
            entry[1]: entry[2] for entry in ledger if entry[0] == client_id
        }
        history = [
            json.loads(entry[3])
            for entry in ledger
            if entry[:3] == (client_id, file_type, row["file_hash"])
        ]
        current_partners = {
            pattern: latest_hashes.get(pattern)
            for pattern in required
            if pattern != file_type
        }
        reason = (
            NEW_OR_CHANGED
            if not history
            else SAME_PARTNERS if history[-1] == current_partners else PARTNER_CHANGED
        )
        is_valid = matched and key.startswith(specs[client_id].key_prefix)
        is_complete = files.keys() >= {*required}
        outcome = "failed" if not is_valid else "ran" if is_complete else "waiting"
        outcome = "skipped" if reason == SAME_PARTNERS else outcome
        decisions.append(
            (row["run_id"], client_id, row["folder"], file_type, reason, outcome)
        )

        if is_valid and is_complete:
            last_complete[client_id, row["folder"]] = (
                row["run_id"],
                row["received_at"],
                dict(files),
            )
        if outcome == "ran":
            loaded.append((client_id, dict(files)))
            for pattern in filter(files.__contains__, specs[client_id].patterns):
                partners = {
                    other: files[other]
                    for other in sorted(required)
                    if other != pattern
                }
                ledger.append(
                    (
                        client_id,
                        pattern,
                        files[pattern],
                        json.dumps(partners, separators=(",", ":")),
                    )
                )
    unprocessed = [
        (*folder, *last[:2])
        for folder, last in last_complete.items()
        if (folder[0], last[2]) not in loaded
    ]
    return decisions, ledger, unprocessed


def test_duplicate_file_is_reprocessed_only_when_partner_changes(spark, specs):
    uploads = [
        ("b1/orders", "o1", NEW_OR_CHANGED, "waiting"),
        ("b1/codes", "c1", NEW_OR_CHANGED, "ran"),
        ("b1/orders again", "o1", SAME_PARTNERS, "skipped"),
        ("b1/codes", "c2", NEW_OR_CHANGED, "ran"),
        ("b1/orders", "o2", NEW_OR_CHANGED, "ran"),
        ("b1/codes again", "c1", PARTNER_CHANGED, "ran"),
        ("b2/orders", "o3", NEW_OR_CHANGED, "waiting"),
        ("b2/codes", "c1", SAME_PARTNERS, "skipped"),
        ("b2/notes", "n1", NEW_OR_CHANGED, "failed"),
    ]
    messages = [
        make_notification(n, n, f"raw/alpha/{name}.csv", etag=etag)
        for n, (name, etag, *_) in enumerate(uploads)
    ]
    replayed_df = replay_arrivals(
        arrivals(table(spark, NOTIFICATIONS, messages), specs), specs
    )
    assert replayed_df.orderBy("received_at").select(
        "dedup_reason", "outcome"
    ).collect() == [row[2:] for row in uploads]
    assert_same_rows(
        find_unprocessed_folders(replayed_df).select("folder"), [("raw/alpha/b2/",)]
    )


def test_block_replay_matches_sequential_replay(spark, specs):
    rng = random.Random(9)
    file_names = {
        "alpha": ["orders", "codes", "orders_codes", "notes"],
        "ALPHA": ["codes"],
        "beta": ["sales", "shows_and_codes", "salesforce"],
    }
    messages = []
    for i in range(300):
        client = rng.choices(list(file_names), [10, 1, 5])[0]
        key = f"raw/{client}/b{rng.choice([0, 0, 1, i // 20])}/{rng.choice(file_names[client])}{i}.csv"
        messages.append(make_notification(i, i // 2, key, etag=f"h{rng.randint(1, 3)}"))
    arrivals_df = arrivals(table(spark, NOTIFICATIONS, messages), specs)
    decisions, ledger, _ = replay_sequentially(arrivals_df.toArrow().to_pylist(), specs)

    replayed_df = replay_arrivals(arrivals_df, specs, block_rows=40)
    assert_same_rows(
        replayed_df.select(
            "run_id", "client_id", "folder", "file_type", "dedup_reason", "outcome"
        ),
        decisions,
    )
    entries_df = rebuild_ledger_entries(replayed_df, specs).orderBy("entry_no")
    assert (
        entries_df.select(
            "client_id", "file_type", "content_hash", "processed_with"
        ).collect()
        == ledger
    )


def test_replay_resolves_dependent_decisions_across_ten_blocks(spark, specs):
    messages = []
    for folder in range(30):
        for name, version in zip(
            ("codes", "orders") if folder % 2 else ("orders", "codes"),
            (folder + 1, folder),
        ):
            key = f"raw/alpha/b{folder}/{name}.csv"
            messages.append(
                make_notification(len(messages), len(messages), key, etag=f"h{version}")
            )
    arrivals_df = arrivals(table(spark, NOTIFICATIONS, messages), specs)
    replayed_df = replay_arrivals(arrivals_df, specs, block_rows=6)
    decisions_df = replayed_df.select(
        "run_id", "client_id", "folder", "file_type", "dedup_reason", "outcome"
    )
    assert_same_rows(
        decisions_df, replay_sequentially(arrivals_df.toArrow().to_pylist(), specs)[0]
    )
    assert get_estimated_bytes(replayed_df) < 10**7


def test_ledger_rebuild_and_folder_audit_match_sequential_replay_on_dirty_data(
    spark, rough_dir, specs
):
    rows = (
        arrivals(Tables(spark, rough_dir)["notifications"], specs).toArrow().to_pylist()
    )
    decisions, _, unprocessed = replay_sequentially(rows, specs)
    assert unprocessed
    assert_same_rows(intake.rebuild_ledger_from_arrivals(spark, rough_dir), decisions)
    assert_same_rows(intake.stranded_folder_audit(spark, rough_dir), unprocessed)


def test_ledger_commit_appends_idempotently_and_marks_batches_processed(
    spark, tiny_dir, specs, lake
):
    tables = Tables(spark, tiny_dir)
    ledger = lake.ledger
    batches_df = validate_batches(tables["landing_files"], specs)
    existing_df = tables["ledger_entries"]
    entries_df = build_ledger_entries(plan_runs(batches_df, existing_df, specs))
    ledger.import_entries(existing_df)
    ledger.commit(entries_df.filter("file_type = 'sales'"))
    for _ in range(2):
        ledger.commit(entries_df)

    log = ledger.entries().orderBy("entry_no").collect()
    assert (
        len(log)
        == len({entry.entry_no for entry in log})
        == existing_df.count() + entries_df.count()
    )
    assert all(
        entry.fingerprint and entry.trigger_hash for entry in log[existing_df.count() :]
    )
    assert_same_rows(
        plan_batches(batches_df, ledger.entries(), specs).select("decision").distinct(),
        [("skip",)],
    )


def test_ledger_compaction_preserves_dedup_decisions(spark, rough_dir, specs, lake):
    tables = Tables(spark, rough_dir)
    lake.ledger.import_entries(tables["ledger_entries"])
    lake.ledger.compact()
    arrivals_df = arrivals(tables["notifications"], specs)
    full_df, compacted_df = (
        with_dedup_decisions(arrivals_df, df, specs)
        for df in (lake.ledger.entries(), lake.ledger.versions.read())
    )
    assert_same_rows(compacted_df, full_df)


@pytest.mark.parametrize(
    "options, status",
    [
        ({}, "bad_header"),
        ({"match": "longest"}, "bad_header"),
        ({"match": "longest", "lenient_headers": True}, "ready"),
    ],
)
def test_newer_crm_export_and_quoted_header_require_longest_match_and_lenient_headers(
    spark, specs, options, status
):
    header = '\N{BYTE ORDER MARK}"id","sale_date","value_eur","item_id","units","code"'
    files = [
        ("raw/gamma/b/sales.csv", 1, "zone", 9, timestamp_at_minute(0), "s", header),
        ("raw/gamma/b/salesforce.csv", 1, "zone", 9, timestamp_at_minute(1), "c", "Id"),
    ]
    assert (
        validate_batches(table(spark, LANDING_FILES, files), specs, **options)
        .first()
        .batch_status
        == status
    )


def test_manual_file_skips_prefix_and_pattern_checks(spark, specs):
    files_df = table(
        spark,
        LANDING_FILES,
        [("manual/export.csv", 1, "zone", 9, timestamp_at_minute(0))],
    )
    validated_df = validate_files(
        files_df.withColumn("client_id", F.lit("adscribe")), specs
    )
    assert_same_rows(
        validated_df.select("file_type", "violation"), [("adscribe", None)]
    )


def test_each_invalid_file_in_batch_reports_its_own_error(spark, specs):
    files = [
        (
            "raw/ALPHA/b/orders.csv",
            1,
            "zone",
            9,
            timestamp_at_minute(0),
            "o",
            "order_id,code,order_date,subtotal_price",
        ),
        ("raw/alpha/b/codes.csv", 1, "zone", 9, timestamp_at_minute(0), "c", "Coupon"),
    ]
    invalid_df = find_invalid_files(
        validate_batches(table(spark, LANDING_FILES, files), specs)
    )
    assert_same_rows(
        invalid_df.select("file_type", "fault"),
        [("orders", "bad_prefix"), ("codes", "bad_header")],
    )


def test_storage_events_are_parsed_only_from_json_objects_in_valid_payloads(spark):
    valid_payload = make_notification(0, 0, "raw/alpha/b/orders.csv")["payload"]
    [event] = json.loads(valid_payload)["Records"]
    payloads = [
        json.dumps({"Records": [json.dumps(event), None, 7, [event], event]}),
        valid_payload.replace('"size": 1', '"size": 1, "size": 1'),
        f'{valid_payload},"x":1',
        f'{valid_payload},"complete":true}} trailing',
        valid_payload.replace('"size": 1', '"size": NaN'),
    ]
    messages_df = table(
        spark,
        NOTIFICATIONS,
        [(i, timestamp_at_minute(0), payload) for i, payload in enumerate(payloads)],
    )
    assert_same_rows(
        parse_storage_events(messages_df).select("message_id", "record_no"),
        [(0, 4), (1, 0)],
    )
