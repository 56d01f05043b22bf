"""Tests for the storage layer: reruns, late-arriving runs and crash recovery."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from airtally.schemas import FACT, QUARANTINE
from airtally.storage.lake import Lake
from airtally.storage.parquet_table import ParquetTable
from airtally.storage.scratch import materialized, get_shared_dir
from tests.building import (
    list_parquet_files,
    get_executed_plan,
    make_fact,
    facts,
    march_date,
    table,
)
from tests.comparing import assert_same_rows


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def collect_revenues(df):
    return sorted(row.revenue for row in df.collect())


def test_rerun_replaces_only_its_own_snapshot(spark, lake):
    lake.snapshots.replace(
        facts(
            spark,
            *(
                make_fact(1, "a", float(run_no), run_no)
                for run_no in (1, 1, 2, 3, 4, 5)
            ),
        )
    )
    lake.snapshots.replace(
        facts(
            spark,
            make_fact(2, "b", 10.0, 1),
            make_fact(2, "b", 6.0, 6),
            make_fact(2, "b", 7.0, 1, client_id=""),
        )
    )
    assert collect_revenues(lake.snapshots.read()) == [2, 3, 4, 5, 6, 7, 10]
    assert collect_revenues(lake.snapshots.read_run("alpha", "run-1")) == [10]
    assert collect_revenues(lake.snapshots.read_run("", "run-1")) == [7]
    assert lake.snapshots.read().columns[:15] == list(FACT)


def test_new_runs_do_not_rewrite_existing_files(spark, lake):
    lake.snapshots.replace(
        facts(spark, *(make_fact(1, "a", 1.0, run_no) for run_no in (1, 3, 5, 7)))
    )
    files_before = list_parquet_files(lake.root)
    lake.snapshots.replace(
        facts(spark, *(make_fact(1, "a", 1.0, run_no) for run_no in (2, 4, 6)))
    )
    assert files_before < list_parquet_files(lake.root)


@pytest.mark.parametrize("stored_runs", [1_000, 10_000])
def test_rerun_rewrites_one_partition_regardless_of_history_size(
    spark, tmp_path, stored_runs
):
    snapshots = Lake(spark, tmp_path).snapshots
    snapshots.replace(
        spark.range(stored_runs).selectExpr(
            "'alpha' AS client_id", "concat('run-', id) AS run_id"
        )
    )
    files_before = list_parquet_files(snapshots.table.path)
    snapshots.replace(facts(spark, make_fact(1, "a", 1.0, 7)))
    rewritten_files = list_parquet_files(snapshots.table.path) - files_before
    assert (
        sum(pq.read_metadata(path).num_rows for path in rewritten_files)
        < 1.3 * snapshots.runs_per_lot
    )
    assert snapshots.read().count() == stored_runs


def test_read_run_requires_run_id(lake):
    with pytest.raises(ValueError, match="run_id is required"):
        lake.snapshots.read_run("alpha", "")


def test_rerun_without_rejects_clears_quarantined_rows(spark, lake):
    rejects_df = table(
        spark, QUARANTINE, [("alpha", "orders.csv", "BAD", "{}", "run-1")]
    )
    lake.quarantine.replace(rejects_df.limit(0), runs=rejects_df)
    assert not list_parquet_files(lake.root)
    lake.quarantine.replace(rejects_df)
    lake.quarantine.replace(rejects_df.limit(0), runs=rejects_df)
    assert (
        lake.quarantine.read().isEmpty()
        and spark.read.parquet(lake.quarantine.table.path).isEmpty()
    )
    lake.quarantine.replace(rejects_df)
    assert_same_rows(lake.quarantine.read(), rejects_df)


def test_history_append_is_idempotent_and_visible_in_catalog(spark, lake):
    first_run_df = facts(spark, make_fact(1, "a", 1.0, 1), make_fact(1, "a", 1.0, 1))
    second_run_df = facts(spark, make_fact(1, "a", 2.0, 2), make_fact(2, "a", 3.0, 2))
    lake.curated.append(first_run_df)
    assert collect_revenues(lake.curated.register("history_test")) == [1, 1]
    lake.curated.append(first_run_df.union(second_run_df))
    files_before = list_parquet_files(lake.root)
    lake.curated.append(second_run_df)
    lake.curated.register("history_test")
    assert collect_revenues(spark.table("silver_history_test")) == [1, 1, 2, 3]
    assert list_parquet_files(lake.root) == files_before


def test_history_completes_interrupted_append(spark, lake):
    run_rows = [
        make_fact(1, "a", 1.0, 2),
        make_fact(1, "b", 2.0, 2),
        make_fact(2, "a", 3.0, 2),
        make_fact(3, "a", 4.0, 2),
    ]
    lake.curated.append(
        facts(spark, make_fact(1, "a", 9.0, 1), run_rows[0], run_rows[2])
    )
    lake.curated.append(facts(spark, *run_rows))
    assert collect_revenues(lake.curated.read()) == [1, 2, 3, 4, 9]


def test_gold_load_rewrites_only_affected_partitions_and_sets_loaded_at(spark, lake):
    lake.gold.import_facts(
        facts(
            spark,
            make_fact(1, "a", 1.0),
            make_fact(2, "a", 2.0),
            make_fact(date(2024, 4, 1), "a", 3.0),
        )
    )
    unaffected_files = {
        path for path in list_parquet_files(lake.root) if "2024-03-01" not in str(path)
    }
    lake.gold.load(
        facts(
            spark,
            make_fact(1, "a", 5.0, 1),
            make_fact(1, "a", 6.0, 1, client_id="adscribe"),
        ),
        ["adscribe"],
    )
    assert_same_rows(
        lake.gold.read().selectExpr("target_table", "revenue", "loaded_at IS NOT NULL"),
        [
            ("fact_uploads", 5.0, True),
            ("fact_uploads", 2.0, False),
            ("fact_uploads", 3.0, False),
            ("fact_adscribe", 6.0, True),
        ],
    )
    assert len(unaffected_files) == 2 and unaffected_files < list_parquet_files(
        lake.root
    ) == list_parquet_files(lake.gold.table.path)


def test_overwriting_date_does_not_read_existing_rows(spark, lake):
    lake.gold.import_facts(facts(spark, make_fact(1, "old", 1.0, client_id="adscribe")))
    for path in list_parquet_files(lake.root):
        path.write_bytes(b"made-up damage")
    lake.gold.load(
        facts(spark, make_fact(1, "new", 2.0, 1, client_id="adscribe")), ["adscribe"]
    )
    assert collect_revenues(lake.gold.read()) == [2]


def test_gold_load_handles_special_characters_in_partition_values(spark, lake):
    client_ids = ["a/b=c", "50% {of} [it]*", " é,"]
    lake.gold.import_facts(
        facts(
            spark,
            *(
                make_fact(1, code, 1.0, client_id=client_id)
                for client_id in client_ids
                for code in "ab"
            ),
        )
    )
    lake.gold.load(
        facts(
            spark,
            *(
                make_fact(1, "a", 2.0, 1, client_id=client_id)
                for client_id in client_ids
            ),
        ),
        [],
    )
    expected = [
        (client_id, revenue) for client_id in client_ids for revenue in (1.0, 2.0)
    ]
    assert_same_rows(lake.gold.read().select("client_id", "revenue"), expected)


@pytest.mark.parametrize("period", ["day", "week", "month"])
def test_date_range_prunes_partitions_without_losing_rows(spark, tmp_path, period):
    gold = Lake(spark, tmp_path, gold_period=period).gold
    gold.import_facts(
        facts(
            spark,
            *(
                make_fact(day, "a", 1.0)
                for day in (date(2024, 1, 5), 13, 20, date(2024, 5, 1))
            ),
        )
    )
    filtered_df = gold.read(march_date(13), march_date(20))
    assert_same_rows(
        filtered_df.select("fact_date"), [(march_date(13),), (march_date(20),)]
    )
    assert "PartitionFilters: [isnotnull(period_start" in get_executed_plan(filtered_df)


def test_gold_tables_can_be_registered_while_empty(spark, lake):
    assert all(df.isEmpty() for df in lake.gold.register("gold_test").values())
    lake.gold.load(facts(spark, make_fact(1, "a", 5.0, 1)), [])
    lake.gold.register("gold_test")
    assert collect_revenues(spark.sql("SELECT * FROM gold_test.fact_uploads")) == [5]


def test_gold_load_recovers_from_crash_during_partition_swap(
    spark, tmp_path, monkeypatch
):
    def crash_after_partial_swap(self, df):
        monkeypatch.undo()
        self._swap_in(df.limit(1))
        raise SimulatedCrash

    lake = Lake(spark, tmp_path, gold_period="month")
    lake.gold.import_facts(
        facts(
            spark,
            make_fact(1, "a", 1.0),
            make_fact(2, "a", 2.0),
            make_fact(3, "a", 3.0),
        )
    )
    monkeypatch.setattr(ParquetTable, "_swap_in", crash_after_partial_swap)
    with pytest.raises(SimulatedCrash):
        lake.gold.load(facts(spark, make_fact(1, "a", 5.0, 1)), [])
    assert lake.gold.read().count() == 1

    lake.gold.load(facts(spark, make_fact(1, "a", 5.0, 1)), [])
    assert collect_revenues(lake.gold.read()) == [2, 3, 5]
    lake.gold.load(facts(spark, make_fact(2, "a", 6.0, 2)), [])
    lake.gold.load(facts(spark, make_fact(3, "a", 7.0, 3)), [])
    assert collect_revenues(lake.gold.read()) == [5, 6, 7]


def test_append_ignores_temporary_task_files_from_failed_job(spark, tmp_path):
    target_table = ParquetTable(spark, str(tmp_path / "table"), {"id": "bigint"})
    spark.range(5).write.parquet(
        str(tmp_path / "table/_temporary/0/task_202403150000_0000_m_000000")
    )
    target_table.append(spark.range(1))
    assert target_table.read().count() == 1


def test_lake_persists_and_validates_layout(spark, tmp_path):
    Lake(spark, tmp_path, runs_per_lot=3, gold_period="week")
    assert Lake(spark, tmp_path).gold.period == "week"
    with pytest.raises(ValueError, match="has the layout"):
        Lake(spark, tmp_path, runs_per_lot=4)
    with pytest.raises(ValueError, match="Not a possible layout"):
        Lake(spark, tmp_path / "other", gold_period="year")


def test_notify_deduplicates_notices(spark, lake):
    df = table(spark, "client_id string, key string", [(None, "x"), (None, "x")])
    for _ in range(2):
        lake.notify(df, "stray", "key", "key")
    assert_same_rows(lake.notices.read(), [("stray", None, "x", "x")])


def test_materialized_writes_to_shared_dir_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert df.count() == 3 and data_file.is_relative_to(
            get_shared_dir(spark).removeprefix("file:")
        )
    assert not data_file.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    # Stub a cluster session with no checkpoint directory configured.
    stub_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_session)
