import re
import zlib
from collections import Counter, defaultdict

import pytest

from airtally.llm import queries, sharding
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    stored_rows,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def records(spark):
    return sharding.to_shard_records(
        make_documents_df(spark, (prose(n % 2500, 5 + n % 50) for n in range(3000)))
    )


def get_bytes_per_shard(rows) -> Counter:
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    return shard_sizes


def assert_contiguous_positions(rows, column="position"):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_job_balances_bytes_and_colocates_duplicate_texts(spark, small_dir):
    result_df = queries.document_shards(spark, small_dir)
    rows = result_df.collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in stored_rows(small_dir, "documents")
    }
    assert_same_rows(
        (row[:3] for row in rows),
        ((doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()),
    )
    shard_sizes = get_bytes_per_shard(rows)
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert_contiguous_positions(rows, "slot")
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_adding_shard_limits_data_movement_and_moves_only_whole_slots(records):
    old_map = sharding.plan_slots(records, 8)
    new_map = sharding.rebalance(records, old_map, 9)
    old_rows, new_rows = (
        sharding.assign_shards(records, slot_map).orderBy("doc_id").collect()
        for slot_map in (old_map, new_map)
    )
    moved_rows = [
        new_row
        for new_row, old_row in zip(new_rows, old_rows)
        if new_row.shard != old_row.shard
    ]
    shard_sizes = get_bytes_per_shard(new_rows)
    assert [row.virtual_slot for row in new_rows] == [
        row.virtual_slot for row in old_rows
    ]
    assert {row.virtual_slot for row in moved_rows} == sharding.get_moved_slots(
        old_map, new_map
    ).keys()
    assert sum(row.size for row in moved_rows) < 1.2 * shard_sizes.total() / 9
    assert len(shard_sizes) == 9 and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )
    assert not sharding.get_moved_slots(new_map, sharding.rebalance(records, new_map))


def test_removing_shard_moves_only_its_slots(records):
    old_map = sharding.plan_slots(records, 8)
    assert {
        old_shard
        for old_shard, _ in sharding.get_moved_slots(
            old_map, sharding.rebalance(records, old_map, 7)
        ).values()
    } == {7}


def test_store_retains_versions_and_rejects_overwrites(spark, records, tmp_path):
    store = sharding.SlotMapStore(spark, str(tmp_path))
    first_map = sharding.plan_slots(records, 4, slots=64)
    second_map = sharding.rebalance(records, first_map, 5)
    store.save(first_map)
    store.save(second_map)
    assert (store.versions(), store.load(1), store.load()) == (
        [1, 2],
        first_map,
        second_map,
    )
    with pytest.raises(ValueError, match="exists"):
        store.save(first_map)


def test_duplicates_exceeding_shard_size_are_spread_across_shards(spark):
    records_df = sharding.to_shard_records(
        make_documents_df(spark, (prose(n if n % 3 else 0, 20) for n in range(3000)))
    )
    slot_map = sharding.plan_slots(records_df, 8)
    shard_sizes = get_bytes_per_shard(
        sharding.assign_shards(records_df, slot_map).collect()
    )
    assert len(slot_map.spread) == 1 and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    documents_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, (3, "one"), (None, "a")),
        "record",
        "lane",
        "start",
        "shard",
    )
    records_df = sharding.to_shard_records(documents_df)
    slot_map = sharding.plan_slots(records_df, 3)
    rows = sharding.assign_shards(records_df, slot_map).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and {
        (row.lane, row.start) for row in rows
    } == {("lane", "start")}
    assert [row.size for row in rows if not row.text] == [8, 8]
    assert_contiguous_positions(rows)
    assert_same_rows(sharding.assign_shards(records_df.repartition(5), slot_map), rows)


def test_empty_table_produces_uniform_slot_map(records):
    slot_map = sharding.plan_slots(records.limit(0), 4)
    assert set(Counter(slot_map.owners).values()) == {1024}
    assert sharding.assign_shards(records.limit(0), slot_map).isEmpty()


def test_write_shards_round_trips_all_rows(spark, records, tmp_path):
    assigned_df = sharding.assign_shards(records, sharding.plan_slots(records, 3))
    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns),
        assigned_df,
    )
