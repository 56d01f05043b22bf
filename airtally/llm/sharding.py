"""Size-balanced sharding using a fixed set of virtual slots.

Each record hashes to one of a few thousand slots, and a small versioned map assigns each slot to a shard. Adding
shards or rebalancing updates the map and moves whole slots, without changing any record's slot. Records are hashed
by text, so identical texts share a shard. The exception is a duplicate group larger than the mean shard size, whose
records are hashed by id to avoid skew. All per-record work uses DataFrame operations.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.storage import filesystem

NUM_SLOTS = 4096
RECORD_OVERHEAD_BYTES = 8

# Salt buckets (lanes) per slot for row numbering. Avoids skew, since a slot of tiny records may hold most of the rows.
_LANES = 64


@dataclass(frozen=True)
class SlotMap:
    """The slot-to-shard assignment (`owners`) and the hashes of texts whose duplicates are hashed by id (`spread`)."""

    version: int
    shards: int
    owners: list[int]
    spread: list[int]


class SlotMapStore:
    """Versioned slot map storage, with one small, immutable Parquet table per version."""

    _SCHEMA = "version int, shards int, owners array<int>, spread array<bigint>"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def versions(self) -> list[int]:
        names = filesystem.list_directory(self._spark, self._folder)
        listed_versions = (
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        )
        return sorted(
            version
            for version in listed_versions
            if filesystem.is_committed(self._spark, self._path(version))
        )

    def save(self, slot_map: SlotMap) -> None:
        """Save a new version. Raises `ValueError` if the version already exists, since its shards may be in use."""
        if slot_map.version in self.versions():
            raise ValueError(
                f"Version {slot_map.version} of the slot map exists already"
            )
        row = F.inline(
            F.array(F.from_json(F.lit(json.dumps(asdict(slot_map))), self._SCHEMA))
        )
        writer = (
            self._spark.range(0, 1, 1, 1)
            .select(row)
            .write.options(**filesystem.SUCCESS_MARKER_OPTIONS)
        )
        writer.mode("append").parquet(self._path(slot_map.version))

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, or the latest by default."""
        path = self._path(version or max(self.versions()))
        return SlotMap(
            **self._spark.read.schema(self._SCHEMA).parquet(path).first().asDict()
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/v{version}"


def to_shard_records(documents: DataFrame) -> DataFrame:
    """Add the columns needed for sharding: `size` (UTF-8 bytes plus 8 bytes of overhead) and `text_hash`."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES
    return documents.withColumns({"size": size, "text_hash": F.xxhash64(text)})


def plan_slots(records: DataFrame, num_shards: int, slots: int = NUM_SLOTS) -> SlotMap:
    """Build the initial slot map. If there are no records, slots are assigned round-robin."""
    return rebalance(records, SlotMap(0, 0, [-1] * slots, []), num_shards)


def rebalance(
    records: DataFrame,
    current_map: SlotMap,
    num_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Build the next slot map version for the current records, optionally changing the number of shards.

    Slots move only to fill new shards, to drain removed ones, or to bring the size difference between shards within
    `tolerance` times the mean shard size.
    """
    num_shards = current_map.shards if num_shards is None else num_shards
    slots = len(current_map.owners)
    if not 0 < num_shards <= slots:
        raise ValueError(f"{slots} slots cannot serve {num_shards} shards")
    skewed_hashes = sorted(
        {*current_map.spread, *_find_oversized_groups(records, num_shards)}
    )
    bytes_by_slot = dict(
        records.groupBy(_virtual_slot(slots, skewed_hashes))
        .agg(F.sum("size"))
        .collect()
    )
    slot_sizes = [bytes_by_slot.get(slot, 0) for slot in range(slots)]
    return SlotMap(
        current_map.version + 1,
        num_shards,
        _balance_slots(slot_sizes, current_map.owners, num_shards, tolerance),
        skewed_hashes,
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's `virtual_slot`, `shard` and `position` (a contiguous, zero-based index within the shard).

    The result does not depend on how the records are partitioned. Duplicate rows and rows with a null id each get
    a distinct position.
    """
    slot = _virtual_slot(len(slot_map.owners), slot_map.spread)
    owners = F.from_json(F.lit(json.dumps(slot_map.owners)), "array<int>")
    assigned = records.withColumn("virtual_slot", slot).withColumn(
        "shard", owners[F.col("virtual_slot")]
    )
    salted_slot = F.col("virtual_slot").cast("long") * _LANES + F.pmod(
        F.hash("doc_id"), _LANES
    )
    salted = assigned.select(F.struct("*").alias("record"), salted_slot.alias("lane"))

    shard_window = Window.partitionBy("shard").orderBy("lane")
    lane_offsets = (
        salted.groupBy(F.col("record.shard").alias("shard"), "lane")
        .count()
        .select(
            "lane", (F.sum("count").over(shard_window) - F.col("count")).alias("start")
        )
    )
    index_in_lane = (
        F.row_number().over(
            Window.partitionBy("lane").orderBy("record.doc_id", "record.text_hash")
        )
        - 1
    )
    numbered = salted.withColumn("in_lane", index_in_lane).join(lane_offsets, "lane")
    position = F.col("start") + F.col("in_lane")
    return numbered.select(
        F.col("record").withField("position", position).alias("record")
    ).select("record.*")


def get_moved_slots(before: SlotMap, after: SlotMap) -> dict[int, tuple[int, int]]:
    """Return the source and target shard of each reassigned slot."""
    return {
        slot: move
        for slot, move in enumerate(zip(before.owners, after.owners))
        if move[0] != move[1]
    }


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write one directory per shard. Its files hold contiguous position ranges and are written in parallel."""
    ordered = assigned.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _virtual_slot(slots: int, skewed_hashes: Sequence[int]) -> Column:
    key = F.when(
        F.col("text_hash").isin(list(skewed_hashes)), F.xxhash64("doc_id")
    ).otherwise(F.col("text_hash"))
    return F.pmod(key, slots).cast("int")


def _find_oversized_groups(records: DataFrame, num_shards: int) -> list[int]:
    """Return the text hashes of duplicate groups above the mean shard size. There are always fewer than `num_shards`."""
    total_bytes = records.agg(F.sum("size")).first()[0] or 0
    groups = records.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    return [
        group.text_hash
        for group in groups.filter(F.col("bytes") > total_bytes / num_shards).collect()
    ]


def _balance_slots(
    slot_sizes: Sequence[int], owners: Sequence[int], num_shards: int, tolerance: float
) -> list[int]:
    """Assign unowned slots to the least-loaded shard, largest first, then move slots from larger to smaller shards."""
    slots_by_shard: list[set[int]] = [set() for _ in range(num_shards)]
    unassigned_slots = []
    for slot, owner in enumerate(owners):
        if 0 <= owner < num_shards:
            slots_by_shard[owner].add(slot)
        elif slot_sizes[slot]:
            unassigned_slots.append(slot)
        else:
            slots_by_shard[slot % num_shards].add(slot)
    loads = [sum(slot_sizes[slot] for slot in slots) for slots in slots_by_shard]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        shard = load_heap[0][1]
        slots_by_shard[shard].add(slot)
        loads[shard] += slot_sizes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    while move := _find_best_move(
        slot_sizes, slots_by_shard, loads, tolerance * sum(slot_sizes) / num_shards
    ):
        slot, source_shard, target_shard = move
        slots_by_shard[source_shard].remove(slot)
        slots_by_shard[target_shard].add(slot)
        loads[source_shard] -= slot_sizes[slot]
        loads[target_shard] += slot_sizes[slot]
    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [shard_by_slot[slot] for slot in range(len(owners))]


def _find_best_move(
    slot_sizes: Sequence[int],
    slots_by_shard: Sequence[set[int]],
    loads: Sequence[int],
    tolerance_bytes: float,
) -> tuple[int, int, int] | None:
    """Return the `(slot, source_shard, target_shard)` move that best evens out the two shards, or None.

    The target is the least-loaded shard, and the source is the most-loaded shard that has a movable slot.
    """
    target_shard = loads.index(min(loads))
    for source_shard in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        imbalance = loads[source_shard] - loads[target_shard]
        if imbalance <= tolerance_bytes:
            break
        if movable_slots := [
            slot
            for slot in slots_by_shard[source_shard]
            if 0 < slot_sizes[slot] < imbalance
        ]:
            return (
                min(
                    movable_slots,
                    key=lambda slot: (abs(imbalance - 2 * slot_sizes[slot]), slot),
                ),
                source_shard,
                target_shard,
            )
    return None
