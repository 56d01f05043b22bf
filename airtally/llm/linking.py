"""Find connected components under a pairwise match predicate, in groups of any size, without materializing all pairs.

Each task compares the members of a bounded block and emits only a spanning forest. Groups that span several blocks
take two passes. The first replicates a small sample of members to every block, which connects a large cluster of
similar members at linear cost. The second compares the members outside the group's largest component (the core) with
all other members, block by block. Every pair in a group is therefore either compared or already known to be connected.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import distinct, get_list_offsets
from airtally.operators.components import connected_components
from airtally.operators.joins import null_safe_join
from airtally.storage.scratch import materialize_with_cleanup

# Takes a tile's payloads and returns a predicate that compares one payload with several candidates, all by index.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_MEMBERS_PER_SAMPLE = 16


def find_match_components(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return each `node` that matches another member of one of its groups, with its component's minimum id as `root`.

    `members` has the columns `group`, `id`, `payload`, `weight` and `group_weight`. An id may belong to many groups.
    """
    members = materialize_with_cleanup(members)
    sampled_blocks = _build_blocks_with_samples(members, block_weight)
    components = materialize_with_cleanup(
        connected_components(
            _build_spanning_forests(sampled_blocks, matcher), "node", "root"
        )
    )

    large_groups = members.filter(F.col("group_weight") > block_weight)
    if large_groups.isEmpty():
        return components
    labelled = null_safe_join(
        large_groups, components.withColumnRenamed("node", "id"), ["id"], "left"
    )
    non_core_tiles = _build_non_core_tiles(
        materialize_with_cleanup(
            labelled.withColumn("label", F.coalesce("root", "id"))
        ),
        block_weight,
    )
    return materialize_with_cleanup(
        connected_components(
            components.unionByName(_build_spanning_forests(non_core_tiles, matcher)),
            "node",
            "root",
        )
    )


def _num_blocks(weight: Column, block_weight: int) -> Column:
    return F.greatest(F.ceil(weight / block_weight), F.lit(1))


def _hash_block_index(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "id"), num_blocks)


def _build_blocks_with_samples(members: DataFrame, block_weight: int) -> DataFrame:
    num_blocks = _num_blocks(F.col("group_weight"), block_weight)
    bucket = _hash_block_index(num_blocks * _MEMBERS_PER_SAMPLE)
    target_blocks = F.when(bucket == 0, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(bucket % num_blocks)
    )
    return (
        members.withColumn("block", F.explode(target_blocks))
        .groupBy("group", "block")
        .agg(
            F.collect_list(F.struct(F.col("id").alias("label"), "payload")).alias(
                "members"
            )
        )
        .select(
            "members",
            F.size("members").alias("probes"),
            F.lit(0).alias("first_partner"),
        )
    )


def _build_non_core_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Pair each non-core block of a group with itself, with later non-core blocks, and with every core block."""
    component_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    core = F.max(F.struct("weight", "label"))
    total_weight = F.sum("weight")
    group_stats = component_weights.groupBy("group").agg(
        core.label.alias("core"),
        F.count("*").alias("parts"),
        _num_blocks(total_weight - core.weight, block_weight).alias("outer_blocks"),
        _num_blocks(core.weight, block_weight).alias("core_blocks"),
    )
    num_non_core = F.col("outer_blocks")
    num_core = F.col("core_blocks")
    block = F.when(
        F.col("label") == F.col("core"), num_non_core + _hash_block_index(num_core)
    ).otherwise(_hash_block_index(num_non_core))
    blocks = materialize_with_cleanup(
        null_safe_join(members, group_stats.filter(F.col("parts") > 1), ["group"])
        .groupBy("group", "outer_blocks", "core_blocks", block.alias("block"))
        .agg(F.collect_list(F.struct("label", "payload")).alias("members"))
    )
    block = F.col("block")
    column_indices = F.sequence(block, num_non_core + num_core - 1)
    row_indices = F.sequence(F.lit(0), F.least(block, num_non_core - 1))
    row_blocks = blocks.filter(block < num_non_core).select(
        "group",
        block.alias("row"),
        F.explode(column_indices).alias("column"),
        "members",
    )
    column_blocks = blocks.select(
        "group", F.explode(row_indices), block, "members"
    ).toDF("group", "row", "column", "met")
    is_diagonal = F.col("row") == F.col("column")
    return row_blocks.join(column_blocks, ["group", "row", "column"]).select(
        F.when(is_diagonal, F.col("members"))
        .otherwise(F.concat("members", "met"))
        .alias("members"),
        F.size("members").alias("probes"),
        F.when(is_diagonal, 0).otherwise(F.size("members")).alias("first_partner"),
    )


def _build_spanning_forests(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the edges of a spanning forest over the matches in each tile.

    A tile's first `probes` members are compared with its members from index `first_partner` onwards.
    """

    def iter_forest_edges(
        members: pa.StructArray, num_probes: int, first_candidate: int
    ) -> Iterator[tuple[int, int]]:
        labels = members.field("label").to_numpy().copy()
        is_match = matcher(members.field("payload"))
        for probe in range(num_probes):
            start = max(probe + 1, first_candidate)
            label = labels[probe]
            candidates = start + np.flatnonzero(labels[start:] != label)
            if len(candidates):
                for matched_label in distinct(
                    labels[candidates[is_match(probe, candidates)]]
                ):
                    labels[labels == matched_label] = label
                    yield matched_label, label

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = batch["members"].flatten(), get_list_offsets(
                batch["members"]
            )
            tile_specs = zip(
                offsets,
                offsets[1:],
                batch["probes"].to_pylist(),
                batch["first_partner"].to_pylist(),
            )
            edges = [
                edge
                for start, stop, *bounds in tile_specs
                for edge in iter_forest_edges(members[start:stop], *bounds)
            ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
            )

    return tiles.mapInArrow(build_edges, "node long, root long")
