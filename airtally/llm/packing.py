"""Best-fit bin packing of documents into training sequences, with conflict constraints.

A sequence should contain neither duplicate texts, which teach a model to repeat itself, nor too many pieces from one
source. Each bin therefore tracks two bitmaps: the duplicate clusters it contains and the sources that have reached
their quota. Bins are sorted by remaining capacity, and each piece scans them from the tightest fit until it finds
one with no conflict.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by one task. Each pool is therefore a
representative sample of the corpus, and a very large source or cluster is spread across all pools.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import segment_sums, mix_hash64, with_text_metrics
from airtally.llm.near_duplicates import find_near_duplicate_components
from airtally.llm.words import Words
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import repeat_rows
from airtally.storage.scratch import materialize_with_cleanup

BIN_CAPACITY = 2048
MAX_PIECES_PER_SOURCE = 3
PIECES_PER_POOL = 20_000

_FREQUENT_SOURCE_SHARE = 0.2
_PACKED_SCHEMA = (
    "doc_id long, source string, cluster_id long, piece_no int, token_start long, n_tokens int, "
    "bin_id long, bin_offset int"
)


@dataclass(slots=True)
class _Bin:
    clusters: int = 0
    closed_sources: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def to_packing_items(documents: DataFrame) -> DataFrame:
    """Add `n_tokens` (word count plus one end token) and `cluster_id` (a fingerprint ignoring case and whitespace).

    Callers can substitute tokenizer counts for `n_tokens`, or near-duplicate component ids for `cluster_id`.
    """

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        positions = np.arange(len(words.codes)) - words.offsets[words.owners()]
        fingerprints = segment_sums(
            mix_hash64(words.hashes() + positions.view(np.uint64)),
            words.offsets,
            np.uint64,
        )
        return {"n_tokens": words.counts + 1, "cluster_id": fingerprints.view(np.int64)}

    return with_text_metrics(
        documents, compute_metrics, n_tokens="long", cluster_id="long"
    )


def to_near_duplicate_items(documents: DataFrame) -> DataFrame:
    """Return one packing item per row, using its near-duplicate `component_id` as the `cluster_id`.

    Identical texts always share a cluster, even if they have no words or null ids. They take the smallest component
    id found for any of their ids.
    """
    items = materialize_with_cleanup(
        to_packing_items(documents).select("doc_id", "source", "cluster_id", "n_tokens")
    )
    components = (
        find_near_duplicate_components(documents)
        .select("doc_id", "component_id")
        .distinct()
    )
    clusters = (
        items.join(components, "doc_id")
        .groupBy("cluster_id")
        .agg(F.min("component_id").alias("component_id"))
    )
    # Rehash the fallback: a text with no words has fingerprint 0, which could collide with a real id.
    cluster_id = F.coalesce("component_id", F.xxhash64("cluster_id")).alias(
        "cluster_id"
    )
    return null_safe_join(items, clusters, ["cluster_id"], "left").select(
        "doc_id", "source", cluster_id, "n_tokens"
    )


def pack_items(
    items: DataFrame,
    capacity: int = BIN_CAPACITY,
    per_source: int = MAX_PIECES_PER_SOURCE,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack items with `doc_id`, `source`, `cluster_id` and `n_tokens` into bins of `capacity` tokens.

    Only items longer than a bin are split, into full-size pieces and a remainder. The result has one row per piece,
    with its token range in the document (`piece_no`, `token_start`, `n_tokens`) and its placement (`bin_id`,
    `bin_offset`). No bin holds two pieces from one cluster or more than `per_source` pieces from one source.

    A null source or cluster never conflicts. An item with zero or null `n_tokens` becomes one piece of length 0.
    Duplicate rows are all packed. Ties are broken by value, so the result does not depend on partitioning.
    """
    if min(capacity, per_source, pool_pieces) < 1:
        raise ValueError("capacity, per_source and pool_pieces must be positive")
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length")
    item_counts = materialize_with_cleanup(
        items.groupBy("doc_id", "source", "cluster_id", length).agg(
            F.count("*").alias("copies")
        )
    )
    piece_count = F.greatest(F.ceil(F.col("length") / capacity), F.lit(1))
    num_pools = math.ceil(
        (item_counts.agg(F.sum(piece_count * F.col("copies"))).first()[0] or 1)
        / pool_pieces
    )

    token_start = F.col("piece_no").cast("long") * capacity
    pieces = (
        repeat_rows(item_counts, "copies", number="copy_no")
        .withColumn(
            "piece_no", F.explode(F.sequence(F.lit(0), (piece_count - 1).cast("int")))
        )
        .select(
            F.pmod(
                F.xxhash64("doc_id", "cluster_id", "copy_no", "piece_no"), num_pools
            ).alias("pool"),
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.col("cluster_id").cast("long"),
            "piece_no",
            token_start.alias("token_start"),
            F.least(F.col("length") - token_start, F.lit(capacity))
            .cast("int")
            .alias("n_tokens"),
        )
    )

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = _sort_by_packing_priority(
            pool.drop_columns("pool"), capacity, per_source
        )
        source_bits = _assign_conflict_bits(pool["source"], per_source)
        cluster_bits = _assign_conflict_bits(pool["cluster_id"], 1)
        placements = assign_best_fit(
            zip(pool["n_tokens"].to_pylist(), source_bits, cluster_bits),
            capacity,
            per_source,
        )
        bin_indices, offsets = np.array(list(placements), np.int64).T
        pool = pool.append_column(
            "bin_id", pa.array((key[0].as_py() << 32) + bin_indices)
        )
        return pool.append_column("bin_offset", pa.array(offsets, pa.int32()))

    return (
        pieces.repartition(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _PACKED_SCHEMA)
    )


def assign_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset for each `(length, source_bit, cluster_bit)` piece. A bit of 0 never conflicts.

    Each piece goes to the compatible bin with the least remaining capacity, with ties going to the oldest bin. If
    there is none, a new bin is opened.
    """
    bins: list[_Bin] = []
    bins_by_remaining: list[tuple[int, int]] = []
    previous_piece = search_start = None
    for piece in pieces:
        length, source_bit, cluster_bit = piece
        # A bin that rejected a piece also rejects its duplicates, so consecutive duplicates resume the previous scan.
        if piece != previous_piece or not cluster_bit:
            previous_piece, search_start = piece, (length, 0)
        for position in range(
            bisect_left(bins_by_remaining, search_start), len(bins_by_remaining)
        ):
            target_bin = bins[bins_by_remaining[position][1]]
            if not (
                target_bin.clusters & cluster_bit
                or target_bin.closed_sources & source_bit
            ):
                remaining, bin_index = bins_by_remaining.pop(position)
                break
        else:
            remaining = capacity
            bin_index = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        search_start = remaining, bin_index
        target_bin.clusters |= cluster_bit
        target_bin.pieces_by_source[source_bit] += 1
        if target_bin.pieces_by_source[source_bit] == per_source:
            target_bin.closed_sources |= source_bit
        insort(bins_by_remaining, (remaining - length, bin_index))
        yield bin_index, capacity - remaining


def build_sequences(packed: DataFrame, encoded: DataFrame) -> DataFrame:
    """Build each bin's token `ids` and `piece_starts`. `encoded` must have one row of `doc_id` and `ids` per document."""
    tokens = F.slice("ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens"))
    pieces = null_safe_join(packed, encoded.select("doc_id", "ids"), ["doc_id"])
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("bin_offset", tokens.alias("ids")))
    )
    bins = pieces.groupBy("bin_id").agg(sorted_pieces.alias("pieces"))
    return bins.select(
        "bin_id",
        F.flatten("pieces.ids").alias("ids"),
        F.col("pieces.bin_offset").alias("piece_starts"),
    )


def _sort_by_packing_priority(
    pool: pa.Table, capacity: int, per_source: int
) -> pa.Table:
    """Sort duplicates and pieces from frequent sources first, then by descending length.

    If packed last, these constrained pieces would open new bins with no other pieces left to fill them.
    """
    frequent_source_threshold = (
        pc.sum(pool["n_tokens"]).as_py()
        / capacity
        * per_source
        * _FREQUENT_SOURCE_SHARE
    )
    conflict_bits = zip(
        _assign_conflict_bits(pool["cluster_id"], 1),
        _assign_conflict_bits(
            pool["source"], max(int(frequent_source_threshold), per_source)
        ),
    )
    pool = pool.append_column("is_hard", pa.array(map(any, conflict_bits), pa.bool_()))
    tie_breakers = [
        (name, "ascending") for name in ("cluster_id", "source", "doc_id", "piece_no")
    ]
    return pool.sort_by(
        [("is_hard", "descending"), ("n_tokens", "descending"), *tie_breakers]
    ).drop_columns("is_hard")


def _assign_conflict_bits(values: pa.ChunkedArray, quota: int) -> list[int]:
    """Map each value to its conflict bit. Nulls and values too rare in the pool to exceed `quota` map to 0."""
    codes = (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_pylist()
    )
    over_quota_codes = [
        code for code, count in Counter(codes).items() if code >= 0 and count > quota
    ]
    bit_by_code = {
        code: 1 << position for position, code in enumerate(over_quota_codes)
    }
    return [bit_by_code.get(code, 0) for code in codes]
