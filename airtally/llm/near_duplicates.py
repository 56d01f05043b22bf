"""Near-duplicate detection using MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

1. Compute each document's signature in one pass. Documents with identical shingle sets collapse into one node.
2. Compare documents that share an LSH band by odd sketch, and connect likely matches into candidate groups.
3. Compare the full shingle sets within each candidate group, and build connected components from verified matches.

No step materializes all pairs in a bucket or candidate group (see `linking`), and each text is shuffled once unless
its candidate group is larger than a block.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    to_list_array,
    distinct,
    lengths_to_offsets,
    segment_indices,
    segment_sums,
    rolling_hashes,
    with_text_metrics,
)
from airtally.llm.linking import find_match_components
from airtally.llm.odd_sketches import SketchDesign
from airtally.llm.words import Words
from airtally.operators.joins import (
    null_safe_join,
    prefilter_by_keys,
    with_group_aggregates,
)
from airtally.storage.scratch import materialize_with_cleanup

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 75
SKETCHES_PER_BLOCK = 1024
BLOCK_BYTES = 1 << 19

_MEMBER_OVERHEAD_BYTES = 64


def find_near_duplicate_components(
    documents: DataFrame,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    block_sketches: int = SKETCHES_PER_BLOCK,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each document.

    Shingles are the distinct n-grams of `shingle_words` words, after ASCII lowercasing; a shorter text is a single
    shingle. Two documents match if their Jaccard similarity is at least `percent` percent. There are no false
    positives, and the false negative rate for a pair exactly at the threshold is about one in a million.

    A text that is null or has no words has no shingles and matches nothing. A row with a null id also matches
    nothing and is kept. Rows that share an id form one graph node, but each still appears in the result.
    """
    design = SketchDesign(percent / 100)
    with_signatures = with_text_metrics(
        documents.select(F.col("doc_id").cast("long"), "text"),
        partial(_compute_signatures, design=design, width=shingle_words),
        n_shingles="long",
        set_digest="binary",
        sketch="array<long>",
        bands="array<long>",
    )
    signatures = materialize_with_cleanup(
        with_signatures.withColumn(
            "weight", F.octet_length("text") + _MEMBER_OVERHEAD_BYTES
        ).drop("text")
    )
    is_matchable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    row_number = F.row_number().over(Window.partitionBy("set_digest").orderBy("doc_id"))
    deduplicated = (
        signatures.filter(is_matchable)
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    representatives = materialize_with_cleanup(
        deduplicated.withColumnRenamed("doc_id", "node")
    )

    candidate_groups = find_match_components(
        _get_bucket_members(representatives),
        partial(_build_sketch_matcher, design=design),
        block_sketches,
    )
    exact_matcher_factory = partial(
        _build_exact_matcher, percent=percent, width=shingle_words
    )
    components = find_match_components(
        _get_candidate_group_members(candidate_groups, representatives, documents),
        exact_matcher_factory,
        block_bytes,
    )

    digest_roots = representatives.join(components, "node", "left").select(
        "set_digest", F.coalesce("root", "node").alias("root")
    )
    component_id = F.when(is_matchable, F.col("root")).otherwise(F.col("doc_id"))
    return null_safe_join(signatures, digest_roots, ["set_digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.equal_null("doc_id", component_id).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each component, with all columns. Repeated rows are deduplicated."""
    duplicate_ids = (
        find_near_duplicate_components(documents, **options)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0))
    )
    retained_rows = rows.join(
        materialize_with_cleanup(duplicate_ids), "doc_id", "left_anti"
    )
    return (
        retained_rows.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def _compute_shingle_offsets(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the layout of the texts in a flat array, padding short texts to one full shingle.

    Returns each word's index in the array, each text's start offset, and each text's shingle count.
    """
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = lengths_to_offsets(padded_lengths)
    return (
        segment_indices(offsets[:-1], words.counts),
        offsets,
        np.maximum(padded_lengths - width + 1, 0),
    )


def _compute_signatures(
    texts: pa.Array, design: SketchDesign, width: int
) -> dict[str, pa.Array]:
    words = Words.of(pc.ascii_lower(texts))
    word_indices, offsets, shingle_counts = _compute_shingle_offsets(words, width)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[word_indices] = words.hashes()
    shingle_hashes = rolling_hashes(padded_hashes, width)
    shingle_sets = [
        distinct(shingle_hashes[start : start + count])
        for start, count in zip(offsets, shingle_counts)
    ]
    min_hashes = design.min_hashes(shingle_sets)
    return {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "set_digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "sketch": _matrix_to_list_array(design.sketches(min_hashes)),
        "bands": _matrix_to_list_array(design.band_keys(min_hashes)),
    }


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        matrix.view(np.int64).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the sketches in each LSH bucket with two or more members, deduplicating buckets with identical members."""
    band_entries = representatives.select("node", F.explode("bands").alias("group"))
    buckets = band_entries.groupBy("group").agg(
        F.count("*").alias("group_weight"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
    )
    buckets_by_membership = buckets.filter(F.col("group_weight") > 1).groupBy(
        "membership", "group_weight"
    )
    members = materialize_with_cleanup(
        _selective_join(
            band_entries,
            materialize_with_cleanup(
                buckets_by_membership.agg(F.min("group").alias("group"))
            ),
            "group",
        )
    )
    return _selective_join(
        representatives.select("node", "sketch"), members, "node"
    ).select(
        "group",
        "group_weight",
        F.col("node").alias("id"),
        F.lit(1).alias("weight"),
        F.col("sketch").alias("payload"),
    )


def _build_sketch_matcher(
    payloads: pa.Array, design: SketchDesign
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = (
        payloads.flatten().to_numpy().view(np.uint64).reshape(-1, design.sketch_words)
    )
    return (
        lambda probe, candidates: design.estimates(
            sketches[probe], sketches[candidates]
        )
        >= design.lowest_estimate
    )


def _get_candidate_group_members(
    candidate_groups: DataFrame, representatives: DataFrame, documents: DataFrame
) -> DataFrame:
    members = candidate_groups.join(
        representatives.select("node", "weight"), "node"
    ).toDF("id", "group", "weight")
    members = materialize_with_cleanup(
        with_group_aggregates(members, ["group"], group_weight=F.sum("weight"))
    )
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").alias("payload")
    )
    return _selective_join(texts, members, "id").distinct()


def _selective_join(
    large_df: DataFrame, small_df: DataFrame, join_key: str
) -> DataFrame:
    """Prefilter `large_df`, most of whose rows have no match, then inner join it with `small_df`.

    `small_df` still grows with the corpus, so it is never broadcast.
    """
    return prefilter_by_keys(large_df, small_df, join_key).join(
        small_df.hint("merge"), join_key
    )


def _build_exact_matcher(
    texts: pa.Array, percent: int, width: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a matcher that checks exact Jaccard similarity on the shingles themselves rather than their hashes."""
    words = Words.of(pc.ascii_lower(texts))
    word_indices, offsets, shingle_counts = _compute_shingle_offsets(words, width)
    padded_codes = np.full(offsets[-1], -1, np.int32)
    padded_codes[word_indices] = words.codes
    shingle_matrix = padded_codes[
        segment_indices(offsets[:-1], shingle_counts)[:, None] + np.arange(width)
    ]
    shingles = pa.Array.from_buffers(
        pa.binary(4 * width), len(shingle_matrix), [None, pa.py_buffer(shingle_matrix)]
    )
    shingle_ids = shingles.dictionary_encode().indices.to_numpy()
    shingle_sets = [
        distinct(shingle_ids[start:stop])
        for start, stop in pairwise(lengths_to_offsets(shingle_counts))
    ]
    set_sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    probe_mask = np.zeros(len(shingle_ids), bool)

    def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_mask[shingle_sets[probe]] = True
        intersection_sizes = segment_sums(
            probe_mask.take(
                np.concatenate([shingle_sets[candidate] for candidate in candidates])
            ),
            lengths_to_offsets(set_sizes[candidates]),
        )
        probe_mask[shingle_sets[probe]] = False
        return (intersection_sizes > 0) & (
            100 * intersection_sizes
            >= percent * (set_sizes[probe] + set_sizes[candidates] - intersection_sizes)
        )

    return is_similar
