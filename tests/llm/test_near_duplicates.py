import random
from itertools import combinations

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.linking import find_match_components
from airtally.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from airtally.llm.odd_sketches import SketchDesign
from airtally.plans.statements import build_statement
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SQL_DIR,
    make_documents_df,
    lower_words_of,
    prose,
    table,
    with_extra_columns,
)


def brute_force_clusters(texts):
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in map(lower_words_of, texts)
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingles[n]), root, n == root) for n, root in enumerate(roots)]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_job_matches_reference_sql(spark, small_dir):
    sql = build_statement("near_duplicate_documents", SQL_DIR)
    assert_matches_sql(
        queries.near_duplicate_documents(spark, small_dir), sql, small_dir, at_least=100
    )


def test_small_blocks_match_brute_force_on_dense_clusters_chains_and_edge_cases(spark):
    chain_words = prose(1, 700).split()
    texts = [
        *(apply_random_edits(prose(2, 120), seed, seed % 7) for seed in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)),
        *(f"{prose(3, 80)} {prose(seed, seed % 25 + 5)}" for seed in range(100, 180)),
        *(
            prose(seed, length)
            for seed in range(200, 230)
            for length in (84, 64 - seed % 2)
        ),
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    components_df = find_near_duplicate_components(
        make_documents_df(spark, texts), block_sketches=16, block_bytes=8000
    )
    assert_same_rows(components_df, brute_force_clusters(texts))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [prose(1, 90), prose(1, 91).upper(), None, None]
    documents_df = make_documents_df(
        spark, texts, (0, texts[0]), (1, texts[1]), (None, texts[0])
    )
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(documents_df, "row", "kept", "weight")
    )
    expected = [(0, texts[0]), (2, None), (3, None), (None, texts[0])]
    assert_same_rows(
        deduplicated_df, [(*row, "row", "kept", "weight") for row in expected]
    )


def test_empty_table(spark):
    assert find_near_duplicate_components(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "shared, tolerance", [(1000, 0), (950, 0.02), (750, 0.04), (300, 0.06)]
)
def test_odd_sketches_estimate_jaccard_similarity(shared, tolerance):
    design = SketchDesign(0.75)
    rng = np.random.default_rng(shared)
    estimates, band_collisions = [], []
    for items in rng.integers(2**64, size=(200, 1000), dtype=np.uint64):
        signatures = design.min_hashes(
            [items[: (1000 + shared) // 2], items[(1000 - shared) // 2 :]]
        )
        sketches, (left_keys, right_keys) = design.sketches(
            signatures
        ), design.band_keys(signatures)
        estimates.extend(design.estimates(sketches[0], sketches[1:]))
        band_collisions.append((left_keys == right_keys).any())
    assert np.sqrt(np.mean((np.array(estimates) - shared / 1000) ** 2)) <= tolerance
    assert {estimate >= design.lowest_estimate for estimate in estimates} == {
        shared >= 750
    }
    assert all(band_collisions) == (shared >= 750)


def test_connects_large_cluster_with_few_comparisons(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_matcher(payloads):
        def matches(probe, candidates):
            comparison_count.add(len(candidates))
            return payloads.to_numpy()[candidates] == payloads[probe].as_py()

        return matches

    rows = [(0, 5000, n, 1, n if n < 3 else -1) for n in range(5000)]
    members_df = table(
        spark, rows, "group long, group_weight long, id long, weight long, payload long"
    )
    assert_same_rows(
        find_match_components(members_df, make_matcher, 100),
        [(n, 3) for n in range(3, 5000)],
    )
    assert comparison_count.value < 10 * len(rows)
