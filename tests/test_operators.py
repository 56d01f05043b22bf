"""Test DataFrame operators against brute-force results, with block and chunk sizes small enough to force splitting."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from airtally.operators import components
from airtally.operators.clustering import with_clusters
from airtally.operators.components import connected_components
from airtally.operators.fuzzy import generate_candidate_pairs, find_nearest_names
from airtally.operators.joins import null_safe_join, prefilter_by_keys, with_match_count
from airtally.operators.merge import filter_loadable_runs, merge_late_runs, merge_runs
from airtally.operators.ordered import exact_percentiles, with_next_marker
from airtally.operators.rows import (
    conform_to_schema,
    split_by_range,
    repeat_rows,
    rollup,
    union_all,
)
from airtally.operators.sampling import sample_per_group
from tests.building import get_estimated_bytes, make_fact, facts, table
from tests.comparing import assert_same_rows


def test_null_keys_match_in_null_safe_join_but_not_in_match_count(spark):
    df = table(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = table(spark, "key string", [("a",), ("a",), (None,)])
    assert_same_rows(
        null_safe_join(df, lookup_df, ["key"], "left_semi"), [("a",), (None,)]
    )
    assert_same_rows(
        with_match_count(df, lookup_df, ["key"], "found"),
        [("a", 2), ("b", 0), (None, 0)],
    )


@pytest.mark.parametrize("bits, most", [(1 << 20, 110), (64, 10_000)])
def test_prefilter_has_no_false_negatives(spark, bits, most):
    ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(10_000), spark.range(0, 10_000, 100), "id", bits
        ).collect()
    }
    assert ids >= set(range(0, 10_000, 100)) and len(ids) <= most


def test_conform_to_schema_casts_reorders_and_fills_only_missing_columns(spark):
    df = table(
        spark,
        "extra int, amount string, client string",
        [(1, "2.5", None), (2, "x", "own")],
    )
    schema = {"client": "string", "run": "string", "day": "date", "amount": "double"}
    conformed_df = conform_to_schema(df, schema, {"client": "unused", "run": "r1"})
    assert dict(conformed_df.dtypes) == schema
    assert_same_rows(conformed_df, [(None, "r1", None, 2.5), ("own", "r1", None, None)])


def test_union_keeps_duplicates_and_fills_missing_columns(spark):
    first_df = table(spark, "a int", [(1,)])
    second_df = table(spark, "b int, a int", [(2, 3)])
    assert_same_rows(
        union_all(first_df, first_df, second_df), [(1, None), (1, None), (3, 2)]
    )


@pytest.mark.parametrize(
    "values", [[], [7], [5] * 8 + [9], [2**62 + offset for offset in range(9)]]
)
def test_range_splits_are_disjoint_complete_and_ordered(spark, values):
    splits = split_by_range(
        table(spark, "n bigint", [(value,) for value in values]), "n", 3
    )
    contents = [sorted(row.n for row in df.collect()) for df in splits]
    assert len(contents) == 3 and sum(contents, []) == values
    assert sum(len(set(content)) for content in contents) == len(set(values))
    assert all(len(set(content)) <= 3 for content in contents)


def test_repeat_rows_produces_exact_counts(spark):
    counts = [1, 2, 4_095, 4_096, 4_097, 8_192, 10_000]
    repeated_df = repeat_rows(
        table(spark, "wanted bigint, times bigint", zip(counts, counts)), "times"
    )
    assert_same_rows(repeated_df.groupBy("wanted").count(), zip(counts, counts))


def test_rollup_computes_weighted_sums_and_bytewise_max_label(spark):
    df = table(
        spark,
        "key int, x double, label string, n int",
        [(1, 2.0, "Zed", 3), (1, 1.0, "abc", 1), (None, None, None, 2)],
    )
    assert_same_rows(
        rollup(df, ["key"], ["x"], ["label"], weight="n"),
        [(1, 7.0, "abc"), (None, None, None)],
    )


def _generate_random_facts(rng, count, run_nos):
    return [
        make_fact(
            rng.randint(1, 12),
            rng.choice([None, "", "a", "A"]),
            float(rng.randint(1, 3)),
            rng.choice(run_nos),
            client_id=rng.choice(["alpha", "adscribe"]),
            show_name=rng.choice([None, "", "s"]),
        )
        for _ in range(count)
    ]


def _merge_sequentially(existing, staged):
    def get_merge_key(row):
        labels = (
            ()
            if row["client_id"] == "adscribe"
            else (row["discount_code"] or "", row["show_name"] or "")
        )
        return row["client_id"], row["fact_date"], labels

    for run_no in sorted({row["run_no"] for row in staged}):
        run_rows = [row for row in staged if row["run_no"] == run_no]
        existing = [
            row
            for row in existing
            if get_merge_key(row) not in map(get_merge_key, run_rows)
        ] + run_rows
    return existing


def test_merge_runs_matches_sequential_upserts(spark):
    rng = random.Random(2)
    existing = _generate_random_facts(rng, 150, [None, 99])
    staged = _generate_random_facts(rng, 50, [1, 2, 3])
    expected_df = facts(spark, *_merge_sequentially(existing, staged))
    merged_df = merge_runs(facts(spark, *existing), facts(spark, *staged), ["adscribe"])
    assert_same_rows(merged_df, expected_df)
    assert_same_rows(
        merge_runs(merged_df, facts(spark, *staged), ["adscribe"]), expected_df
    )
    assert_same_rows(merge_runs(merged_df, facts(spark), ["adscribe"]), expected_df)


def test_merge_late_runs_is_order_independent(spark):
    rng = random.Random(3)
    existing = _generate_random_facts(rng, 80, [None])
    staged = _generate_random_facts(rng, 80, [1, 2, 3])
    merged_df = facts(spark, *existing)
    for run_no in (3, 1, 2, 3):
        merged_df = merge_late_runs(
            merged_df,
            facts(spark, *staged).filter(F.col("run_no") == run_no),
            ["adscribe"],
        )
    assert_same_rows(merged_df, facts(spark, *_merge_sequentially(existing, staged)))


def test_value_exceeding_byte_limit_rejects_whole_run(spark):
    staged_df = facts(
        spark,
        make_fact(1, "é" * 128, 1.0, 1),
        make_fact(1, "é" * 129, 1.0, 2),
        make_fact(2, "fits", 1.0, 2),
    )
    assert_same_rows(filter_loadable_runs(staged_df).select("run_no"), [(1,)])


@pytest.mark.parametrize("block_bits", [0, 3, 22])
def test_next_marker_is_found_across_blocks(spark, block_bits):
    rng = random.Random(4)
    rows = [(rng.choice("abc"), rng.randint(-80, 80)) for _ in range(300)]
    markers = [(rng.choice("ab"), rng.randint(-80, 60)) for _ in range(20)]
    result_df = with_next_marker(
        *(table(spark, "key string, at bigint", data) for data in (rows, markers)),
        ["key"],
        "at",
        "next",
        block_bits,
    )
    assert_same_rows(
        result_df,
        [
            (
                key,
                pos,
                min((m for k, m in markers if k == key and m >= pos), default=None),
            )
            for key, pos in rows
        ],
    )


@pytest.mark.parametrize("block_bits", [0, 3, 22])
def test_percentiles_are_exact_across_blocks(spark, block_bits):
    rng = random.Random(5)
    groups = {
        size: sorted(rng.randint(-50, 50) for _ in range(size))
        for size in (1, 2, 19, 20, 21, 400)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    percentiles = {"p50": 50, "p95": 95, "p100": 100}
    result_df = exact_percentiles(
        table(spark, "size int, value bigint", rows),
        ["size"],
        "value",
        percentiles,
        block_bits,
    )
    assert_same_rows(
        result_df,
        [
            (n, *(groups[n][math.ceil(p * n / 100) - 1] for p in percentiles.values()))
            for n in groups
        ],
    )


@cache
def _edit_distance(left, right):
    if not left or not right:
        return len(left + right)
    if left[0] == right[0]:
        return _edit_distance(left[1:], right[1:])
    return 1 + min(
        _edit_distance(left[1:], right),
        _edit_distance(left, right[1:]),
        _edit_distance(left[1:], right[1:]),
    )


@pytest.mark.parametrize("prefix, crowd", [("", 16), ("the late night show with ", 3)])
def test_nearest_names_match_brute_force_search(spark, prefix, crowd):
    rng = random.Random(6)
    queries, known = (
        {
            (
                rng.randint(1, 2),
                prefix + "".join(rng.choices("abcé🎙", k=rng.randint(1, 9))),
            )
            for _ in range(size)
        }
        for size in (200, 80)
    )
    nearest = {
        (batch, name): min((_edit_distance(name, k), k) for b, k in known if b == batch)
        for batch, name in queries
    }
    expected = [
        (*key, name, distance)
        for key, (distance, name) in nearest.items()
        if distance <= 2
    ]
    input_dfs = (
        table(spark, "batch int, name string", data) for data in (queries, known)
    )
    assert 50 < len(expected) < len(queries)
    assert_same_rows(find_nearest_names(*input_dfs, ["batch"], "name", crowd), expected)


def test_many_short_names_do_not_explode_candidate_pairs(spark):
    rng = random.Random(8)
    letters = [chr(0x4E00 + offset) for offset in range(400)]
    queries, known = (
        {(1, "".join(rng.choices(letters, k=rng.choice(lengths)))) for _ in range(600)}
        for lengths in ([1, 2, 3, 4], [2])
    )
    input_dfs = [
        table(spark, "batch int, name string", data) for data in (queries, known)
    ]
    nearest = {
        key: min((_edit_distance(key[1], name), name) for _, name in known)
        for key in queries
    }
    expected = [
        (*key, name, distance)
        for key, (distance, name) in nearest.items()
        if distance <= 2
    ]
    assert_same_rows(find_nearest_names(*input_dfs, ["batch"], "name"), expected)
    assert generate_candidate_pairs(*input_dfs, ["batch"], "name").count() < 20 * len(
        queries
    )


@pytest.mark.parametrize("chunk_links", [7, 100_000])
def test_connected_components_handles_long_chains_and_hubs(spark, chunk_links):
    rng = random.Random(7)
    nodes = [f"{i:04}" for i in range(900)]
    rng.shuffle(nodes)
    chain = nodes[:400]
    hub = nodes[400:800]
    pairs = [nodes[start : start + 2] for start in range(800, 900, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], spoke) for spoke in hub),
        *map(tuple, pairs * 2),
    ]
    rng.shuffle(edges)
    result_df = connected_components(
        table(spark, "a string, b string", edges), "a", "b", chunk_links
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for component in (chain, hub, *pairs)
            for node in component
        ],
    )


def test_connected_components_size_estimate_stays_bounded_over_ten_iterations(
    spark, monkeypatch
):
    size_estimates = []
    large_star = components._large_star
    monkeypatch.setattr(components, "_collapse_chunks", lambda edges_df, _: edges_df)
    monkeypatch.setattr(
        components,
        "_large_star",
        lambda edges_df: size_estimates.append(get_estimated_bytes(edges_df))
        or large_star(edges_df),
    )
    result_df = connected_components(
        spark.range(1_000).selectExpr("id", "id + 1 AS next"),
        "id",
        "next",
        chunk_links=500,
    )
    assert_same_rows(result_df, [(node, 0) for node in range(1_001)])
    assert len(size_estimates) >= 10 and max(size_estimates) < 10**6


def test_sampling_is_deterministic_and_without_replacement(spark):
    df = table(
        spark,
        "kind string, item int, n bigint",
        [("few", 1, 2), ("few", None, 1), *(("many", i, 2) for i in range(40))],
    )
    sample = sample_per_group(df, ["kind"], 30, "n").collect()
    assert_same_rows(sample_per_group(df.repartition(5), ["kind"], 30, "n"), sample)
    assert Counter(row.item for row in sample if row.kind == "few") == {1: 2, None: 1}
    assert sorted(row.sample_no for row in sample if row.kind == "many") == list(
        range(1, 31)
    )
    assert max(Counter(row.item for row in sample if row.kind == "many").values()) <= 2
    assert {(row.kind, row.population_rows) for row in sample} == {
        ("few", 3),
        ("many", 80),
    }


@pytest.mark.parametrize("scale", [1, 10**9])
def test_sampling_probability_is_proportional_to_duplicate_count(spark, scale):
    rows = [
        (group, item, (30 if item == 0 else 1) * scale)
        for group in range(200)
        for item in range(61)
    ]
    sample_df = sample_per_group(
        table(spark, "kind int, item int, n bigint", rows), ["kind"], 20, "n"
    )
    assert sample_df.filter("item = 0").count() / 4_000 == pytest.approx(
        1 / 3, abs=0.025
    )


def test_clustering_recovers_well_separated_groups(spark):
    rng = random.Random(8)
    points = [
        (corner, corner % 2 + rng.gauss(0, 0.03), corner // 2 + rng.gauss(0, 0.03))
        for corner in [0, 1, 2, 3] * 25
    ]
    clusters = defaultdict(set)
    for row in with_clusters(
        table(spark, "corner int, x double, y double", points),
        ["x", "y"],
        4,
        F.least("corner", F.lit(2)),
    ).collect():
        clusters[row.cluster_no].add(row.corner)
    assert sorted(map(list, clusters.values())) == [[0], [1], [2], [3]]


@pytest.mark.parametrize(
    "values", [[0.1] * 3, [0.1, 0.1, 0.7], [0.1, 0.1, 0.1, 0.2, 0.2 + 1e-9, 0.9]]
)
def test_cluster_count_equals_distinct_point_count_up_to_k(spark, values):
    clustered = with_clusters(
        table(spark, "x double", [(value,) for value in values]), ["x"], 4, F.lit(0)
    ).collect()
    assert (
        len(set(clustered))
        == len({row.cluster_no for row in clustered})
        == len(set(values))
    )
