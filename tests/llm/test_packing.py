from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtally.llm import packing, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    stored_rows,
    table,
    with_extra_columns,
    split_words,
)

ITEM_SCHEMA = "doc_id long, source string, cluster_id long, n_tokens long"


def validate_and_get_bins(rows, capacity, max_per_source):
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.bin_offset, row.n_tokens)):
        bins[row.bin_id].append(row)
    for pieces in bins.values():
        *starts, end = accumulate((piece.n_tokens for piece in pieces), initial=0)
        assert [piece.bin_offset for piece in pieces] == starts and end <= capacity
        for column, limit in ("cluster_id", 1), ("source", max_per_source):
            counts = Counter(
                piece[column] for piece in pieces if piece[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return bins


def get_tokens_by_document(rows):
    token_counts = Counter()
    for row in rows:
        token_counts[row.doc_id] += row.n_tokens
    return dict(token_counts)


def test_job_packs_all_tokens_with_high_bin_utilization(spark, small_dir):
    rows = queries.packed_documents(spark, small_dir).collect()
    lengths = {
        row["doc_id"]: len(split_words(row["text"])) + 1
        for row in stored_rows(small_dir, "documents")
    }
    assert get_tokens_by_document(rows) == lengths
    assert len(rows) == sum(-(-length // 2048) for length in lengths.values())
    assert sum(lengths.values()) > 0.99 * 2048 * len(
        validate_and_get_bins(rows, 2048, 3)
    )


def test_job_assigns_near_duplicates_to_separate_bins(spark, tmp_path):
    near_duplicates = [f"{prose(0, 100)} ending{n}" for n in range(4)]
    edge_case_rows = (1, near_duplicates[1]), (None, near_duplicates[2]), (None, None)
    documents_df = make_documents_df(
        spark, [*near_duplicates, prose(1, 100)], *edge_case_rows
    )
    documents_df.withColumn("source", F.lit(None).cast("string")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.packed_documents(spark, str(tmp_path)).collect()
    duplicate_rows = [row for row in rows if row.n_tokens == 102]
    assert (
        len(rows) == 8
        and len({row.bin_id for row in duplicate_rows})
        == len(validate_and_get_bins(rows, 2048, 3))
        == 6
    )
    assert {row.cluster_id for row in duplicate_rows} == {0}


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 10), *[st.sampled_from([0, 1, 2])] * 2, st.integers(1, 4)
        )
    ),
    st.integers(1, 3),
)
def test_best_fit_selects_fullest_compatible_bin(runs, max_per_source):
    pieces, bins, expected = (
        [tuple(piece) for *piece, repeats in runs for _ in range(repeats)],
        [],
        [],
    )
    for length, source, cluster in pieces:
        compatible_bins = [
            (-sum(lengths), bin_id)
            for bin_id, (lengths, sources, clusters) in enumerate(
                zip(*bin_pieces) for bin_pieces in bins
            )
            if sum(lengths) + length <= 10
            if not (source and sources.count(source) >= max_per_source)
            and not (cluster and cluster in clusters)
        ]
        negated_offset, bin_id = min(compatible_bins, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((length, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert list(packing.assign_best_fit(pieces, 10, max_per_source)) == expected


def test_hot_keys_and_duplicate_rows_are_distributed_across_pools(spark):
    rows = [
        (
            n,
            "hot" if n % 3 == 0 else f"s{n % 17}",
            -1 if n % 3 == 1 else n,
            1 + n * 37 % 90,
        )
        for n in range(2000)
    ]
    items_df = table(spark, rows + [(-5, "s1", -5, 30)] * 1000, ITEM_SCHEMA)
    packed_rows = packing.pack_items(items_df, 128, 2, pool_pieces=500).collect()
    pool_sizes = Counter(row.bin_id >> 32 for row in packed_rows)
    assert (
        len(packed_rows) == 3000
        and len(pool_sizes) == 6
        and max(pool_sizes.values()) < 600
    )
    validate_and_get_bins(packed_rows, 128, 2)
    assert_same_rows(
        packing.pack_items(items_df.repartition(7), 128, 2, pool_pieces=500),
        packed_rows,
    )


def test_bin_utilization_stays_high_with_skewed_source(spark, small_dir):
    documents_df = queries.read_table(spark, small_dir, "documents")
    skewed_df = documents_df.withColumn(
        "source", F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.col("source"))
    )
    rows = packing.pack_items(packing.to_packing_items(skewed_df)).collect()
    assert sum(row.n_tokens for row in rows) > 0.98 * 2048 * len(
        validate_and_get_bins(rows, 2048, 3)
    )


def test_handles_nulls_and_boundary_lengths(spark):
    rows = [
        (None, None, None, None),
        (1, None, None, 0),
        (2, None, None, 10),
        (3, None, 3, 21),
        (4, None, None, -1),
    ]
    packed_rows = packing.pack_items(
        with_extra_columns(table(spark, rows, ITEM_SCHEMA), "pool", "length", "bin_id"),
        10,
        1,
    ).collect()
    assert get_tokens_by_document(packed_rows) == {None: 0, 1: 0, 2: 10, 3: 21, 4: 0}
    assert sorted(row.token_start for row in packed_rows if row.doc_id == 3) == [
        0,
        10,
        20,
    ]
    assert len(validate_and_get_bins(packed_rows, 10, 1)) == 4
    assert packing.pack_items(table(spark, [], ITEM_SCHEMA)).isEmpty()


def test_to_packing_items_handles_edge_case_texts(spark):
    items = (
        packing.to_packing_items(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, "words two"])
        )
        .sort("doc_id")
        .collect()
    )
    assert [item.n_tokens for item in items] == [
        len(split_words(item.text)) + 1 for item in items
    ]
    cluster_ids = [item.cluster_id for item in items]
    assert [cluster_ids.index(cluster_id) for cluster_id in cluster_ids] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
    ]


def test_build_sequences_concatenates_piece_tokens(spark):
    encoded_df = table(
        spark, [(1, [1, 2, 3, 4, 5]), (2, [6, 7, 8])], "doc_id long, ids array<int>"
    )
    items_df = encoded_df.withColumns(
        {
            "source": F.lit("web"),
            "cluster_id": F.col("doc_id"),
            "n_tokens": F.size("ids"),
        }
    )
    sequences_df = packing.build_sequences(packing.pack_items(items_df, 4), encoded_df)
    assert_same_rows(
        sequences_df.drop("bin_id"), [([1, 2, 3, 4], [0]), ([5, 6, 7, 8], [0, 1])]
    )
