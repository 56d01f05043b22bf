import math
import random

import pytest
from pyspark.sql import functions as F

from airtally.llm import queries
from airtally.llm.top_k import quantize, top_k
from airtally.plans.statements import build_statement
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import SQL_DIR, table, with_extra_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = (
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_job_matches_reference_sql(spark, small_dir):
    sql = build_statement("nearest_vectors", SQL_DIR)
    assert_matches_sql(
        queries.nearest_vectors(spark, small_dir), sql, small_dir, at_least=50
    )


@pytest.mark.parametrize("slices, spread", [(2, 2), (3, 100), (5, 2**28)])
def test_tiled_search_matches_brute_force_with_ties_duplicates_and_negative_scores(
    spark, slices, spread
):
    rng = random.Random(slices)
    rows = [
        (n, [rng.randint(-spread, spread // 2) for _ in range(rng.choice([7, 7, 4]))])
        for n in range(300)
    ]
    rows += [(n, rows[0][1]) for n in range(300, 450)] + [
        (-5, [0] * 7),
        (-10, []),
        (-15, [spread] * 7),
    ]
    query_rows = [row for row in rows if row[0] % 5 == 0]
    result_df = top_k(
        table(spark, query_rows, VECTOR_SCHEMA),
        table(spark, rows, VECTOR_SCHEMA),
        3,
        slices,
        block_rows=40,
    )
    assert_same_rows(result_df, brute_force_top_k(query_rows, rows, 3))


def test_handles_invalid_rows_duplicate_ids_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [-3, -4]), (3, [5, 6])]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (3, [9, 9]),
            (4, None),
            (5, [1, None]),
            (None, [1, 1]),
        ],
        VECTOR_SCHEMA,
    )
    vectors_df = with_extra_columns(vectors_df, "score", "rank", "block")
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5), brute_force_top_k(valid_rows, valid_rows, 5)
    )
    assert (
        top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
        and top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()
    )


def test_raises_when_scores_would_overflow_long(spark):
    vectors_df = table(spark, [(1, [2**40]), (2, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        top_k(vectors_df, vectors_df, 1)


def test_quantize_scales_values_and_returns_null_for_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = table(spark, zip(embeddings), "embedding array<float>").select(
        quantize(F.col("embedding"))
    )
    assert [row[0] for row in vectors_df.collect()] == [
        [128, -1],
        [],
        None,
        None,
        None,
        None,
    ]
