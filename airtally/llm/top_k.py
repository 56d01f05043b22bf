"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

The dimensions of all vectors are split into m slices, so a score is the sum of m partial scores, each computed by
different tasks.

1. Each task emits the candidates with the highest local partial scores. Their k-th best full score, tau, is a lower
   bound on the true k-th best score.
2. A vector that reaches tau must reach tau / m in at least one slice. That threshold is sent to all tasks for the
   query, which emit every entry that meets it.
3. Any partial score not emitted is below the threshold, which gives an upper bound for each emitted vector. Vectors
   that can still reach tau are scored exactly.

Partial scores may be negative, so phase 1 scores its candidates exactly instead of treating missing parts as zero.
Queries and candidates are compared in tiles of bounded size, and entries are shuffled as one array per query and tile.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import to_list_array, get_list_offsets, lengths_to_offsets
from airtally.operators.joins import null_safe_join
from airtally.storage.scratch import materialize_with_cleanup

BLOCK_ROWS = 8192

_CANDIDATES_PER_RESULT = 4
_QUERIES_PER_MATMUL = 128
_NO_LOWER_BOUND = -(1 << 62)
_TILE_KEY = ("query_block", "block")
_ENTRY_SCHEMA = (
    "query_id long, query_block int, block int, ids array<long>, scores array<long>"
)


@dataclass(frozen=True)
class _Grid:
    """Partitioning of the search into blocks and slices, and a dtype that represents all scores exactly."""

    query_blocks: int
    blocks: int
    slices: int
    slice_width: int
    dtype: type


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Map each element x to floor(scale * x). Return null if the vector is null or has a null or non-finite element."""
    is_valid = F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)
    )
    return F.when(
        is_valid, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`. A query never matches its own id, ties are broken by smaller id,
    and all candidates are returned if there are fewer than `k`. Rows with a null id, vector or element are dropped.
    Duplicate ids are deduplicated, keeping the smallest vector. Shorter vectors are zero-padded. Raises ValueError if
    elements are large enough that a score could overflow a long.
    """
    if min(k, slices, block_rows) < 1:
        raise ValueError("k, slices and block_rows must be positive")
    # Fetch one extra result to allow for the self-match, so that identical queries can share one search.
    fetch_k = k + 1
    queries = materialize_with_cleanup(_clean_vectors(queries))
    query_df = materialize_with_cleanup(_limit_duplicate_vectors(queries, 1))
    candidate_df = materialize_with_cleanup(
        _limit_duplicate_vectors(_clean_vectors(candidates), fetch_k)
    )
    grid = _plan_grid(query_df, candidate_df, slices, block_rows)
    query_df = query_df.select(
        F.col("vec_id").alias("query_id"), "vector", F.lit(_NO_LOWER_BOUND).alias("tau")
    )

    local_top_k = _compute_partial_scores(
        query_df, candidate_df, grid, lambda scores, _: _top_k_mask(scores, fetch_k)
    )
    lower_bounds = _rerank_candidates(
        local_top_k, query_df, candidate_df, grid, fetch_k
    ).filter(F.col("rank") == fetch_k)
    tau = F.coalesce("score", "tau").alias("tau")
    query_df = materialize_with_cleanup(
        query_df.join(lower_bounds, "query_id", "left").select(
            "query_id", "vector", tau
        )
    )

    above_threshold = _compute_partial_scores(
        query_df,
        candidate_df,
        grid,
        lambda scores, tau: scores >= _slice_threshold(tau, slices)[:, None],
    )
    ranked = _rerank_candidates(above_threshold, query_df, candidate_df, grid, fetch_k)

    hits_by_query = ranked.groupBy("query_id").agg(
        F.collect_list(F.struct("rank", "vec_id", "score")).alias("found")
    )
    hits_by_vector = query_df.join(hits_by_query, "query_id").select("vector", "found")
    queries_with_hits = null_safe_join(
        queries.withColumnRenamed("vec_id", "query_id"), hits_by_vector, ["vector"]
    )
    non_self_hits = F.slice(
        F.filter(F.array_sort("found"), lambda hit: hit.vec_id != F.col("query_id")),
        1,
        k,
    )
    hits = queries_with_hits.select(
        "query_id", F.posexplode(non_self_hits).alias("place", "hit")
    )
    return hits.select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per distinct vector. Spark applies the limit before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.withColumn("copy", row_number)
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
    )


def _plan_grid(
    query_df: DataFrame, candidate_df: DataFrame, slices: int, block_rows: int
) -> _Grid:
    max_abs = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    (num_queries, query_width, query_max_abs), (
        num_candidates,
        width,
        candidate_max_abs,
    ) = (
        [
            stat or 1
            for stat in vectors.agg(
                F.count("*"), F.max(F.size("vector")), F.max(max_abs)
            ).first()
        ]
        for vectors in (query_df, candidate_df)
    )
    width = max(width, query_width)
    max_score = query_max_abs * candidate_max_abs * width
    if max_score >= -_NO_LOWER_BOUND // 2:
        raise ValueError("The components are too large for scores to fit 64 bits")
    dtype = np.float64 if max_score < 2**53 else np.int64
    query_blocks, blocks = (
        math.ceil(count / block_rows) for count in (num_queries, num_candidates)
    )
    return _Grid(query_blocks, blocks, slices, math.ceil(width / slices), dtype)


def _slice_threshold(tau: np.ndarray, slices: int) -> np.ndarray:
    return -(-tau // slices)


def _hash_block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _build_candidate_tiles(candidate_df: DataFrame, grid: _Grid) -> DataFrame:
    block = _hash_block_index("vec_id", grid.blocks).alias("block")
    return candidate_df.select(
        "vec_id",
        "vector",
        block,
        _explode_range(grid.query_blocks).alias("query_block"),
    )


def _compute_partial_scores(
    query_df: DataFrame,
    candidate_df: DataFrame,
    grid: _Grid,
    mask_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the partial scores selected by `mask_fn(score_matrix, tau_per_row)` for each query, block and slice."""
    query_tiles = query_df.select(
        "*",
        _hash_block_index("query_id", grid.query_blocks).alias("query_block"),
        _explode_range(grid.blocks).alias("block"),
    )
    subvector = F.slice(
        "vector", F.col("slice") * grid.slice_width + 1, grid.slice_width
    )
    left, right = (
        tiles.withColumn("slice", _explode_range(grid.slices))
        .withColumn("vector", subvector)
        .groupBy(*_TILE_KEY, "slice")
        for tiles in (query_tiles, _build_candidate_tiles(candidate_df, grid))
    )

    def score_tile(
        queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ids = candidates["vec_id"].to_numpy()
        tau = queries["tau"].to_numpy()
        query_matrix, candidate_matrix = (
            _to_matrix(table["vector"], grid.slice_width, grid.dtype)
            for table in (queries, candidates)
        )
        for start in range(0, len(query_matrix), _QUERIES_PER_MATMUL):
            batch = slice(start, start + _QUERIES_PER_MATMUL)
            scores = (query_matrix[batch] @ candidate_matrix.T).astype(np.int64)
            yield from (
                (ids[mask], row[mask])
                for row, mask in zip(scores, mask_fn(scores, tau[batch]))
            )

    return left.cogroup(right).applyInArrow(
        lambda queries, candidates: _build_entry_table(
            queries, score_tile(queries, candidates)
        ),
        _ENTRY_SCHEMA,
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    mask = np.ones(scores.shape, bool)
    if (num_dropped := scores.shape[1] - k * _CANDIDATES_PER_RESULT) > 0:
        np.put_along_axis(
            mask,
            np.argpartition(scores, num_dropped, axis=1)[:, :num_dropped],
            False,
            axis=1,
        )
    return mask


def _rerank_candidates(
    entries: DataFrame,
    query_df: DataFrame,
    candidate_df: DataFrame,
    grid: _Grid,
    k: int,
) -> DataFrame:
    """Compute exact scores for the candidates in `entries` that can reach their query's tau, and rank the top `k`."""
    grouped = entries.groupBy("query_id", *_TILE_KEY).agg(
        F.collect_list(F.struct("ids", "scores")).alias("lists")
    )
    flattened = grouped.withColumns(
        {name: F.flatten(f"lists.{name}") for name in ("ids", "scores")}
    ).drop("lists")
    left = flattened.join(query_df, "query_id").groupBy(*_TILE_KEY)
    right = _build_candidate_tiles(candidate_df, grid).groupBy(*_TILE_KEY)

    def rerank_tile(
        queries: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        candidates, width = candidates.sort_by("vec_id"), grid.slices * grid.slice_width
        sorted_ids = candidates["vec_id"].to_numpy()
        query_matrix, candidate_matrix = (
            _to_matrix(table["vector"], width, np.int64)
            for table in (queries, candidates)
        )
        query_rows = zip(
            query_matrix, queries["tau"].to_numpy(), queries["ids"], queries["scores"]
        )
        for vector, tau, entry_ids, partial_scores in query_rows:
            ids, inverse = np.unique(entry_ids.values.to_numpy(), return_inverse=True)
            max_missing_score = _slice_threshold(tau, grid.slices) - 1
            upper_bounds = np.full(len(ids), max_missing_score * grid.slices)
            np.add.at(
                upper_bounds,
                inverse,
                partial_scores.values.to_numpy() - max_missing_score,
            )
            ids = ids[upper_bounds >= tau]
            scores = candidate_matrix[np.searchsorted(sorted_ids, ids)] @ vector
            top_indices = np.argsort(-scores, kind="stable")[:k]
            yield ids[top_indices], scores[top_indices]

    tile_results = left.cogroup(right).applyInArrow(
        lambda queries, candidates: _build_entry_table(
            queries, rerank_tile(queries, candidates)
        ),
        _ENTRY_SCHEMA,
    )
    scored = tile_results.select(
        "query_id", F.inline(F.arrays_zip("ids", "scores")).alias("vec_id", "score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k)


def _to_matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < np.diff(get_list_offsets(vectors))[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _build_entry_table(
    queries: pa.Table, entries: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Return the key columns of `queries` with each row's candidate ids and scores appended."""
    entries = list(entries)
    offsets = lengths_to_offsets([len(ids) for ids, _ in entries])
    table = queries.select(["query_id", *_TILE_KEY])
    for index, name in enumerate(("ids", "scores")):
        values = np.concatenate(
            [np.empty(0, np.int64), *(entry[index] for entry in entries)]
        )
        table = table.append_column(name, to_list_array(values, offsets))
    return table
