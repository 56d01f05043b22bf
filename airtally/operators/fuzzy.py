"""Exact nearest-name search within edit distance 2, using blocking to avoid a cross join.

Each reference name is split into four segments. Two edits affect at most two of them, so a query name within two
edits shares the other two, possibly at a small offset. Names are therefore compared only within buckets keyed on two
matching segments. Oversized buckets, such as those caused by a common prefix, are split recursively on the remaining
segments. Once at most two characters remain, an oversized bucket is reduced to its smallest reference name for each
combination of matching characters. The best match is never pruned.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import null_safe_join, with_group_aggregates
from airtally.operators.rows import first_per_group, union_all
from airtally.storage.scratch import materialize_to_parquet

MAX_EDITS = 2

# A bucket is split again while both its query side and its reference side have more names than this.
MAX_BUCKET_SIZE = 16

_NUM_SEGMENTS = 4
_EDITED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), MAX_EDITS))
_LENGTH_DELTAS = [
    pair
    for pair in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, pair)) <= MAX_EDITS
]


def find_nearest_names(
    query_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the `nearest` reference name with the same keys, and its Levenshtein `distance`, for each query name.

    Ties are broken by ascending byte order. Query names with no match within two edits are omitted.
    """
    candidates_df = generate_candidate_pairs(
        query_df, reference_df, keys, name_col, max_bucket_size
    )
    scored_df = candidates_df.withColumn(
        "distance", F.levenshtein(name_col, "nearest", MAX_EDITS)
    )
    return first_per_group(
        scored_df.filter(F.col("distance") >= 0),
        [*keys, name_col],
        ["distance", "nearest"],
    )


def generate_candidate_pairs(
    query_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Pair each query name with candidate reference names, as `nearest`. The best match is always included."""
    tagged_dfs = (
        df.select(*keys, name_col, F.lit(is_query).alias("is_asked"))
        for df, is_query in ((query_df, True), (reference_df, False))
    )
    pending_df = union_all(*tagged_dfs).withColumns(
        {"bucket": F.xxhash64(*keys), "rest": F.col(name_col)}
    )
    is_oversized = F.col("smaller_side") > max_bucket_size
    is_splittable = F.col("longest_rest") > MAX_EDITS
    finalized_dfs = []
    while not finalized_dfs or not pending_df.isEmpty():
        sized_df = with_group_aggregates(
            _refine_buckets(pending_df, [*keys, name_col]),
            ["bucket"],
            smaller_side=F.least(
                F.count_if("is_asked"), F.count_if(~F.col("is_asked"))
            ),
            longest_rest=F.max(F.when(~F.col("is_asked"), F.length("rest"))),
        )
        matched_df = materialize_to_parquet(sized_df.filter(F.col("smaller_side") > 0))
        finalized_dfs += [
            matched_df.filter(~is_oversized),
            _split_by_remaining_letters(
                matched_df.filter(is_oversized & ~is_splittable), keys, name_col
            ),
        ]
        pending_df = matched_df.filter(is_oversized & is_splittable)

    bucketed_df = union_all(*finalized_dfs)
    candidates_df = null_safe_join(
        bucketed_df.filter("is_asked").select(*keys, "bucket", name_col),
        bucketed_df.filter(~F.col("is_asked")).select(
            *keys, "bucket", F.col(name_col).alias("nearest")
        ),
        [*keys, "bucket"],
    )
    return candidates_df.select(*keys, name_col, "nearest")


def _split_by_remaining_letters(
    df: DataFrame, keys: Sequence[str], name_col: str
) -> DataFrame:
    """Split buckets whose reference names differ in at most two characters into buckets of one reference name each.

    In an optimal alignment, each of those characters either matches one in the query name's `rest` or is edited, in
    which case its value is irrelevant. Only the smallest name per combination of matching characters can therefore be
    the best match.
    """
    letters = F.regexp_extract_all("rest", F.lit("(?s)."), 0)
    wildcard = F.array(F.lit(""))
    for position in range(1, MAX_EDITS + 1):
        choices = F.array_union(
            F.when(F.col("is_asked"), letters).otherwise(F.slice(letters, position, 1)),
            wildcard,
        )
        exploded_df = df.withColumn("letter", F.explode(choices))
        df = exploded_df.withColumn(
            "bucket", F.xxhash64("bucket", F.lit(position), "letter")
        )
    min_names_df = (
        df.filter(~F.col("is_asked"))
        .groupBy(*keys, "bucket", "is_asked")
        .agg(F.min(name_col).alias(name_col))
    )
    return union_all(df.filter("is_asked"), min_names_df)


def _pair_array_literal(pairs: Sequence[tuple[int, int]]) -> Column:
    return F.expr(
        f"array({', '.join(f'struct({first}, {second})' for first, second in pairs)})"
    )


def _refine_buckets(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Explode each row into one sub-bucket for every pair of segments in `rest` that could contain the edits.

    Query names are also expanded over every possible length difference from the reference name in those segments.
    """
    length_deltas = F.when(
        F.col("is_asked"), _pair_array_literal(_LENGTH_DELTAS)
    ).otherwise(_pair_array_literal([(0, 0)]))
    segment_pairs_df = df.select(
        *id_cols,
        "is_asked",
        "bucket",
        "rest",
        F.inline(_pair_array_literal(_EDITED_SEGMENT_PAIRS)).alias("one", "two"),
    )
    segment_bounds_df = (
        segment_pairs_df.select(
            "*", F.inline(length_deltas).alias("grown_one", "grown_two")
        )
        .withColumn("size", F.expr("length(rest) - grown_one - grown_two"))
        .selectExpr(
            "*",
            f"int(one * size div {_NUM_SEGMENTS}) AS start_one",
            f"int((one + 1) * size div {_NUM_SEGMENTS}) + grown_one AS end_one",
            f"int(two * size div {_NUM_SEGMENTS}) + grown_one AS start_two",
            f"int((two + 1) * size div {_NUM_SEGMENTS}) + grown_one + grown_two AS end_two",
        )
        .filter("size >= 0 AND start_one <= end_one AND start_two <= end_two")
    )

    def slice_rest(start: str, end: str) -> Column:
        return F.expr(f"substring(rest, {start} + 1, {end} - {start})")

    unedited_parts = [
        slice_rest("0", "start_one"),
        slice_rest("end_one", "start_two"),
        slice_rest("end_two", "length(rest)"),
    ]
    return segment_bounds_df.select(
        *id_cols,
        "is_asked",
        F.xxhash64("bucket", "size", "one", "two", *unedited_parts).alias("bucket"),
        F.concat(
            slice_rest("start_one", "end_one"), slice_rest("start_two", "end_two")
        ).alias("rest"),
    ).distinct()
