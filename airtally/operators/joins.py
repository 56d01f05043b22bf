"""Skew-tolerant joins, and lookups that never fan out rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.measures import or_zero

_FILTER_BITS = 1 << 25

# A hash table of this many narrow rows takes a few tens of megabytes.
_MAX_BROADCAST_ROWS = 1 << 17


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named key columns, using null-safe equality.

    No broadcast hint is applied: Spark broadcasts `right` if it is small enough and shuffles otherwise. Adaptive
    query execution can then split skewed partitions, but only if each side reads directly from its own shuffle. A
    plain equi-join against an aggregate on the same keys reuses that aggregate's shuffle and is never split;
    null-safe keys always get a separate shuffle.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def prevent_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a stored table with many rows, so a small compressed size cannot cause a broadcast."""
    return df.hint("merge") if df.count() > _MAX_BROADCAST_ROWS else df


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table if `row_count`, an upper bound on its rows, is small. This avoids a join shuffle."""
    return F.broadcast(df) if row_count <= _MAX_BROADCAST_ROWS else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, num_bits: int = _FILTER_BITS
) -> DataFrame:
    """Keep the rows whose `key` occurs in `keys_df`, plus some false positives, to reduce a selective join's shuffle.

    The keys are hashed into a broadcast bitmap, as in a Bloom filter. Its size is fixed, so a very large key set only
    raises the false positive rate.
    """
    bitmap_df, word_matches, is_bit_set = _build_key_bitmap(keys_df, [key], num_bits)
    return df.join(bitmap_df, word_matches & is_bit_set, "left_semi")


def with_prefilter_flag(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Like `prefilter_by_keys`, but keep all rows and flag in `output_col` those that would pass. Null-safe."""
    bitmap_df, word_matches, is_bit_set = _build_key_bitmap(keys_df, keys, _FILTER_BITS)
    flagged_df = df.join(bitmap_df, word_matches, "left").withColumn(
        output_col, F.coalesce(is_bit_set, F.lit(False))
    )
    return flagged_df.drop("_word", "_bits")


def _build_key_bitmap(
    keys_df: DataFrame, keys: Sequence[str], num_bits: int
) -> tuple[DataFrame, Column, Column]:
    """Return the bitmap as 64-bit words, the join condition for a row's word, and a test for the row's bit."""
    bit_index = F.pmod(F.xxhash64(*keys), num_bits)
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return (
        F.broadcast(bitmap_df),
        word_index == F.col("_word"),
        bit_mask.bitwiseAND(F.col("_bits")) != 0,
    )


def with_match_count(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the number of `lookup_df` rows that match each row's keys. Null keys never match."""
    counts_df = (
        lookup_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias(output_col))
    )
    return null_safe_join(df, counts_df, keys, "left").withColumn(
        output_col, or_zero(output_col)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never forces a whole group into one task."""
    aggregated_df = df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return null_safe_join(df, aggregated_df, keys, "left")
