"""Exact order-dependent operators that never sort a whole group in one task.

Both operators order by an integer column, such as microseconds or batch numbers. Rows with equal values are
aggregated first, and the value range is split into blocks. One window then runs within each block, over at most
2**block_bits rows, and another over one summary row per block, so neither grows with the number of input rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.operators.joins import null_safe_join
from airtally.operators.rows import union_all

# 2**22 positions per block: a year of microseconds has about as many blocks as a block has positions.
BLOCK_BITS = 22


def with_next_marker(
    df: DataFrame,
    markers_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add `output_col` with the first marker position at or after each row's own, per key (a forward as-of join)."""
    combined_df = union_all(
        df.select(*keys, position_col),
        markers_df.select(*keys, position_col, F.col(position_col).alias("_mark")),
    )
    positions_df = (
        combined_df.groupBy(*keys, position_col)
        .agg(F.min("_mark").alias("_mark"))
        .withColumn("_block", F.shiftright(position_col, block_bits))
    )
    later_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_blocks_df = (
        positions_df.groupBy(*keys, "_block")
        .agg(F.min("_mark").alias("_mark"))
        .select(
            *keys, "_block", F.min("_mark").over(later_blocks_window).alias("_beyond")
        )
    )
    in_block_window = Window.partitionBy(*keys, "_block").orderBy(F.desc(position_col))
    in_block_df = positions_df.withColumn(
        "_inside", F.min("_mark").over(in_block_window)
    )
    next_markers_df = null_safe_join(
        in_block_df, later_blocks_df, [*keys, "_block"], "left"
    ).select(*keys, position_col, F.coalesce("_inside", "_beyond").alias(output_col))
    return null_safe_join(df, next_markers_df, [*keys, position_col], "left")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Compute nearest-rank percentiles of `value_col` per group, with one column for each entry in `percentiles`.

    With n values in ascending order, percentile p is the value at position ceil(p * n / 100). Nulls are ignored, and
    groups with only nulls are omitted.
    """
    value_counts_df = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_block", F.shiftright(value_col, block_bits))
    )
    group_window = Window.partitionBy(*keys)
    block_offsets_df = (
        value_counts_df.groupBy(*keys, "_block")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *keys,
            "_block",
            (
                F.sum("_rows").over(group_window.orderBy("_block")) - F.col("_rows")
            ).alias("_before"),
            F.sum("_rows").over(group_window).alias("_all"),
        )
    )
    in_block_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    ranked_df = null_safe_join(
        value_counts_df.withColumn("_inside", F.sum("_rows").over(in_block_window)),
        block_offsets_df,
        [*keys, "_block"],
    )
    scaled_rank = (F.col("_before") + F.col("_inside")) * 100
    return ranked_df.groupBy(*keys).agg(
        *(
            F.min(F.when(scaled_rank >= F.col("_all") * p, F.col(value_col))).alias(
                name
            )
            for name, p in percentiles.items()
        )
    )
