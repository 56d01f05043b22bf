"""Deterministic sampling that is independent of row order, partitioning and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.text import ColumnOrName
from airtally.operators.joins import null_safe_join


def exponential_draw(*cols: ColumnOrName) -> Column:
    """Return a positive, exponentially distributed value with mean 1, derived deterministically from `cols`."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)
    return -F.ln(uniform)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, count_col: str, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows per group without replacement, adding `sample_no` and `population_rows`.

    Each input row represents `count_col` identical rows. Every row gets a random sort key, and the rows with the
    smallest keys are selected. Among n identical rows only the `sample_size` smallest keys can be selected, so those
    order statistics are generated directly: the gap between consecutive keys is an exponential draw divided by the
    number of keys remaining.
    """
    value_cols = [name for name in df.columns if name != count_col]
    population_df = df.groupBy(*value_cols).agg(F.sum(count_col).alias("_equal"))
    totals_df = population_df.groupBy(*keys).agg(
        F.sum("_equal").alias("population_rows")
    )

    def add_gap(sort_key: Column, rank: Column) -> Column:
        return sort_key + exponential_draw("_identity", rank) / (
            F.col("_equal") - rank + 1
        )

    candidates_df = (
        population_df.withColumn(
            "_identity", F.xxhash64(F.lit(seed), F.to_json(F.struct(*value_cols)))
        )
        .withColumn(
            "_rank",
            F.explode(F.sequence(F.lit(1), F.least("_equal", F.lit(sample_size)))),
        )
        .withColumn(
            "_ticket", F.aggregate(F.sequence(F.lit(1), "_rank"), F.lit(0.0), add_gap)
        )
    )
    # Spark applies this window limit in each task before the shuffle, so no task receives all of a group's candidates.
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy("_ticket", *value_cols)
    )
    sampled_df = candidates_df.select(
        *value_cols, row_number.alias("sample_no")
    ).filter(F.col("sample_no") <= sample_size)
    return null_safe_join(sampled_df, totals_df, keys)
