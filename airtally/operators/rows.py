"""DataFrame helpers for schema enforcement, validation, unions and aggregation."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.text import ColumnOrName
from airtally.schemas import Schema

_COPIES_PER_ARRAY = 4_096


def conform_to_schema(
    df: DataFrame, schema: Schema, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast exactly the columns of `schema`, in order. Missing columns get their default, or null."""
    existing_cols = set(df.columns)
    default_cols = {
        name: F.lit(value)
        for name, value in (defaults or {}).items()
        if name not in existing_cols
    }
    source_exprs = {
        name: f"`{name}`" if name in existing_cols or name in default_cols else "NULL"
        for name in schema
    }
    cast_exprs = [
        f"try_cast({source_exprs[name]} AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    ]
    return (df.withColumns(default_cols) if default_cols else df).selectExpr(
        *cast_exprs
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into `num_splits` similarly sized ranges of a non-null integer column. Equal values stay together."""
    if num_splits <= 1:
        return [df] * num_splits
    value = F.col(column)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return [df] * num_splits
    # Percentiles are computed as doubles, so subtract the minimum to avoid losing precision on large values.
    quantiles = [i / num_splits for i in range(1, num_splits)]
    offsets = df.agg(
        F.percentile_approx(value.cast("decimal(20, 0)") - min_value, quantiles)
    ).first()[0]
    bounds = [min(min_value + int(offset), max_value) for offset in offsets]
    inner_ranges = ((value > low) & (value <= high) for low, high in pairwise(bounds))
    return [
        df.filter(condition)
        for condition in (value <= bounds[0], *inner_ranges, value > bounds[-1])
    ]


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Validation checks use this to assign one reason per row."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in cases.items()),
        F.lit(otherwise),
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply `df.where(condition)` without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a filter below the projection that parses its columns, so every cell is parsed twice. Generators are
    not pushed down, and one that emits a row only when the condition is true is equivalent to the filter.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def repeat_rows(df: DataFrame, count_col: str, number: str | None = None) -> DataFrame:
    """Repeat each row `count_col` times (must be at least 1), optionally numbering the copies in column `number`.

    Copies are generated in bounded chunks that are rebalanced first, so no single task generates all copies of a row.
    """
    remaining = F.explode(F.sequence(count_col, F.lit(1), F.lit(-_COPIES_PER_ARRAY)))
    chunks_df = df.withColumn("_remaining", remaining).hint("rebalance")
    chunk_start = F.greatest(F.col("_remaining") - _COPIES_PER_ARRAY + 1, F.lit(1))
    copies_df = chunks_df.withColumn(
        "_copy", F.explode(F.sequence(chunk_start, "_remaining"))
    ).drop("_remaining", count_col)
    return (
        copies_df.withColumnRenamed("_copy", number)
        if number
        else copies_df.drop("_copy")
    )


def rollup(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    sum_cols: Sequence[str],
    label_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Group by `keys`, summing `sum_cols` and taking the bytewise maximum of each of `label_cols`.

    A sum over only nulls is null. If `weight` is given, values are multiplied by that column before summing.
    """
    sum_exprs = [
        F.sum(F.col(name) * F.col(weight) if weight else name).alias(name)
        for name in sum_cols
    ]
    return df.groupBy(*keys).agg(
        *sum_exprs, *(F.max(name).alias(name) for name in label_cols)
    )


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row of each group in ascending `order_by` order, optionally with the group size as `count_as`.

    Uses an aggregate rather than a window, so partial aggregation reduces skewed groups before the shuffle.
    """
    return _select_one_per_group(
        df, keys, lambda values: F.min_by(values, F.struct(*order_by)), count_as
    )


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Like `first_per_group`, but return the last row of each group."""
    return _select_one_per_group(
        df, keys, lambda values: F.max_by(values, F.struct(*order_by)), count_as
    )


def _select_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*keys).agg(
        agg_fn(values).alias("_picked"), F.count("*").alias("_size")
    )
    return aggregated_df.select(
        *keys, "_picked.*", *([F.col("_size").alias(count_as)] if count_as else [])
    )
