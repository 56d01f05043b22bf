"""Row-level feed audits: rejected rows, dropped rows, duplicates and join fan-out."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.feeds import TRANSFORMS, alpha, beta
from airtally.feeds.transform import Inputs, Transform
from airtally.functions.measures import total
from airtally.functions.text import join_with_pipes, clean_key, is_non_empty
from airtally.operators.fuzzy import find_nearest_names
from airtally.operators.joins import null_safe_join, with_match_count
from airtally.operators.rows import filter_without_pushdown, union_all
from airtally.operators.sampling import sample_per_group
from airtally.storage.scratch import checkpoint_eagerly


def _validate_feeds(
    feeds: Mapping[str, Inputs], transforms: Mapping[str, Transform], *columns: str
) -> DataFrame:
    client_dfs = (
        transforms[client_id]
        .screen(inputs)
        .select(F.lit(client_id).alias("client_id"), "batch_id", *columns)
        for client_id, inputs in feeds.items()
    )
    return union_all(*client_dfs)


def reconcile_row_counts(
    feeds: Mapping[str, Inputs], transforms: Mapping[str, Transform] = TRANSFORMS
) -> DataFrame:
    """Count the accepted, rejected and dropped input rows per batch, plus the extra copies from join fan-out."""
    is_accepted = F.isnull("reason") & (F.col("copies") > 0)
    return (
        _validate_feeds(feeds, transforms, "reason", "copies")
        .groupBy("client_id", "batch_id")
        .agg(
            F.count("*").alias("input_rows"),
            F.count_if(is_accepted).alias("accepted_rows"),
            F.count("reason").alias("rejected_rows"),
            F.count_if(F.col("copies") == 0).alias("lost_rows"),
            total(F.col("copies") - 1, where=is_accepted).alias("extra_copies"),
        )
    )


def measure_lookup_fanout(
    feeds: Mapping[str, Inputs], transforms: Mapping[str, Transform] = TRANSFORMS
) -> DataFrame:
    """Measure the revenue overcounted because of duplicate lookup keys, per batch and `lookup_key`."""
    validated_df = _validate_feeds(
        feeds, transforms, "lookup_key", "revenue", "reason", "copies"
    )
    return (
        filter_without_pushdown(
            validated_df, F.isnull("reason") & (F.col("copies") > 1)
        )
        .groupBy("client_id", "batch_id", "lookup_key")
        .agg(
            F.count("*").alias("input_rows"),
            F.sum("copies").alias("counted_rows"),
            F.sum("revenue").alias("input_revenue"),
            F.sum(F.col("revenue") * (F.col("copies") - 1)).alias("excess_revenue"),
        )
    )


def find_dropped_sales(beta_inputs: Inputs) -> DataFrame:
    """Return the beta sales that are neither loaded nor quarantined, each with its `cause`."""
    dropped_df = filter_without_pushdown(beta.screen(beta_inputs), F.col("copies") == 0)
    return dropped_df.select(
        "batch_id",
        "cause",
        "sale_date",
        "show_name",
        "promo_code",
        "sales_amount",
        "order_count",
    )


def find_unknown_codes(alpha_inputs: Inputs) -> DataFrame:
    """Summarize, per code, the otherwise valid alpha orders whose code is missing from their batch's code list.

    `listed_elsewhere` suggests an incomplete code list rather than a typo.
    """
    orders_df = alpha_inputs["orders"]
    codes_df = alpha_inputs["codes"]
    daily_totals_df = alpha.aggregate_daily_totals(orders_df).filter(
        is_non_empty("discount_code")
    )
    unknown_codes_df = (
        null_safe_join(
            daily_totals_df,
            alpha.get_allowed_codes(codes_df),
            alpha.BATCH_CODE_KEY,
            "left_anti",
        )
        .groupBy("discount_code")
        .agg(
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("batch_id").alias("batch_count"),
            F.min("fact_date").alias("first_date"),
            F.max("fact_date").alias("last_date"),
        )
    )
    match_counts_df = with_match_count(
        unknown_codes_df,
        alpha.get_allowed_codes_for_order_batches(alpha_inputs),
        ["discount_code"],
        "listings",
    )
    return match_counts_df.withColumn("listed_elsewhere", F.col("listings") > 0).drop(
        "listings"
    )


def find_duplicate_orders(orders_df: DataFrame) -> DataFrame:
    """Return duplicate order IDs, with the number of distinct code, date and amount combinations as `variants`."""
    orders_with_id_df = orders_df.withColumn("order_id", F.trim("order_id")).filter(
        is_non_empty("order_id")
    )
    duplicate_ids_df = (
        orders_with_id_df.groupBy("order_id").count().filter(F.col("count") > 1)
    )
    # Most IDs are unique, so drop them before parsing. Pre-aggregating identical rows spreads a hot ID across tasks.
    row_counts_df = (
        null_safe_join(orders_with_id_df, duplicate_ids_df, ["order_id"], "left_semi")
        .groupBy("order_id", "batch_id", "code", "order_date", "subtotal_price")
        .count()
    )
    grouped_by_order = alpha.parse(row_counts_df).groupBy("order_id")
    return grouped_by_order.agg(
        F.sum("count").alias("copies"),
        F.count_distinct("batch_id").alias("batch_count"),
        (F.sum("count") - F.count_distinct("batch_id")).alias("same_batch_repeats"),
        F.count_distinct(F.struct("discount_code", "fact_date", "revenue")).alias(
            "variants"
        ),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )


def suggest_show_matches(sales_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Return each show missing from its batch's lookup, with the closest listed show within edit distance 2, if any."""

    def select_show_keys(df: DataFrame, is_listed: bool) -> DataFrame:
        return df.select(
            "batch_id",
            clean_key("show_name").alias("show_key"),
            F.lit(is_listed).alias("is_listed"),
        )

    batch_show_key = ["batch_id", "show_key"]
    shows_df = checkpoint_eagerly(
        union_all(select_show_keys(sales_df, False), select_show_keys(lookups_df, True))
        .filter(is_non_empty("show_key"))
        .groupBy(*batch_show_key)
        .agg(F.count("*").alias("row_count"), F.bool_or("is_listed").alias("is_listed"))
    )
    unmatched_df = shows_df.filter(~F.col("is_listed")).drop("is_listed")
    nearest_df = find_nearest_names(
        unmatched_df, shows_df.filter("is_listed"), ["batch_id"], "show_key"
    )
    suggestions_df = null_safe_join(unmatched_df, nearest_df, batch_show_key, "left")
    return suggestions_df.withColumnsRenamed(
        {"nearest": "suggested_show", "distance": "edit_distance"}
    )


def sample_rejected_rows(
    feeds: Mapping[str, Inputs],
    size: int = 100,
    seed: int = 0,
    transforms: Mapping[str, Transform] = TRANSFORMS,
) -> DataFrame:
    """Return a reproducible random sample of `size` rejected rows per reason, with their cells pipe-delimited."""
    client_dfs = []
    for client_id, inputs in feeds.items():
        transform = transforms[client_id]
        has_fixed_columns = transform.layouts[transform.main_type] is not None
        cell_text = join_with_pipes(
            F.array(*transform.cell_columns(inputs)) if has_fixed_columns else "cells"
        )
        rejects_df = transform.counted_rejects(inputs)
        client_dfs.append(
            rejects_df.select(
                "reason", "batch_id", cell_text.alias("cell_text"), "copies"
            )
        )
    sample_df = sample_per_group(
        union_all(*client_dfs), ["reason"], size, "copies", seed
    )
    return sample_df.select(
        "reason", "sample_no", "population_rows", "batch_id", "cell_text"
    )
