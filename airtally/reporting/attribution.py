"""Attribution of client sales to aired ads. Promo codes are the only link between the two."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.dates import explode_date_range
from airtally.functions.facts import is_ad
from airtally.functions.measures import safe_divide, total
from airtally.functions.text import clean_key, is_non_empty, is_valid_code
from airtally.operators.components import connected_components
from airtally.operators.joins import null_safe_join, with_group_aggregates
from airtally.operators.rows import first_matching_label, rollup

# Shows and codes are nodes of one bipartite graph. The prefixes prevent id collisions and sort shows before codes.
_SHOW_NODE_PREFIX = "1"
_CODE_NODE_PREFIX = "2"


def aggregate_ads_and_sales(gold: DataFrame) -> DataFrame:
    """Aggregate ad delivery and all clients' sales per day and code. A single aggregation avoids join fan-out."""
    coverage = first_matching_label(
        {"ads_only": F.bool_and(is_ad()), "both": F.bool_or(is_ad())},
        otherwise="sales_only",
    )
    daily_totals = (
        gold.filter(is_valid_code("discount_code"))
        .groupBy("fact_date", "discount_code")
        .agg(
            coverage.alias("coverage"),
            total("impressions", where=is_ad()).alias("impressions"),
            total("revenue", where=is_ad()).alias("ad_revenue"),
            total("order_count", where=is_ad()).alias("ad_orders"),
            total("revenue", where=~is_ad()).alias("sales_revenue"),
            total("order_count", where=~is_ad()).alias("sales_orders"),
        )
    )
    return daily_totals.withColumn(
        "sales_per_thousand", safe_divide(F.col("sales_revenue") * 1000, "impressions")
    )


def attribute_sales_to_shows(gold: DataFrame, window_days: int = 7) -> DataFrame:
    """Attribute each sale to the shows that aired its code in the trailing window, weighted by impressions.

    Sales with no airing in the window get a null `show_key`. Individual sales are never joined to airings: they become
    a per-impression value, which is exploded over the window's dates and multiplied by each show's impressions.
    """
    join_keys = ["discount_code", "fact_date"]
    measures = ["attributed_revenue", "attributed_orders"]
    aired_ads = gold.filter(
        is_ad() & (F.col("impressions") > 0) & is_valid_code("discount_code")
    )
    ads_with_show = aired_ads.withColumn("show_key", clean_key("show_name")).filter(
        is_non_empty("show_key")
    )
    airings = rollup(ads_with_show, [*join_keys, "show_key"], ["impressions"])

    window_dates = explode_date_range(
        "fact_date", F.date_add("fact_date", window_days - 1)
    )
    daily_impressions = rollup(ads_with_show, join_keys, ["impressions"])
    window_impressions = rollup(
        daily_impressions.withColumn("fact_date", window_dates),
        join_keys,
        ["impressions"],
    )
    sales = (
        gold.filter(~is_ad())
        .groupBy("client_id", *join_keys)
        .agg(
            total("revenue").alias("attributed_revenue"),
            total("order_count").alias("attributed_orders"),
        )
    )
    sales_with_impressions = null_safe_join(
        sales, window_impressions, join_keys, "left"
    )

    # A sale with no impressions in its window keeps its full value and gets a null date, which matches no airing.
    window_start = F.when(
        F.isnotnull("impressions"), F.date_sub("fact_date", window_days - 1)
    )
    exploded_sales = sales_with_impressions.select(
        "client_id",
        "discount_code",
        F.explode_outer(F.sequence(window_start, "fact_date")).alias("fact_date"),
        *(
            (F.col(name) / F.coalesce("impressions", F.lit(1.0))).alias(name)
            for name in measures
        ),
    )
    per_impression = rollup(exploded_sales, ["client_id", *join_keys], measures)
    joined = null_safe_join(per_impression, airings, join_keys, "left")
    attributed = joined.filter(F.isnotnull("show_key") | F.isnull("fact_date")).fillna(
        {"impressions": 1.0}
    )
    return rollup(attributed, ["client_id", "show_key"], measures, weight="impressions")


def find_code_families(lookups: DataFrame) -> DataFrame:
    """Return each show with its family: its connected component in the graph of show-to-code lookup rows."""
    edges = (
        lookups.select(
            clean_key("show_name").alias("show_key"), clean_key("code").alias("code")
        )
        .filter(is_non_empty("show_key") & is_non_empty("code"))
        .distinct()
        .withColumns(
            {
                "node": F.concat(F.lit(_SHOW_NODE_PREFIX), "show_key"),
                "code": F.concat(F.lit(_CODE_NODE_PREFIX), "code"),
            }
        )
    )
    components = with_group_aggregates(
        connected_components(edges, "node", "code"),
        ["root"],
        family_shows=F.count_if(F.col("node").startswith(_SHOW_NODE_PREFIX)),
        family_codes=F.count_if(F.col("node").startswith(_CODE_NODE_PREFIX)),
    )
    shows = edges.groupBy("node", "show_key").agg(F.count("*").alias("own_codes"))
    family_key = F.substr("root", F.lit(len(_SHOW_NODE_PREFIX) + 1)).alias("family_key")
    return null_safe_join(shows, components, ["node"]).select(
        "show_key", family_key, "family_shows", "family_codes", "own_codes"
    )
