"""Optional validation of sales against their batch's CRM export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.fields import find_field_position, header_names
from airtally.functions.text import clean_key
from airtally.operators.joins import with_match_count
from airtally.operators.rows import filter_without_pushdown

CRM_FILE_TYPE = "salesforce"


def with_crm_match_count(
    df: DataFrame,
    crm_df: DataFrame | None,
    join_key: str,
    key_headers: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Add `crm_copies`, the number of CRM rows in the same batch that match on `join_key`.

    A batch is validated only if its export has one of `key_headers`; otherwise every row gets a count of 1. With
    `distinct`, CRM keys are deduplicated first, so the count is at most 1.
    """
    if crm_df is None:
        return df.withColumn("crm_copies", F.lit(1).cast("bigint"))
    key_position_df = crm_df.withColumn("names", header_names()).withColumn(
        "key_at", find_field_position("names", key_headers)
    )
    crm_keys_df = filter_without_pushdown(
        key_position_df, F.isnotnull("key_at")
    ).select("batch_id", clean_key(F.try_element_at("cells", "key_at")).alias(join_key))
    matched_df = with_match_count(
        df,
        crm_keys_df.distinct() if distinct else crm_keys_df,
        ["batch_id", join_key],
        "crm_copies",
    )
    counts_df = with_match_count(matched_df, crm_keys_df, ["batch_id"], "crm_rows")
    copies = F.when(F.col("crm_rows") > 0, F.col("crm_copies")).otherwise(1)
    return counts_df.withColumn("crm_copies", copies).drop("crm_rows")
