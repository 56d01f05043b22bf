"""Register stored tables in the session catalog so that they can be queried with SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.schemas import Schema, to_ddl
from airtally.storage import filesystem


def register_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: Schema,
    partition_by: Sequence[str],
) -> DataFrame:
    """Create an external table at `location` if it does not exist, add any missing partitions, and return it."""
    filesystem.create_directory(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION :location",
        args={"name": name, "location": location},
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        args={"name": name, "location": location},
    )
