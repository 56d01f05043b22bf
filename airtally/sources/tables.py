"""Input tables stored as Parquet under one directory and read with explicit schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally import schemas
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import empty_dataframe
from airtally.sources.landing_zone import FAULT_SCHEMA, Delivery
from airtally.specs import FeedSpecs

TABLE_SCHEMAS = {
    "alpha_orders": schemas.ALPHA_ORDERS,
    "beta_sales": schemas.BETA_SALES,
    "gamma_sales": schemas.GAMMA_SALES,
    "ad_rows": schemas.ROWS_WITH_HEADERS,
    "code_lookups": schemas.CODE_LOOKUPS,
    "crm_rows": schemas.ROWS_WITH_HEADERS,
    "feed_configs": schemas.FEED_CONFIGS,
    "landing_files": schemas.LANDING_FILES,
    "notifications": schemas.NOTIFICATIONS,
    "ledger_entries": schemas.LEDGER_ENTRIES,
    "gold_facts": schemas.GOLD_FACTS,
    "staged_facts": schemas.STAGED_FACTS,
}

# Maps client id -> file type -> table name. Each client's main input comes first.
FEED_TABLES = {
    "alpha": {"orders": "alpha_orders", "codes": "code_lookups"},
    "beta": {
        "sales": "beta_sales",
        "shows_and_codes": "code_lookups",
        "salesforce": "crm_rows",
    },
    "gamma": {"sales": "gamma_sales", "salesforce": "crm_rows"},
    schemas.AD_CLIENT: {"adscribe": "ad_rows"},
}


class Tables:
    """Reader for input tables stored as `<folder>/<name>.parquet`, each a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    @cached_property
    def specs(self) -> FeedSpecs:
        return FeedSpecs.from_table(self["feed_configs"])

    def files(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the landing zone listing, optionally limited to batches containing an `object_key` in `keys_df`."""
        files = self["landing_files"]
        if keys_df is None:
            return files
        matched_files = null_safe_join(
            files, keys_df.select("object_key").distinct(), ["object_key"], "left_semi"
        )
        return null_safe_join(
            files,
            matched_files.select("batch_id").distinct(),
            ["batch_id"],
            "left_semi",
        )

    def numbered(self, batches: DataFrame) -> DataFrame:
        """Return `batches` unchanged, since the input tables already assign batch ids in delivery order."""
        return batches

    def open(self, runs: DataFrame) -> Delivery:
        """Return the input rows for the planned runs. They are already in tables, so there are no file errors."""

        def read_client_feed(client_id: str) -> dict[str, DataFrame]:
            return self.feed(client_id, runs.filter(F.col("client_id") == client_id))

        return Delivery(read_client_feed, empty_dataframe(self.spark, FAULT_SCHEMA))

    def feed(
        self, client_id: str, runs: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return a client's raw rows by file type, optionally filtered to the `batch_id` values in `runs`."""
        inputs = {
            file_type: self[name] for file_type, name in FEED_TABLES[client_id].items()
        }
        if runs is None:
            return inputs
        # The range predicate is pushed down to the scans, which then skip the files of older and newer batches.
        in_range = F.col("batch_id").between(
            *runs.agg(F.min("batch_id"), F.max("batch_id")).first()
        )
        batch_ids = runs.select("batch_id")
        return {
            file_type: df.filter(in_range).join(batch_ids, "batch_id", "left_semi")
            for file_type, df in inputs.items()
        }

    def feeds(self, *client_ids: str) -> dict[str, dict[str, DataFrame]]:
        """Return the `feed` of each given client, or of all clients if none are given."""
        return {
            client_id: self.feed(client_id) for client_id in client_ids or FEED_TABLES
        }

    def main_input(self, client_id: str) -> str:
        """Return the path of the table that holds a client's sales or ad rows."""
        return self.path(next(iter(FEED_TABLES[client_id].values())))


def read_stream(
    spark: SparkSession, name: str, input_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read the named input table as a stream of the Parquet files that arrive anywhere under `input_dir`."""
    reader = spark.readStream.schema(schemas.to_ddl(TABLE_SCHEMAS[name])).option(
        "recursiveFileLookup", True
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(input_dir)
