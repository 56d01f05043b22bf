"""Landing zone sources that list and read batches for ingestion."""

from collections.abc import Callable, Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.feeds import TRANSFORMS, get_transform
from airtally.feeds.runs import make_run_number
from airtally.feeds.transform import Inputs, Transform
from airtally.functions.object_keys import extract_client_id, extract_folder
from airtally.intake.batches import BATCH_KEY, delivery_order
from airtally.operators.joins import null_safe_join
from airtally.operators.rows import conform_to_schema, first_matching_label
from airtally.schemas import LANDING_FILES
from airtally.sources.csv_files import CsvFiles
from airtally.sources.manifest import (
    FILE_VERSION,
    MANIFEST,
    is_bookkeeping,
    list_files,
    list_folders,
)
from airtally.specs import FeedSpecs
from airtally.storage.filesystem import exists, get_qualified_uri
from airtally.storage.parquet_table import ParquetTable
from airtally.storage.scratch import new_scratch_path, materialize_to_parquet

UNREADABLE_FILE = "unreadable_file"
CHANGED_FILE = "changed_file"

FAULT_SCHEMA = {
    "client_id": "string",
    "batch_id": "bigint",
    "kind": "string",
    "subject": "string",
    "detail": "string",
}

# Stride between batch numbers within the same second. The low bits hold a hash that disambiguates separate listings.
_NUMBER_GAP = 1 << 11


class Delivery(NamedTuple):
    """Inputs of planned runs: each client's raw rows, and a `FAULT_SCHEMA` row for each file that blocks its batch.

    `files` holds the inspected input files when the source is CSV.
    """

    feed: Callable[[str], Inputs]
    faults: DataFrame
    files: DataFrame | None = None


class LandingZone(Protocol):
    """A source of delivered files and their rows. `Tables` is backed by Parquet; `CsvLandingZone` reads raw CSV files."""

    specs: FeedSpecs

    def files(self, object_keys: DataFrame | None = None) -> DataFrame:
        """List files in the `landing_files` schema, optionally only for batches that contain one of `object_keys`."""

    def numbered(self, batches: DataFrame) -> DataFrame:
        """Return the validated batches with the `batch_id` that determines their run order."""

    def open(self, runs: DataFrame) -> Delivery:
        """Prepare the inputs of the planned runs for reading."""


class CsvLandingZone:
    """A landing zone of client uploads laid out as `raw/<client>/<batch>/<file>.csv`. Each folder is one batch.

    If `manifest_path` is set (it must be exclusive to this zone), hashes are cached there and planning reads only new
    file versions. No file is excluded by name unless `skip_bookkeeping` is set, which skips Hadoop marker and checksum
    files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        specs: FeedSpecs,
        manifest_path: str | None = None,
        transforms: Mapping[str, Transform] = TRANSFORMS,
        skip_bookkeeping: bool = False,
    ):
        if not exists(spark, str(root)):
            raise ValueError(f"There is no landing zone at {root}")
        self.spark = spark
        self.root = get_qualified_uri(spark, str(root)).rstrip("/")
        self.specs = specs
        self.transforms = transforms
        self._skip_bookkeeping = skip_bookkeeping
        self._manifest = ParquetTable(
            spark, manifest_path or new_scratch_path(spark, "manifest"), MANIFEST
        )

    def files(self, object_keys: DataFrame | None = None) -> DataFrame:
        """List and hash the files. `batch_id` is a hash of the folder until `numbered` assigns the final id."""
        if object_keys is None:
            return self._recorded(
                list_files(
                    self.spark, self.root, known=self._manifest.read(), bookkeeping=True
                )
            )
        routed_keys = object_keys.filter(
            F.isnotnull(extract_client_id("object_key", self.specs))
        )
        return self.files_in(
            routed_keys.select(extract_folder("object_key").alias("folder"))
        )

    def files_in(self, folders: DataFrame) -> DataFrame:
        """List and hash the files in each `folder`. Names are untrusted, so any that allow path traversal are ignored."""
        safe_folders = folders.filter(~F.col("folder").rlike(r"(\A|/)\.{0,2}/|\x00"))
        return self._recorded(
            list_folders(safe_folders, self.root, self._manifest.read())
        )

    def numbered(self, batches: DataFrame) -> DataFrame:
        """Assign batch ids ordered by latest input time (in seconds), then folder. A corrected batch gets a higher id."""
        delivered_at, folder = delivery_order()
        same_second_window = Window.partitionBy(
            "client_id", F.coalesce(F.unix_seconds(delivered_at), "batch_id")
        )
        row_num = (
            F.row_number()
            .over(same_second_window.orderBy(delivered_at, folder))
            .cast("bigint")
        )
        run_number = make_run_number(
            delivered_at, row_num * _NUMBER_GAP + F.pmod("batch_id", _NUMBER_GAP)
        )
        return batches.withColumn("batch_id", run_number)

    def open(self, runs: DataFrame) -> Delivery:
        """Inspect only the planned inputs, reporting a fault for any that is unreadable or whose hash has changed."""
        source = CsvFiles(
            runs.select(*BATCH_KEY, F.inline("inputs")).withColumnRenamed(
                "source_object", "file_path"
            )
        )
        has_changed = F.col("content_md5") != F.col("content_hash")
        fault_kind = first_matching_label(
            {UNREADABLE_FILE: F.isnotnull("error"), CHANGED_FILE: has_changed}
        )
        fault_detail = F.coalesce(
            "error", F.concat(F.lit("was planned with the hash "), "content_hash")
        )
        files = source.files.withColumns(
            {"kind": fault_kind, "subject": F.col("file_path"), "detail": fault_detail}
        )

        def read_feed(client_id: str) -> Inputs:
            valid_files = files.filter(
                F.isnull("kind") & (F.col("client_id") == client_id)
            )
            layouts = get_transform(self.specs[client_id], self.transforms).layouts
            return {
                file_type: source.stored_rows(
                    layout,
                    valid_files.filter(F.col("file_type") == file_type),
                    ["batch_id"],
                )
                for file_type, layout in layouts.items()
            }

        return Delivery(
            read_feed,
            files.filter(F.isnotnull("kind")).select(*FAULT_SCHEMA),
            source.files,
        )

    def key_of(self, uri_col: str) -> Column:
        """Extract the object key, relative to the landing zone root, from a URI column."""
        return F.substr(uri_col, F.lit(len(f"{self.root}/") + 1))

    def _recorded(self, listing: DataFrame) -> DataFrame:
        listed_files = materialize_to_parquet(
            listing.filter(~is_bookkeeping()) if self._skip_bookkeeping else listing
        )
        self._manifest.append(
            null_safe_join(
                listed_files, self._manifest.read(), FILE_VERSION, "left_anti"
            )
        )
        renamed = listed_files.withColumnsRenamed(
            {"file_path": "object_key", "file_hash": "etag"}
        )
        return conform_to_schema(
            renamed.withColumn("batch_id", F.xxhash64("folder")),
            LANDING_FILES,
            {"bucket_name": self.root},
        )
