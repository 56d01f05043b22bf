"""Tests for reading CSV files and listing folders. All files are synthetic."""

import gzip
import hashlib
import os

import pytest
from airtally.sources.landing_zone import CsvLandingZone
from tests.building import table, write_files
from tests.comparing import assert_same_rows

CSV_FRAGMENTS = ['"', '""', '"a"', '"\n"', *",,\n\r a\\é", "\r\n"]


def test_listing_is_limited_to_parent_folders_of_keys_within_landing_zone(
    spark, tmp_path, specs
):
    names = [
        "raw/alpha/b1/orders.csv",
        "raw/alpha/b1/codes.csv",
        "raw/alpha/b1/old/orders.csv",
        "raw/alpha/b2/orders.csv",
    ]
    write_files(
        tmp_path, {"outside/orders.csv": "x", **{f"zone/{name}": "x" for name in names}}
    )
    keys = [
        (names[0],),
        ("raw/alpha/gone/orders.csv",),
        ("raw/alpha/../../../outside/orders.csv",),
    ]
    files_df = CsvLandingZone(spark, tmp_path / "zone", specs).files(
        table(spark, "object_key string", keys)
    )
    assert_same_rows(files_df.select("object_key"), [(name,) for name in names[:2]])


def test_file_is_reread_only_when_size_or_mtime_changes(spark, tmp_path, specs):
    def write_and_get_metadata(text, mtime):
        for path in write_files(
            tmp_path / "zone", {"raw/alpha/b1/orders.csv": text}
        ).values():
            os.utime(path, (mtime, mtime))
        zone = CsvLandingZone(
            spark, tmp_path / "zone", specs, str(tmp_path / "manifest")
        )
        return zone.files().select("etag", "first_line").collect()

    initial_metadata = write_and_get_metadata("one", 100)
    assert (
        write_and_get_metadata("two", 100)
        == initial_metadata
        == [(hashlib.md5(b"one").hexdigest(), "one")]
    )
    assert write_and_get_metadata("two", 200) == [
        (hashlib.md5(b"two").hexdigest(), "two")
    ]
