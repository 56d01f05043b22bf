"""Helpers for building small test DataFrames and files."""

import csv
import io
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.feeds.transform import Layout

START = datetime(2024, 3, 15, 12, tzinfo=UTC)


def march_date(day: int) -> date:
    return date(2024, 3, day)


def timestamp_at_minute(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def make_arrow_table(
    schema: schemas.Schema | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from mappings or tuples. Omitted values are null."""
    struct = StructType.fromDDL(
        schema if isinstance(schema, str) else schemas.to_ddl(schema)
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(
    spark: SparkSession, schema: schemas.Schema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_csv_df(spark: SparkSession, csv_text: str, layout: Layout = None) -> DataFrame:
    """Parse CSV text into the input DataFrame that a transform expects, with `batch_id` 1."""
    headers, *records = csv.reader(io.StringIO(csv_text.strip("\n")))
    rows = [[cell or None for cell in record] for record in records]
    if layout is None:
        return table(
            spark, schemas.ROWS_WITH_HEADERS, [(1, headers, cells) for cells in rows]
        )
    schema = {"batch_id": "bigint", **dict.fromkeys(layout, "string")}
    return table(
        spark,
        schema,
        [(1, *map(dict(zip(headers, cells)).get, layout.values())) for cells in rows],
    )


def make_fact(
    day: int | date,
    code: str | None,
    revenue: float | None,
    run_no: int | None = None,
    **overrides,
) -> dict:
    """Build a fact row for client alpha. `day` is either a date or a day of March 2024."""
    return {
        "fact_date": march_date(day) if isinstance(day, int) else day,
        "client_id": "alpha",
        "discount_code": code,
        "revenue": revenue,
        "order_count": 1.0,
        "source_file": "orders.csv",
        "run_id": f"run-{run_no}",
        "run_no": run_no,
        **overrides,
    }


def facts(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, schemas.RUN_FACT, rows)


def make_notification(
    message_id: int, received_minute: float, *object_keys: str, etag: str = "h"
) -> dict:
    """Build a fake storage notification for `object_keys`, received `received_minute` minutes after `START`."""
    events = [
        {
            "eventSource": "aws:s3",
            "s3": {
                "bucket": {"name": "zone"},
                "object": {"key": key, "size": 1, "eTag": etag},
            },
        }
        for key in object_keys
    ]
    return {
        "message_id": message_id,
        "received_at": timestamp_at_minute(received_minute),
        "payload": json.dumps({"Records": events}),
    }


def write_files(root: Path, contents: Mapping[str, str]) -> dict[str, str]:
    """Write text files under `root` and return a mapping from relative path to full path."""
    for relative_path, text in contents.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(text.encode())
    return {relative_path: str(root / relative_path) for relative_path in contents}


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. Planning stalls if iterations multiply it without bound."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
