"""Column names and Spark SQL types of every table that the library reads or writes."""

from collections.abc import Mapping

Schema = Mapping[str, str]

AD_CLIENT = "adscribe"
AD_TABLE = "fact_adscribe"
UPLOADS_TABLE = "fact_uploads"

FACT_KEY = ("fact_date", "client_id", "discount_code", "show_name")
SEGMENT_ORDERS = ("new_orders", "lapsed_orders", "active_orders")
MEASURES = ("revenue", "order_count", *SEGMENT_ORDERS, "impressions")
RATIOS = ("revenue_per_order", "revenue_per_impression", "impressions_per_order")

_DIMENSIONS = {
    "fact_date": "date",
    "client_id": "string",
    "discount_code": "string",
    "show_name": "string",
}
_LINEAGE = {"source_file": "string", "run_id": "string"}

FACT = {**_DIMENSIONS, **dict.fromkeys(MEASURES + RATIOS, "double"), **_LINEAGE}
FACT_WITHOUT_RATIOS = {
    name: dtype for name, dtype in FACT.items() if name not in RATIOS
}

# run_no orders a client's runs: when two runs contain the same fact key, the higher run_no takes precedence.
RUN_FACT = {**FACT, "run_no": "bigint"}

# load_id identifies the micro-batch that inserted a row, so that a replayed micro-batch can find its own rows.
GOLD = {**RUN_FACT, "loaded_at": "timestamp", "load_id": "string"}

# Maximum length of each gold column, in UTF-8 bytes.
GOLD_WIDTHS = {
    "client_id": 64,
    "discount_code": 256,
    "show_name": 512,
    "source_file": 1024,
    "run_id": 128,
}

QUARANTINE = dict.fromkeys(
    ("client_id", "source_file", "reason", "raw_payload", "run_id"), "string"
)

NOTICE = dict.fromkeys(("kind", "client_id", "subject", "detail"), "string")


def _raw_feed_schema(*col_names: str) -> Schema:
    return {"batch_id": "bigint", **dict.fromkeys(col_names, "string")}


ALPHA_ORDERS = _raw_feed_schema(
    "order_id", "code", "order_date", "subtotal_price", "note"
)
BETA_SALES = _raw_feed_schema(
    "sale_date",
    "show_name",
    "promo_code",
    "sales_amount",
    "order_count",
    "new_sales",
    "lapsed_sales",
    "active_sales",
)
GAMMA_SALES = _raw_feed_schema(
    "id", "sale_date", "value_eur", "item_id", "units", "code"
)
CODE_LOOKUPS = _raw_feed_schema("show_name", "code")

# For feeds with schema drift: each row includes the header of its source file.
ROWS_WITH_HEADERS = {
    "batch_id": "bigint",
    "headers": "array<string>",
    "cells": "array<string>",
}

FEED_CONFIGS = {
    "client_id": "string",
    "key_prefix": "string",
    "required_patterns": "array<string>",
    "optional_patterns": "array<string>",
    "required_columns": "array<struct<file_type: string, column_names: array<string>>>",
    "strategy": "string",
}

LANDING_FILES = {
    "object_key": "string",
    "batch_id": "bigint",
    "bucket_name": "string",
    "size_bytes": "bigint",
    "modified_at": "timestamp",
    "etag": "string",
    "first_line": "string",
}

NOTIFICATIONS = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "payload": "string",
}

LEDGER_ENTRIES = {
    "entry_no": "bigint",
    "client_id": "string",
    "file_type": "string",
    "content_hash": "string",
    "run_status": "string",
    "source_object": "string",
    "run_id": "string",
    "processed_with": "string",
    "updated_at": "timestamp",
}
LEDGER = {
    **LEDGER_ENTRIES,
    "batch_id": "bigint",
    "fingerprint": "string",
    "trigger_hash": "string",
}

GOLD_FACTS = {**FACT_WITHOUT_RATIOS, "loaded_at": "timestamp"}
STAGED_FACTS = {"run_no": "bigint", **FACT_WITHOUT_RATIOS, "staged_at": "timestamp"}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for readers, `from_json` and CREATE TABLE."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
