"""Write dirty and empty copies of the input tables for edge-case testing. All values below are synthetic."""

import json
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airtally.sources.tables import TABLE_SCHEMAS

LABELS = [
    *(
        None,
        "",
        " ",
        "n/a",
        "N/A",
        "\tx",
        "x\xa0",
        "ÄÖ ü",
        "a|b",
        "#1",
        "🎙 mic",
        "null",
    ),
    *('say "hi", \\', '"', "two\nlines", "two\r\nlines", "ends\r", "a\0b"),
]
DATES = [
    *(
        None,
        "",
        " ",
        "0000-01-01",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "2023-02-29",
        "02/29/2024",
    ),
    *(
        "2024-03-15 24:00:00",
        "2024-03-15 23:59:60",
        "2024-09-29 02:30:00",
        "2024-03-15\n",
        "\t2024-03-15",
    ),
    *(
        "2024/03/15 10:00:00",
        "31/04/2024",
        "12/12/2024",
        "２０２４-03-15",
        " 15/03/2024 10:00:00 ",
        "2024-03/15",
    ),
]
AMOUNTS = [
    *(
        None,
        "",
        " ",
        "-",
        ".",
        "-.",
        "5.",
        ".5",
        "-.5",
        "-0",
        "0,0",
        "1e3",
        "NaN",
        "Infinity",
        "--1",
        "1-2",
        "0x10",
    ),
    *(
        "1\xa0000,50",
        "1\x0b0,5",
        "1,5\n",
        "$-2",
        "- 3",
        "2,$5",
        "٣",
        "(4)",
        "( 4.50 )",
        "-1,250",
        "1.000.000,25",
        ",5",
    ),
]
HEADER_LISTS = [
    [" DATE ", "date", "Revenue", "revenue", "Show"],
    ["sale_date", "Date", " ID", "units", "a,b", ""],
    ["date"],
    [],
    ["\N{BYTE ORDER MARK}date", 'the "show"', "two\nlines"],
    ["\tdate", "showid", "omaha showname"],
]
FIRST_LINES = [
    None,
    "",
    ",",
    "\u2003Promo Code\xa0,",
    "é" * 8_190 + ",Promo Code",
    "Promo Code," + "é" * 9_000,
]
PARTNERS = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{'codes':'x'}",
    '{"codes":null}',
    '{"CODES":"x"}',
    "{} x",
    "{}}",
]

_FACT_EDGE_CASES = {
    "client_id": ["", "Beta", "adscribe ", "a/b=c", "delta", "alpha", "adscribe"],
    "fact_date": [
        date(2024, 2, 29),
        date(2024, 3, 16),
        date(2024, 4, 15),
        date(2023, 12, 31),
    ],
    "discount_code": LABELS,
    "show_name": LABELS,
    "revenue": [None, 0.0, -12.5, 1e7],
    "order_count": [0.0, -1.0, 0.5],
    "new_orders": [None, 0.0, -2.0],
    "impressions": [None, 0.0, -10.0, 7.0],
}
_HEADER_AND_CELL_EDGE_CASES = {
    "headers": HEADER_LISTS,
    "cells": [[], [None], [""], ["2024-03-20", *LABELS], DATES[::-1]],
}

_EDGE_CASES_BY_TABLE = {
    "alpha_orders": {
        "order_id": LABELS,
        "code": LABELS,
        "order_date": DATES,
        "subtotal_price": AMOUNTS,
        "note": LABELS,
    },
    "beta_sales": {
        "sale_date": DATES,
        **dict.fromkeys(("show_name", "promo_code"), LABELS),
        **dict.fromkeys(
            (
                "sales_amount",
                "order_count",
                "new_sales",
                "lapsed_sales",
                "active_sales",
            ),
            AMOUNTS,
        ),
    },
    "gamma_sales": {
        "sale_date": DATES,
        **dict.fromkeys(("id", "item_id", "code"), LABELS),
        **dict.fromkeys(("value_eur", "units"), AMOUNTS),
    },
    "ad_rows": _HEADER_AND_CELL_EDGE_CASES,
    "crm_rows": _HEADER_AND_CELL_EDGE_CASES,
    "code_lookups": {"show_name": LABELS, "code": LABELS},
    "landing_files": {
        "etag": [None, "", '""', 'a"b'],
        "first_line": FIRST_LINES,
        "size_bytes": [0],
    },
    "ledger_entries": {
        "processed_with": PARTNERS,
        "run_status": ["success"],
        "file_type": ["unknown", "orders"],
    },
    "gold_facts": _FACT_EDGE_CASES,
    "staged_facts": _FACT_EDGE_CASES,
}
_UNIQUE_KEYS = {"landing_files": "object_key", "ledger_entries": "entry_no"}


def _make_edge_case_payloads() -> list[str]:
    def make_s3_event(key: str, **object_fields) -> dict:
        return {
            "eventSource": "aws:s3",
            "s3": {
                "bucket": {"name": "made-up"},
                "object": {"key": key, **object_fields},
            },
        }

    valid_payload = json.dumps({"Records": [make_s3_event("raw/alpha/odd/orders.csv")]})
    record_lists = [
        [
            None,
            5,
            "text",
            [],
            make_s3_event(
                "raw/alpha/odd/codes.csv", size=None, eTag='""', versionId=None
            ),
        ],
        [
            make_s3_event(
                "raw/Alpha/odd/100%+%zz%4+%2541%C3%A4.csv", size=3, eTag='"a"b"'
            )
        ],
        [
            make_s3_event("raw/gamma"),
            make_s3_event("raw/gamma/odd/"),
            make_s3_event(""),
            make_s3_event("raw/gamma/odd/---.---"),
            make_s3_event("raw//x.csv"),
        ],
        [
            make_s3_event(
                "raw/beta/sales/🎙" + "long-name-" * 9 + "shows_and_codes.csv",
                versionId="v",
            )
        ],
    ]
    malformed_payloads = [
        valid_payload + "}",
        valid_payload + " x",
        valid_payload.replace('"', "'"),
        f"[{valid_payload}]",
        '{"Records":{}}',
        "",
        "null",
    ]
    return [
        f" {valid_payload}\n",
        *malformed_payloads,
        *(json.dumps({"Records": records}) for records in record_lists),
    ]


def _inject_dirty_data(
    table_name: str,
    rows: list[dict],
    mismatched_batch_ids: list[int],
    rng: random.Random,
) -> list[dict]:
    if table_name == "feed_configs":
        return rows
    if table_name == "notifications":
        edge_case_rows = [
            {**rng.choice(rows), "message_id": -i, "payload": payload}
            for i, payload in enumerate(_make_edge_case_payloads())
        ]
        return rows + edge_case_rows + rng.sample(rows, 20)
    non_key_columns = [
        column for column in rows[0] if column != _UNIQUE_KEYS.get(table_name)
    ]
    for row in rows:
        for column, values in _EDGE_CASES_BY_TABLE[table_name].items():
            if rng.random() < 0.03:
                row[column] = rng.choice(values)
        if rng.random() < 0.02:
            column = rng.choice(non_key_columns)
            row[column] = rng.choice(rows)[column]
        if "batch_id" in row and rng.random() < 0.01:
            row["batch_id"] = rng.choice(mismatched_batch_ids)
    return (
        rows
        if table_name in _UNIQUE_KEYS
        else rows + rng.choices(rows, k=len(rows) // 20)
    )


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    batch_ids = pq.read_table(Path(source_dir, "landing_files.parquet"))[
        "batch_id"
    ].to_pylist()
    mismatched_batch_ids = [-5, 0, *rng.sample(batch_ids, 6)]
    for table_name in TABLE_SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
        rows = _inject_dirty_data(
            table_name, table.to_pylist(), mismatched_batch_ids, rng
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    for table_name in TABLE_SCHEMAS:
        table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
        pq.write_table(
            table if table_name == "feed_configs" else table.slice(0, 0),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)
