"""Test column expressions on hand-picked values and against plain Python on random input. All values are synthetic."""

import hashlib
import random
import re
from datetime import UTC, date, datetime
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from airtally.functions import object_keys
from airtally.functions.amounts import (
    parse_amount_or_default,
    parse_amount,
    is_positive_amount,
)
from airtally.functions.dates import (
    parse_first_valid_date,
    detect_date_format,
    parse_date,
    parse_iso_timestamp,
    to_utc_timestamp_ntz,
)
from airtally.functions.fields import get_field_value, header_names
from airtally.functions.measures import split_equally, safe_divide
from airtally.functions.text import clean_key, parse_json, strip_whitespace
from tests.building import march_date, settings, table
from tests.comparing import as_tuples


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over column `cell` maps each key of a dict to its value."""

    def assert_evaluates_to(expression, expected, data_type="string"):
        df = table(
            spark, f"cell {data_type}", [(cell,) for cell in expected]
        ).withColumn("client_id", F.lit("beta"))
        assert dict(as_tuples(df.select("cell", expression))) == expected

    return assert_evaluates_to


def generate_random_texts(tokens, count, max_tokens):
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    }


DATES = {
    "2024-03-15 10:30:00": march_date(15),
    " 2024-03-15 ": march_date(15),
    "03/15/2024 10:30:00": march_date(15),
    "03/04/2024": march_date(4),
    "15-03-2024 10:30:00": march_date(15),
    "03-04-2024": date(2024, 4, 3),
    "15/03/2024 23:59:59": march_date(15),
    "13/04/2024": date(2024, 4, 13),
    "2024/03/15": march_date(15),
    "0001-01-01": date.min,
    **dict.fromkeys(
        [
            None,
            "",
            "soon",
            "2024-02-30",
            "2024-3-5",
            "2024-03-15T10:30:00",
            "2024-03-15 24:00:00",
        ]
    ),
    **dict.fromkeys(
        [
            "0000-01-01",
            "2024/03/15 10:30:00",
            "2024-03-15\n",
            "02/30/2024",
            "03-15-2024",
        ]
    ),
}

AMOUNTS = {
    "$1,234.56": 1234.56,
    "1,234,567": 1234567.0,
    "€ 12,50": 12.5,
    "-£5": -5.0,
    "₹1,23,456.00": 123456.0,
    "1 234,5": 1234.5,
    "$1,234": 1.234,
    "1.234,56": 1.23456,
    "EUR 12,50": 1250.0,
    "(45.00)": 45.0,
    "1e3": 13.0,
    "12%": 12.0,
    **dict.fromkeys([None, "", " ", "1.2.3", "5-", "n/a", "NaN", "-", "."]),
}


@pytest.mark.parametrize("ansi, policy", [("true", "EXCEPTION"), ("false", "LEGACY")])
def test_parsing_is_independent_of_session_config(spark, check, ansi, policy):
    with settings(
        spark,
        {"spark.sql.ansi.enabled": ansi, "spark.sql.legacy.timeParserPolicy": policy},
    ):
        check(parse_date("cell"), DATES)
        check(parse_amount("cell"), AMOUNTS)


def test_slash_dates_parse_month_first_with_day_first_fallback(check):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    date_parts = [
        (first, second, year)
        for first in range(33)
        for second in range(33)
        for year in (1900, 2024)
    ]
    check(
        parse_date("cell"),
        {
            f"{a:02}/{b:02}/{y}": date_or_none(y, a, b) or date_or_none(y, b, a)
            for a, b, y in date_parts
        },
    )


def test_detect_date_format_returns_matching_format(check):
    check(
        detect_date_format("cell"),
        {"03/04/2024": "MM/dd/yyyy", "13/04/2024": "dd/MM/yyyy", "31/04/2024": None},
    )


def test_parse_date_accepts_custom_formats(check):
    check(
        parse_date("cell", ["dd/MM/yyyy", "dd.MM.yyyy"]),
        {"04/03/2024": march_date(4), "05.03.2024": march_date(5), "05x03x2024": None},
    )
    with pytest.raises(ValueError, match="d/M/yy"):
        parse_date("cell", ["d/M/yy"])


def test_parse_first_valid_date_falls_back_to_next_column(check):
    check(
        parse_first_valid_date(["cell", F.lit("2024-03-02")]),
        {"2024-03-01": march_date(1), "soon": march_date(2), None: march_date(2)},
    )


def test_amount_parsing_matches_reference_on_random_text(check):
    def parse_reference_amount(cell):
        cleaned = "".join(
            character for character in cell if character not in "₹$€£ \t\n\v\f\r"
        )
        integer_part, comma, fraction = cleaned.removeprefix("-").partition(",")
        if comma and integer_part.isdigit() and fraction.isdigit():
            cleaned = cleaned.replace(",", ".")
        try:
            return float(
                "".join(
                    character for character in cleaned if character in "0123456789.-"
                )
            )
        except ValueError:
            return None

    expected = {
        cell: parse_reference_amount(cell)
        for cell in generate_random_texts("00159,,.- $€\t\vx(\xa0", 40_000, 7)
    }
    check(parse_amount("cell"), expected)
    check(
        is_positive_amount("cell"),
        {cell: (amount or 0) > 0 for cell, amount in expected.items()},
    )


def test_single_comma_can_be_parsed_as_thousands_separator(check):
    check(
        parse_amount("cell", "thousands"),
        {"$1,234": 1234.0, "-$12,345": -12345.0, "12,50": 12.5, "0,125": 0.125},
    )
    with pytest.raises(ValueError, match="single_comma"):
        parse_amount("cell", "guess")


def test_counts_default_to_zero(check):
    check(parse_amount_or_default("cell"), {"3": 3.0, "n/a": 0.0, None: 0.0})


def test_clean_key_trims_only_spaces(check):
    check(
        clean_key("cell"),
        {"  SAVE Ä ": "save ä", "\tX": "\tx", "X\xa0": "x\xa0", None: None},
    )
    check(strip_whitespace("cell"), {"\t\xa0a b\N{EM SPACE}\r": "a b", " ": ""})


def test_safe_divide_requires_positive_divisor_and_rounds_half_away_from_zero(check):
    check(
        safe_divide(F.lit(3.0), "cell"),
        {2.0: 1.5, 0.0: None, -2.0: None, 0.1 + 0.2 - 0.3: None, None: None},
        "double",
    )
    check(
        safe_divide("cell", F.lit(2.0), 2),
        {0.25: 0.13, -0.25: -0.13, 2.01: 1.01},
        "double",
    )


def test_split_equally_divides_total_among_eligible_segments(check):
    shares = split_equally(
        F.lit(6.0), {name: F.col("cell").contains(name) for name in "abc"}
    )
    check(
        F.array(*shares.values()),
        {"abc": [2, 2, 2], "ac": [3, 0, 3], "b": [0, 6, 0], "": [0, 0, 0]},
    )


def test_get_field_value_uses_first_matching_alias_even_if_cell_is_missing(spark):
    rows = [
        ([" SALES", "Revenue"], ["1", "2"], "2"),
        (["sales", "revenue"], ["1", None], None),
        (["sales", "revenue"], ["1"], None),
        (["sales", "sales"], ["1", "2"], "1"),
        ([], ["1"], None),
    ]
    df = table(
        spark, "headers array<string>, cells array<string>, expected string", rows
    )
    assert all(
        actual == expected
        for actual, expected in df.select(
            get_field_value(header_names(), ["revenue", "sales"]), "expected"
        ).collect()
    )


def test_parse_json_returns_null_for_malformed_documents(check):
    malformed = [
        None,
        "",
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":"1"}}',
        "{'a':'1'}",
        '[{"a":"1"}]',
    ]
    malformed += [
        '{"a":"1"},"x":1',
        '{"a":"1"},"complete":true} x',
        '{"a":"1"},"x"]',
        '{"a":"1"},{}',
        '{"a":"1","b":NaN}',
    ]
    check(
        parse_json("cell", "map<string, string>")["a"],
        {' {"a":"1"}\n': "1", **dict.fromkeys(malformed)},
    )


def test_iso_timestamps_cannot_mix_basic_and_extended_formats(check):
    mixed = [
        "2024-0315T10:3000Z",
        "202403-15",
        "2024-03-15T103000Z",
        "20240315T10:30Z",
        "2024-03-15T10:3000Z",
    ]
    consistent = ["20240315T103000Z", "20240315", "2024-03-15T10:30:00.123456+01:00"]
    check(
        F.isnotnull(parse_iso_timestamp("cell")),
        {**dict.fromkeys(mixed, False), **dict.fromkeys(consistent, True)},
    )


def test_timestamps_are_independent_of_session_time_zone(check):
    noon = datetime(2024, 3, 15, 12, tzinfo=UTC)
    valid_texts = [
        "2024-03-15T12:00:00.000Z",
        "2024-03-15T17:30:00+05:30",
        "2024-03-15T11:00-0100",
        "2024-03-15T12:00:00",
    ]
    valid_texts += [
        "20240315T120000Z",
        "2024-03-15T14+02",
        "2024-03-15T12:00:00,000000000Z",
    ]
    invalid_texts = [None, "yesterday", "2024-03-15T25:00:00Z", "2024", "15/03/2024"]
    check(
        parse_iso_timestamp("cell"),
        {**dict.fromkeys(valid_texts, noon), **dict.fromkeys(invalid_texts)},
    )
    check(
        to_utc_timestamp_ntz("cell").cast("string"),
        {noon.replace(microsecond=999_999): "2024-03-15 12:00:00"},
        "timestamp",
    )


def test_decode_key_matches_unquote_plus(check):
    keys = generate_random_texts(
        ["%", "+", "a", "4", "z", "/", "%41", "%25", "%2B", "%C3", "%a4", "%FF", "ä"],
        5_000,
        6,
    )
    check(object_keys.decode_key("cell"), {key: unquote_plus(key) for key in keys})


def test_extracts_client_id_and_folder_from_object_key(check, specs):
    unmatched_keys = [
        "raw/delta/b/x.csv",
        "RAW/alpha/b/x.csv",
        "alpha/x.csv",
        "raw",
        "",
    ]
    check(
        object_keys.extract_client_id("cell", specs),
        {
            "raw/ALPHA/b/x.csv": "alpha",
            "raw/beta": "beta",
            **dict.fromkeys(unmatched_keys),
        },
    )
    check(
        object_keys.extract_folder("cell"),
        {"raw/a\nb/c/x.csv": "raw/a\nb/c/", "x.csv": ""},
    )


def test_infers_file_type_by_first_or_longest_pattern(check, specs):
    common_cases = {
        "raw/beta/b/SALES.csv": "sales",
        "raw/beta/b/notes.csv": "unknown",
        "manual/notes.csv": "sales",
    }
    check(
        object_keys.infer_file_type("cell", specs),
        {**common_cases, "raw/beta/b/salesforce.csv": "sales"},
    )
    check(
        object_keys.infer_file_type("cell", specs, "longest"),
        {**common_cases, "raw/beta/b/salesforce.csv": "salesforce"},
    )


def test_run_ids_are_slugified_and_length_limited(check):
    slugs = {
        "raw/beta/My Orders(1).csv": "my-orders-1--csv",
        "raw/beta/--": "file",
        "a/" + "Xy" * 40: "xy" * 14,
    }
    digests = {
        key: hashlib.sha1(f"beta:{key}:v1".encode()).hexdigest()[:28] for key in slugs
    }
    expected = {key: f"beta-{slug}-{digests[key]}" for key, slug in slugs.items()}
    check(object_keys.make_arrival_run_id("client_id", "cell", F.lit("v1")), expected)
    assert all(re.fullmatch("[a-z0-9-]{1,80}", run_id) for run_id in expected.values())
