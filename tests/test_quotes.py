"""Tests for fetching, validating and parsing quotes. All response bodies, URLs and the API key are fake."""

import io
import json
import random
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime

import pytest
from barloom.ingest.marks import plan_fetch_windows
from barloom.session import create_local_df
from tests.samples import at_hour, make_quote, records, table

VALID_BODY = json.dumps({"values": [make_quote(1)]})


def make_body(*quotes):
    return json.dumps({"values": quotes})


FAULT_CASES = [
    (200, f" {VALID_BODY}\n", None, None),
    (399, make_body(make_quote(1, "n/a"), make_quote(2, datetime=""), {}), None, None),
    (
        200,
        json.dumps({"status": {"code": 1}, "message": [], "values": [make_quote(1)]}),
        None,
        None,
    ),
    (None, None, "transport", None),
    (400, VALID_BODY, "transport", None),
    *(
        (200, body, "bad_json", None)
        for body in [
            None,
            "",
            " ",
            "null",
            "[]",
            "7",
            '"x"',
            '""',
            "<html>",
            f"[{VALID_BODY}]",
        ]
    ),
    *(
        (200, VALID_BODY + suffix, "bad_json", None)
        for suffix in [
            "x",
            "]",
            ",",
            "}",
            VALID_BODY,
            f",{VALID_BODY}",
            f",{VALID_BODY}]",
        ]
    ),
    *(
        (200, body, "bad_json", None)
        for body in [VALID_BODY[:-1], VALID_BODY[:30], VALID_BODY.replace('"', "'")]
    ),
    *(
        (200, body, "bad_json", None)
        for body in ['{"a": NaN}', '{"a": 1,}', '{"values": [1, }']
    ),
    (200, '{"values": [{"open": 01}], "status": "ok"}', "bad_json", None),
    (200, '{"message": " Später. ", "status": "error"}', "no_values", " Später. "),
    (200, '{"values": null, "message": "", "status": "paused"}', "no_values", "paused"),
    (
        200,
        VALID_BODY.replace("values", "Values"),
        "no_values",
        "unbekannte API-Antwort",
    ),
    *(
        (200, json.dumps({"values": values}), "bad_schema", None)
        for values in [[], "", 5, {}, make_quote(1), VALID_BODY[11:-1]]
    ),
    *(
        (200, make_body(make_quote(1), item), "bad_schema", None)
        for item in [None, 1, "", "x", [], [make_quote(2)]]
    ),
    *(
        (200, make_body(item, make_quote(1)), "bad_schema", None)
        for item in [None, 1, [], [make_quote(2)]]
    ),
    (
        200,
        make_body(make_quote(1, volume=None), make_quote(2, volume=None)),
        "bad_schema",
        None,
    ),
    *(
        (
            200,
            make_body(make_quote(1), make_quote(2, datetime=timestamp)),
            "bad_time",
            None,
        )
        for timestamp in ["soon", " ", 20250106]
    ),
]


def reference_fault(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_invalid_timestamp(value):
        try:
            datetime.fromisoformat(
                re.fullmatch(r" *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?) *", value)[1]
            )
        except (TypeError, ValueError):
            return value not in (None, "")
        return False

    try:
        values = json.loads(body, parse_constant=reject_constant).get("values")
    except (ValueError, AttributeError):
        return "bad_json"
    if values is None:
        return "no_values"
    if not isinstance(values, list) or not all(
        isinstance(item, dict) for item in values
    ):
        return "bad_schema"
    if any(all(item.get(key) is None for item in values) for key in make_quote(0)):
        return "bad_schema"
    return (
        "bad_time"
        if any(is_invalid_timestamp(item.get("datetime")) for item in values)
        else None
    )


@pytest.fixture
def plan_for(spark):
    def build_fetch_plan(*symbols):
        watermarks_df = create_local_df(
            spark,
            [("A", at_hour(2.5)), ("B", None)],
            "stock string, last_time timestamp",
        )
        return plan_fetch_windows(
            create_local_df(spark, [(symbol,) for symbol in symbols], "stock string"),
            watermarks_df,
            at_hour(5.9),
        )

    return build_fetch_plan


def test_fetch_windows_overlap_one_hour_or_backfill_thirty_days(plan_for):
    assert records(
        plan_for("A", "A", "B", "C"), "stock", "first_load", "start_date", "end_date"
    ) == [
        ("A", False, "2025-01-06 01:30:00", "2025-01-06 05:00:00"),
        ("B", True, "2024-12-07 05:00:00", "2025-01-06 05:00:00"),
        ("C", True, "2024-12-07 05:00:00", "2025-01-06 05:00:00"),
    ]
