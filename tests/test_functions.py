"""Tests for the numeric, timestamp and formatting functions. The malformed values are synthetic."""

import math
from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql import functions as F

from barloom.functions.numbers import finite, read_number
from barloom.functions.text import dollars, percent
from barloom.functions.times import WEEK, floor_to, read_time, utc_date, utc_text
from barloom.session import create_local_df
from tests.samples import START, records


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        result for _, result in records(df.select("place", column_fn(F.col("value"))))
    ]


def test_parses_valid_numbers(spark):
    cases = {
        "1": 1.0,
        " +1.5 ": 1.5,
        "-.5": -0.5,
        "2.": 2.0,
        "2.4E+01": 24.0,
        "1e-999": 0.0,
        "007": 7.0,
    }
    assert evaluate(spark, read_number, cases) == list(cases.values())


def test_invalid_numbers_parse_to_null(spark):
    cases = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "2f",
        "0x1F",
        "1,204.50",
        "1e999",
    ]
    cases += [".", "-", "1\n", "\t1", "١"]
    assert evaluate(spark, read_number, cases) == [None] * len(cases)


def test_valid_timestamp_formats_parse_to_same_instant(spark):
    cases = [
        "2025-01-06",
        "2025-01-06 00:00:00",
        " 2025-01-06T00:00:00Z ",
        "2025-01-06 01:00:00+01:00",
        "2025-01-05T20:30:00-03:30",
    ]
    assert evaluate(spark, read_time, cases) == [START] * len(cases)


def test_invalid_timestamps_parse_to_null(spark):
    cases = [
        None,
        "",
        "NaT",
        "2025",
        "2025-1-6",
        "2025-02-30",
        "2025-01-06 24:00:00",
        "2025-01-06 10:00",
    ]
    cases += [
        "2025-01-06 10:00:00.5",
        "2025-01-06Z",
        "2025-01-06 10:00:00 CET",
        "2025-01-06 10:00:00+01:75",
        "now",
    ]
    assert evaluate(spark, read_time, cases) == [None] * len(cases)


def test_finite_replaces_nan_and_infinities_with_null(spark):
    assert evaluate(
        spark, finite, [1.0, None, math.nan, math.inf, -math.inf], "double"
    ) == [1.0, *[None] * 4]


def test_time_functions_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    ]
    assert evaluate(spark, utc_text, timestamps, "timestamp") == [
        "1969-12-31 23:59:59",
        "2025-03-09 02:30:00",
    ]
    assert evaluate(spark, utc_date, timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 3, 9),
    ]
    week_starts = [datetime(1969, 12, 29, tzinfo=UTC), datetime(2025, 3, 3, tzinfo=UTC)]
    assert (
        evaluate(spark, lambda ts: floor_to(ts, WEEK), timestamps, "timestamp")
        == week_starts
    )


def test_number_formatting_matches_python_rounding(spark):
    values = [
        2.675,
        0.125,
        0.375,
        0.005,
        -0.001,
        -0.0,
        1204.5,
        1e12 + 0.5,
        1e-20,
        -0.0007,
    ]
    values += (np.random.default_rng(0).integers(-(10**6), 10**6, 2000) / 1000).tolist()
    assert evaluate(spark, dollars, values, "double") == [
        f"${value:.2f}" for value in values
    ]
    assert evaluate(spark, percent, values, "double") == [
        f"{value:.2%}" for value in values
    ]
