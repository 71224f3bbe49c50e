"""Tests comparing the generic operators with brute-force implementations on skewed keys."""

from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barloom.ingest.cleaning import complete_bars
from barloom.operators import skew
from barloom.operators.asof import AsOfJoin
from barloom.operators.ordering import BLOCK_ID, SortedBlocks, last_rows_per_key
from barloom.operators.segments import (
    SEGMENT_ID,
    SegmentedSeries,
    drop_overlap_rows,
    with_running_max,
)
from barloom.operators.skew import find_skewed_keys, lookup_join
from barloom.session import (
    MAX_UNSPLIT_ROWS,
    MIN_SPLIT_ROWS,
    core_count,
    create_local_df,
)
from tests.expected import assert_same_rows
from tests.samples import at_hour, records, table


@pytest.fixture
def keyed():
    rng = np.random.default_rng(0)
    keys = ["hot"] * 300 + [f"k{i % 20}" for i in range(200)]
    return list(
        zip(
            keys,
            rng.permutation(500).tolist(),
            rng.integers(1000, size=500).tolist(),
            strict=True,
        )
    )


@pytest.fixture
def rows(spark, keyed):
    return create_local_df(spark, keyed, "key string, step int, value int")


def test_only_keys_above_threshold_are_skewed(rows, configure):
    assert not find_skewed_keys(rows, "key")
    configure({MIN_SPLIT_ROWS.key: "20", MAX_UNSPLIT_ROWS.key: "100"})
    assert find_skewed_keys(rows, "key").keys == ("hot",)
    assert not find_skewed_keys(rows.limit(0), "key")


@pytest.mark.parametrize("listed_keys", [0, 10])
def test_segmented_windows_match_unsegmented_windows(
    rows, as_large_data, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)

    def build_lag_lead_columns(window):
        return {
            "before": F.lag("value", 7).over(window),
            "after": F.lead("value", 2).over(window),
        }

    series = SegmentedSeries(rows, "key", ["step"], before=7, after=2)
    expected_df = rows.withColumns(
        build_lag_lead_columns(Window.partitionBy("key").orderBy("step"))
    )
    assert_same_rows(
        drop_overlap_rows(
            series.distribute(series.rows).withColumns(
                build_lag_lead_columns(series.window)
            )
        ),
        expected_df,
    )
    assert max(records(series.rows.groupBy("key", SEGMENT_ID).count(), "count")) <= (
        series.length + 9,
    )


def test_skewed_series_is_partitioned_evenly(spark, as_large_data):
    series = SegmentedSeries(
        spark.range(80 * core_count(spark)).selectExpr("'only' AS key", "id"),
        "key",
        ["id"],
    )
    partition_sizes_df = (
        series.distribute(series.rows).groupBy(F.spark_partition_id()).count()
    )
    assert records(partition_sizes_df, "count") == [(80,)] * core_count(spark)


def test_running_max(rows, keyed, either_size):
    expected = [
        (key, step, max(v for k, s, v in keyed if k == key and s <= step))
        for key, step, _ in keyed
    ]
    actual_df = with_running_max(rows, "key", ["step"], F.col("value"), "peak")
    assert records(actual_df, "key", "step", "peak") == sorted(expected)


def test_row_numbers_are_consecutive_and_blocks_are_balanced(
    rows, keyed, as_large_data
):
    blocks = SortedBlocks(rows, ["key", "step"])
    numbered_df = blocks.with_number_in_key("key", "in_key").withColumn(
        "overall", blocks.row_number()
    )
    row_numbers_in_key = [
        i
        for _, group in groupby(sorted(keyed), lambda row: row[0])
        for i, _ in enumerate(group, 1)
    ]
    assert [
        row[2:] for row in records(numbered_df, "key", "step", "overall", "in_key")
    ] == list(enumerate(row_numbers_in_key, 1))
    assert blocks.total == 500
    assert max(records(blocks.rows.groupBy(BLOCK_ID).count(), "count")) < (100,)


def test_last_rows_per_key(rows, keyed):
    expected = [
        row
        for _, group in groupby(sorted(keyed), lambda row: row[0])
        for row in list(group)[-3:]
    ]
    assert records(last_rows_per_key(rows, "key", ["step"], 3)) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, rows, as_large_data, how):
    rows = rows.replace("k3", None, "key")
    lookup_df = create_local_df(
        spark, [("hot", 1), ("k1", 2), ("other", 3), (None, 4)], "key string, found int"
    )
    assert_same_rows(
        lookup_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_asof_join_uses_latest_reading_even_if_null(spark, either_size):
    # A burst, a long gap and an extreme outlier put most readings into one time bucket.
    hours = [5, *(10 + second / 3600 for second in range(70)), 400, 900_000]
    readings = [
        ("a", at_hour(hour), None if i % 4 == 3 else float(i))
        for i, hour in enumerate(hours)
    ]
    readings += [("b", at_hour(20), 7.0), ("ignored", at_hour(0), 9.0)]
    times = [
        at_hour(hour)
        for hour in [-9, 4.9, 5, 19, 20, 399, 10**6, *hours, *[10.01] * 60]
    ]

    def get_value_as_of(channel, time):
        return next(
            (
                value
                for name, reading_time, value in reversed(readings)
                if name == channel and reading_time <= time
            ),
            None,
        )

    asof_join = AsOfJoin(
        create_local_df(
            spark, readings, "channel string, time timestamp, value double"
        ),
        "time",
        "channel",
        {
            "a": {"value": "from_a"},
            "absent": {"value": "from_absent"},
            "b": {"value": "from_b"},
        },
        absent=0.0,
    )
    joined_df = asof_join.apply(
        create_local_df(spark, enumerate(times), "id int, time timestamp")
    )
    assert records(joined_df) == [
        (n, time, get_value_as_of("a", time), 0.0, get_value_as_of("b", time))
        for n, time in enumerate(times)
    ]


def test_asof_join_distributes_skewed_timestamp_across_partitions(spark, as_large_data):
    readings_df = spark.range(100).selectExpr(
        "'a' AS channel", "timestamp_seconds(id) AS time", "id AS value"
    )
    skewed_df = spark.range(3000).selectExpr(
        "id", "timestamp_seconds(IF(id < 1000, id, 50)) AS time"
    )
    joined_df = AsOfJoin(
        readings_df, "time", "channel", {"a": {"value": "value"}}
    ).apply(skewed_df)
    assert records(joined_df, "id", "value") == [
        (n, min(n, 99) if n < 1000 else 50) for n in range(3000)
    ]
    assert max(records(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        1.5 * 3000 / core_count(spark),
    )
