"""High watermarks for incremental, append-only ingestion.

A symbol's watermark is its latest stored bar time. An incoming bar is new only if it is strictly later than the
watermark, which then advances. Overlapping deliveries are therefore safe, but corrections and backfills are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from barloom.functions.times import DAY, HOUR, floor_to, shift, utc_text
from barloom.ingest.cleaning import filter_valid_bars
from barloom.operators.segments import with_running_max
from barloom.operators.skew import SkewedKeys, find_skewed_keys
from barloom.schemas import FEED_COLUMNS

# Quote API request parameters: bar interval, maximum bars per response and time zone.
BAR_INTERVAL = "1h"
MAX_BARS_PER_REQUEST = 5000
REQUEST_TIME_ZONE = "UTC"
FIRST_LOAD = 30 * DAY
OVERLAP = HOUR

_BEFORE_ALL = 2**63 - 1


def compute_watermarks(bars: DataFrame) -> DataFrame:
    """Return the latest bar time (``last_time``) for each ``stock``, including incomplete bars."""
    return (
        bars.filter(F.isnotnull("stock"))
        .groupBy("stock")
        .agg(F.max("bar_time").alias("last_time"))
    )


def advance_watermarks(watermarks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the watermarks updated with the newly stored ``bars``."""
    watermark_rows = watermarks.select("stock", F.col("last_time").alias("bar_time"))
    return compute_watermarks(
        watermark_rows.unionByName(bars.select("stock", "bar_time"))
    )


def plan_fetch_windows(
    symbols: DataFrame, watermarks: DataFrame, now: datetime
) -> DataFrame:
    """Build one request per distinct symbol, ending at the timezone-aware ``now`` truncated to the hour.

    Each window starts one hour before the symbol's watermark, or 30 days before the end if there is no watermark.
    """
    end = floor_to(F.lit(now), HOUR)
    start = F.coalesce(shift("last_time", -OVERLAP), shift(end, -FIRST_LOAD))
    return (
        symbols.select("stock")
        .distinct()
        .join(watermarks, "stock", "left")
        .select(
            "stock",
            F.isnull("last_time").alias("first_load"),
            utc_text(start).alias("start_date"),
            utc_text(end).alias("end_date"),
            F.lit(BAR_INTERVAL).alias("bar_interval"),
            F.lit(MAX_BARS_PER_REQUEST).alias("outputsize"),
            F.lit(REQUEST_TIME_ZONE).alias("time_zone"),
        )
    )


def filter_after_watermarks(
    bars: DataFrame,
    watermarks: DataFrame,
    delivery_cols: Sequence[str],
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Filter valid ``bars`` to those that would be appended if their deliveries were processed sequentially.

    ``delivery_cols`` are the timestamp or integer columns that identify and order a symbol's deliveries.
    Bars with the same timestamp within one delivery are not deduplicated.

    Deliveries do not need to be replayed: a bar is new if and only if no earlier delivery has a bar at or after
    its timestamp. A single running maximum over (bar time, reversed delivery order) determines this, with the
    watermark treated as the earliest delivery.
    """
    skewed_keys = (
        find_skewed_keys(bars, "stock") if skewed_keys is None else skewed_keys
    )
    watermark_rows = watermarks.select("stock", F.col("last_time").alias("bar_time"))
    delivery_ranks = (
        (
            F.unix_micros(name)
            if isinstance(bars.schema[name].dataType, TimestampType)
            else F.col(name)
        )
        for name in delivery_cols
    )
    priority = F.struct(
        "bar_time",
        *(
            F.coalesce(F.bitwise_not(rank), F.lit(_BEFORE_ALL))
            for rank in delivery_ranks
        ),
    )
    # The hash is only a salt: it spreads bars with the same delivery and timestamp when a skewed series is split.
    timeline = bars.withColumn("_spread", F.xxhash64(*bars.columns)).unionByName(
        watermark_rows, allowMissingColumns=True
    )
    return (
        with_running_max(
            timeline,
            "stock",
            [*delivery_cols, "bar_time", "_spread"],
            priority,
            "_best_claim",
            skewed_keys,
        )
        .filter(F.isnotnull("_spread") & (F.col("_best_claim") == priority))
        .select(*bars.columns)
    )


def select_new_feed_rows(
    feed: DataFrame, watermarks: DataFrame, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Return the feed rows to append, treating each poll as one delivery and dropping exact duplicates."""
    skewed_keys = (
        find_skewed_keys(feed, "stock") if skewed_keys is None else skewed_keys
    )
    return filter_after_watermarks(
        filter_valid_bars(feed.select(*FEED_COLUMNS)).distinct(),
        watermarks,
        ["polled_at"],
        skewed_keys,
    )
