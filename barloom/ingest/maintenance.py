"""Maintenance operations on raw bar history: quarantine, deduplication, compaction and resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import all_finite, finite
from barloom.functions.times import DAY, HOUR, floor_to
from barloom.ingest.cleaning import complete_bars, is_complete
from barloom.operators.skew import lookup_join
from barloom.schemas import PRICE_COLUMNS, VALUE_COLUMNS
from barloom.session import core_count
from barloom.sources.tables import write_parquet

GRAINS = {"hour": HOUR, "day": DAY}

_KEY = ["stock", "bar_time"]
_TASK_ROWS = 250_000


class SplitTables(NamedTuple):
    """The retained and rejected output tables, which together account for every input row."""

    kept: DataFrame
    set_aside: DataFrame


def incomplete_reason() -> Column:
    """Return the reason a bar is incomplete, or null if it is complete."""
    return (
        F.when(F.isnull("stock"), "no_stock")
        .when(F.isnull("bar_time"), "no_time")
        .when(~all_finite(*PRICE_COLUMNS), "no_price")
        .when(~all_finite("volume"), "no_volume")
    )


def defect_reason() -> Column:
    """Return the first data quality check a bar fails, or null if it passes all of them. Zero volume is allowed."""
    open_close_cols = ("open_price", "close_price")
    return (
        incomplete_reason()
        .when((F.least(*PRICE_COLUMNS) <= 0) | (F.col("volume") < 0), "not_positive")
        .when(
            (F.greatest(*open_close_cols) > F.col("high_price"))
            | (F.least(*open_close_cols) < F.col("low_price")),
            "bad_range",
        )
    )


def quarantine(bars: DataFrame, folder: str) -> SplitTables:
    """Write clean and defective bars to separate partitions of a new ``folder``, in one pass without a shuffle."""
    flagged = bars.withColumn("reason", defect_reason()).withColumn(
        "quarantined", F.isnotnull("reason")
    )
    flagged.write.partitionBy("quarantined").parquet(folder)
    written = bars.sparkSession.read.schema(flagged.schema).parquet(folder)
    return SplitTables(
        kept=written.filter("NOT quarantined").drop("quarantined", "reason"),
        set_aside=written.filter("quarantined").drop("quarantined"),
    )


def deduplicate(bars: DataFrame) -> DataFrame:
    """Keep the most recently stored complete bar for each symbol and timestamp.

    ``copies`` is the number of complete bars with that key, and ``conflicting`` flags whether their values differ.

    Most keys are unique, so task memory grows with the row count, and partitions are sized accordingly.
    Duplicates are first aggregated on a salted key, so that a hot key does not overload a single task.
    """
    num_partitions = max(
        core_count(bars.sparkSession), math.ceil(bars.count() / _TASK_ROWS)
    )
    with_counts = complete_bars(bars).withColumns(
        {"copies": F.lit(1), "conflicting": F.lit(False)}
    )
    salted = with_counts.withColumn(
        "share", F.pmod(F.xxhash64("bar_id"), F.lit(num_partitions))
    )
    return _merge_duplicates(
        _merge_duplicates(salted, [*_KEY, "share"], num_partitions),
        _KEY,
        num_partitions,
    )


def _merge_duplicates(
    bars: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    conflict_checks = (F.min(name) != F.max(name) for name in VALUE_COLUMNS)
    return (
        bars.repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(
            F.max("bar_id").alias("bar_id"),
            *(F.max_by(name, "bar_id").alias(name) for name in VALUE_COLUMNS),
            F.sum("copies").alias("copies"),
            reduce(or_, conflict_checks, F.bool_or("conflicting")).alias("conflicting"),
        )
    )


def compact(bars: DataFrame, folder: str) -> SplitTables:
    """Write deduplicated bars to ``<folder>/bars``, and all other rows with a reason to ``<folder>/set_aside``."""
    deduped = write_parquet(deduplicate(bars), f"{folder}/bars")
    latest_ids = deduped.filter("copies > 1").select(
        *_KEY, F.col("bar_id").alias("winner_id")
    )
    superseded = lookup_join(complete_bars(bars), latest_ids, _KEY).filter(
        "bar_id != winner_id"
    )
    rejected = bars.filter(~is_complete()).unionByName(superseded.drop("winner_id"))
    reason = incomplete_reason().otherwise("superseded")
    return SplitTables(
        deduped,
        write_parquet(rejected.withColumn("reason", reason), f"{folder}/set_aside"),
    )


def resample(bars: DataFrame, grains: Mapping[str, int] = GRAINS) -> DataFrame:
    """Deduplicate bars and aggregate them into UTC periods. ``grains`` maps names to durations in microseconds."""
    periods = F.array(
        *(
            F.struct(F.lit(name), floor_to("bar_time", duration))
            for name, duration in grains.items()
        )
    )
    return (
        deduplicate(bars)
        .select("*", F.inline(periods).alias("grain", "period_start"))
        .groupBy("grain", "stock", "period_start")
        .agg(
            F.min_by("open_price", "bar_time").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "bar_time").alias("close_price"),
            finite(F.sum("volume")).alias("volume"),
            F.count("*").alias("bar_count"),
        )
    )
