"""Skewed key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.session import (
    MAX_BROADCAST_BYTES,
    MAX_UNSPLIT_ROWS,
    MIN_SPLIT_ROWS,
    core_count,
)

MAX_LISTED_KEYS = 2_000
NARROW_ROW_BYTES = 128


@dataclass(frozen=True)
class SkewedKeys:
    """The keys that have more than ``threshold`` rows.

    Attributes:
        keys: The skewed keys, or None if there are too many to list, in which case every key is treated as skewed.
        total_rows: Total row count across all keys.
        most_rows: Row count of the largest key.
    """

    keys: tuple[Any, ...] | None
    threshold: int = 0
    total_rows: int = 0
    most_rows: int = 0

    def __bool__(self) -> bool:
        return self.keys is None or len(self.keys) > 0

    def include(self, key: Column) -> Column:
        """Return a predicate that is true for rows with a skewed key and never evaluates to null."""
        if self.keys is None:
            return F.lit(True)
        return key.isNotNull() & key.isin(list(self.keys))


# For data that is known to have few rows per key.
NO_SKEWED_KEYS = SkewedKeys(keys=())


def skew_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return min(
        max(total_rows // core_count(spark), MIN_SPLIT_ROWS.get(spark)),
        MAX_UNSPLIT_ROWS.get(spark),
    )


def find_skewed_keys(
    df: DataFrame, key: Column | str, threshold: int | None = None
) -> SkewedKeys:
    """Count rows per key and return the keys that exceed ``threshold`` (default: :func:`skew_threshold`).

    Runs one Spark job with partial aggregation. The result can be reused for any subset of ``df``.
    """
    spark = df.sparkSession
    counts_df = df.select(key).toDF("key").rollup("key").count()
    # Up to two of these rows have a null key: the rollup's grand total, which sorts first, and the null-key group.
    top_counts = counts_df.orderBy(F.desc("count")).take(MAX_LISTED_KEYS + 3)
    total = top_counts[0]["count"] if top_counts else 0
    threshold = threshold or skew_threshold(spark, total)
    counts = {key: count for key, count in top_counts if key is not None}
    keys = tuple(key for key, count in counts.items() if count > threshold)
    return SkewedKeys(
        keys if len(keys) <= MAX_LISTED_KEYS else None,
        threshold,
        total,
        max(counts.values(), default=0),
    )


def max_broadcast_rows(spark: SparkSession, row_bytes: int = NARROW_ROW_BYTES) -> int:
    """Return how many rows of roughly ``row_bytes`` each fit within the broadcast size limit."""
    return MAX_BROADCAST_BYTES.get(spark) // row_bytes


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_bytes: int = NARROW_ROW_BYTES,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, without shuffling a skewed key to a single task.

    ``lookup_df`` is counted first, so it should be cheap to evaluate twice. If it is small enough, it is broadcast.
    Otherwise only its rows for skewed keys are broadcast, and the remaining rows use a shuffle join.
    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    on = list(on)
    if lookup_df.count() <= max_broadcast_rows(df.sparkSession, row_bytes):
        return df.join(F.broadcast(lookup_df), on, how)

    key_hash = F.xxhash64(*on)
    top_counts = (
        df.groupBy(key_hash.alias("key"))
        .count()
        .orderBy(F.desc("count"))
        .take(MAX_LISTED_KEYS)
    )
    threshold = MIN_SPLIT_ROWS.get(df.sparkSession)
    is_skewed = key_hash.isin(
        [row.key for row in top_counts if row["count"] > threshold]
    )
    skewed_df = df.filter(is_skewed).join(
        F.broadcast(lookup_df.filter(is_skewed)), on, how
    )
    return skewed_df.unionByName(df.filter(~is_skewed).join(lookup_df, on, how))
