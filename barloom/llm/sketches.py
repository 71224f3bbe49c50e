"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows (DDSketch; Masson, Rim and Lee, 2019).

A sketch counts values in logarithmically spaced buckets, so it has a few hundred rows regardless of the input size.
Merging sums the bucket counts, and the result does not depend on how the values were partitioned or ordered.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values are clamped to this minimum.
SMALLEST_VALUE = 1e-6

_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per group of ``keys``, as rows of the key columns, ``bucket`` and ``count``."""
    bucket = F.ceil(
        F.log(F.greatest(value, F.lit(SMALLEST_VALUE))) / math.log(_BUCKET_RATIO)
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same ``keys``, for example across sources or crawls."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def read_quantiles(
    sketches: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per sketch with its keys, its total ``count`` and a column for each named quantile level."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = 2 * F.pow(F.lit(_BUCKET_RATIO), "bucket") / (_BUCKET_RATIO + 1)
    quantiles = [
        F.min(F.when(F.col("share") >= level, bucket_value)).alias(name)
        for name, level in levels.items()
    ]
    return (
        sketches.withColumn("share", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantiles)
    )
