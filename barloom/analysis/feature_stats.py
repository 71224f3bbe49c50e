"""Summary statistics for the model's features.

Features are unpivoted and partially aggregated in the task that computes them, so only a few values
per feature and task are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.features.frame import get_numeric_feature_columns
from barloom.functions.numbers import CONSTANT_STD_THRESHOLD, finite
from barloom.functions.text import quoted
from barloom.functions.times import utc_date
from barloom.operators.moments import column_moments
from barloom.schemas import LABEL
from barloom.session import create_local_df

# A KLL sketch of this size has a rank error of at most about 0.02 percent.
_SKETCH_SIZE = 16_384
# Coalescing to more than the current partition count leaves the partitioning unchanged.
_ALL_PARTITIONS = 1 << 24


def profile_features(features_df: DataFrame) -> DataFrame:
    """Return each feature's row count, null count, min, max, mean and sample standard deviation."""
    feature_names = create_local_df(
        features_df.sparkSession,
        [(name,) for name in get_numeric_feature_columns(features_df)],
        "feature string",
    )
    statistics = _aggregate_per_feature(
        features_df,
        [],
        row_count=F.count("*"),
        null_count=F.count_if(F.isnull("value")),
        min_value=F.min("value"),
        max_value=F.max("value"),
        mean_value=finite(F.avg("value")),
        std_value=finite(F.stddev_samp("value")),
    )
    return feature_names.join(statistics, "feature", "left").fillna(
        0, ["row_count", "null_count"]
    )


def compute_correlations(features_df: DataFrame) -> DataFrame:
    """Return pairwise Pearson correlations of the features and the label; null if either column is constant."""
    columns = sorted([*get_numeric_feature_columns(features_df), LABEL])
    moments = column_moments(features_df, columns)
    matrix = np.clip(moments.correlation, -1, 1)
    has_variance = moments.inverse_std > 0
    pairs = [
        (
            columns[i],
            columns[j],
            matrix[i, j] if has_variance[i] and has_variance[j] else None,
        )
        for i, j in combinations(range(len(columns)), 2)
    ]
    return create_local_df(
        features_df.sparkSession,
        pairs,
        "column_a string, column_b string, correlation double",
    )


def compute_monthly_drift(features_df: DataFrame) -> DataFrame:
    """Return each feature's mean, standard deviation and drift per UTC month.

    Drift is the monthly mean minus the overall mean, in overall standard deviations.
    The overall statistics are derived from the monthly aggregates, so the input is scanned once.
    """
    monthly_stats = _aggregate_per_feature(
        features_df.withColumn("month_start", F.trunc(utc_date("bar_time"), "month")),
        ["month_start"],
        row_count=F.count("*"),
        # Averaging a constant column introduces floating-point error, which would look like variance.
        mean_value=F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(
            finite(F.avg("value"))
        ),
        std_value=finite(F.stddev_pop("value")),
    )
    feature_window = Window.partitionBy("feature")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("row_count")).over(feature_window) / F.sum(
            "row_count"
        ).over(feature_window)

    return (
        monthly_stats.withColumn(
            "level", F.col("mean_value") - F.min("mean_value").over(feature_window)
        )
        .withColumn("gap", F.col("level") - weighted_mean(F.col("level")))
        .withColumn(
            "spread", F.sqrt(weighted_mean(F.pow("std_value", 2) + F.pow("gap", 2)))
        )
        .withColumn(
            "drift",
            F.when(
                F.col("spread") >= CONSTANT_STD_THRESHOLD, F.try_divide("gap", "spread")
            ),
        )
        .drop("level", "gap", "spread")
    )


def compute_bin_edges(features_df: DataFrame, num_bins: int = 255) -> DataFrame:
    """Return the approximate quantiles that split each feature into ``num_bins`` equal-frequency bins."""
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_bins!r}D' for i in range(1, num_bins))})"
    )
    edges = F.kll_sketch_get_quantile_double(
        F.kll_sketch_agg_double("value", _SKETCH_SIZE), probabilities
    )
    return (
        _aggregate_per_feature(features_df, [], row_count=F.count("*"), edges=edges)
        .select("feature", "row_count", F.posexplode("edges").alias("index", "edge"))
        .select("feature", (F.col("index") + 1).alias("edge_no"), "row_count", "edge")
    )


def _aggregate_per_feature(
    features_df: DataFrame, group_columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Unpivot the features into a ``value`` column and aggregate by ``group_columns`` and feature."""
    feature_columns = get_numeric_feature_columns(features_df)
    return (
        features_df.selectExpr(
            *group_columns,
            f"array({', '.join(map(quoted, feature_columns))}) AS features",
        )
        # Break whole-stage codegen after the wide projection, so the explode and aggregation compile to a tight loop.
        .coalesce(_ALL_PARTITIONS)
        .selectExpr(*group_columns, "posexplode_outer(features) AS (slot, value)")
        .groupBy(*group_columns, "slot")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            *group_columns,
            F.get(F.lit(feature_columns), "slot").alias("feature"),
            *aggregates,
        )
    )
