"""Reports on stocks and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.analysis import feature_stats, screens
from barloom.models.dataset import labelled_features, training_table
from barloom.plans.inputs import InputTables


def latest_stock_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stock's latest close, return, trend, relative strength and staleness."""
    inputs = InputTables(spark, data_dir)
    return screens.get_latest_snapshot(inputs.bars, inputs.market)


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail quantiles of returns per stock."""
    inputs = InputTables(spark, data_dir)
    return screens.compute_return_quantiles(inputs.bars, inputs.market)


def market_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's sensitivity to the index and volatility series."""
    inputs = InputTables(spark, data_dir)
    return screens.compute_market_sensitivity(inputs.bars, inputs.market)


def indicator_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and forward returns of standard indicator signals per stock."""
    inputs = InputTables(spark, data_dir)
    return screens.compute_signal_returns(inputs.bars, inputs.market)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's range, dispersion and the share of values that training would zero-fill."""
    inputs = InputTables(spark, data_dir)
    return feature_stats.profile_features(labelled_features(inputs.bars, inputs.market))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across all features and the label."""
    inputs = InputTables(spark, data_dir)
    return feature_stats.compute_correlations(
        training_table(inputs.bars, inputs.market)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature's monthly mean from its overall mean."""
    inputs = InputTables(spark, data_dir)
    return feature_stats.compute_monthly_drift(
        training_table(inputs.bars, inputs.market)
    )


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edges of 255 equal-frequency bins for every feature."""
    inputs = InputTables(spark, data_dir)
    return feature_stats.compute_bin_edges(training_table(inputs.bars, inputs.market))
