"""Queries that compute technical indicators and other model features for complete bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.features import frame, indicators, market
from barloom.features.calendar import add_calendar_features
from barloom.features.compute import (
    add_indicators,
    compute_latest_indicators,
    get_recent_bars,
)
from barloom.features.drawdown import add_drawdown
from barloom.features.indicators import Indicator
from barloom.plans.inputs import InputTables
from barloom.schemas import BAR_KEY


def close_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's lagged close prices, at lags ranging from 1 to 50 rows."""
    return _compute_bar_indicators(spark, data_dir, indicators.close_lags())


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return over 1, 5, 10 and 20 rows."""
    return _compute_bar_indicators(spark, data_dir, indicators.returns())


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's momentum (price difference) over 5, 10 and 20 rows."""
    return _compute_bar_indicators(spark, data_dir, indicators.momentum())


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and standard deviations of the close over windows of 5 to 200 rows."""
    return _compute_bar_indicators(spark, data_dir, indicators.rolling_mean_std())


def bollinger_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger bands, their width and the z-score of the close over a 20-row window."""
    return _compute_bar_indicators(
        spark, data_dir, indicators.bollinger(), indicators.zscore()
    )


def distance_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance of each close from the rolling 20-row and 50-row highs and lows."""
    return _compute_bar_indicators(spark, data_dir, indicators.distance_high_low())


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMA) of the close with spans 12, 26 and 50."""
    return _compute_bar_indicators(spark, data_dir, indicators.ema())


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) over 7, 14 and 21 rows."""
    return _compute_bar_indicators(spark, data_dir, indicators.rsi())


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    return _compute_bar_indicators(spark, data_dir, indicators.macd())


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and its 14-row exponential moving average (ATR)."""
    return _compute_bar_indicators(
        spark, data_dir, indicators.true_range(), indicators.atr()
    )


def next_return_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training label (the return to the symbol's next bar) and that bar's timestamp."""
    return _compute_bar_indicators(spark, data_dir, indicators.next_return())


def peak_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running peak and drawdown, as an example of a custom per-symbol calculation."""
    return add_drawdown(
        InputTables(spark, data_dir).complete_bars.select(*BAR_KEY, "close_price")
    ).drop("close_price")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cyclical (sine/cosine) encodings of each bar's UTC weekday and month."""
    return add_calendar_features(
        InputTables(spark, data_dir).complete_bars.select(*BAR_KEY)
    )


def market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pooled index and volatility series with their returns."""
    inputs = InputTables(spark, data_dir)
    return market.build_market_series(inputs.bars, inputs.market)


def market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest index and volatility values as of each bar's timestamp."""
    inputs = InputTables(spark, data_dir)
    return market.build_market_context(inputs.bars, inputs.market).apply(
        inputs.complete_bars.select(*BAR_KEY)
    )


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 59 features and the label for every complete bar, including those of the market series."""
    inputs = InputTables(spark, data_dir)
    return frame.feature_frame(inputs.bars, inputs.market).drop("label_time")


def latest_recursive_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's latest EMA, RSI, MACD and ATR, using only the bars that still have a non-zero weight."""
    inputs = InputTables(spark, data_dir)
    recent_df = get_recent_bars(
        inputs.complete_bars.filter(inputs.market.is_tradable()),
        indicators.RECURSIVE.reach + 1,
    )
    latest_df = compute_latest_indicators(recent_df, indicators.RECURSIVE)
    return latest_df.select(
        "stock", "bar_time", "close_price", *indicators.RECURSIVE.formulas
    )


def _compute_bar_indicators(
    spark: SparkSession, data_dir: str, *parts: Indicator
) -> DataFrame:
    indicator = indicators.combine(parts)
    bars_df = InputTables(spark, data_dir).complete_bars.select(
        *BAR_KEY, *indicator.bar_columns
    )
    return add_indicators(bars_df, indicator).drop(*indicator.bar_columns)
