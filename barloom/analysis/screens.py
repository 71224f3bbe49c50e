"""Per-stock metrics for screening and risk analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.features import indicators
from barloom.features.compute import (
    add_indicators,
    add_indicators_with_previous,
    compute_latest_indicators,
)
from barloom.features.market import find_long_series, build_market_context
from barloom.functions.numbers import CONSTANT_STD_THRESHOLD, finite
from barloom.functions.times import SECOND
from barloom.ingest.cleaning import complete_bars
from barloom.schemas import BAR_KEY, LABEL
from barloom.symbols import DEFAULT_MARKET, MarketSymbols

# Standard signals as (indicator column, direction, threshold), where +1 means above the threshold and -1 below.
SIGNALS = {
    "macd_up": ("macd_histogram", +1, 0),
    "macd_down": ("macd_histogram", -1, 0),
    "rsi_high": ("rsi_14", +1, 70),
    "rsi_low": ("rsi_14", -1, 30),
    "above_band": ("zscore_20", +1, 2),
    "below_band": ("zscore_20", -1, -2),
}
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
MARKET_RETURNS = ("market_return_1", "vix_return_1")

# Values this close to a threshold do not count as crossing it, so floating-point error never triggers a signal.
_SIGNAL_TOLERANCE = 1e-9
_QUANTILE_ACCURACY = 2_000


def get_latest_snapshot(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> DataFrame:
    """Return each stock's latest close, return, rolling mean, z-score and RSI, and its lag behind the newest stock bar."""
    closes = _select_stock_closes(bars, market)
    snapshot_indicators = indicators.combine(
        [
            indicators.returns([1]),
            indicators.rolling_mean_std([20]),
            indicators.zscore(),
            indicators.rsi([14]),
        ]
    )
    max_bar_micros = closes.agg(F.max(F.unix_micros("bar_time"))).scalar()
    latest = compute_latest_indicators(closes, snapshot_indicators)
    return latest.withColumn(
        "lag", max_bar_micros - F.unix_micros("bar_time")
    ).selectExpr(
        "stock",
        "bar_time",
        "close_price",
        "return_1",
        "rolling_mean_20",
        "zscore_20",
        "rsi_14",
        f"lag div {SECOND} AS seconds_behind",
    )


def compute_return_quantiles(
    bars: DataFrame,
    market: MarketSymbols = DEFAULT_MARKET,
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Return approximate quantiles of each stock's one-bar returns, using sketches that merge across tasks."""
    returns = add_indicators(
        _select_stock_closes(bars, market), indicators.returns([1])
    )
    percentiles = F.percentile_approx(
        "return_1", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        returns.filter(F.isnotnull("return_1"))
        .groupBy("stock")
        .agg(
            F.count("*").alias("return_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def compute_market_sensitivity(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> DataFrame:
    """Return the beta and correlation of each stock's one-bar return against each of ``MARKET_RETURNS``."""
    skewed_keys = find_long_series(bars, market)
    closes = _select_stock_closes(bars, market)
    return_pairs = (
        add_indicators(
            closes,
            indicators.returns([1]),
            skewed_keys,
            context=build_market_context(bars, market, skewed_keys),
        )
        .unpivot(["stock", "return_1"], list(MARKET_RETURNS), "driver", "market_return")
        .dropna()
    )
    covariance = F.covar_pop("return_1", "market_return")
    market_std = _std_unless_constant("market_return")
    stock_std = _std_unless_constant("return_1")
    return return_pairs.groupBy("stock", "driver").agg(
        F.count("*").alias("pair_count"),
        finite(covariance / market_std / market_std).alias("beta"),
        finite(covariance / market_std / stock_std).alias("correlation"),
    )


def compute_signal_returns(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> DataFrame:
    """Count how often each of ``SIGNALS`` triggered for each stock and summarize the next-bar returns.

    A signal triggers only on the bar where its indicator crosses the threshold, not while it stays past it.
    """
    required_indicators = indicators.combine(
        [
            indicators.macd(),
            indicators.rsi([14]),
            indicators.zscore(),
            indicators.next_return(),
        ]
    )
    indicators_df = add_indicators_with_previous(
        _select_stock_closes(bars, market), required_indicators
    )

    def is_past_threshold(column: str, direction: int, threshold: float) -> Column:
        return (F.col(column) - threshold) * direction > _SIGNAL_TOLERANCE

    triggered_signals = [
        F.when(
            is_past_threshold(column, *rule)
            & ~is_past_threshold(f"previous_{column}", *rule),
            name,
        )
        for name, (column, *rule) in SIGNALS.items()
    ]
    return (
        indicators_df.select(
            "stock", LABEL, F.explode(F.array(*triggered_signals)).alias("signal_name")
        )
        .dropna()
        .groupBy("stock", "signal_name")
        .agg(
            F.count("*").alias("firings"),
            F.avg(LABEL).alias("mean_return"),
            F.avg((F.col(LABEL) > 0).cast("double")).alias("up_share"),
        )
    )


def _select_stock_closes(bars: DataFrame, market: MarketSymbols) -> DataFrame:
    return (
        complete_bars(bars).filter(market.is_tradable()).select(*BAR_KEY, "close_price")
    )


def _std_unless_constant(column: str) -> Column:
    std = F.stddev_pop(column)
    return F.when(std >= CONSTANT_STD_THRESHOLD, std)
