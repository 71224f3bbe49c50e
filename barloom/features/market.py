"""Market-wide index and volatility features as of each bar's timestamp."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import finite_sql
from barloom.ingest.cleaning import complete_bars
from barloom.operators.asof import AsOfJoin
from barloom.operators.segments import SegmentedSeries, drop_overlap_rows
from barloom.operators.skew import SkewedKeys, find_skewed_keys
from barloom.symbols import DEFAULT_MARKET, INDEX, VOLATILITY, MarketSymbols

_RETURN_PERIODS = (1, 5)
SERIES_LOOK_BACK = max(_RETURN_PERIODS)
_FEATURES_BY_KIND = {
    INDEX: {"return_1": "market_return_1", "return_5": "market_return_5"},
    VOLATILITY: {
        "return_1": "vix_return_1",
        "return_5": "vix_return_5",
        "close_price": "vix_close",
    },
}
MARKET_FEATURES = tuple(
    name for features in _FEATURES_BY_KIND.values() for name in features.values()
)


def find_long_series(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> SkewedKeys:
    """Find the skewed symbols whose series must be split into segments.

    Market symbols are counted per kind, because each kind is merged into a single series.
    """
    symbol_groups = {
        symbols[0]: symbols for symbols in (market.index, market.volatility) if symbols
    }
    stock = F.col("stock")
    group_key = F.coalesce(
        *(F.when(stock.isin(*symbols), key) for key, symbols in symbol_groups.items()),
        stock,
    )
    skewed_keys = find_skewed_keys(bars, group_key)
    if skewed_keys.keys is None:
        return skewed_keys
    return replace(
        skewed_keys,
        keys=tuple(
            symbol
            for key in skewed_keys.keys
            for symbol in symbol_groups.get(key, (key,))
        ),
    )


def build_market_series(
    bars: DataFrame,
    market: MarketSymbols = DEFAULT_MARKET,
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Merge the complete bars of each market kind into one series and compute returns over that series.

    Bars with the same timestamp are deduplicated by keeping the greatest symbol, then the greatest ``bar_id``.
    A return can therefore span two instruments; configure a single symbol per kind to avoid this.
    ``skewed_keys`` is an optional precomputed result of :func:`find_long_series`.
    """
    market_bars = bars.filter(market.is_market())
    skewed_keys = (
        find_long_series(market_bars, market) if skewed_keys is None else skewed_keys
    )
    skewed_kinds = (
        skewed_keys
        if skewed_keys.keys is None
        else replace(skewed_keys, keys=market.kinds_among(skewed_keys.keys))
    )
    deduped = (
        complete_bars(market_bars)
        .groupBy(market.kind().alias("kind"), "bar_time")
        .agg(F.max(F.struct("stock", "bar_id", "close_price")).alias("winner"))
        .select("kind", "bar_time", "winner.stock", "winner.close_price")
    )
    series = SegmentedSeries(
        deduped, "kind", ["bar_time"], before=SERIES_LOOK_BACK, heavy=skewed_kinds
    )
    return_exprs = {
        f"return_{n}": f"try_divide(close_price, lag(close_price, {n}) {series.over()}) - 1"
        for n in _RETURN_PERIODS
    }
    with_returns = series.distribute(series.rows).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in return_exprs.items())
    )
    return drop_overlap_rows(with_returns).selectExpr(
        *deduped.columns, *(f"{finite_sql(name)} AS {name}" for name in return_exprs)
    )


def build_market_context(
    bars: DataFrame,
    market: MarketSymbols = DEFAULT_MARKET,
    skewed_keys: SkewedKeys | None = None,
) -> AsOfJoin:
    """Build the as-of join that adds ``MARKET_FEATURES`` to each bar.

    Values come from the latest :func:`build_market_series` rows at or before ``bar_time``. Rows that precede
    the start of a series get nulls. A kind with no data at all is filled with zeros, so a model keeps the same
    inputs when the optional market data is not collected.
    """
    skewed_keys = (
        find_long_series(bars.filter(market.is_market()), market)
        if skewed_keys is None
        else skewed_keys
    )
    return build_context_from_series(
        build_market_series(bars, market, skewed_keys),
        at_most=len(_FEATURES_BY_KIND) * skewed_keys.most_rows or None,
    )


def build_context_from_series(
    series: DataFrame, at_most: int | None = None
) -> AsOfJoin:
    """Build the :func:`build_market_context` join from precomputed :func:`build_market_series` rows."""
    return AsOfJoin(
        series, "bar_time", "kind", _FEATURES_BY_KIND, absent=0.0, at_most=at_most
    )
