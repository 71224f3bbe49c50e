"""Classification of symbols as market series or tradable stocks."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.session import MAX_MARKET_SYMBOLS

INDEX = "index"
VOLATILITY = "volatility"
TRADABLE = "tradable"


@dataclass(frozen=True)
class MarketSymbols:
    """Tickers of the market series. Every other symbol is a tradable stock.

    The defaults are the common tickers for the US indices and their volatility index.
    A failed request for an ``optional`` series is skipped instead of failing the collector.
    """

    index: tuple[str, ...] = (
        "SPY",
        "QQQ",
        "^GSPC",
        "GSPC",
        "SPX",
        "IXIC",
        "^IXIC",
        "NASDAQ",
    )
    volatility: tuple[str, ...] = ("VIX", "^VIX")
    optional: tuple[str, ...] = ("SPY", "QQQ", "VIX")

    @classmethod
    def from_table(cls, df: DataFrame) -> MarketSymbols:
        """Load the tickers from a DataFrame with ``stock``, ``kind`` and ``is_optional`` columns."""
        rows = MAX_MARKET_SYMBOLS.collect(df, "market symbols")
        return cls(
            index=tuple(row.stock for row in rows if row.kind == INDEX),
            volatility=tuple(row.stock for row in rows if row.kind == VOLATILITY),
            optional=tuple(row.stock for row in rows if row.is_optional),
        )

    def is_market(self) -> Column:
        return F.col("stock").isin([*self.index, *self.volatility])

    def is_tradable(self) -> Column:
        return ~self.is_market()

    def is_index(self) -> Column:
        return F.col("stock").isin(list(self.index))

    def is_optional(self) -> Column:
        return F.col("stock").isin(list(self.optional))

    def kind(self) -> Column:
        """Classify each row's ``stock`` as ``index``, ``volatility`` or ``tradable``."""
        is_volatility = F.col("stock").isin(list(self.volatility))
        return (
            F.when(self.is_index(), INDEX)
            .when(is_volatility, VOLATILITY)
            .otherwise(TRADABLE)
        )

    def kinds_among(self, symbols: Iterable[str]) -> tuple[str, ...]:
        """Return the market kinds that include at least one of ``symbols``."""
        symbol_set = set(symbols)
        tickers_by_kind = {INDEX: self.index, VOLATILITY: self.volatility}
        return tuple(
            kind
            for kind, tickers in tickers_by_kind.items()
            if symbol_set.intersection(tickers)
        )


DEFAULT_MARKET = MarketSymbols()
