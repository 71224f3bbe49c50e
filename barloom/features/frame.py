"""Build the full feature set shared by training and prediction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BooleanType, NumericType

from barloom.features.calendar import CALENDAR_FEATURES, add_calendar_features
from barloom.features.compute import add_indicators, compute_latest_indicators
from barloom.features.indicators import STANDARD, combine, next_return
from barloom.features.market import (
    MARKET_FEATURES,
    find_long_series,
    build_market_context,
)
from barloom.functions.text import quoted
from barloom.ingest.cleaning import complete_bars
from barloom.operators.asof import AsOfJoin
from barloom.schemas import BAR_KEY, LABEL, VALUE_COLUMNS
from barloom.session import checkpoint, run_concurrently
from barloom.symbols import DEFAULT_MARKET, MarketSymbols

# The 59 numeric features, in the order the model expects.
FEATURES = (*VALUE_COLUMNS, *STANDARD.formulas, *MARKET_FEATURES, *CALENDAR_FEATURES)


def feature_frame(
    bars: DataFrame,
    market: MarketSymbols = DEFAULT_MARKET,
    with_label: bool = True,
    symbols: Column | None = None,
) -> DataFrame:
    """Return one row per complete bar with its key, ``FEATURES``, any extra input columns and, optionally, the label.

    Undefined and warm-up values are null. ``symbols`` is a filter on ``stock`` that selects the series
    to return; the market series supply context whether they are selected or not.
    """
    skewed_keys = find_long_series(bars, market)
    selected_bars = complete_bars(bars if symbols is None else bars.filter(symbols))
    indicator = combine([STANDARD, next_return()]) if with_label else STANDARD
    indicators_df = add_indicators(
        selected_bars,
        indicator,
        skewed_keys,
        context=build_market_context(bars, market, skewed_keys),
    )
    return _select_in_model_order(add_calendar_features(indicators_df))


def compute_latest_features(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> DataFrame:
    """Return each tradable stock's latest :func:`feature_frame` row, without producing the other rows."""
    skewed_keys = find_long_series(bars, market)
    latest, context = run_concurrently(
        bars.sparkSession,
        lambda: compute_latest_indicators(
            complete_bars(bars).filter(market.is_tradable()), STANDARD, skewed_keys
        ),
        lambda: build_market_context(bars, market, skewed_keys),
    )
    return add_context_features(
        checkpoint(latest) if context.counts_rows_first else latest, context
    )


def add_context_features(indicators_df: DataFrame, context: AsOfJoin) -> DataFrame:
    """Add the market and calendar features to rows that have the standard indicators."""
    return _select_in_model_order(add_calendar_features(context.apply(indicators_df)))


def get_numeric_feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric and boolean column names in schema order, excluding the key and the label."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in (*BAR_KEY, LABEL)
    ]


def _select_in_model_order(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *map(quoted, dict.fromkeys([*BAR_KEY, *FEATURES, *df.columns]))
    )
