"""Technical indicator definitions.

Each function returns an :class:`Indicator`: SQL formulas and the intermediate columns they depend on.
:func:`barloom.features.compute.add_indicators` evaluates any combination of them in a single pass.

Periods are measured in rows, not hours. A value is null until its window is full, and wherever it is undefined.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from barloom.operators.smoothing import ROWS_SEEN, Smoothing, lookback_rows
from barloom.schemas import LABEL, VALUE_COLUMNS

# Default periods for the standard feature set.
LAG_PERIODS = (1, 2, 3, 5, 10, 20, 50)
RETURN_PERIODS = (1, 5, 10, 20)
ROLLING_PERIODS = (5, 10, 20, 50, 100, 200)
EMA_PERIODS = (12, 26, 50)
RSI_PERIODS = (7, 14, 21)
MOMENTUM_PERIODS = (5, 10, 20)
HIGH_LOW_PERIODS = (20, 50)

# greatest() ignores nulls, so a symbol's first bar falls back to high - low.
_TRUE_RANGE = "greatest(high_price - low_price, abs(high_price - _close_1), abs(low_price - _close_1))"


@dataclass(frozen=True)
class Indicator:
    """Output columns defined as SQL formulas over the bar columns and the intermediate columns below.

    Attributes:
        lags: For each n, ``_close_n`` is the close n rows earlier.
        moments: For each n, ``_mean_n`` and ``_var_n`` are the rolling mean and sample variance of n closes.
        extremes: For each n, ``_max_n`` and ``_min_n`` are the highest high and lowest low over n rows.
        smoothings: Exponential smoothing recurrences, each exposed as a column under its own name.
        looks_ahead: If true, ``_next_close`` is the next row's close, and that row's timestamp is added
            to the output as ``label_time``.
    """

    formulas: Mapping[str, str]
    lags: Sequence[int] = ()
    moments: Sequence[int] = ()
    extremes: Sequence[int] = ()
    smoothings: Sequence[Smoothing] = ()
    looks_ahead: bool = False

    @property
    def window_rows(self) -> int:
        """The number of rows covered by the lags and rolling windows, including the current row."""
        return max([1, *(n + 1 for n in self.lags), *self.moments, *self.extremes])

    @property
    def reach(self) -> int:
        """The total lookback: the number of preceding rows that can affect a value in double precision."""
        return self.window_rows - 1 + lookback_rows(self.smoothings)

    @property
    def bar_columns(self) -> list[str]:
        """The bar value columns this indicator reads. Spark cannot prune unused columns through an Arrow UDF."""
        sql = " ".join(
            [
                *self.formulas.values(),
                *(str(smoothing.source) for smoothing in self.smoothings),
            ]
        )
        required_cols = {
            "close_price",
            *(("high_price", "low_price") if self.extremes else ()),
        }
        return [name for name in VALUE_COLUMNS if name in required_cols or name in sql]


def combine(indicators: Iterable[Indicator]) -> Indicator:
    """Merge indicators into one, preserving column order. Shared intermediate columns are computed once."""
    components = list(indicators)
    return Indicator(
        formulas={
            name: sql
            for component in components
            for name, sql in component.formulas.items()
        },
        lags=sorted({n for component in components for n in component.lags}),
        moments=sorted({n for component in components for n in component.moments}),
        extremes=sorted({n for component in components for n in component.extremes}),
        smoothings=list(
            dict.fromkeys(
                smoothing
                for component in components
                for smoothing in component.smoothings
            )
        ),
        looks_ahead=any(component.looks_ahead for component in components),
    )


def close_lags(periods: Sequence[int] = LAG_PERIODS) -> Indicator:
    """Close price lagged by n rows."""
    return Indicator({f"close_lag_{n}": f"_close_{n}" for n in periods}, lags=periods)


def returns(periods: Sequence[int] = RETURN_PERIODS) -> Indicator:
    """Simple return of the close over n rows, as a fraction."""
    return Indicator(
        {f"return_{n}": f"try_divide(close_price, _close_{n}) - 1" for n in periods},
        lags=periods,
    )


def momentum(periods: Sequence[int] = MOMENTUM_PERIODS) -> Indicator:
    """Change in the close over n rows, in price units."""
    return Indicator(
        {f"momentum_{n}": f"close_price - _close_{n}" for n in periods}, lags=periods
    )


def rolling_mean_std(periods: Sequence[int] = ROLLING_PERIODS) -> Indicator:
    """Rolling mean and sample standard deviation of the last n closes."""
    formulas = {}
    for n in periods:
        formulas |= {
            f"rolling_mean_{n}": f"_mean_{n}",
            f"rolling_std_{n}": f"sqrt(_var_{n})",
        }
    return Indicator(formulas, moments=periods)


def bollinger(period: int = 20, num_std: float = 2) -> Indicator:
    """Bollinger Bands around the rolling mean, and the bandwidth relative to that mean."""
    middle = f"_mean_{period}"
    band_offset = f"{num_std}D * sqrt(_var_{period})"
    formulas = {
        "bollinger_middle": middle,
        "bollinger_upper": f"{middle} + {band_offset}",
        "bollinger_lower": f"{middle} - {band_offset}",
        "bollinger_bandwidth": f"try_divide(2 * {band_offset}, {middle})",
    }
    return Indicator(formulas, moments=[period])


def zscore(period: int = 20) -> Indicator:
    """Rolling z-score of the close; null when the window has zero variance."""
    formula = f"try_divide(close_price - _mean_{period}, sqrt(_var_{period}))"
    return Indicator({f"zscore_{period}": formula}, moments=[period])


def distance_high_low(periods: Sequence[int] = HIGH_LOW_PERIODS) -> Indicator:
    """Relative distance of the close from the highest high and the lowest low over n rows."""
    formulas = {
        f"distance_{side}_{n}": f"try_divide(close_price - {prefix}_{n}, {prefix}_{n})"
        for n in periods
        for side, prefix in (("high", "_max"), ("low", "_min"))
    }
    return Indicator(formulas, extremes=periods)


def ema(periods: Sequence[int] = EMA_PERIODS) -> Indicator:
    """Exponential moving averages (EMA), seeded with the first close and null before row n."""
    emas = {n: _close_ema(n) for n in periods}
    formulas = {
        f"ema_{n}": _null_during_warmup(n, smoothing.name)
        for n, smoothing in emas.items()
    }
    return Indicator(formulas, smoothings=list(emas.values()))


def rsi(periods: Sequence[int] = RSI_PERIODS) -> Indicator:
    """Relative strength index (RSI): smoothed gains as a percentage of smoothed gains plus losses.

    The value is 100 if there are only gains, and null if the price has never changed.
    """
    formulas, smoothings = {}, []
    for n in periods:
        gain = Smoothing(
            f"_gain_{n}", 1 / n, "greatest(close_price - _close_1, 0)", first_row=2
        )
        loss = Smoothing(
            f"_loss_{n}", 1 / n, "greatest(_close_1 - close_price, 0)", first_row=2
        )
        gain_ratio = f"try_divide({gain.name}, {gain.name} + {loss.name})"
        formulas[f"rsi_{n}"] = _null_during_warmup(n + 1, f"100 * {gain_ratio}")
        smoothings += [gain, loss]
    return Indicator(formulas, lags=[1], smoothings=smoothings)


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """MACD line (fast EMA minus slow EMA), signal line (EMA of the MACD line) and histogram (their difference)."""
    emas = (_close_ema(fast), _close_ema(slow))
    signal_ema = Smoothing(
        f"_signal_{fast}_{slow}_{signal}", 2 / (signal + 1), emas, first_row=slow
    )
    macd_line = " - ".join(smoothing.name for smoothing in emas)
    formulas = {
        "macd": _null_during_warmup(slow, macd_line),
        "macd_signal": _null_during_warmup(slow + signal - 1, signal_ema.name),
        "macd_histogram": _null_during_warmup(
            slow + signal - 1, f"{macd_line} - {signal_ema.name}"
        ),
    }
    return Indicator(formulas, smoothings=[signal_ema])


def true_range() -> Indicator:
    """True range: the bar's high-low range, extended to include the previous close."""
    return Indicator({"true_range": _TRUE_RANGE}, lags=[1])


def atr(period: int = 14) -> Indicator:
    """Average true range (ATR): the exponentially smoothed true range."""
    smoothing = Smoothing(f"_range_{period}", 1 / period, _TRUE_RANGE)
    return Indicator(
        {f"atr_{period}": _null_during_warmup(period, smoothing.name)},
        lags=[1],
        smoothings=[smoothing],
    )


def next_return() -> Indicator:
    """Training label: the forward return to the symbol's next bar. This is the only column that uses future data."""
    return Indicator(
        {LABEL: "try_divide(_next_close, close_price) - 1"}, looks_ahead=True
    )


def _close_ema(span: int) -> Smoothing:
    return Smoothing(f"_ema_{span}", 2 / (span + 1), "close_price")


def _null_during_warmup(min_rows: int, formula: str) -> str:
    return f"IF({ROWS_SEEN} >= {min_rows}, {formula}, NULL)"


# Per-symbol model features, in the order the model expects.
STANDARD = combine(
    [
        close_lags(),
        returns(),
        rolling_mean_std(),
        ema(),
        rsi(),
        macd(),
        bollinger(),
        atr(),
        distance_high_low(),
        zscore(),
        momentum(),
    ]
)

# Indicators that depend on a symbol's full history.
RECURSIVE = combine([ema(), rsi(), macd(), atr()])
