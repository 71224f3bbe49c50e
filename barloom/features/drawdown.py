"""Running peak and drawdown, implemented as a custom per-symbol scan."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from barloom.operators.per_symbol import scan_per_symbol

# (peak close, rows since the peak was last reached, total row count)
PeakState = tuple[float, int, int]


def add_drawdown(bars: DataFrame) -> DataFrame:
    """Add the running peak close, the relative drawdown from it, and the number of bars since the peak."""
    output_schema = "peak_close double, drawdown double, bars_since_peak bigint"
    return scan_per_symbol(bars, _track_peak, output_schema, merge=_merge_peaks)


def _track_peak(
    bars: pd.DataFrame, state: PeakState | None
) -> tuple[pd.DataFrame, PeakState]:
    earlier_peak, earlier_since_peak, earlier_count = state or (-math.inf, 0, 0)
    close = bars["close_price"].to_numpy()
    row_index = np.arange(len(close))
    peak = np.maximum(np.maximum.accumulate(close), earlier_peak)
    since_peak = row_index - np.maximum.accumulate(
        np.where(close == peak, row_index, -1 - earlier_since_peak)
    )
    with np.errstate(all="ignore"):
        drawdown = close / peak - 1
    drawdown[~np.isfinite(drawdown)] = np.nan
    result = pd.DataFrame(
        {"peak_close": peak, "drawdown": drawdown, "bars_since_peak": since_peak}
    )
    return result, (float(peak[-1]), int(since_peak[-1]), earlier_count + len(close))


def _merge_peaks(earlier: PeakState, later: PeakState) -> PeakState:
    (earlier_peak, earlier_since_peak, earlier_count), (
        later_peak,
        later_since_peak,
        later_count,
    ) = (earlier, later)
    if later_peak >= earlier_peak:
        return later_peak, later_since_peak, earlier_count + later_count
    return earlier_peak, earlier_since_peak + later_count, earlier_count + later_count
