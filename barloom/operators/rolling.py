"""Rolling statistics over the last n rows, at a cost that is nearly independent of n.

Spark recomputes a sliding frame for every row, so a 200-row window costs 200 updates per row. Here only
short windows use a frame. Longer windows are merged from adjacent subwindows, fetched with ``lag``.
Unlike differencing cumulative sums, this accumulates no rounding error from values outside the window.

A statistic is planned as a list of steps. Each step maps new column names to SQL expressions that may reference
columns from earlier steps. All steps share one shuffle and one sort. For data that already passes through Arrow,
:class:`RollingKernel` computes the same columns more cheaply.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import zip_longest

import numpy as np
from pyspark.sql import DataFrame

from barloom.operators.scan import POSITION
from barloom.operators.segments import SegmentedSeries

WindowStep = dict[str, str]
_ArrayPair = tuple[np.ndarray, np.ndarray]

_MAX_FRAME_ROWS = 10
_MAX_PARTS = 10


def apply_steps(df: DataFrame, *plans: list[WindowStep]) -> DataFrame:
    """Apply several plans step by step, so that corresponding steps share window operators."""
    for steps in zip_longest(*plans, fillvalue={}):
        columns = {name: sql for step in steps for name, sql in step.items()}
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in columns.items()))
    return df


def plan_rolling_moments(
    series: SegmentedSeries, column: str, lengths: Iterable[int]
) -> list[WindowStep]:
    """Plan the rolling mean ``_mean_n`` and sample variance ``_var_n`` of a non-null column; null before row n.

    Subwindows are merged as in Chan, Golub and LeVeque (1983). A constant window has a variance of exactly 0.
    """
    frame_lengths, merge_levels = _plan_merge_levels(lengths)
    steps: list[WindowStep] = [{}]
    for n in frame_lengths:
        steps[0][f"_mean_{n}"] = _full_window_expr(series, f"avg({column})", n)
        steps[0][f"_var_{n}"] = _full_window_expr(series, f"var_samp({column})", n)
    for level in merge_levels:
        lag_step: WindowStep = {}
        mean_step: WindowStep = {}
        variance_step: WindowStep = {}
        for n, sub_len in level.items():
            sub_means = _plan_subwindows(
                series, f"_mean_{sub_len}", sub_len, n, lag_step
            )
            sub_variances = _plan_subwindows(
                series, f"_var_{sub_len}", sub_len, n, lag_step
            )
            newest, *older = sub_means
            mean_step[f"_mean_{n}"] = (
                f"{newest} + ({' + '.join(f'({m} - {newest})' for m in older)}) / {n // sub_len}"
            )
            within = " + ".join(sub_variances)
            between = " + ".join(
                f"({m} - _mean_{n}) * ({m} - _mean_{n})" for m in sub_means
            )
            variance_step[f"_var_{n}"] = (
                f"({sub_len - 1} * ({within}) + {sub_len} * ({between})) / {n - 1}"
            )
        steps += [lag_step, mean_step, variance_step]
    return steps


def plan_rolling_extreme(
    series: SegmentedSeries, agg: str, column: str, lengths: Iterable[int]
) -> list[WindowStep]:
    """Plan the rolling ``_max_n`` or ``_min_n`` of a non-null column, depending on ``agg``; null before row n."""
    combine = {"max": "greatest", "min": "least"}[agg]
    frame_lengths, merge_levels = _plan_merge_levels(lengths)
    steps = [
        {
            f"_{agg}_{n}": _full_window_expr(series, f"{agg}({column})", n)
            for n in frame_lengths
        }
    ]
    for level in merge_levels:
        lag_step: WindowStep = {}
        extreme_step: WindowStep = {}
        for n, sub_len in level.items():
            sub_cols = _plan_subwindows(
                series, f"_{agg}_{sub_len}", sub_len, n, lag_step
            )
            extreme_step[f"_{agg}_{n}"] = (
                f"IF({sub_cols[-1]} IS NULL, NULL, {combine}({', '.join(sub_cols)}))"
            )
        steps += [lag_step, extreme_step]
    return steps


class RollingKernel:
    """Computes the columns of :func:`plan_rolling_moments` and :func:`plan_rolling_extreme`, with NaN for null."""

    def __init__(
        self,
        value: str,
        high: str,
        low: str,
        moments: Sequence[int],
        extremes: Sequence[int],
    ) -> None:
        self.inputs = {"_value": value} | (
            {"_high": high, "_low": low} if extremes else {}
        )
        self._moments, self._extremes = moments, extremes
        self._lengths = {f"_{name}_{n}": n for n in moments for name in ("mean", "var")}
        self._lengths |= {
            f"_{name}_{n}": n for n in extremes for name in ("max", "min")
        }
        self.outputs = list(self._lengths)
        self._earlier = {
            name: np.zeros(max(self._lengths.values())) for name in self.inputs
        }

    def advance(self, batch: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        num_rows = len(batch[POSITION])
        values = {
            name: np.append(history, batch[name])
            for name, history in self._earlier.items()
        }
        self._earlier = {name: array[num_rows:] for name, array in values.items()}

        moments = {1: (values["_value"], np.zeros_like(values["_value"]))}
        extremes = {1: (values.get("_high"), values.get("_low"))}
        result = {}
        for n in self._moments:
            mean, sum_squared_deviations = _merge_half_windows(
                n, moments, _merge_moments
            )
            result |= {
                f"_mean_{n}": mean,
                f"_var_{n}": sum_squared_deviations / (n - 1),
            }
        for n in self._extremes:
            result[f"_max_{n}"], result[f"_min_{n}"] = _merge_half_windows(
                n, extremes, _merge_extremes
            )
        # Mask incomplete windows, which would include values from the previous series.
        return {
            name: np.where(batch[POSITION] >= n, result[name][-num_rows:], np.nan)
            for name, n in self._lengths.items()
        }


def _merge_half_windows(
    length: int, cache: dict[int, _ArrayPair], merge: Callable[..., _ArrayPair]
) -> _ArrayPair:
    """Compute statistics for all windows of ``length`` rows by recursively merging halves, memoised in ``cache``."""
    if length not in cache:
        older_rows = length // 2
        newer_rows = length - older_rows
        older = tuple(
            np.roll(array, newer_rows)
            for array in _merge_half_windows(older_rows, cache, merge)
        )
        cache[length] = merge(
            older, older_rows, _merge_half_windows(newer_rows, cache, merge), newer_rows
        )
    return cache[length]


def _merge_moments(
    older: _ArrayPair, older_rows: int, newer: _ArrayPair, newer_rows: int
) -> _ArrayPair:
    delta = newer[0] - older[0]
    weight = newer_rows / (older_rows + newer_rows)
    return older[0] + delta * weight, older[1] + newer[1] + delta * delta * (
        older_rows * weight
    )


def _merge_extremes(
    older: _ArrayPair, _older_rows: int, newer: _ArrayPair, _newer_rows: int
) -> _ArrayPair:
    return np.maximum(older[0], newer[0]), np.minimum(older[1], newer[1])


def _plan_merge_levels(
    lengths: Iterable[int],
) -> tuple[list[int], list[dict[int, int]]]:
    """Return the lengths computed with a window frame and the merge levels, each as {length: subwindow length}."""
    requested = set(lengths)
    if not requested:
        return [], []
    gcd = math.gcd(*requested)
    base = max(n for n in range(1, _MAX_FRAME_ROWS + 1) if gcd % n == 0)
    if base == 1:
        return sorted(requested), []
    planned = {base}
    levels = []
    while level := {
        n: sub_len
        for n in sorted(requested - planned)
        for sub_len in sorted(planned)
        if _can_merge(n, sub_len)
    }:
        levels.append(level)
        planned.update(level)
    return sorted({base} | (requested - planned)), levels


def _can_merge(length: int, sub_len: int) -> bool:
    return length % sub_len == 0 and length // sub_len <= _MAX_PARTS


def _full_window_expr(series: SegmentedSeries, aggregate: str, length: int) -> str:
    return f"IF(row_number() {series.over()} >= {length}, {aggregate} {series.over(length)}, NULL)"


def _plan_subwindows(
    series: SegmentedSeries, name: str, sub_len: int, length: int, lag_step: WindowStep
) -> list[str]:
    """Return the column names of a window's subwindows, newest first, and add the required lags to ``lag_step``."""
    lags = {
        f"{name}_{offset}": f"lag({name}, {offset}) {series.over()}"
        for offset in range(sub_len, length, sub_len)
    }
    lag_step.update(lags)
    return [name, *lags]
