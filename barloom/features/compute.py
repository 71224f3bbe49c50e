"""Compute indicators over complete bars, either for every bar or only at the end of each series.

Bars are shuffled and sorted once. Non-recursive indicators use only window functions. If there are recursive
(smoothed) indicators, a single Arrow pass in the same stage computes them along with the rolling windows,
which avoids two more window operators over the wide rows. The formulas are always Spark expressions. A series
that is split into segments needs one extra pass over narrow rows to compute each segment's initial smoothing state.

Callers that have already run :func:`barloom.operators.skew.find_skewed_keys` on ``stock`` can pass the result
as ``skewed_keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.features.indicators import Indicator
from barloom.functions.numbers import finite_sql
from barloom.functions.text import quoted
from barloom.functions.times import DAY, floor_to
from barloom.operators.asof import AsOfJoin
from barloom.operators.rolling import (
    RollingKernel,
    apply_steps,
    plan_rolling_extreme,
    plan_rolling_moments,
)
from barloom.operators.scan import ScanKernel, scan
from barloom.operators.segments import (
    IS_OWNED,
    SEGMENT_ID,
    TASK_ID,
    SegmentedSeries,
    drop_overlap_rows,
)
from barloom.operators.skew import NARROW_ROW_BYTES, SkewedKeys, lookup_join
from barloom.operators.smoothing import (
    CARRIED_STATE,
    SmoothingKernel,
    compute_carried_states,
    state_columns,
    warm_up_rows,
)
from barloom.schemas import BAR_ORDER
from barloom.session import checkpoint


def add_indicators(
    bars: DataFrame,
    indicator: Indicator,
    skewed_keys: SkewedKeys | None = None,
    context: AsOfJoin | None = None,
    keep_state: bool = False,
) -> DataFrame:
    """Add the indicator's columns to every bar.

    ``context`` is joined at the cheapest point: after long series are segmented, while the rows are still narrow.
    A broadcast context is joined after the shuffle, so its columns are not shuffled.
    With ``keep_state``, the output also includes the smoothing state columns, as in :func:`compute_series_tails`.
    """
    state_column_names = state_columns(indicator.smoothings) if keep_state else ()
    return _evaluate_formulas(
        _segment_series(bars, indicator, skewed_keys),
        indicator,
        IS_OWNED,
        state_column_names,
        context,
    )


def add_indicators_with_previous(bars: DataFrame, indicator: Indicator) -> DataFrame:
    """Like :func:`add_indicators`, but also add each indicator column's lagged value as ``previous_<name>``."""
    series = _segment_series(bars, indicator, None, extra_before=1)
    lag_exprs = (
        f"lag({name}) {series.over()} AS previous_{name}" for name in indicator.formulas
    )
    is_owned_or_preceding = f"{IS_OWNED} OR lead({IS_OWNED}, 1, false) {series.over()}"
    indicators_df = _evaluate_formulas(
        series, indicator, is_owned_or_preceding, [SEGMENT_ID, IS_OWNED]
    )
    return drop_overlap_rows(
        series.distribute(indicators_df).selectExpr("*", *lag_exprs)
    )


def compute_latest_indicators(
    bars: DataFrame, indicator: Indicator, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Return each symbol's latest bar with the indicator's columns, computed over its full history."""
    series = _segment_series(bars, indicator, skewed_keys, after=1)
    return _evaluate_formulas(series, indicator, _in_last_rows_sql(series, 1))


def compute_series_tails(
    bars: DataFrame, indicator: Indicator, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Reduce each symbol's history to the rows and state needed to update the indicator incrementally.

    A tail is the last ``indicator.window_rows`` bars plus the smoothing state computed over the full history.
    The union of the tails and later bars can be passed to any function in this module in place of
    the full history; the results are valid from each tail's last bar onward.
    """
    series = _segment_series(bars, indicator, skewed_keys, after=indicator.window_rows)
    smoothing_indicator = Indicator(
        {}, lags=indicator.lags, smoothings=indicator.smoothings
    )
    tail_filter = _in_last_rows_sql(series, indicator.window_rows)
    return _evaluate_formulas(
        series, smoothing_indicator, tail_filter, state_columns(indicator.smoothings)
    )


def get_recent_bars(bars: DataFrame, min_bars: int) -> DataFrame:
    """Return enough of each symbol's latest days to cover ``min_bars`` bars. Older bars are scanned but not shuffled.

    This is an optimization for frequent refreshes. If ``min_bars`` exceeds an indicator's lookback, the dropped bars
    have zero weight in its latest value.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stock").orderBy(F.desc("day"))
    )
    start_days = checkpoint(
        bars.groupBy("stock", floor_to("bar_time", DAY).alias("day"))
        .count()
        .withColumn("count", cumulative_count)
        .filter(F.col("count") >= min_bars)
        .groupBy("stock")
        .agg(F.max("day").alias("_start"))
    )
    joined = lookup_join(bars, start_days, ["stock"], "left")
    return joined.filter("_start IS NULL OR bar_time >= _start").select(
        *map(quoted, bars.columns)
    )


def _segment_series(
    bars: DataFrame,
    indicator: Indicator,
    skewed_keys: SkewedKeys | None,
    extra_before: int = 0,
    after: int = 0,
) -> SegmentedSeries:
    before = (
        max(indicator.window_rows - 1, warm_up_rows(indicator.smoothings))
        + extra_before
    )
    return SegmentedSeries(
        bars,
        "stock",
        BAR_ORDER,
        before,
        max(after, int(indicator.looks_ahead)),
        skewed_keys,
    )


def _in_last_rows_sql(series: SegmentedSeries, num_rows: int) -> str:
    return f"{IS_OWNED} AND lead(close_price, {num_rows}) {series.over()} IS NULL"


def _build_lag_expressions(
    series: SegmentedSeries, indicator: Indicator
) -> dict[str, str]:
    return {
        f"_close_{n}": f"lag(close_price, {n}) {series.over()}" for n in indicator.lags
    }


def _with_carried_states(series: SegmentedSeries, indicator: Indicator) -> DataFrame:
    """Return the series' rows, with each segment's initial smoothing state joined onto its overlap rows."""
    if series.long_rows is None or not indicator.smoothings:
        return series.rows
    lagged = apply_steps(
        series.distribute(series.long_rows), [_build_lag_expressions(series, indicator)]
    )
    states = checkpoint(
        compute_carried_states(lagged, series, indicator.smoothings)
    ).withColumn(IS_OWNED, F.lit(False))
    row_bytes = NARROW_ROW_BYTES + 8 * len(state_columns(indicator.smoothings))
    long_rows = lookup_join(
        series.long_rows, states, [series.key, SEGMENT_ID, IS_OWNED], "left", row_bytes
    )
    return series.short_rows.unionByName(long_rows, allowMissingColumns=True)


def _evaluate_formulas(
    series: SegmentedSeries,
    indicator: Indicator,
    filter_sql: str,
    internal_columns: Sequence[str] = (),
    context: AsOfJoin | None = None,
) -> DataFrame:
    """Return the rows matching ``filter_sql``, with the input columns, ``internal_columns`` and the formula results."""
    state_column_names = state_columns(indicator.smoothings)
    bars = _with_carried_states(series, indicator)
    if context and context.counts_rows_first:
        bars = series.distribute(context.apply(bars))
    else:
        bars = series.distribute(bars)
        bars = context.apply(bars) if context else bars
    columns = [
        name
        for name in bars.columns
        if name
        not in (SEGMENT_ID, IS_OWNED, TASK_ID, CARRIED_STATE, *state_column_names)
    ]
    offset_exprs = _build_lag_expressions(series, indicator)
    if indicator.looks_ahead:
        offset_exprs["_next_close"] = f"lead(close_price) {series.over()}"
        offset_exprs["label_time"] = f"lead(bar_time) {series.over()}"
        columns.append("label_time")
    columns += internal_columns

    if indicator.smoothings:
        kernels: list[ScanKernel] = [
            SmoothingKernel(indicator.smoothings, bars.columns)
        ]
        if indicator.moments or indicator.extremes:
            kernels.append(
                RollingKernel(
                    "close_price",
                    "high_price",
                    "low_price",
                    indicator.moments,
                    indicator.extremes,
                )
            )
        passthrough_columns = [
            name
            for name in dict.fromkeys([*columns, *offset_exprs])
            if name not in state_column_names
        ]
        formula_inputs = scan(
            apply_steps(bars, [offset_exprs]),
            series,
            kernels,
            passthrough_columns,
            filter_sql,
        )
    else:
        formula_inputs = apply_steps(
            bars,
            [{**offset_exprs, "_keep": filter_sql}],
            plan_rolling_moments(series, "close_price", indicator.moments),
            plan_rolling_extreme(series, "max", "high_price", indicator.extremes),
            plan_rolling_extreme(series, "min", "low_price", indicator.extremes),
        ).filter("_keep")

    quoted_columns = [quoted(name) for name in columns]
    raw_results = formula_inputs.selectExpr(
        *quoted_columns,
        *(f"{sql} AS {name}" for name, sql in indicator.formulas.items()),
    )
    return raw_results.selectExpr(
        *quoted_columns,
        *(f"{finite_sql(name)} AS {name}" for name in indicator.formulas),
    )
