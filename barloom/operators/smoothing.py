"""Exponential smoothing, the only indicator primitive that window functions cannot express.

``y = (1 - alpha) * previous y + alpha * x`` depends on the whole series, but it is linear. The segments of a long
series are therefore first processed in parallel, each as an independent series. :func:`compute_carried_states` then
corrects the end states sequentially, using two rows per segment, and each segment is rerun from its corrected state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.scan import POSITION, scan
from barloom.operators.segments import IS_OWNED, SEGMENT_ID, SegmentedSeries

ROWS_SEEN = "_rows_seen"
# Array column that holds the values of all state columns.
CARRIED_STATE = "_carried_state"

# Log of half the smallest positive double; any smaller weight underflows to 0.0.
_LOG_UNDERFLOW = -1075 * math.log(2)


@dataclass(frozen=True)
class Smoothing:
    """A smoothing recurrence, output as column ``name`` and seeded with the input at row ``first_row`` of a series.

    ``source`` is a SQL expression, or a pair of smoothings whose difference is smoothed.
    """

    name: str
    alpha: float
    source: str | tuple[Smoothing, Smoothing]
    first_row: int = 1

    @property
    def parents(self) -> tuple[Smoothing, ...]:
        return () if isinstance(self.source, str) else self.source


def lookback_rows(smoothings: Sequence[Smoothing]) -> int:
    """Return the number of preceding rows that can have a non-zero weight in any of the recurrences."""

    def rows_to_underflow(smoothing: Smoothing) -> int:
        return (
            math.ceil(_LOG_UNDERFLOW / math.log1p(-smoothing.alpha))
            if smoothing.alpha < 1
            else 0
        )

    return max(
        (
            spec.first_row + rows_to_underflow(spec) + lookback_rows(spec.parents)
            for spec in smoothings
        ),
        default=0,
    )


def warm_up_rows(smoothings: Sequence[Smoothing]) -> int:
    """Return the number of rows needed to initialize all recurrences."""
    return max((spec.first_row for spec in _topological_sort(smoothings)), default=0)


def state_columns(smoothings: Sequence[Smoothing]) -> list[str]:
    """Return the names of the columns that hold the recurrence state after each row."""
    return (
        [ROWS_SEEN, *(spec.name for spec in _topological_sort(smoothings))]
        if smoothings
        else []
    )


class SmoothingKernel:
    """Scan kernel that computes :func:`state_columns` for every row.

    The input ``columns`` may already include the state columns or ``CARRIED_STATE``. Rows where these are set
    keep their values and seed the recurrences for subsequent rows.
    """

    def __init__(self, smoothings: Sequence[Smoothing], columns: Sequence[str]) -> None:
        self._smoothings = _topological_sort(smoothings)
        expressions = dict.fromkeys(
            spec.source for spec in self._smoothings if not spec.parents
        )
        self._sources = {
            sql: f"_source_{index}" for index, sql in enumerate(expressions)
        }
        self.outputs = state_columns(smoothings)
        self.inputs = {name: sql for sql, name in self._sources.items()}
        for index, name in enumerate(self.outputs):
            if seed_exprs := [
                sql
                for column, sql in (
                    (CARRIED_STATE, f"{CARRIED_STATE}[{index}]"),
                    (name, name),
                )
                if column in columns
            ]:
                self.inputs[name] = f"coalesce({', '.join(seed_exprs)})"
        self._last_row = dict.fromkeys(self.outputs, 0.0)

    def advance(self, batch: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        # Index 0 of every array represents the last row of the previous batch.
        missing = np.full(len(batch[POSITION]), np.nan)
        seeds = {
            name: np.append(last, batch.get(name, missing))
            for name, last in self._last_row.items()
        }
        is_seeded = ~np.isnan(seeds[ROWS_SEEN])
        index = np.arange(len(is_seeded))
        run_start = np.maximum.accumulate(
            np.where(is_seeded | np.append(True, batch[POSITION] == 1), index, 0)
        )
        run_offset = index - run_start

        state = {
            ROWS_SEEN: np.where(is_seeded, seeds[ROWS_SEEN], 1)[run_start] + run_offset
        }
        for smoothing in self._smoothings:
            if smoothing.parents:
                source = np.subtract(
                    *(state[parent.name] for parent in smoothing.parents)
                )
            else:
                source = np.append(0.0, batch[self._sources[smoothing.source]])
            x = np.where(is_seeded, seeds[smoothing.name], source)
            # The residual y - x decays geometrically, and each change in x adds an increment to it.
            # Accumulating the residual instead of y keeps a constant input exactly constant.
            decay = 1 - smoothing.alpha
            is_active = ~is_seeded & (state[ROWS_SEEN] > smoothing.first_row)
            increments = np.where(is_active, -decay * np.diff(x, prepend=0.0), 0.0)
            state[smoothing.name] = x + _solve_linear_recurrence(
                increments, decay, run_offset
            )

        self._last_row = {name: values[-1] for name, values in state.items()}
        return {name: values[1:] for name, values in state.items()}


def compute_carried_states(
    df: DataFrame, series: SegmentedSeries, smoothings: Sequence[Smoothing]
) -> DataFrame:
    """Compute ``CARRIED_STATE``, the state just before a segment's first owned row, per key and ``SEGMENT_ID``.

    Each key's first segment is omitted. ``df`` must hold the long series, already partitioned by segment,
    with at least :func:`warm_up_rows` overlap rows before each segment.
    """
    kernel = SmoothingKernel(smoothings, df.columns)
    is_boundary = f"{IS_OWNED} != lead({IS_OWNED}, 1, false) {series.over()}"
    key_cols = [series.key, SEGMENT_ID, IS_OWNED]
    boundary_df = scan(df, series, [kernel], key_cols, is_boundary).select(
        *key_cols, F.array(*kernel.outputs).alias(CARRIED_STATE)
    )
    transition = _transition_matrix(smoothings)
    weights = np.linalg.matrix_power(transition, series.length)
    dependency_mask = np.linalg.matrix_power(transition != 0, len(transition))

    def correct_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = error = np.zeros(len(transition))
        for batch in batches:
            states = []
            local_states = (
                batch[CARRIED_STATE].flatten().to_numpy().reshape(-1, len(transition))
            )
            for segment_id, is_end, local_state in zip(
                *batch.select([SEGMENT_ID, IS_OWNED]).to_pydict().values(), local_states
            ):
                with np.errstate(all="ignore"):
                    if is_end:
                        # Mask the sum so an overflow in one recurrence only propagates to those that depend on it.
                        state = (
                            local_state
                            + np.sum(weights * error, axis=1, where=dependency_mask)
                            if segment_id
                            else local_state
                        )
                    else:
                        error = state - local_state
                states.append(state)
            yield batch.set_column(
                len(key_cols),
                CARRIED_STATE,
                pa.array(states, batch[CARRIED_STATE].type),
            )

    sorted_df = boundary_df.repartition(series.key).sortWithinPartitions(key_cols)
    return (
        sorted_df.mapInArrow(correct_states, boundary_df.schema)
        .filter(~F.col(IS_OWNED))
        .drop(IS_OWNED)
    )


def _transition_matrix(smoothings: Sequence[Smoothing]) -> np.ndarray:
    """Return the matrix that propagates a change in state from one row to the next."""
    basis = dict(
        zip(names := state_columns(smoothings), np.eye(len(names)), strict=True)
    )
    matrix_rows = {ROWS_SEEN: basis[ROWS_SEEN]}
    for spec in _topological_sort(smoothings):
        source = (
            np.subtract(*(matrix_rows[parent.name] for parent in spec.parents))
            if spec.parents
            else 0
        )
        matrix_rows[spec.name] = (1 - spec.alpha) * basis[
            spec.name
        ] + spec.alpha * source
    return np.array(list(matrix_rows.values()))


def _topological_sort(smoothings: Sequence[Smoothing]) -> list[Smoothing]:
    return list(
        dict.fromkeys(
            node
            for spec in smoothings
            for node in (*_topological_sort(spec.parents), spec)
        )
    )


def _solve_linear_recurrence(
    increments: np.ndarray, decay: float, run_offset: np.ndarray
) -> np.ndarray:
    """Solve ``s[i] = decay * s[i - 1] + increments[i]`` within each run, using a stride-doubling prefix scan."""
    sums = increments.copy()
    stride = 1
    max_offset = run_offset.max()
    while stride <= max_offset:
        sums[stride:] += (
            np.where(run_offset[stride:] >= stride, sums[:-stride], 0.0) * decay**stride
        )
        stride *= 2
    return sums
