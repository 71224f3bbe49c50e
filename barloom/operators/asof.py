"""Backward as-of join: match each row to the latest reading at or before its timestamp."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.text import quoted
from barloom.operators.segments import target_segment_rows, task_count
from barloom.operators.skew import skew_threshold, max_broadcast_rows
from barloom.session import MIN_SPLIT_ROWS, checkpoint

# Maps each channel to {source column in the readings: output column in the join result}.
OutputsByChannel = Mapping[str, Mapping[str, str]]

# Each level's time buckets are 2^3 times as wide as those of the level below. The last level has only two buckets.
_LEVEL_SHIFTS = np.arange(0, 64, 3)
# Query planning slows down when the plan embeds a local relation with more rows than this.
_MAX_INLINE_ROWS = 20_000
# Caps the size of the period table that the shuffle join collects and broadcasts.
_MAX_PERIODS = 10_000


class AsOfJoin:
    """Joins several independent time series of readings to a DataFrame at once.

    ``readings`` must be unique on ``channel_col`` and ``time_col``, and neither side may have null timestamps.
    Rows earlier than a channel's first reading get nulls, and nulls in the matched reading are preserved.
    If a channel has no readings, its output columns are filled with ``absent``.

    If the readings fit the broadcast limit, the left side is not shuffled. Otherwise it is shuffled once, by
    time period. The readings are counted to choose a strategy, unless the upper bound ``at_most`` fits the limit.
    """

    def __init__(
        self,
        readings: DataFrame,
        time_col: str,
        channel_col: str,
        outputs: OutputsByChannel,
        absent: float | None = None,
        at_most: int | None = None,
    ) -> None:
        self._time = time_col
        self._channel = channel_col
        self._outputs = outputs
        self._absent = absent
        columns = list(
            dict.fromkeys(name for renames in outputs.values() for name in renames)
        )
        self._readings = readings.filter(F.col(channel_col).isin(list(outputs))).select(
            channel_col, time_col, *columns
        )
        # A broadcast reading becomes up to two rows, each with a key, two bounds and the outputs of all channels.
        limit = max_broadcast_rows(
            readings.sparkSession,
            row_bytes=2 * 8 * (4 + sum(map(len, outputs.values()))),
        )
        if at_most is None or at_most > limit:
            self._readings = checkpoint(self._readings)
            channel_counts = dict(self._readings.groupBy(channel_col).count().collect())
            self._present = set(channel_counts)
            at_most = sum(channel_counts.values())
        self._size = at_most
        self._local: pa.Table | None = None
        if at_most <= limit:
            self._local = self._readings.withColumn(
                time_col, F.unix_micros(time_col)
            ).toArrow()
            self._present = set(self._local[channel_col].unique().to_pylist())

    @property
    def counts_rows_first(self) -> bool:
        """Whether :meth:`apply` triggers a separate Spark job to count the input rows per period."""
        return self._local is None

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the output columns to ``df``."""
        present_outputs = {
            channel: renames
            for channel, renames in self._outputs.items()
            if channel in self._present
        }
        joined_df = df
        if self._local is None:
            joined_df = _join_by_period(
                df,
                self._readings,
                self._size,
                self._time,
                self._channel,
                present_outputs,
            )
        elif present_outputs:
            intervals = _build_intervals(
                self._local, self._time, self._channel, present_outputs
            )
            joined_df = _join_broadcast_intervals(df, intervals, self._time)
        schema = self._readings.schema
        return joined_df.select(
            *map(quoted, df.columns),
            *(
                (
                    target
                    if channel in present_outputs
                    else F.lit(self._absent).cast(schema[src].dataType).alias(target)
                )
                for channel, renames in self._outputs.items()
                for src, target in renames.items()
            ),
        )


def _build_intervals(
    readings: pa.Table, time_col: str, channel_col: str, outputs: OutputsByChannel
) -> pa.Table:
    """Split the full time range into inclusive ``[_first, _last]`` intervals in which every output is constant."""
    int64_info = np.iinfo(np.int64)
    starts = np.unique(np.append(readings[time_col].to_numpy(), int64_info.min))
    columns = {"_first": starts, "_last": np.append(starts[1:] - 1, int64_info.max)}
    for channel, renames in outputs.items():
        channel_readings = readings.filter(
            pc.equal(readings[channel_col], channel)
        ).sort_by(time_col)
        latest_indices = (
            np.searchsorted(channel_readings[time_col].to_numpy(), starts, side="right")
            - 1
        )
        latest_readings = channel_readings.take(
            pa.array(latest_indices, mask=latest_indices < 0)
        )
        columns |= {target: latest_readings[src] for src, target in renames.items()}
    return pa.table(columns)


def _join_broadcast_intervals(
    df: DataFrame, intervals: pa.Table, time_col: str
) -> DataFrame:
    """Match each row to its interval with a broadcast hash join on multi-level time buckets.

    Each interval is indexed at the narrowest bucket width at which it spans at most two buckets, so a bucket
    holds at most ten intervals. A row probes one bucket per width in use, which bounds the work per row however
    unevenly the intervals are spaced.
    """
    starts = intervals["_first"].to_numpy()
    ends = intervals["_last"].to_numpy()
    shifts = np.zeros_like(starts)
    for shift in _LEVEL_SHIFTS[::-1]:
        shifts[ends >> shift <= (starts >> shift) + 1] = shift
    by_start, by_end = (
        intervals.append_column("_bucket", [ts >> shifts << 6 | shifts])
        for ts in (starts, ends)
    )
    bucketed = pa.concat_tables(
        [by_start, by_end.filter(starts >> shifts != ends >> shifts)]
    )
    lookup_df = df.sparkSession.createDataFrame(bucketed)
    if bucketed.num_rows > _MAX_INLINE_ROWS:
        lookup_df = checkpoint(lookup_df)

    buckets = (
        f"shiftleft(shiftright(unix_micros({time_col}), {shift}), 6) | {shift}"
        for shift in np.unique(shifts)
    )
    return (
        df.selectExpr("*", f"explode(array({', '.join(buckets)})) AS _bucket")
        .join(F.broadcast(lookup_df), "_bucket")
        .filter(f"unix_micros({time_col}) BETWEEN _first AND _last")
    )


def _join_by_period(
    df: DataFrame,
    readings: DataFrame,
    num_readings: int,
    time_col: str,
    channel_col: str,
    outputs: OutputsByChannel,
) -> DataFrame:
    """Split time into periods with roughly equal numbers of readings and forward-fill within each period.

    Skewed periods are salted: their rows are hashed across several salt values (``_lane``),
    and the period's readings are replicated to each one.
    """
    spark = df.sparkSession
    # Pack each reading into a struct so that forward-filling never mixes values from different readings.
    payloads = {
        f"_reading_{index}": F.when(
            F.col(channel_col) == channel,
            F.struct(*(F.col(src).alias(target) for src, target in renames.items())),
        )
        for index, (channel, renames) in enumerate(outputs.items())
    }
    readings = readings.withColumns(payloads).select(time_col, *payloads)
    periods = _build_periods(
        readings,
        time_col,
        min(num_readings // MIN_SPLIT_ROWS.get(spark) + 1, _MAX_PERIODS),
    )
    counts = dict(
        _join_broadcast_intervals(df.select(time_col), periods, time_col)
        .groupBy("_first")
        .count()
        .collect()
    )
    rows_per_salt = target_segment_rows(skew_threshold(spark, sum(counts.values())))
    n_salts = np.array(
        [
            counts.get(start, 0) // rows_per_salt + 1
            for start in periods["_first"].to_pylist()
        ]
    )
    periods = periods.append_column("_lanes", [n_salts]).append_column(
        "_first_lane", [np.cumsum(n_salts) - n_salts]
    )

    # Carry each period's latest readings into the next period. The unpartitioned window has only one row per period.
    latest_aggs = (
        F.max_by(name, F.when(F.isnotnull(name), F.col(time_col))).alias(name)
        for name in payloads
    )
    carryover_df = (
        _join_broadcast_intervals(readings, periods, time_col)
        .filter(F.col("_last") < np.iinfo(np.int64).max)
        .groupBy(F.timestamp_micros(F.col("_last") + 1).alias(time_col))
        .agg(*latest_aggs)
        .select(
            time_col,
            *(
                F.last(name, True).over(Window.orderBy(time_col)).alias(name)
                for name in payloads
            ),
        )
    )
    right_df = (
        checkpoint(carryover_df)
        .withColumn("_turn", F.lit(0))
        .union(readings.withColumn("_turn", F.lit(1)))
    )
    all_salts = "explode(sequence(_first_lane, _first_lane + _lanes - 1)) AS _lane"
    salt = f"_first_lane + pmod(xxhash64({', '.join(map(quoted, df.columns))}), _lanes) AS _lane"
    replicated_df = _join_broadcast_intervals(right_df, periods, time_col).selectExpr(
        *right_df.columns, all_salts
    )
    salted_df = _join_broadcast_intervals(df, periods, time_col).selectExpr(
        *map(quoted, df.columns), "2 _turn", salt
    )

    num_tasks = task_count(spark, sum(counts.values()) + num_readings)
    fill_window = (
        Window.partitionBy("_lane")
        .orderBy(time_col, "_turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted_df.unionByName(replicated_df, allowMissingColumns=True)
        .withColumn("_lane", F.col("_lane").cast("int"))
        .repartitionById(num_tasks, "_lane")
        .withColumns({name: F.last(name, True).over(fill_window) for name in payloads})
        .filter("_turn = 2")
        .select("*", *(f"{name}.*" for name in payloads))
    )


def _build_periods(readings: DataFrame, time_col: str, max_periods: int) -> pa.Table:
    """Split the full time range into up to ``max_periods`` non-empty, inclusive ``[_first, _last]`` periods."""
    quantiles = f"array({', '.join(f'{i / max_periods}D' for i in range(max_periods))})"
    starts = np.unique(
        readings.selectExpr(
            f"percentile_approx(unix_micros({time_col}), {quantiles})"
        ).first()[0]
    )[1:]
    int64_info = np.iinfo(np.int64)
    return pa.table(
        {
            "_first": np.append(int64_info.min, starts),
            "_last": np.append(starts - 1, int64_info.max),
        }
    )
