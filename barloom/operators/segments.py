"""Window functions over keyed series, with skewed keys split across multiple tasks.

A plain ``Window.partitionBy(key)`` sends a whole series to one task. Here a series that exceeds the skew
threshold is numbered and split into equal-length segments. Each segment also receives overlap rows copied from
just before and after it, so windows give the same results as on the whole series; the overlap rows are dropped
afterwards. Non-skewed series form one segment each and incur none of this overhead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.operators.ordering import BLOCK_ID, POSITION, SortedBlocks
from barloom.operators.skew import SkewedKeys, find_skewed_keys, lookup_join
from barloom.session import checkpoint, core_count

SEGMENT_ID = "_segment"
IS_OWNED = "_own"
TASK_ID = "_task"

# Use several segments per task so that a skewed series can be distributed evenly.
_SEGMENTS_PER_TASK = 4
_MAX_SEGMENT_ROWS = 1_000_000


class SegmentedSeries:
    """A DataFrame segmented for windows that span ``before`` preceding and ``after`` following rows.

    ``key`` must not be null and ``order_by`` must be unique within a key. Pass ``heavy`` if the skewed keys
    are already known; otherwise a Spark job detects them. Compute windows over ``distribute(rows)``, then call
    :func:`drop_overlap_rows`.

    Attributes:
        rows: The input plus ``SEGMENT_ID`` and ``IS_OWNED``, which is false on overlap rows.
        long_rows: The subset of ``rows`` with skewed keys, or None if there are none.
        short_rows: The subset of ``rows`` with non-skewed keys.
        length: The number of rows, excluding overlap, in each segment of a skewed series except the last.
            Derived from the data size by default.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        before: int = 0,
        after: int = 0,
        heavy: SkewedKeys | None = None,
        length: int | None = None,
    ) -> None:
        heavy = find_skewed_keys(df, key) if heavy is None else heavy
        self.key = key
        self.order = tuple(order_by)
        self.partition = (TASK_ID, key, SEGMENT_ID) if heavy else (key,)
        self.rows = self.short_rows = df.selectExpr(
            "*", f"0L AS {SEGMENT_ID}", f"true AS {IS_OWNED}"
        )
        self.long_rows: DataFrame | None = None
        self.length = length or max(
            target_segment_rows(heavy.threshold), before + after
        )
        self._tasks = task_count(df.sparkSession, heavy.total_rows)
        if heavy:
            is_skewed = heavy.include(F.col(key))
            self.long_rows = self._cut(df.filter(is_skewed), before, after)
            self.short_rows = self.rows.filter(~is_skewed)
            self.rows = self.short_rows.unionByName(self.long_rows)

    def _cut(self, df: DataFrame, before: int, after: int) -> DataFrame:
        numbered_df = SortedBlocks(
            df, [self.key, *self.order], self._tasks
        ).with_number_in_key(self.key, "_number")
        first_segment = f"greatest(_number - 1 - {after}, 0) div {self.length}"
        last_segment = f"(_number - 1 + {before}) div {self.length}"
        return (
            numbered_df.selectExpr(
                "*",
                f"explode(sequence({first_segment}, {last_segment})) AS {SEGMENT_ID}",
            )
            .selectExpr(
                "*", f"{SEGMENT_ID} = (_number - 1) div {self.length} AS {IS_OWNED}"
            )
            .drop("_number", BLOCK_ID, POSITION)
        )

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def over(self, frame_rows: int | None = None) -> str:
        """Return the SQL ``OVER`` clause, optionally with a frame of ``frame_rows`` rows ending at the current row."""
        frame = f" ROWS {frame_rows - 1} PRECEDING" if frame_rows else ""
        return f"OVER (PARTITION BY {', '.join(self.partition)} ORDER BY {', '.join(self.order)}{frame})"

    def distribute(self, df: DataFrame, fixed_tasks: bool = False) -> DataFrame:
        """Repartition ``df`` so that each segment is in one partition and windows need no further shuffle.

        Segments of a skewed series are assigned round-robin, since hashing would often put several in one task.
        ``fixed_tasks`` stops Spark from coalescing small partitions, which suits work that scales with the number
        of keys rather than rows.
        """
        if self.long_rows is None:
            return (
                df.repartition(self._tasks, self.key)
                if fixed_tasks
                else df.repartition(self.key)
            )
        task_id = F.pmod(F.hash(self.key) + F.col(SEGMENT_ID), F.lit(self._tasks)).cast(
            "int"
        )
        return df.withColumn(TASK_ID, task_id).repartitionById(self._tasks, TASK_ID)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` with :meth:`distribute` and sort each partition in series order."""
        return self.distribute(df).sortWithinPartitions(*self.partition, *self.order)


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns once the windows are computed."""
    return df.filter(IS_OWNED).drop(SEGMENT_ID, IS_OWNED, TASK_ID)


def with_running_max(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    heavy: SkewedKeys | None = None,
) -> DataFrame:
    """Add the running maximum of ``value`` within each series as ``output_col``."""
    series = SegmentedSeries(df, key, order_by, heavy=heavy)
    running_max = F.max(value).over(
        series.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result_df = series.distribute(series.rows).withColumn(output_col, running_max)
    if series.long_rows is not None:
        preceding_window = (
            Window.partitionBy(key)
            .orderBy(SEGMENT_ID)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = checkpoint(
            series.long_rows.groupBy(key, SEGMENT_ID)
            .agg(F.max(value).alias("peak"))
            .select(
                key, SEGMENT_ID, F.max("peak").over(preceding_window).alias("_carried")
            )
        )
        result_df = lookup_join(result_df, carryover_df, [key, SEGMENT_ID], "left")
        result_df = result_df.withColumn(
            output_col, F.greatest(output_col, "_carried")
        ).drop("_carried")
    return drop_overlap_rows(result_df)


def target_segment_rows(threshold: int) -> int:
    """Return the segment size for keys with more than ``threshold`` rows."""
    return max(min(threshold // _SEGMENTS_PER_TASK, _MAX_SEGMENT_ROWS), 1)


def task_count(spark: SparkSession, total_rows: int) -> int:
    """Return a task count that gives each task at most a few full segments, with at least one task per core."""
    return max(
        core_count(spark), total_rows // (_SEGMENTS_PER_TASK * _MAX_SEGMENT_ROWS)
    )
