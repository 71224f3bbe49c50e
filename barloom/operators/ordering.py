"""Sort and number rows without a global window or a window over an entire key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.skew import lookup_join
from barloom.session import checkpoint

BLOCK_ID = "_block"
POSITION = "_place"


class SortedBlocks:
    """A globally sorted DataFrame, range-partitioned into consecutive blocks of roughly equal size.

    The blocks stay balanced even if the leading sort columns are skewed, provided that ``order_by`` uniquely
    identifies each row. Spark derives range bounds from a random sample, so the result is checkpointed to
    ensure that later jobs and retried tasks see the same blocks.

    ``rows`` has the input columns plus ``BLOCK_ID`` and ``POSITION``, which increases by one per row within
    a block. ``blocks`` sets the number of blocks; by default Spark chooses it from the data size.
    """

    def __init__(
        self, df: DataFrame, order_by: Sequence[Column | str], blocks: int | None = None
    ) -> None:
        partitioned_df = (
            df.repartitionByRange(blocks, *order_by)
            if blocks
            else df.repartitionByRange(*order_by)
        )
        position_cols = {
            BLOCK_ID: F.spark_partition_id(),
            POSITION: F.monotonically_increasing_id(),
        }
        self.rows = checkpoint(
            partitioned_df.sortWithinPartitions(*order_by).withColumns(position_cols)
        )

    @cached_property
    def _extents(self) -> dict[int, tuple[int, int]]:
        """First position and row count of each non-empty block; at most one entry per shuffle partition."""
        extents = (
            self.rows.groupBy(BLOCK_ID).agg(F.min(POSITION), F.count("*")).collect()
        )
        return {block: (first, size) for block, first, size in extents}

    @property
    def total(self) -> int:
        return sum(size for _, size in self._extents.values())

    def row_number(self) -> Column:
        """Return the 1-based global row number."""
        extents = [
            self._extents.get(block, (0, 0))
            for block in range(max(self._extents, default=0) + 1)
        ]
        starts = accumulate((size for _, size in extents), initial=1)
        offsets = ", ".join(
            f"{start - first}L"
            for (first, _), start in zip(extents, starts, strict=False)
        )
        return F.expr(f"{POSITION} + array({offsets})[{BLOCK_ID}]")

    def with_number_in_key(self, key: str, output_col: str) -> DataFrame:
        """Add the 1-based row number within each ``key``, which must be the leading sort column.

        Rows with a null key are numbered as one group.
        """
        # Wrap the key in a struct to make the join null-safe.
        df = self.rows.withColumn("_key", F.struct(key))
        stats_df = df.groupBy("_key", BLOCK_ID).agg(
            F.max(POSITION).alias("last"), F.count("*").alias("size")
        )
        running_count = F.sum("size").over(Window.partitionBy("_key").orderBy(BLOCK_ID))
        offsets_df = checkpoint(
            stats_df.select(
                "_key", BLOCK_ID, (running_count - F.col("last")).alias("_offset")
            )
        )
        return (
            lookup_join(df, offsets_df, ["_key", BLOCK_ID])
            .withColumn(output_col, F.col(POSITION) + F.col("_offset"))
            .drop("_key", "_offset")
        )


def last_rows_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the last ``limit`` rows for each key.

    For limits under 1,000, Spark applies the limit within each input partition before the shuffle.
    """
    desc_window = Window.partitionBy(key).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(desc_window))
        .filter(f"_age <= {limit}")
        .drop("_age")
    )
