"""Ordered (unshuffled) train/hold-out splits of labelled rows.

Only the key columns are ranked. A split is then a predicate on the boundary key,
which can be applied to the wide feature DataFrame without a sort or a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.ordering import BLOCK_ID, POSITION, SortedBlocks

BY_SYMBOL = ("stock", "bar_time", "bar_id")
BY_TIME = ("bar_time", "stock", "bar_id")

# The hold-out size is the row count divided by this value, rounded up.
HOLDOUT_PARTS = 5

TRAIN = "train"
PURGED = "purged"
HOLDOUT = "holdout"


@dataclass(frozen=True)
class SplitBoundary:
    """The sort key of a boundary row, as literal columns."""

    key: dict[str, Column]

    def reached(self) -> Column:
        """Return a predicate that is true for rows at or after the boundary."""
        return F.struct(*self.key) >= F.struct(
            *(value.alias(name) for name, value in self.key.items())
        )


class HoldoutSplit:
    """Ranks ``keys`` by ``order_by`` and holds out the last 20%.

    ``BY_SYMBOL`` holds out whole stocks, whose time ranges overlap the training set.
    ``BY_TIME`` holds out the most recent rows, giving a true out-of-time test.
    """

    def __init__(self, keys: DataFrame, order_by: Sequence[str] = BY_SYMBOL) -> None:
        self._order = order_by
        self._blocks = SortedBlocks(keys, order_by)
        self.total = self._blocks.total
        self.holdout_rows = -(-self.total // HOLDOUT_PARTS)
        self.earlier_rows = self.total - self.holdout_rows

    def ranked(self) -> DataFrame:
        """Return the keys with a 1-based ``row_no`` and an ``is_holdout`` flag."""
        ranked_df = self._blocks.rows.withColumn(
            "row_no", self._blocks.row_number()
        ).drop(BLOCK_ID, POSITION)
        return ranked_df.withColumn("is_holdout", F.col("row_no") > self.earlier_rows)

    def boundaries(self, row_numbers: Sequence[int]) -> dict[int, SplitBoundary]:
        """Return the boundary at each of ``row_numbers``, omitting any that are out of range."""
        boundary_df = self.ranked().filter(F.col("row_no").isin(list(row_numbers)))
        rows = boundary_df.select(
            "row_no", "stock", "bar_id", F.unix_micros("bar_time").alias("micros")
        ).collect()
        boundaries = {}
        for row in rows:
            key = {
                "stock": F.lit(row.stock),
                "bar_time": F.timestamp_micros(F.lit(row.micros)),
                "bar_id": F.lit(row.bar_id).cast("bigint"),
            }
            boundaries[row.row_no] = SplitBoundary(
                {name: key[name] for name in self._order}
            )
        return boundaries

    @cached_property
    def _first_holdout(self) -> SplitBoundary | None:
        return self.boundaries([self.earlier_rows + 1]).get(self.earlier_rows + 1)

    def is_holdout(self) -> Column:
        """Return a predicate that selects the hold-out rows of any DataFrame with the key columns."""
        return self._first_holdout.reached() if self._first_holdout else F.lit(False)

    def first_holdout(self, key_col: str) -> Column:
        """Return the value of ``key_col`` on the first hold-out row, or null if there are no rows."""
        return self._first_holdout.key[key_col] if self._first_holdout else F.lit(None)

    def side(self) -> Column:
        """Assign each row to ``train``, ``holdout`` or ``purged``.

        To prevent leakage, a training row is purged if its label uses a price from after the hold-out starts.
        """
        has_leakage = F.col("label_time") > self.first_holdout("bar_time")
        return (
            F.when(self.is_holdout(), HOLDOUT)
            .when(has_leakage, PURGED)
            .otherwise(TRAIN)
        )
