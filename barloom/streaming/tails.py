"""State for computing indicators incrementally: each symbol's trailing bars (its tail) and recursive state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.features.compute import add_indicators
from barloom.features.indicators import Indicator
from barloom.operators.ordering import last_rows_per_key
from barloom.operators.skew import lookup_join
from barloom.schemas import BAR_ORDER
from barloom.sources.batches import BatchTable

# Compact the tails into a new snapshot once this many delta batches have accumulated.
COMPACT_AFTER = 8


class TailStore:
    """Stores tails as the latest batch of ``snapshots`` plus the subsequent delta batches in ``additions``.

    Each step writes only its own bars and reads a bounded number of batches, however long the stream has run.
    """

    def __init__(
        self, snapshots: BatchTable, additions: BatchTable, indicator: Indicator
    ) -> None:
        self._snapshots = snapshots
        self._additions = additions
        self._indicator = indicator

    def extended(self, bars: DataFrame, step: int) -> DataFrame:
        """Union a step's complete ``bars``, flagged ``is_new``, with the stored tails of only those symbols."""
        tails = lookup_join(
            self._before(step), bars.select("stock").distinct(), ["stock"], "left_semi"
        )
        return bars.withColumn("is_new", F.lit(True)).unionByName(
            tails, allowMissingColumns=True
        )

    def advance(self, bars: DataFrame, step: int) -> DataFrame:
        """Add a step's complete ``bars`` to the store and return them with the indicator columns."""

        def build_delta() -> DataFrame:
            indicators_df = add_indicators(
                self.extended(bars, step), self._indicator, keep_state=True
            )
            return indicators_df.filter("is_new").drop("is_new")

        def build_snapshot() -> DataFrame:
            return last_rows_per_key(
                self._before(step + 1), "stock", BAR_ORDER, self._indicator.window_rows
            )

        delta_df = self._additions.write_once(step, build_delta)
        if (
            len(self._additions.paths(after=self._snapshots.latest_number(before=step)))
            >= COMPACT_AFTER
        ):
            self._snapshots.write_once(step, build_snapshot)
        return delta_df

    def _before(self, step: int) -> DataFrame:
        snapshot = self._snapshots.read_latest(before=step)
        version = self._snapshots.latest_number(before=step)
        if not self._additions.paths(before=step, after=version):
            return snapshot
        return snapshot.unionByName(
            self._additions.read_all(before=step, after=version).select(
                *snapshot.columns
            )
        )
