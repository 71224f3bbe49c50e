"""Compute indicators incrementally as bars arrive, continuing from the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.features import indicators
from barloom.features.compute import compute_series_tails
from barloom.features.indicators import Indicator
from barloom.ingest.cleaning import complete_bars
from barloom.schemas import BAR_COLUMNS
from barloom.streaming.feed import FeedStream
from barloom.streaming.tails import TailStore

LIVE_INDICATORS = indicators.combine(
    [
        indicators.returns([1]),
        indicators.rolling_mean_std([20]),
        indicators.zscore(),
        indicators.RECURSIVE,
    ]
)


class IndicatorStream(FeedStream):
    """Writes each appended complete bar exactly once, with indicator values that match a full recomputation.

    The stored history is read once. After that, the only state is each symbol's most recent bars (its tail), so
    the cost of a micro-batch depends on its size and symbols rather than on the length of the history.
    """

    def __init__(
        self,
        stored: DataFrame,
        feed_folder: str,
        work_folder: str,
        indicator: Indicator = LIVE_INDICATORS,
        whole_polls: bool = False,
    ) -> None:
        super().__init__(stored, feed_folder, work_folder, whole_polls)
        self._indicator = indicator
        self._output = self._table("indicators", versions=None)
        snapshots = self._seed(
            self._table("tails"),
            lambda: compute_series_tails(complete_bars(self.stored), indicator),
        )
        self._tails = TailStore(snapshots, self._output, indicator)

    def indicators(self) -> DataFrame:
        """Return the appended complete bars with their indicator columns."""
        df = self._output.read_all().select(*BAR_COLUMNS, *self._indicator.formulas)
        return df.withColumnRenamed("bar_id", "feed_id")

    def on_new_bars(self, bars: DataFrame, step: int) -> None:
        self._tails.advance(complete_bars(bars), step)
