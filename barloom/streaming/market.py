"""Compute market context for a single feed in which stock and market bars may arrive out of order."""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.features.market import (
    MARKET_FEATURES,
    SERIES_LOOK_BACK,
    build_context_from_series,
    build_market_series,
)
from barloom.functions.times import utc_date
from barloom.ingest.cleaning import complete_bars
from barloom.operators.asof import AsOfJoin
from barloom.schemas import VALUE_COLUMNS
from barloom.sources.batches import PARTITION, PartitionedTable
from barloom.streaming.feed import FeedStream
from barloom.symbols import DEFAULT_MARKET, INDEX, VOLATILITY, MarketSymbols

_SERIES_KINDS = (INDEX, VOLATILITY)
_SERIES_SCHEMA = "kind string, bar_time timestamp, stock string, close_price double, return_1 double, return_5 double"


def epoch_day(column: str) -> Column:
    """Convert a timestamp column to the number of UTC days since the Unix epoch."""
    return F.unix_date(utc_date(column))


def collect_epoch_days(df: DataFrame, column: str) -> set[int]:
    return {day for (day,) in df.select(epoch_day(column)).distinct().collect()}


class MarketAwareStream(FeedStream):
    """Maintains the market series partitioned by kind and day. Each step rewrites only the affected partitions."""

    def __init__(
        self,
        stored: DataFrame,
        feed_folder: str,
        work_folder: str,
        market: MarketSymbols = DEFAULT_MARKET,
        whole_polls: bool = False,
    ) -> None:
        super().__init__(stored, feed_folder, work_folder, whole_polls)
        self._market = market
        self._series = PartitionedTable(
            self.spark, f"{self.work_folder}/market_series", _SERIES_SCHEMA
        )
        self._seed(self._series, lambda: self._partitioned_series(self.stored))

    def _stock_part(self, bars: DataFrame) -> DataFrame:
        return complete_bars(bars.filter(self._market.is_tradable()))

    def _partitioned_series(self, bars: DataFrame) -> DataFrame:
        partition_key = len(_SERIES_KINDS) * epoch_day("bar_time") + (
            F.col("kind") == VOLATILITY
        ).cast("int")
        return build_market_series(bars, self._market).withColumn(
            PARTITION, partition_key
        )

    def _keys_by_kind(self, before: int | None = None) -> list[list[int]]:
        keys = self._series.partitions(before)
        return [
            [key for key in keys if key % len(_SERIES_KINDS) == kind]
            for kind in range(len(_SERIES_KINDS))
        ]

    def _advance_series(self, bars: DataFrame, step: int) -> float:
        """Merge a step's new market bars into the series and return the earliest day whose context may change.

        Returns ``inf`` if there are no market bars. Returns ``-inf`` if they are the first of their kind, because
        that kind's features then stop defaulting to zero on every day.
        """
        new_df = complete_bars(bars.filter(self._market.is_market()))
        stored_keys = self._keys_by_kind(before=step)
        first_day_rows = (
            new_df.groupBy(self._market.kind())
            .agg(F.min(epoch_day("bar_time")))
            .collect()
        )
        first_days = {_SERIES_KINDS.index(kind): day for kind, day in first_day_rows}
        if not first_days:
            return math.inf

        def recompute_partitions() -> DataFrame:
            keys, is_changed = [], F.lit(False)
            for kind, day in first_days.items():
                # Each stored day has at least one row, so SERIES_LOOK_BACK earlier days cover the returns' lookback.
                keys += stored_keys[kind][
                    max(
                        bisect_left(stored_keys[kind], len(_SERIES_KINDS) * day)
                        - SERIES_LOOK_BACK,
                        0,
                    ) :
                ]
                is_changed |= (F.col("kind") == _SERIES_KINDS[kind]) & (
                    epoch_day("bar_time") >= day
                )
            placeholder_columns = dict.fromkeys(VALUE_COLUMNS, F.col("close_price")) | {
                "bar_id": F.lit(0)
            }
            existing_df = (
                self._series.read(keys, before=step)
                .withColumns(placeholder_columns)
                .select(*new_df.columns)
            )
            return self._partitioned_series(new_df.union(existing_df)).filter(
                is_changed
            )

        self._series.write_once(step, recompute_partitions)
        return min(
            day if stored_keys[kind] else -math.inf for kind, day in first_days.items()
        )

    def _context_on(self, days: set[int]) -> AsOfJoin:
        """Build the market context as-of join for ``days``, reading only those days and the stored day before each."""
        required_keys = set()
        for kind, keys in enumerate(self._keys_by_kind()):
            for key in (len(_SERIES_KINDS) * day + kind for day in days):
                # If there is no earlier partition, read the first one so that the kind is still detected as present.
                required_keys.update(
                    [key, *keys[max(bisect_left(keys, key) - 1, 0) :][:1]]
                )
        series_df = self._series.read(required_keys)
        return build_context_from_series(series_df, at_most=series_df.count())


class MarketContextStream(MarketAwareStream):
    """Maintains one up-to-date row of market features for each appended complete bar of a tradable stock.

    A market bar can arrive long after the stock bars it applies to, so no row is ever final. Each step replaces the
    daily partitions that have new bars or revised context, and leaves the others untouched.
    """

    @cached_property
    def _output(self) -> PartitionedTable:
        feature_fields = ", ".join(f"{name} double" for name in MARKET_FEATURES)
        schema = f"feed_id bigint, stock string, bar_time timestamp, {feature_fields}"
        return PartitionedTable(self.spark, f"{self.work_folder}/context", schema)

    def context(self) -> DataFrame:
        """Return the current market features for every bar in the output table."""
        return self._output.read()

    def on_new_bars(self, bars: DataFrame, step: int) -> None:
        def recompute_partitions() -> DataFrame:
            new_df = self._stock_part(bars).select(
                F.col("bar_id").alias("feed_id"), "stock", "bar_time"
            )
            start_day = self._advance_series(bars, step)
            days = collect_epoch_days(new_df, "bar_time") | {
                day for day in self._output.partitions(before=step) if day >= start_day
            }
            combined_df = new_df.union(
                self._output.read(days, before=step).select(*new_df.columns)
            )
            return (
                self._context_on(days)
                .apply(combined_df)
                .withColumn(PARTITION, epoch_day("bar_time"))
            )

        self._output.write_once(step, recompute_partitions)
