"""Update predictions and their error metrics as bars arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.features.compute import (
    add_indicators,
    compute_latest_indicators,
    compute_series_tails,
)
from barloom.features.frame import add_context_features
from barloom.features.indicators import STANDARD, combine, next_return
from barloom.functions.numbers import root_mean_square
from barloom.functions.times import utc_date
from barloom.ingest.marks import compute_watermarks
from barloom.models.ensemble import PREDICTION, score
from barloom.models.evaluation import error
from barloom.models.registry import ModelCatalog
from barloom.models.scoring import prediction_list
from barloom.operators.ordering import last_rows_per_key
from barloom.operators.skew import NO_SKEWED_KEYS, lookup_join
from barloom.schemas import BAR_COLUMNS, BAR_ORDER, LABEL, TABLE_SCHEMAS
from barloom.session import run_concurrently
from barloom.sources.batches import PARTITION, BatchTable, PartitionedTable
from barloom.streaming.market import MarketAwareStream, epoch_day, collect_epoch_days
from barloom.streaming.tails import COMPACT_AFTER, TailStore
from barloom.symbols import DEFAULT_MARKET, MarketSymbols


class _ScoringStream(MarketAwareStream):
    """Maintains the state needed to compute features for new bars: each stock's tail and the market series."""

    def __init__(
        self,
        stored: DataFrame,
        feed_folder: str,
        work_folder: str,
        models: ModelCatalog,
        market: MarketSymbols = DEFAULT_MARKET,
        whole_polls: bool = False,
    ) -> None:
        super().__init__(stored, feed_folder, work_folder, market, whole_polls)
        self._models = models
        self._snapshots = self._table("tails")
        self._seed(
            self._snapshots,
            lambda: compute_series_tails(self._stock_part(self.stored), STANDARD),
        )
        self._tails = TailStore(
            self._snapshots,
            self._table("new_bars", versions=2 * COMPACT_AFTER),
            STANDARD,
        )


class PredictionStream(_ScoringStream):
    """Replaces the predictions after every step, using the current Production model.

    All stocks are rescored because a single market bar can change the features of every stock. Scoring needs only
    each stock's latest bar and its indicators, yet the features match those computed from the full history.
    """

    @cached_property
    def _output(self) -> BatchTable:
        return self._table("predictions")

    @cached_property
    def _latest(self) -> BatchTable:
        return self._table("latest")

    def predictions(self) -> DataFrame:
        """Return the current prediction for each stock."""
        return self._output.read_latest()

    def on_new_bars(self, bars: DataFrame, step: int) -> None:
        new_df, _, model = run_concurrently(
            self.spark,
            lambda: self._tails.advance(self._stock_part(bars), step),
            lambda: self._advance_series(bars, step),
            self._models.production,
        )

        def compute_latest_bars() -> DataFrame:
            if self._latest.latest_path(before=step):
                previous_df = self._latest.read_latest(before=step)
            else:
                previous_df = compute_latest_indicators(
                    self._snapshots.read_latest(before=step), STANDARD, NO_SKEWED_KEYS
                )
            return last_rows_per_key(
                previous_df.unionByName(new_df.select(*previous_df.columns)),
                "stock",
                BAR_ORDER,
                1,
            )

        latest_df = self._latest.write_once(step, compute_latest_bars)
        context = self._context_on(collect_epoch_days(latest_df, "bar_time"))
        self._output.write_once(
            step,
            lambda: prediction_list(add_context_features(latest_df, context), model),
        )


class PredictionErrorStream(_ScoringStream):
    """Labels (settles) each bar when the stock's next bar arrives, and maintains error metrics per UTC day.

    Labeled bars are stored with their indicators. A day is rescored only if it has newly labeled bars
    or a late-arriving market bar may have changed the features of an existing one.
    """

    @cached_property
    def _settled(self) -> PartitionedTable:
        numeric_fields = ", ".join(
            f"{name} double" for name in (*STANDARD.formulas, LABEL)
        )
        schema = f"{TABLE_SCHEMAS['bars']}, label_time timestamp, {numeric_fields}"
        return PartitionedTable(self.spark, f"{self.work_folder}/settled", schema)

    @cached_property
    def _daily(self) -> BatchTable:
        return self._table(
            "daily_errors",
            "bar_day date, settled bigint, mean_error double, rmse double",
        )

    def daily_errors(self) -> DataFrame:
        """Return the labeled bar count, mean error and RMSE for each UTC day of ``label_time``."""
        return self._daily.read_latest()

    def on_new_bars(self, bars: DataFrame, step: int) -> None:
        stock_bars = self._stock_part(bars)
        start_day, *_ = run_concurrently(
            self.spark,
            lambda: self._advance_series(bars, step),
            lambda: self._tails.advance(stock_bars, step),
            lambda: self._settled.write_once(
                step, lambda: self._days_with_settlements(stock_bars, step)
            ),
        )
        previous_paths = self._settled.partitions(before=step)
        current_paths = self._settled.partitions()
        changed_days = {
            day
            for day, path in current_paths.items()
            if day >= start_day or previous_paths.get(day) != path
        }
        self._daily.replace_once(
            step, lambda metrics_df: self._rescored(metrics_df, changed_days)
        )

    def _days_with_settlements(self, bars: DataFrame, step: int) -> DataFrame:
        """Return the newly labeled bars, unioned with the existing rows of the same daily partitions."""
        df = self._tails.extended(bars, step)
        df = lookup_join(
            df, compute_watermarks(df.filter(F.isnull("is_new"))), ["stock"], "left"
        )
        new_df = (
            add_indicators(df, combine([STANDARD, next_return()]))
            .filter(
                f"{LABEL} IS NOT NULL AND (last_time IS NULL OR label_time > last_time)"
            )
            .select(*BAR_COLUMNS, "label_time", *STANDARD.formulas, LABEL)
        )
        existing_df = self._settled.read(
            collect_epoch_days(bars, "bar_time"), before=step
        )
        return new_df.union(existing_df).withColumn(PARTITION, epoch_day("label_time"))

    def _rescored(self, metrics_df: DataFrame, days: set[int]) -> DataFrame:
        labeled_df = self._settled.read(days).withColumn(
            "bar_day", utc_date("label_time")
        )
        features_df = add_context_features(
            labeled_df, self._context_on(collect_epoch_days(labeled_df, "bar_time"))
        )
        updated_metrics_df = (
            score(
                features_df, {PREDICTION: self._models.production()}, ["bar_day", LABEL]
            )
            .groupBy("bar_day")
            .agg(
                F.count("*").alias("settled"),
                F.avg(error()).alias("mean_error"),
                root_mean_square(error()).alias("rmse"),
            )
        )
        return metrics_df.filter(~F.unix_date("bar_day").isin(list(days))).unionByName(
            updated_metrics_df
        )
