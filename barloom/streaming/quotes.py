"""Streaming version of the quote collector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.jobs.collector import new_quoted_bars
from barloom.operators.skew import lookup_join
from barloom.session import checkpoint, run_concurrently, use_all_cores
from barloom.sources.history import History
from barloom.sources.quotes import RESPONSE_ORDER, routed_responses, validate_responses
from barloom.streaming.base import StreamJob
from barloom.symbols import DEFAULT_MARKET, MarketSymbols

_COUNT_COLUMNS = ("responses", "rejected", "bars_appended")
_STATUS_SCHEMA = (
    "stock string, responses bigint, rejected bigint, bars_appended bigint, last_time timestamp, "
    "last_response struct<polled_at: timestamp, response_id: bigint, outcome: string>"
)
_REJECTED_SCHEMA = "response_id bigint, stock string, polled_at timestamp, outcome string, fault string, reason string"


class QuoteStream(StreamJob):
    """Validates incoming responses for ``symbols``, appends their new bars and tracks per-symbol status.

    A symbol's responses must arrive ordered by ``polled_at``, then ``response_id``; a response that is not later
    than the last one seen is dropped as a duplicate. The history folder is scanned for high-water marks once,
    not on every poll, so no other collector may append to it while the stream is in use.
    ``fold`` has the same meaning as in the batch collector.
    """

    source_kind = "quote_responses"

    def __init__(
        self,
        symbols: DataFrame,
        response_folder: str,
        history_folder: str,
        work_folder: str,
        market: MarketSymbols = DEFAULT_MARKET,
        fold: bool = True,
    ) -> None:
        super().__init__(symbols.sparkSession, response_folder, work_folder)
        self.history = History(self.spark, history_folder)
        self._watched = symbols.select("stock").distinct()
        self._market = market
        self._fold = fold
        self._rejected = self._table("rejected", _REJECTED_SCHEMA, versions=None)
        self._status = self._seed(
            self._table("status", _STATUS_SCHEMA), self.history.marks
        )

    def status(self) -> DataFrame:
        """Return the counts, last outcome and high-water mark of each symbol with at least one response."""
        responded_df = self._status.read_latest().filter("responses > 0")
        last_outcome = F.col("last_response.outcome").alias("last_outcome")
        return responded_df.select(
            "stock", "responses", "rejected", last_outcome, "bars_appended", "last_time"
        )

    def rejected(self) -> DataFrame:
        """Return all rejected responses with their ``outcome``, ``fault`` and ``reason``."""
        return self._rejected.read_all()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        status_df = self._status.read_latest(before=step)
        last_seen_df = self._watched.join(
            status_df.select("stock", "last_response"), "stock", "left"
        )
        is_duplicate = F.struct(*RESPONSE_ORDER) <= F.col("last_response").dropFields(
            "outcome"
        )
        unseen_df = lookup_join(use_all_cores(batch), last_seen_df, ["stock"]).filter(
            ~is_duplicate.eqNullSafe(True)
        )
        validated_df = checkpoint(validate_responses(unseen_df, self._market))
        routed_df = routed_responses(validated_df)
        new_bars = new_quoted_bars(validated_df, status_df)
        run_concurrently(
            self.spark,
            lambda: self._append_once(new_bars, f"{self.name}-{step}"),
            lambda: self._rejected.write_once(
                step, lambda: routed_df.filter(F.isnotnull("fault"))
            ),
            lambda: self._status.replace_once(
                step, lambda previous: _update_status(previous, routed_df, new_bars)
            ),
        )

    def _append_once(self, bars: DataFrame, run_id: str) -> None:
        if not self.history.has_run(run_id):
            self.history.append(bars, run_id)
        if self._fold:
            self.history.fold()


def _update_status(
    status_df: DataFrame, routed_df: DataFrame, new_bars: DataFrame
) -> DataFrame:
    response_updates = routed_df.select(
        "stock",
        F.lit(1).alias("responses"),
        F.isnotnull("fault").cast("int").alias("rejected"),
        F.struct(*RESPONSE_ORDER, "outcome").alias("last_response"),
    )
    bar_updates = new_bars.select(
        "stock", F.lit(1).alias("bars_appended"), F.col("bar_time").alias("last_time")
    )
    return (
        status_df.unionByName(response_updates, allowMissingColumns=True)
        .unionByName(bar_updates, allowMissingColumns=True)
        .groupBy("stock")
        .agg(
            *(F.sum(F.zeroifnull(name)).alias(name) for name in _COUNT_COLUMNS),
            *(F.max(name).alias(name) for name in ("last_time", "last_response")),
        )
    )
