"""A Parquet store for bar history that supports appends and upserts without rewriting existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.ingest.cleaning import filter_valid_bars
from barloom.ingest.marks import compute_watermarks, select_new_feed_rows
from barloom.operators.skew import lookup_join
from barloom.schemas import BAR_COLUMNS, TABLE_SCHEMAS, VALUE_COLUMNS
from barloom.session import checkpoint
from barloom.sources.batches import BATCH_NO, BatchTable

# Values of the origin column, which records the operation that wrote each row.
LOADED = "loaded"
APPENDED = "appended"
INSERTED = "inserted"
UPDATED = "updated"

_SCHEMA = f"{TABLE_SCHEMAS['bars']}, polled_at timestamp, origin string"
_KEY = ("stock", "bar_time")
_STORAGE_ORDER = (BATCH_NO, "bar_id")


class BarStore:
    """A merge-on-read table of bars.

    Rows have the bar columns plus ``origin``. Rows ingested from a feed keep their ``polled_at``,
    and their ``feed_id`` is stored as ``bar_id``.

    Each write is one atomic batch containing only the changed rows, so its cost scales with the size of the
    change, and an interrupted write leaves the store unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = BatchTable(spark, path, _SCHEMA)

    def rows(self) -> DataFrame:
        """Return all stored rows, including duplicates and superseded versions."""
        return self._table.read_all()

    def current(self) -> DataFrame:
        """Return the most recently stored valid bar for each symbol and timestamp."""
        return _get_latest_version(self._valid_rows(), _STORAGE_ORDER, ["origin"])

    def load(self, bars: DataFrame) -> None:
        """Bulk load bars without validation or deduplication."""
        null_polled_at = F.lit(None).cast("timestamp").alias("polled_at")
        self._table.write(
            bars.select(*BAR_COLUMNS, null_polled_at, F.lit(LOADED).alias("origin"))
        )

    def append(self, feed: DataFrame) -> DataFrame:
        """Append and return the feed rows that are later than their symbol's watermark."""
        new_rows = checkpoint(
            select_new_feed_rows(feed, compute_watermarks(self.rows()))
        )
        self._store(new_rows.withColumn("origin", F.lit(APPENDED)))
        return new_rows

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert the latest delivered version of each bar and return the inserted and updated rows."""
        incoming = checkpoint(
            _get_latest_version(filter_valid_bars(feed), ["polled_at", "feed_id"])
        )
        matched = lookup_join(
            self._valid_rows(), incoming.select(*_KEY), _KEY, "left_semi"
        )
        values = F.struct(*VALUE_COLUMNS)
        existing = _get_latest_version(matched, _STORAGE_ORDER).select(
            *_KEY, values.alias("stored")
        )
        changes = checkpoint(
            incoming.join(existing, list(_KEY), "left")
            .filter(~values.eqNullSafe(F.col("stored")))
            .select(
                *incoming.columns,
                F.when(F.isnull("stored"), INSERTED).otherwise(UPDATED).alias("origin"),
            )
        )
        self._store(changes)
        return changes

    def _valid_rows(self) -> DataFrame:
        return filter_valid_bars(self._table.read_numbered())

    def _store(self, feed_rows: DataFrame) -> None:
        if not feed_rows.isEmpty():
            bars = feed_rows.withColumnRenamed("feed_id", "bar_id")
            self._table.write(bars.select(*BAR_COLUMNS, "polled_at", "origin"))


def _get_latest_version(
    bars: DataFrame, order_cols: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    latest = F.max(F.struct(*order_cols, *VALUE_COLUMNS, *extra_cols))
    return bars.groupBy(*_KEY).agg(latest.alias("last")).select(*_KEY, "last.*")
