"""Queries that update, clean and audit the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.analysis import coverage
from barloom.ingest import maintenance
from barloom.ingest.audits import audit_feed_losses
from barloom.ingest.store import LOADED, BarStore
from barloom.operators.ordering import SortedBlocks
from barloom.plans.inputs import InputTables
from barloom.schemas import BAR_KEY, BAR_ORDER, VALUE_COLUMNS
from barloom.session import new_scratch_path
from barloom.sources.symbol_csvs import read_symbol_csvs, write_symbol_csvs


def append_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new feed rows to a copy of the bars table and return the appended rows."""
    inputs = InputTables(spark, data_dir)
    return _copy_to_bar_store(inputs).append(inputs.table("bar_feed"))


def upsert_revised_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the bars table and return every current bar with its change type."""
    inputs = InputTables(spark, data_dir)
    store = _copy_to_bar_store(inputs)
    store.merge(inputs.table("bar_feed"))
    merged_df = store.current().replace(LOADED, "unchanged", "origin")
    return merged_df.select(
        "stock", "bar_time", *VALUE_COLUMNS, F.col("origin").alias("change_kind")
    )


def feed_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per symbol the feed rows that an append keeps and those it drops: duplicates, corrections, backfills."""
    inputs = InputTables(spark, data_dir)
    return audit_feed_losses(inputs.bars, inputs.table("bar_feed"))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one complete bar per symbol and timestamp, writing the rejected rows separately."""
    return maintenance.compact(
        InputTables(spark, data_dir).bars, new_scratch_path(spark, "compacted")
    ).kept


def quarantine_bad_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid bars separately and return the invalid ones with their rejection reason."""
    result = maintenance.quarantine(
        InputTables(spark, data_dir).bars, new_scratch_path(spark, "screened")
    )
    return result.set_aside.select(*BAR_KEY, "reason")


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the bars to hourly and daily UTC intervals."""
    return maintenance.resample(InputTables(spark, data_dir).bars)


def export_symbol_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV history file per symbol, then read the files back and return their rows."""
    output_dir = new_scratch_path(spark, "histories")
    write_symbol_csvs(InputTables(spark, data_dir).bars, output_dir)
    return read_symbol_csvs(spark, output_dir).drop("bar_time")


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global and per-symbol row numbers, ordered by symbol and time with nulls last."""
    sort_cols = [F.asc_nulls_last(name) for name in ("stock", *BAR_ORDER)]
    blocks = SortedBlocks(InputTables(spark, data_dir).bars.select(*BAR_KEY), sort_cols)
    numbered_df = blocks.with_number_in_key("stock", "series_no")
    return numbered_df.select(
        *BAR_KEY, blocks.row_number().alias("row_no"), "series_no"
    )


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored symbol with its kind and how much of its history remains after cleaning."""
    inputs = InputTables(spark, data_dir)
    return coverage.summarize_symbols(inputs.bars, inputs.market)


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of stocks with bars per day and per trailing 30-day window."""
    inputs = InputTables(spark, data_dir)
    return coverage.compute_daily_coverage(inputs.bars, inputs.market)


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a stock has no bars although the market was open."""
    inputs = InputTables(spark, data_dir)
    return coverage.find_history_gaps(inputs.bars, inputs.market)


def market_source_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the pooled market series switch symbol and the size of the resulting spurious returns."""
    inputs = InputTables(spark, data_dir)
    return coverage.summarize_market_source_switches(inputs.bars, inputs.market)


def _copy_to_bar_store(inputs: InputTables) -> BarStore:
    store = BarStore(inputs.spark, new_scratch_path(inputs.spark, "bars"))
    store.load(inputs.bars)
    return store
