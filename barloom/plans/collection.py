"""Queries over history files, quote responses and collector runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.ingest.audits import summarize_collector_runs
from barloom.ingest.marks import plan_fetch_windows
from barloom.plans.inputs import InputTables
from barloom.schemas import VALUE_COLUMNS
from barloom.session import new_scratch_path
from barloom.sources.quotes import quoted_bars, record_outcomes, validate_responses

# A fixed timestamp keeps fetch plans over archived files reproducible. The collector uses the current time.
PLANNING_TIME = datetime(2025, 11, 3, 15, 7, 30, tzinfo=UTC)


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parseable bar timestamp in each symbol's history file."""
    return InputTables(spark, data_dir).symbol_files.marks()


def fetch_window_plan(
    spark: SparkSession, data_dir: str, now: datetime = PLANNING_TIME
) -> DataFrame:
    """Plan the next quote request for each symbol on the watchlist."""
    inputs = InputTables(spark, data_dir)
    return plan_fetch_windows(
        inputs.table("watchlist"), inputs.symbol_files.marks(), now
    )


def audit_symbol_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history file's load status, failure reason and number of complete rows."""
    return InputTables(spark, data_dir).symbol_files.audit()


def discover_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all columns in the history files and flag those that are usable as model features."""
    return InputTables(spark, data_dir).symbol_files.column_report()


def route_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each quote response as accepted, skipped or failed, with its error reason."""
    inputs = InputTables(spark, data_dir)
    validated_df = validate_responses(inputs.responses, inputs.market)
    return record_outcomes(validated_df, new_scratch_path(spark, "outcomes")).drop(
        "polled_at"
    )


def parse_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted quote responses into typed bars."""
    bars_df = quoted_bars(validate_responses(InputTables(spark, data_dir).responses))
    return bars_df.select("response_id", "item_no", "stock", "bar_time", *VALUE_COLUMNS)


def collector_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched, recovered, skipped, failed and omitted watchlist symbols in each hourly run."""
    inputs = InputTables(spark, data_dir)
    validated_df = validate_responses(inputs.responses, inputs.market)
    return summarize_collector_runs(validated_df, inputs.table("watchlist"))
