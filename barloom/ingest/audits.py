"""Audit reports on delivered, missing and dropped data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.times import HOUR, floor_to
from barloom.ingest.cleaning import is_valid, filter_valid_bars
from barloom.ingest.marks import compute_watermarks, select_new_feed_rows
from barloom.operators.skew import lookup_join
from barloom.schemas import VALUE_COLUMNS
from barloom.sources.quotes import ACCEPTED, FAILED, RESPONSE_ORDER, SKIPPED

_KEY = ("stock", "bar_time")


def summarize_collector_runs(
    routed_responses: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Count the watchlist symbols that succeeded, were skipped, failed or were never requested in each hourly run.

    A symbol's result is the outcome of its last response in the run. It counts as recovered if that response
    was accepted and an earlier one had a fault.
    """
    watchlist_symbols = watchlist.select("stock").distinct()
    result = F.col("result")
    return (
        routed_responses.groupBy(floor_to("polled_at", HOUR).alias("run_hour"), "stock")
        .agg(
            F.max_by("outcome", F.struct(*RESPONSE_ORDER)).alias("result"),
            F.bool_or(F.isnotnull("fault")).alias("had_fault"),
        )
        .join(watchlist_symbols, "stock", "left_semi")
        .groupBy("run_hour")
        .agg(
            F.count_if(result == ACCEPTED).alias("stocks_ok"),
            F.count_if((result == ACCEPTED) & F.col("had_fault")).alias(
                "stocks_recovered"
            ),
            F.count_if(result == SKIPPED).alias("stocks_skipped"),
            F.count_if(result == FAILED).alias("stocks_failed"),
            (watchlist_symbols.count() - F.count("*")).alias("stocks_unasked"),
        )
        .withColumn("run_failed", F.col("stocks_failed") > 0)
    )


def audit_feed_losses(stored_bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Count feed rows per symbol by their outcome under append-only ingestion.

    Each row is ``redelivered`` (a duplicate feed row), ``invalid``, ``appended`` or dropped. Dropped rows are
    classified as ``repeated`` (identical to a retained bar), ``revised`` (same timestamp as a retained bar but
    different values) or ``backfilled`` (no retained bar at that timestamp).
    """
    feed = feed.filter(F.isnotnull("stock"))
    distinct_feed = feed.groupBy(*feed.columns).count()
    candidates = filter_valid_bars(distinct_feed)
    matching_stored_bars = lookup_join(
        filter_valid_bars(stored_bars),
        candidates.select(*_KEY).distinct(),
        _KEY,
        "left_semi",
    )
    dfs_by_role = {
        "offered": candidates,
        "appended": select_new_feed_rows(feed, compute_watermarks(stored_bars)),
        "stored": matching_stored_bars,
    }
    tagged_dfs = [
        df.select(*_KEY, *VALUE_COLUMNS, F.lit(role).alias("role"))
        for role, df in dfs_by_role.items()
    ]

    # Aggregate by version, then by timestamp, to compare dropped and retained bars without a join.
    appended_count = F.count_if(F.col("role") == "appended")
    by_version = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*_KEY, *VALUE_COLUMNS)
        .agg(
            appended_count.alias("appended"),
            (F.count_if(F.col("role") == "offered") - appended_count).alias("dropped"),
            F.bool_or(F.col("role") != "offered").alias("kept"),
        )
    )
    by_time = by_version.groupBy(*_KEY).agg(
        F.sum("appended").alias("appended"),
        F.expr("sum(IF(kept, dropped, 0))").alias("repeated"),
        F.expr("sum(IF(kept, 0, dropped))").alias("lost"),
        F.bool_or("kept").alias("kept"),
    )
    outcome_counts = by_time.selectExpr(
        "stock",
        "appended",
        "repeated",
        "IF(kept, lost, 0) AS revised",
        "IF(kept, 0, lost) AS backfilled",
    )
    delivery_counts = distinct_feed.select(
        "stock",
        F.col("count").alias("delivered"),
        (F.col("count") - 1).alias("redelivered"),
        (~is_valid()).cast("bigint").alias("invalid"),
    )
    counts = delivery_counts.unionByName(outcome_counts, allowMissingColumns=True)
    return counts.groupBy("stock").agg(
        *(F.sum(F.zeroifnull(name)).alias(name) for name in counts.columns[1:])
    )
