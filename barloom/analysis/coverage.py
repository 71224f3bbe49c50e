"""Reports on symbol coverage, time ranges and gaps in the bar history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.features.market import build_market_series
from barloom.functions.times import HOUR, floor_to, utc_date
from barloom.ingest.cleaning import complete_bars, is_complete, is_valid
from barloom.operators.asof import AsOfJoin
from barloom.operators.ordering import SortedBlocks
from barloom.operators.segments import SegmentedSeries, drop_overlap_rows
from barloom.session import checkpoint, run_concurrently
from barloom.symbols import DEFAULT_MARKET, INDEX, MarketSymbols

# 2^14 registers give distinct counts a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def summarize_symbols(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> DataFrame:
    """Return each symbol's kind, its total, valid and complete row counts, and the time range of its complete bars."""
    counts_by_time = (
        bars.filter(F.isnotnull("stock"))
        .groupBy(
            "stock", F.when(is_complete(), F.col("bar_time")).alias("complete_time")
        )
        .agg(F.count("*").alias("stored"), F.count_if(is_valid()).alias("valid"))
    )
    totals = counts_by_time.groupBy("stock").agg(
        F.sum("stored").alias("row_count"),
        F.sum("valid").alias("valid_count"),
        F.sum(F.when(F.isnull("complete_time"), 0).otherwise(F.col("stored"))).alias(
            "complete_count"
        ),
        F.count("complete_time").alias("distinct_times"),
        F.min("complete_time").alias("first_time"),
        F.max("complete_time").alias("last_time"),
    )
    return totals.select("stock", market.kind().alias("kind"), *totals.columns[1:])


def compute_daily_coverage(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET, days: int = 30
) -> DataFrame:
    """Return each UTC day's bar count and approximate distinct stock counts for that day and the last ``days`` days.

    Bars are aggregated into one HyperLogLog sketch per day; the rolling estimate merges those sketches.
    """
    daily_sketches = (
        complete_bars(bars)
        .filter(market.is_tradable())
        .groupBy(utc_date("bar_time").alias("seen_on"))
        .agg(
            F.count("*").alias("bars"),
            F.hll_sketch_agg(F.xxhash64("stock"), _HLL_LG_CONFIG_K).alias("stocks"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age")
        )
        .groupBy(F.date_add("seen_on", F.col("age")).alias("bar_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("bars"))).alias("bar_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("stocks"))).alias(
                "stocks_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("stocks")).alias(
                f"stocks_{days}_days"
            ),
        )
        .filter(F.isnotnull("bar_count"))
    )


def find_history_gaps(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> DataFrame:
    """Find gaps in each stock's history, counting as ``missing_hours`` only the hours in which an index had bars.

    Market hours are numbered once, so a gap's length is a difference of row numbers and needs no range join.
    """
    bar_hours = complete_bars(bars).select(
        "stock", floor_to("bar_time", HOUR).alias("hour")
    )

    def build_market_hours_join() -> AsOfJoin:
        blocks = SortedBlocks(
            bar_hours.filter(market.is_index()).select("hour").distinct(), ["hour"]
        )
        market_hours = blocks.rows.withColumns(
            {
                "kind": F.lit(INDEX),
                "number": blocks.row_number(),
                "micros": F.unix_micros("hour"),
            }
        )
        return AsOfJoin(
            market_hours,
            "hour",
            "kind",
            {INDEX: {"number": "open_hours", "micros": "last_open"}},
        )

    stock_hours = bar_hours.filter(market.is_tradable()).distinct()
    series, market_hours_join = run_concurrently(
        bars.sparkSession,
        lambda: SegmentedSeries(stock_hours, "stock", ["hour"], before=1),
        build_market_hours_join,
    )
    open_hours_inclusive = F.zeroifnull("open_hours")
    open_hours_exclusive = open_hours_inclusive - F.col("last_open").eqNullSafe(
        F.unix_micros("hour")
    ).cast("int")
    hour_pairs = series.distribute(market_hours_join.apply(series.rows)).withColumns(
        {
            "hour_before": F.lag("hour").over(series.window),
            "missing_hours": open_hours_exclusive
            - F.lag(open_hours_inclusive).over(series.window),
        }
    )
    gaps = drop_overlap_rows(hour_pairs).filter(F.col("missing_hours") > 0)
    return gaps.select(
        "stock", "hour_before", F.col("hour").alias("hour_after"), "missing_hours"
    )


def summarize_market_source_switches(
    bars: DataFrame, market: MarketSymbols = DEFAULT_MARKET
) -> DataFrame:
    """Count the symbol-to-symbol transitions in each pooled market series and summarize their absolute returns.

    When the source symbol changes, the "return" compares two different symbols' prices and misleads the model.
    """
    series = SegmentedSeries(
        checkpoint(build_market_series(bars, market)), "kind", ["bar_time"], before=1
    )
    transitions = drop_overlap_rows(
        series.distribute(series.rows).withColumn(
            "from_stock", F.lag("stock").over(series.window)
        )
    )
    abs_return = F.abs("return_1")
    return (
        transitions.filter(F.isnotnull("from_stock"))
        .groupBy("kind", "from_stock", F.col("stock").alias("to_stock"))
        .agg(
            F.count("*").alias("steps"),
            F.avg(abs_return).alias("mean_abs_return"),
            F.max(abs_return).alias("max_abs_return"),
        )
    )
