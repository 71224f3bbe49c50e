"""Builders for small test datasets. All symbols, prices and API responses are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import TABLE_SCHEMAS
from barloom.session import create_local_df
from barloom.symbols import DEFAULT_MARKET, INDEX, VOLATILITY

START = datetime(2025, 1, 6, tzinfo=UTC)
CSV_HEADER = "Datetime,Open,High,Low,Close,Volume"


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START`` (a Monday at 00:00 UTC)."""
    return START + timedelta(hours=hours)


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[table_name])


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples with timezone-aware timestamps. Nulls sort first."""
    rows = zip(
        *(
            column.to_pylist()
            for column in df.select(*(columns or ["*"])).toArrow().columns
        ),
        strict=True,
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_bar(
    bar_id: int,
    stock: str | None,
    hour: float | None,
    close: float | None,
    volume: float | None = 1.0,
) -> tuple:
    """Build a bar with all four OHLC prices set to ``close``."""
    return (
        bar_id,
        stock,
        None if hour is None else at_hour(hour),
        close,
        close,
        close,
        close,
        volume,
    )


def make_feed_row(feed_id: int, poll_hour: float, *bar_args: Any) -> tuple:
    """Build a feed row. ``bar_args`` are the arguments to :func:`make_bar` after ``bar_id``."""
    return (feed_id, at_hour(poll_hour), *make_bar(0, *bar_args)[1:])


def random_bars(
    bar_counts: Mapping[str, int], autocorrelation: float = 0.5, seed: int = 0
) -> list[tuple]:
    """Generate hourly bars with AR(1) returns, so a model has a signal to learn."""
    rng = np.random.default_rng(seed)
    rows = []
    for stock, bar_count in bar_counts.items():
        close, bar_return = 100.0, 0.0
        for hour, (noise, high_noise, low_noise) in enumerate(
            rng.normal(0, 0.004, (bar_count, 3)).tolist()
        ):
            prev_close = close
            bar_return = autocorrelation * bar_return + noise
            close = round(close * (1 + bar_return), 4)
            high = max(prev_close, close) * (1 + abs(high_noise))
            low = min(prev_close, close) * (1 - abs(low_noise))
            rows.append(
                (
                    len(rows),
                    stock,
                    at_hour(hour),
                    prev_close,
                    high,
                    low,
                    close,
                    float(1000 + hour % 7),
                )
            )
    return rows


def edge_case_bars() -> list[tuple]:
    """Build bars covering symbol skew, constant/monotonic/single-bar series, duplicates, gaps, zeros and null/NaN/inf."""
    rows = [
        row[1:]
        for row in random_bars(
            {"BUSY": 450, "aa": 70, "AA ": 60, "Ω": 40, "\U0001f600": 30, "ｚ": 30}
        )
    ]
    rows += [
        row[1:]
        for row in random_bars({"SPY": 300, "QQQ": 200, "^VIX": 90}, seed=1)
        if row[2].hour % 5 > 1
    ]
    rows += [make_bar(0, "BUSY", 100, 90.0 + i % 3)[1:] for i in range(150)]
    rows += [make_bar(0, "FLAT", hour, 0.1)[1:] for hour in range(60)]
    rows += [make_bar(0, "UP", 2 * hour + 0.5, 10.0 + hour)[1:] for hour in range(40)]
    rows += [make_bar(0, "ZERO", hour, float(hour % 3), 0.0)[1:] for hour in range(30)]
    rows += [
        make_bar(0, "ONE", -700, 5.0)[1:],
        make_bar(0, "", 1, 5.0)[1:],
        make_bar(0, "", 2, 6.0)[1:],
    ]
    rows += [
        make_bar(0, None, 3, 5.0)[1:],
        make_bar(0, "aa", None, 5.0)[1:],
        ("aa", at_hour(80), 5.0, 4.0, 6.0, 5.0, 1.0),
    ]
    for missing in (None, math.nan, math.inf, -math.inf):
        rows += [
            make_bar(0, "aa", 90, missing)[1:],
            make_bar(0, "aa", 7, 5.0, missing)[1:],
            make_bar(0, "NONE", 1, 5.0, missing)[1:],
        ]
    permutation = np.random.default_rng(2).permutation(len(rows)).tolist()
    return [(bar_id, *rows[index]) for bar_id, index in enumerate(permutation)]


def make_quote(hour: float, close: Any = "10", **overrides: Any) -> dict[str, Any]:
    """Build one bar in the quote API's response format."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {
        "datetime": f"{at_hour(hour):%Y-%m-%d %H:%M:%S}",
        **prices,
        "volume": "1",
        **overrides,
    }


def make_response(
    response_id: int, stock: str, poll_hour: float, *quotes: dict[str, Any]
) -> tuple:
    """Build an API response row with a success body, or an error body if no quotes are given."""
    body = (
        {"values": quotes, "status": "ok"}
        if quotes
        else {"status": "error", "message": "Try later."}
    )
    return (response_id, stock, at_hour(poll_hour), 200, json.dumps(body))


def write_histories(output_dir: Path, bars: Iterable[tuple]) -> str:
    """Write one ``<symbol>.csv`` file per symbol in ``bars``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for stock, stock_bars in groupby(bars, lambda row: row[1]):
        lines = [CSV_HEADER, *(",".join(map(str, row[2:])) for row in stock_bars)]
        (output_dir / f"{stock}.csv").write_text("\n".join(lines) + "\n")
    return str(output_dir)


def make_model_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build tables for four model versions. Version 2 is in Production and uses an unknown feature; version 4 has no trees."""
    feature_names = [
        "return_1",
        "stock_BUSY",
        "gone",
        "vix_close",
        "market_return_1",
        "rsi_14",
        "rolling_mean_200",
    ]
    versions = [
        (1, "Production", START, ["macd_histogram"]),
        (2, "Production", START, feature_names),
        (3, "None", START, feature_names[::-1]),
        (4, "production", START, []),
    ]
    trees = [
        (1, 0, [0], [0.001], [-1], [-2], [-0.01, 0.01]),
        (
            2,
            0,
            [0, 1, 2],
            [0.00011, 0.5, -1.0],
            [1, -1, -3],
            [2, -2, -4],
            [-0.001, -0.002, 5.0, 0.003],
        ),
        (2, 2, [], [], [], [], [0.0005]),
        (2, 5, [3, 4], [99.03, 0.00013], [-1, -2], [1, -3], [0.0001, -0.0007, 0.0013]),
        (2, 7, [5, 6], [50.7, 1.0], [1, -1], [-3, -2], [0.00001, 0.00003, 0.00009]),
        (3, 0, [6], [0.00011], [-1], [-2], [-0.002, 0.002]),
    ]
    return {
        table_name: table(spark, table_name, rows)
        for table_name, rows in (("model_versions", versions), ("model_trees", trees))
    }


def write_data_dir(
    spark: SparkSession, output_dir: Path, **rows_by_table: Iterable[Sequence[Any]]
) -> str:
    """Write the given rows, default market symbols and :func:`make_model_tables` as Parquet. Other tables are empty."""
    symbol_kinds = {symbol: INDEX for symbol in DEFAULT_MARKET.index} | {
        symbol: VOLATILITY for symbol in DEFAULT_MARKET.volatility
    }
    rows_by_table = {
        "market_symbols": [
            (symbol, kind, symbol in DEFAULT_MARKET.optional)
            for symbol, kind in symbol_kinds.items()
        ],
        **rows_by_table,
    }
    output_dir.mkdir(parents=True, exist_ok=True)
    tables = {
        table_name: table(spark, table_name, rows_by_table.get(table_name, []))
        for table_name in TABLE_SCHEMAS
    } | make_model_tables(spark)
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{table_name}.parquet")
    return str(output_dir)
