"""Tests that final streaming results match batch results, regardless of micro-batch boundaries, failures and restarts."""

import math
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from barloom.models.registry import ModelTables
from barloom.sources.batches import BatchTable
from barloom.streaming import tails
from barloom.streaming.indicators import IndicatorStream
from barloom.streaming.market import MarketContextStream
from barloom.streaming.predictions import PredictionErrorStream, PredictionStream
from tests.expected import APPENDED_ID_START, Expected, assert_same_rows
from tests.samples import (
    at_hour,
    make_bar,
    make_feed_row,
    make_model_tables,
    random_bars,
    records,
    table,
    write_data_dir,
)

RANDOM_WALK_BARS = random_bars(
    {"BUSY": 260, "LAGS": 240, "NEW": 30, "SPY": 260, "VIX": 255, "IDLE": 40}
)
STORED_BARS = [
    row
    for row in RANDOM_WALK_BARS
    if row[2] < at_hour(230) and row[1] not in ("NEW", "VIX")
]


def make_feed_rows():
    """Build overlapping polls, newest bar first, with duplicates, a lagging stock and late-arriving market series."""
    delay_hours = {"BUSY": 0, "LAGS": 25, "NEW": 230, "SPY": 12, "VIX": 45, "IDLE": 999}
    rows = []
    for poll_hour in range(240, 310, 10):
        for _, stock, bar_time, *prices, volume in reversed(RANDOM_WALK_BARS):
            if at_hour(poll_hour - 13) <= bar_time + timedelta(
                hours=delay_hours[stock]
            ) < at_hour(poll_hour) and (stock != "VIX" or poll_hour > 260):
                rows.append(
                    (
                        len(rows),
                        at_hour(poll_hour),
                        stock,
                        bar_time,
                        *prices,
                        None if len(rows) % 17 == 0 else volume,
                    )
                )
    rows += [
        make_feed_row(-1, 250, "BUSY", 999, math.nan),
        make_feed_row(-2, 250, None, 245, 1.0),
        *rows[::5],
    ]
    return sorted(rows, key=lambda row: row[1])


FEED_ROWS = make_feed_rows()
# Both micro-batch boundaries fall inside a poll.
MICRO_BATCHES = [FEED_ROWS[:35], FEED_ROWS[35:110], FEED_ROWS[110:]]


@pytest.fixture(scope="module")
def before(spark, tmp_path_factory):
    return Expected(
        write_data_dir(
            spark, tmp_path_factory.mktemp("feed"), bars=STORED_BARS, bar_feed=FEED_ROWS
        )
    )


@pytest.fixture(scope="module")
def after(before):
    return before.after_feed()


@pytest.fixture
def replay(spark, tmp_path, stop_at, monkeypatch):
    """Return a function that processes each micro-batch with a new stream instance.

    The second micro-batch fails once when writing to the given table and is then retried.
    """
    monkeypatch.setattr(tails, "COMPACT_AFTER", 2)

    def replay_batches(stream_cls, failing_table, **stream_kwargs):
        for batch_index, rows in enumerate(MICRO_BATCHES):
            table(spark, "bar_feed", rows).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/feed"
            )
            make_stream = partial(
                stream_cls,
                table(spark, "bars", STORED_BARS),
                f"{tmp_path}/feed",
                f"{tmp_path}/work",
                **stream_kwargs,
            )
            if batch_index == 1:
                stop_at(failing_table)
                with pytest.raises(StreamingQueryException, match="stopped"):
                    make_stream().catch_up()
            make_stream().catch_up()
        make_stream().finish()
        return make_stream()

    return replay_batches


@pytest.fixture
def models(spark):
    return ModelTables(*make_model_tables(spark).values())


def test_micro_batch_reads_and_retained_state_stay_bounded(
    spark, tmp_path, models, monkeypatch
):
    original_read = BatchTable._read
    paths_per_batch = []

    def counting_read(self, paths, schema=None):
        if paths_per_batch:
            paths_per_batch[-1].update(paths)
        return original_read(self, paths, schema)

    class CountingStream(PredictionStream):
        def process(self, batch, batch_id):
            paths_per_batch.append(set())
            super().process(batch, batch_id)

    monkeypatch.setattr(BatchTable, "_read", counting_read)
    folders = f"{tmp_path}/feed", f"{tmp_path}/work"
    stream = CountingStream(
        table(spark, "bars", STORED_BARS), *folders, models, whole_polls=True
    )
    polls = [
        [
            (row[0], at_hour(hour), *row[1:])
            for row in RANDOM_WALK_BARS
            if row[2] == at_hour(hour)
        ]
        for hour in range(230, 250)
    ]
    for rows in polls:
        table(spark, "bar_feed", rows).coalesce(1).write.mode("append").parquet(
            stream.source_folder
        )
    stream.start(files_per_batch=1, prune=True).awaitTermination()

    assert (
        len(paths_per_batch) == 20
        and max(map(len, paths_per_batch[10:]))
        <= max(map(len, paths_per_batch[:10])) + 2
    )
    assert len(list(tmp_path.glob("work/predictions/*"))) == 3
    expected = Expected(
        write_data_dir(
            spark, tmp_path / "data", bars=STORED_BARS, bar_feed=sum(polls, [])
        )
    ).after_feed()
    assert_same_rows(stream.predictions(), expected["predict_latest"])


def test_indicators_match_batch(replay, after):
    actual_df = replay(IndicatorStream, "tails").indicators()
    assert_same_rows(
        actual_df, after.appended_rows("feature_frame").select(actual_df.columns)
    )


def test_market_context_matches_batch(replay, after):
    actual_df = replay(MarketContextStream, "context").context()
    assert_same_rows(
        actual_df, after.appended_rows("stock_features").select(actual_df.columns)
    )


def test_predictions_match_batch(replay, after, models):
    assert_same_rows(
        replay(PredictionStream, "predictions", models=models).predictions(),
        after["predict_latest"],
    )


def test_daily_errors_match_batch(replay, after, models):
    expected = after.sql(
        f"""
        SELECT bar_time::date AS bar_day, count(*) AS settled, avg(miss) AS mean_error, sqrt(avg(miss * miss)) AS rmse
        FROM (
          SELECT *, lag(predicted_return - target_return) OVER (PARTITION BY stock ORDER BY bar_time, bar_id) AS miss
          FROM score_history
        )
        WHERE bar_id >= {APPENDED_ID_START} AND miss IS NOT NULL
        GROUP BY bar_day
        """,
        "score_history",
    )
    assert_same_rows(
        replay(PredictionErrorStream, "daily_errors", models=models).daily_errors(),
        expected,
    )
