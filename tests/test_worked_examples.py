"""Tests comparing reports on a few synthetic bars with hand-calculated values."""

from datetime import date
from math import sqrt

import pyarrow.parquet as pq
import pytest

from barloom.plans import analysis, collection, history, prediction
from tests.samples import (
    START,
    at_hour,
    make_bar,
    make_quote,
    records,
    make_response,
    table,
    write_data_dir,
)

# A's labels are 0.1, -0.1, 0 and 0.2, and B's are -0.5 and 1. The last two of these six rows are held out.
SERIES = {
    "A": {0: 100.0, 1: 110.0, 2: 99.0, 3: 99.0, 170: 118.8},
    "B": {0: 20.0, 1: 10.0, 4: 20.0},
    "SPY": {0: 200.0, 1: 210.0, 2: 199.5, 3: 199.5},
    "QQQ": {170: 219.45},
}


def bars_from_series(series):
    points = [
        (stock, hour, close)
        for stock, closes in series.items()
        for hour, close in closes.items()
    ]
    return [make_bar(bar_id, *point) for bar_id, point in enumerate(points)]


def approx_rows(*rows):
    return [
        tuple(pytest.approx(v, abs=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a query against the example bars and model.

    The model predicts 0.1 after a price increase and -0.1 otherwise, plus 0.2 for B.
    This gives -0.1, 0.1, -0.1, -0.1 and 0.1 for A's bars, and 0.1, 0.1 and 0.3 for B's.
    """
    folder = tmp_path_factory.mktemp("examples")
    write_data_dir(
        spark,
        folder,
        bars=[
            *bars_from_series(SERIES),
            make_bar(90, "B", 9, 5.0, None),
            make_bar(91, "b", 9, None),
        ],
    )
    versions = [
        (1, "Archived", START, []),
        (2, "Production", START, ["return_1", "stock_B", "gone", "ema_50"]),
    ]
    trees = [
        (2, 0, [0], [0.01], [-1], [-2], [-0.1, 0.1]),
        (2, 1, [1], [0.5], [-1], [-2], [0.0, 0.2]),
    ]
    for table_name, rows in (("model_versions", versions), ("model_trees", trees)):
        pq.write_table(
            table(spark, table_name, rows).toArrow(), folder / f"{table_name}.parquet"
        )
    return lambda query, condition="true": records(
        query(spark, str(folder)).filter(condition)
    )


def test_align_features(run):
    assert run(prediction.align_features) == approx_rows(
        *[
            ("A", 0, "return_1", 0.2),
            ("A", 1, "stock_B", 0),
            ("A", 2, "gone", 0),
            ("A", 3, "ema_50", 0),
        ],
        *[
            ("B", 0, "return_1", 1.0),
            ("B", 1, "stock_B", 1),
            ("B", 2, "gone", 0),
            ("B", 3, "ema_50", 0),
        ],
    )


def test_holdout_metrics(run):
    # The held-out labels each deviate from their mean by 0.75. Version 1 has no trees and predicts 0.
    assert run(prediction.holdout_metrics) == approx_rows(
        (1, "Archived", 2, sqrt(1.25 / 2), 1 - 1.25 / 1.125, True),
        (2, "Production", 2, sqrt(1.17 / 2), 1 - 1.17 / 1.125, True),
    )


def test_boosting_curve(run):
    assert run(prediction.boosting_curve) == approx_rows(
        (1, sqrt(0.045), sqrt(1.37 / 2)), (2, sqrt(0.045), sqrt(1.17 / 2))
    )


def test_error_by_stock(run):
    assert run(prediction.error_by_stock) == approx_rows(
        ("A", 4, -0.1, sqrt(0.045), sqrt(0.015), 0.0),
        ("B", 2, -0.15, sqrt(0.585), sqrt(0.625), 0.5),
    )


def test_point_in_time_predictions(run):
    assert run(prediction.point_in_time_predictions) == approx_rows(
        (at_hour(168), "A", at_hour(3), 99.0, -0.1, 89.1),
        (at_hour(168), "B", at_hour(4), 20.0, 0.3, 26.0),
        (at_hour(336), "A", at_hour(170), 118.8, 0.1, 130.68),
        (at_hour(336), "B", at_hour(4), 20.0, 0.3, 26.0),
    )


def test_top_predicted_stocks(run):
    assert run(prediction.top_predicted_stocks) == approx_rows(
        (date(2025, 1, 6), 1, "B", 0.3, None),
        (date(2025, 1, 6), 2, "A", -0.1, 0.2),
        (date(2025, 1, 13), 1, "A", 0.1, None),
    )


def test_forecast_calibration(run):
    assert run(prediction.forecast_calibration) == approx_rows(
        *[(1, 1, -0.1, 0.1, 1.0), (2, 1, -0.1, 0.0, 0.0), (4, 1, -0.1, 0.2, 1.0)],
        *[(6, 1, 0.1, -0.1, 0.0), (7, 1, 0.1, -0.5, 0.0), (9, 1, 0.1, 1.0, 1.0)],
    )


def test_latest_stock_snapshot(run):
    assert run(analysis.latest_stock_snapshot) == approx_rows(
        ("A", at_hour(170), 118.8, 0.2, None, None, None, 0),
        ("B", at_hour(4), 20.0, 1.0, None, None, None, 166 * 3600),
    )


def test_market_sensitivity(run):
    # A's return is always twice the index return. B's goes from -0.5 to 1 while the index return goes from 0.05 to 0.
    assert run(analysis.market_sensitivity) == approx_rows(
        ("A", "market_return_1", 4, 2.0, 1.0),
        ("A", "vix_return_1", 4, None, None),
        ("B", "market_return_1", 2, -30.0, -1.0),
        ("B", "vix_return_1", 2, None, None),
    )


def test_feature_profile(run):
    assert run(
        analysis.feature_profile, "feature IN ('ema_12', 'return_1', 'volume')"
    ) == approx_rows(
        ("ema_12", 6, 6, None, None, None, None),
        ("return_1", 6, 2, -0.5, 0.1, -0.125, sqrt(0.2075 / 3)),
        ("volume", 6, 0, 1.0, 1.0, 1.0, 0.0),
    )


def test_history_gaps(run):
    assert run(history.history_gaps) == [("B", at_hour(1), at_hour(4), 2)]


def test_symbol_universe(run):
    assert run(history.symbol_universe, "stock IN ('B', 'QQQ', 'b')") == [
        ("B", "tradable", 4, 4, 3, 3, at_hour(0), at_hour(4)),
        ("QQQ", "index", 1, 1, 1, 1, at_hour(170), at_hour(170)),
        ("b", "tradable", 1, 0, 0, 0, None, None),
    ]


def test_market_source_switches(run):
    assert run(history.market_source_switches) == approx_rows(
        ("index", "SPY", "QQQ", 1, 0.1, 0.1), ("index", "SPY", "SPY", 3, 0.1 / 3, 0.05)
    )


def test_feature_drift(spark, tmp_path):
    folder = write_data_dir(
        spark,
        tmp_path,
        bars=bars_from_series({"A": {0: 1.0, 1: 3.0, 800: 5.0, 801: 7.0, 802: 9.0}}),
    )
    assert records(
        analysis.feature_drift(spark, folder).filter(
            "feature IN ('close_price', 'volume')"
        )
    ) == approx_rows(
        (date(2025, 1, 1), "close_price", 2, 2.0, 1.0, -2 / sqrt(5)),
        (date(2025, 1, 1), "volume", 2, 1.0, 0.0, None),
        (date(2025, 2, 1), "close_price", 2, 6.0, 1.0, 2 / sqrt(5)),
        (date(2025, 2, 1), "volume", 2, 1.0, 0.0, None),
    )


def test_indicator_signal_returns(spark, tmp_path):
    # A steady decline, then a price jump that triggers the three upward signals, followed by a 10% gain.
    closes = dict(enumerate([*(100.0 - step for step in range(40)), 200.0, 220.0]))
    actual_df = analysis.indicator_signal_returns(
        spark, write_data_dir(spark, tmp_path, bars=bars_from_series({"A": closes}))
    )
    assert records(actual_df) == approx_rows(
        *(
            ("A", signal, 1, 0.1, 1.0)
            for signal in ("above_band", "macd_up", "rsi_high")
        )
    )


def test_resample_bars(spark, tmp_path):
    bars = [
        (1, "A", at_hour(0), 5.0, 9.0, 4.0, 6.0, 10.0),
        make_bar(2, "A", 0.5, 1.0),
        make_bar(3, "A", 0.5, 7.0),
    ]
    bars.append(make_bar(4, "A", 5, 3.0))
    assert records(
        history.resample_bars(spark, write_data_dir(spark, tmp_path, bars=bars))
    ) == [
        ("day", "A", at_hour(0), 5, 9, 3, 3, 12, 3),
        ("hour", "A", at_hour(0), 5, 9, 4, 7, 11, 2),
        ("hour", "A", at_hour(5), 3, 3, 3, 3, 1, 1),
    ]


def test_collector_run_report(spark, tmp_path):
    responses = [
        make_response(1, "A", 1),
        make_response(2, "A", 1.05, make_quote(0)),
        make_response(3, "VIX", 1),
        make_response(4, "B", 2),
    ]
    watchlist = [(stock, None) for stock in ("A", "A", "B", "VIX")]
    folder = write_data_dir(
        spark,
        tmp_path,
        quote_responses=[*responses, make_response(5, "X", 3)],
        watchlist=watchlist,
    )
    assert records(collection.collector_run_report(spark, folder)) == [
        (at_hour(1), 1, 1, 1, 0, 1, False),
        (at_hour(2), 0, 0, 0, 1, 2, True),
    ]
