"""Check that reports with no exact SQL reference stay within their error bounds."""

import numpy as np
import pyarrow as pa

from barloom.analysis.coverage import compute_daily_coverage
from barloom.analysis.feature_stats import compute_bin_edges
from barloom.analysis.screens import QUANTILES
from barloom.models.ensemble import PREDICTION
from barloom.plans import analysis, history, prediction
from barloom.schemas import LABEL, VALUE_COLUMNS
from tests.expected import Expected, assert_same_rows
from tests.samples import edge_case_bars, records, write_data_dir


def assert_near_rank(values, estimates, probabilities, rank_error):
    sorted_values = np.sort(values)
    estimates = np.asarray(estimates)
    probabilities = np.asarray(probabilities)
    lower_ranks = np.searchsorted(sorted_values, estimates - 1e-9)
    upper_ranks = np.searchsorted(sorted_values, estimates + 1e-9, "right")
    assert (lower_ranks < upper_ranks).all(), "An estimate is none of the values."
    assert (lower_ranks <= (probabilities + rank_error) * len(sorted_values) + 1).all()
    assert (upper_ranks >= (probabilities - rank_error) * len(sorted_values) - 1).all()
    assert (np.diff(estimates) >= 0).all()


def test_bin_edges_stay_within_rank_error_beyond_sketch_capacity(spark):
    edges = (
        compute_bin_edges(spark.range(2_000_000).selectExpr("double(id) AS x"))
        .toPandas()
        .sort_values("edge_no")
    )
    assert_near_rank(np.arange(2_000_000.0), edges.edge, edges.edge_no / 255, 0.001)


def test_return_quantiles(spark, data_dir, expected):
    returns = (
        expected["stock_features"]
        .to_pandas()
        .dropna(subset="return_1")
        .groupby("stock")
        .return_1
    )
    actual_rows = records(analysis.return_quantiles(spark, data_dir))
    assert [row[:2] for row in actual_rows] == sorted(returns.size().items())
    for stock, _, *estimates in actual_rows:
        assert_near_rank(
            returns.get_group(stock), estimates, list(QUANTILES.values()), 0.002
        )


def test_daily_coverage_is_exact_at_low_cardinality(spark, data_dir, expected):
    assert_same_rows(
        history.daily_coverage(spark, data_dir), expected["exact_daily_coverage"]
    )


def test_daily_coverage_is_within_tolerance_at_high_cardinality(spark):
    time_expr = (
        "timestamp_seconds(array(0, 29, 30)[int(id div 50000)] * 86400) AS bar_time"
    )
    value_exprs = (f"1D AS {name}" for name in VALUE_COLUMNS)
    bars_df = spark.range(150_000).selectExpr(
        "string(id) AS stock", time_expr, *value_exprs
    )
    actual_rows = records(
        compute_daily_coverage(bars_df.union(bars_df)),
        "bar_day",
        "bar_count",
        "stocks_day",
        "stocks_30_days",
    )
    expected_counts = [
        (100_000, 50_000, 50_000),
        (100_000, 50_000, 100_000),
        (100_000, 50_000, 100_000),
    ]
    np.testing.assert_allclose(
        [row[1:] for row in actual_rows], expected_counts, rtol=0.05
    )


def test_prediction_intervals(spark, data_dir, expected):
    scored_pdf = expected["score_history"].to_pandas().dropna()
    intervals_df = prediction.prediction_intervals(spark, data_dir)
    columns = ["stock", "last_close", "predicted_price"]
    assert_same_rows(
        intervals_df.select(*columns), expected["predict_latest"].select(columns)
    )
    intervals_pdf = intervals_df.toPandas()
    (residuals,) = (
        intervals_pdf[["residual_low", "residual_high"]].drop_duplicates().to_numpy()
    )
    assert_near_rank(
        scored_pdf[LABEL] - scored_pdf[PREDICTION], residuals, [0.05, 0.95], 0.001
    )
    for bound, residual in zip(("price_low", "price_high"), residuals, strict=True):
        np.testing.assert_allclose(
            intervals_pdf[bound],
            intervals_pdf.predicted_price + intervals_pdf.last_close * residual,
        )


def test_outage_impact_matches_scoring_without_market_bars(spark, tmp_path):
    input_dir = write_data_dir(spark, tmp_path, bars=edge_case_bars())
    baseline = Expected(input_dir)
    outage = baseline.with_bars(
        baseline.sql("FROM bars ANTI JOIN market_symbols USING (stock)")
    )
    scored_pdf, outage_pdf = (
        results["score_history"].to_pandas().set_index("bar_id")
        for results in (baseline, outage)
    )
    scored_pdf["shift"] = (scored_pdf[PREDICTION] - outage_pdf[PREDICTION]).abs()
    scored_pdf["error"], scored_pdf["outage_error"] = (
        scored_pdf[PREDICTION] - scored_pdf[LABEL],
        outage_pdf[PREDICTION] - scored_pdf[LABEL],
    )

    def rmse(errors):
        return (errors**2).mean() ** 0.5

    expected_pdf = scored_pdf.groupby("stock", as_index=False).agg(
        row_count=("shift", "size"),
        mean_shift=("shift", "mean"),
        max_shift=("shift", "max"),
        rmse=("error", rmse),
        outage_rmse=("outage_error", rmse),
    )
    assert expected_pdf.max_shift.max() > 0
    assert_same_rows(
        prediction.market_outage_impact(spark, input_dir),
        pa.Table.from_pandas(expected_pdf),
    )
