"""Queries that run inference with the published models and evaluate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.analysis import forecasts
from barloom.features.frame import feature_frame, compute_latest_features
from barloom.jobs import predictor
from barloom.models import dataset, evaluation
from barloom.models.ensemble import TreeEnsemble
from barloom.models.splits import HoldoutSplit
from barloom.plans.inputs import InputTables
from barloom.schemas import BAR_KEY, LABEL
from barloom.session import run_concurrently, new_scratch_path


def predict_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each stock's next return and price from its latest bar using the Production model."""
    inputs = InputTables(spark, data_dir)
    return predictor.predict_latest(inputs.bars, inputs.models, inputs.market)


def readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a Production model, its feature list and bars are all available."""
    inputs = InputTables(spark, data_dir)
    return predictor.readiness(inputs.bars, inputs.models)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the features of each stock's latest bar to the Production model's feature list."""
    inputs = InputTables(spark, data_dir)
    feature_list = inputs.models.feature_list(
        inputs.models.require_production_version()
    )
    return dataset.align_to_feature_list(
        compute_latest_features(inputs.bars, inputs.market), feature_list
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stock bar with the Production model and write the predictions alongside the actuals."""
    inputs = InputTables(spark, data_dir)
    return predictor.score_history(
        inputs.bars, inputs.models, new_scratch_path(spark, "scored"), inputs.market
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and R-squared of every stored model version on the same holdout set."""
    inputs = InputTables(spark, data_dir)
    split = HoldoutSplit(
        dataset.labelled_keys(inputs.bars, inputs.market).select(*BAR_KEY)
    )
    # Skip feature computation for stocks that sort entirely before the holdout set.
    dataset_df = dataset.training_table(
        inputs.bars, inputs.market, F.col("stock") >= split.first_holdout("stock")
    )
    return evaluation.compare_versions(
        dataset_df.filter(split.is_holdout()), inputs.models
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Production model's training and holdout error after each boosting iteration."""
    inputs = InputTables(spark, data_dir)
    model, (dataset_df, split) = run_concurrently(
        spark,
        inputs.models.production,
        lambda: dataset.build_table_and_split(inputs.bars, inputs.market),
    )
    return evaluation.staged_errors(dataset_df, model, split.is_holdout())


def error_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Production model's errors per stock with those of a no-change baseline."""
    features_df, model = _load_features_and_model(InputTables(spark, data_dir))
    return evaluation.errors_by_stock(features_df.filter(F.isnotnull(LABEL)), model)


def market_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each stock's predictions would change if the market series were missing."""
    return evaluation.outage_impact(
        *_load_features_and_model(InputTables(spark, data_dir))
    )


def point_in_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time predictions as of the end of each past week."""
    inputs = InputTables(spark, data_dir)
    cutoffs, (features_df, model) = run_concurrently(
        spark,
        lambda: forecasts.get_weekly_cutoffs(inputs.bars),
        lambda: _load_features_and_model(inputs),
    )
    return forecasts.predict_at_cutoffs(features_df, model, cutoffs)


def top_predicted_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten stocks by predicted return, with their realized returns."""
    return forecasts.rank_top_stocks_per_day(
        *_load_features_and_model(InputTables(spark, data_dir))
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval around each stock's predicted price."""
    return forecasts.compute_price_bands(
        *_load_features_and_model(InputTables(spark, data_dir))
    )


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report realized returns for each decile of the Production model's predictions, from lowest to highest."""
    return forecasts.compute_calibration(
        *_load_features_and_model(InputTables(spark, data_dir))
    )


def _load_features_and_model(inputs: InputTables) -> tuple[DataFrame, TreeEnsemble]:
    features_df, model = run_concurrently(
        inputs.spark,
        lambda: feature_frame(
            inputs.bars, inputs.market, symbols=inputs.market.is_tradable()
        ),
        inputs.models.production,
    )
    return features_df, model
