"""Tests for model fitting, saving and scoring on random walks with AR(1) returns (coefficient 0.5)."""

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from barloom.features.frame import FEATURES
from barloom.models.dataset import read_vectors, training_table, write_vectors
from barloom.models.ensemble import score
from barloom.schemas import LABEL
from barloom.sources.tables import write_parquet
from tests.samples import make_bar, random_bars, records, table


@pytest.fixture(scope="module")
def bars(spark):
    random_walk_bars = random_bars(
        {"A": 700, "B.X": 300, "b.x": 300, "SHORT": 6, "SPY": 700, "Z": 400}
    )
    return table(
        spark,
        "bars",
        [
            *random_walk_bars,
            make_bar(-1, "ONE", 1, 5.0),
            make_bar(-2, None, 1, 5.0),
            make_bar(-3, "A", 3, math.nan),
        ],
    )


@pytest.fixture(scope="module")
def prepared(bars, tmp_path_factory):
    return write_parquet(
        training_table(bars), f"{tmp_path_factory.mktemp('prepared')}/table"
    )


def perturb_labels(training_df, condition):
    return training_df.withColumn(
        LABEL, F.when(condition, -3 * F.col(LABEL)).otherwise(F.col(LABEL))
    )


def test_vectors_contain_features_and_one_hot_encoded_stock(
    spark, bars, prepared, tmp_path
):
    write_vectors(bars, str(tmp_path))
    one_hot_columns = (
        (F.col("stock") == stock).cast("double")
        for stock in ("A", "B.X", "SHORT", "Z", "b.x")
    )
    actual = records(
        read_vectors(spark, str(tmp_path)).select(
            "bar_id", vector_to_array(F.col("features"))
        )
    )
    expected = records(prepared.select("bar_id", F.array(*FEATURES, *one_hot_columns)))
    np.testing.assert_allclose(
        [vector for _, vector in actual], [vector for _, vector in expected], atol=1e-9
    )


def reference_ridge_fit(training_pdf, penalty):
    """Fit ridge regression by augmented least squares on the training rows; return the weights and a predictor."""
    features = training_pdf[list(FEATURES)].to_numpy()
    scale = np.where(features.std(axis=0) < 1e-12, np.inf, features.std(axis=0))
    design_matrix = np.vstack(
        [
            (features - features.mean(axis=0)) / scale,
            np.sqrt(penalty * len(training_pdf)) * np.eye(59),
        ]
    )
    weights = np.linalg.lstsq(
        design_matrix,
        np.append(training_pdf[LABEL] - training_pdf[LABEL].mean(), np.zeros(59)),
    )[0]
    return (
        weights,
        lambda pdf: (pdf[list(FEATURES)] - features.mean(axis=0)) / scale @ weights
        + training_pdf[LABEL].mean(),
    )


def test_vectors_use_zstd_compression(bars, tmp_path):
    write_vectors(bars, str(tmp_path))
    file_metadata = [
        pq.read_metadata(path) for path in tmp_path.glob("vectors/*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
