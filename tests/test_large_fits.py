"""Tests that training above the dense matrix size limit yields the same trees without a wide copy of the data."""

import numpy as np
import pyarrow as pa
import pytest
from barloom.models.dataset import training_table
from barloom.models.ensemble import Tree, TreeEnsemble, score
from barloom.schemas import LABEL
from barloom.sources.tables import write_parquet
from tests.samples import random_bars, records, table


@pytest.fixture(scope="module")
def bars(spark):
    return table(
        spark, "bars", random_bars({"A": 700, "B": 300, "C": 300, "SPY": 700, "Z": 400})
    )


@pytest.fixture(scope="module")
def prepared(bars, tmp_path_factory):
    return write_parquet(
        training_table(bars), f"{tmp_path_factory.mktemp('prepared')}/table"
    )


@pytest.fixture(scope="module")
def levels(spark):
    """Return training data for 60 stocks, three of which have a stock-specific label offset.

    Feature cardinality is low enough that each distinct value gets its own bin.
    """
    features_df = spark.range(0, 3000, numPartitions=7).selectExpr(
        "id AS bar_id",
        "format_string('S%02d', id div 50) AS stock",
        "timestamp_seconds(id) AS bar_time",
        "double(pmod(hash(id), 40)) AS return_1",
        "double(pmod(hash(id, 1), 9)) AS rsi_14",
    )
    offset_expr = "CASE stock WHEN 'S03' THEN 9 WHEN 'S08' THEN -7 WHEN 'S40' THEN rsi_14 ELSE 0 END"
    return features_df.selectExpr(
        "*",
        f"sin(return_1 / 7) + rsi_14 / 9 + hash(bar_id, 2) / 3e9 + {offset_expr} AS {LABEL}",
    )


def test_scoring_uses_one_byte_per_row_per_one_hot_feature(monkeypatch):
    trees = [
        Tree([feature_index], [0.5], [-1], [-2], [0.0, feature_index + 1.0])
        for feature_index in range(300)
    ]
    model = TreeEnsemble(
        trees,
        {feature_index: f"stock_S{feature_index}" for feature_index in range(300)},
    )
    batch = pa.record_batch({"stock": ["S7", "s7", "S299", "", "S0"]})
    assert model.predict(batch).tolist() == [8, 0, 300, 0, 1]
    monkeypatch.setattr(
        Tree,
        "predict",
        lambda _tree, inputs, _size: sum(array.nbytes for array in inputs.values()),
    )
    assert next(model.tree_outputs(batch)) == 5 * 300
