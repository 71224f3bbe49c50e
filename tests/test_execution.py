"""Tests for the physical plan and shared storage properties that the jobs need in order to scale."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from barloom.errors import InputError
from barloom.plans import features, history, prediction
from barloom.session import (
    MAX_UNSPLIT_ROWS,
    MIN_SPLIT_ROWS,
    get_checkpoint_dir,
    apply_runtime_defaults,
)
from tests.samples import random_bars, records, write_data_dir


@pytest.fixture
def plan_of(spark, data_dir, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(query):
        query(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_feature_frame_uses_one_shuffle_one_sort_and_one_arrow_pass(plan_of):
    plan = plan_of(features.feature_frame)
    assert [
        plan.count(operator)
        for operator in (
            "Exchange hashpartitioning",
            "Sort [",
            "Window [",
            "MapInArrow",
        )
    ] == [1] * 4


def test_window_indicators_run_in_the_jvm(plan_of):
    plan = plan_of(features.rolling_mean_std)
    assert [
        plan.count(operator) for operator in ("Exchange", "Sort [", "Arrow", "Python")
    ] == [1, 1, 0, 0]


def test_small_market_series_use_broadcast_join(plan_of):
    plan = plan_of(features.market_context)
    assert [
        plan.count(operator)
        for operator in ("BroadcastHashJoin", "Exchange hashpartitioning", "Python")
    ] == [1, 0, 0]


@pytest.mark.usefixtures("as_large_data")
def test_large_market_series_use_one_shuffle_and_scan_bars_once(plan_of):
    plan = plan_of(features.market_context)
    assert len(re.findall(r"- Exchange ", plan)) == 1
    assert len(re.findall(r"FileScan parquet .*bars\.parquet", plan)) == 1


def test_market_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(stock", plan_of(features.market_series)
    )


@pytest.mark.parametrize(
    "query",
    [
        history.sort_bars,
        prediction.point_in_time_predictions,
        prediction.align_features,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython",
        plan_of(query),
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_split_series_join_market_columns_after_single_shuffle(plan_of, configure):
    configure({MIN_SPLIT_ROWS.key: "20", MAX_UNSPLIT_ROWS.key: "40"})
    after_join, _, before_join = plan_of(features.feature_frame).partition(
        "BroadcastHashJoin [_bucket"
    )
    assert (after_join.count("- Exchange "), before_join.count("- Exchange ")) == (0, 1)


@pytest.mark.parametrize("query", [features.feature_frame])
def test_default_codec_output_is_ten_percent_smaller_than_snappy(
    spark, tmp_path, query
):
    input_dir = write_data_dir(
        spark,
        tmp_path / "data",
        bars=random_bars({"AA": 3000, "BB": 3000, "SPY": 3000}),
    )
    features_df = query(spark.newSession(), input_dir)
    features_df.write.parquet(f"{tmp_path}/default")
    features_df.write.parquet(f"{tmp_path}/snappy", compression="snappy")

    codecs = ("default", "snappy")
    default_size, snappy_size = (
        sum(file.stat().st_size for file in tmp_path.glob(f"{codec}/*.parquet"))
        for codec in codecs
    )
    default_rows, snappy_rows = (
        records(spark.read.parquet(f"{tmp_path}/{codec}")) for codec in codecs
    )
    assert default_size < 0.9 * snappy_size
    assert default_rows == snappy_rows


def test_runtime_defaults_preserve_configured_parquet_codec(spark, tmp_path, configure):
    configure({"spark.sql.parquet.compression.codec": "snappy"})
    apply_runtime_defaults(spark).range(1, numPartitions=1).write.parquet(
        f"{tmp_path}/rows"
    )
    (file,) = tmp_path.glob("rows/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
