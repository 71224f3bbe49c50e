"""End-to-end tests for the batch jobs and their CLI."""

import json
import os
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from barloom.cli import main
from barloom.sources.batches import BatchTable
from tests.samples import (
    at_hour,
    make_feed_row,
    make_quote,
    random_bars,
    records,
    make_response,
    table,
    write_histories,
)


@pytest.fixture
def history_folder(tmp_path):
    return write_histories(
        tmp_path / "history", random_bars({"A": 80, "B": 60, "SPY": 80})
    )


@pytest.fixture
def watched(spark):
    return table(
        spark,
        "watchlist",
        [(stock, None) for stock in ("A", "A", "B", 'N,"EW" ', "", "VIX")],
    )


@pytest.fixture
def responses(spark):
    rows = [
        make_response(1, "A", 81),
        make_response(
            2, "A", 81.1, make_quote(80, "7"), make_quote(80, "8"), make_quote(79)
        ),
        make_response(3, "A", 81.1, make_quote(80, "9"), make_quote(50)),
        make_response(4, "B", 81, make_quote(59)),
        make_response(5, "B", 82),
        *[make_response(6, 'N,"EW" ', 81, make_quote(2, volume=""), make_quote(1))] * 2,
        make_response(7, "VIX", 81),
        make_response(8, "UNWATCHED", 81, make_quote(1)),
        make_response(9, "", 81, make_quote(1)),
    ]
    return table(spark, "quote_responses", rows)


def test_cli_batch_pipeline(tmp_path, history_folder, responses, capsys):
    def run_cli(command, *args):
        return main([command, *args]), capsys.readouterr().out

    responses.write.parquet(f"{tmp_path}/responses")
    history_args = ("--history", history_folder)
    work_args = ("--work", f"{tmp_path}/work")
    model_args = ("--models", f"{tmp_path}/models")
    csv_args = ("--csv", f"{tmp_path}/csv")
    response_args = ("--responses", f"{tmp_path}/responses")

    assert run_cli("health", *model_args, *work_args)[0] == 1
    assert run_cli("combine", *history_args, *work_args, *csv_args) == (
        0,
        "Combined 220 bars.\n",
    )
    assert run_cli(
        "collect",
        *history_args,
        *work_args,
        *response_args,
        "--no-fold",
        "--symbols",
        "A",
        "B",
    ) == (1, "Appended 2 bars.\n")
    assert run_cli("fold", *history_args)[0] == 0
    assert run_cli("combine", *history_args, *work_args, *csv_args) == (
        0,
        "Combined 222 bars.\n",
    )
    assert (
        run_cli(
            "train",
            *history_args,
            *model_args,
            *work_args,
            "--trees",
            "1",
            "--split",
            "time",
        )[0]
        == 0
    )
    health = json.loads(run_cli("health", *model_args, *work_args)[1])
    assert health["status"] == "healthy" and datetime.fromisoformat(
        health["timestamp"]
    ) <= datetime.now(UTC)
    assert "|8.0" in run_cli("predict", *model_args, *work_args)[1]
    assert (
        "$8.00"
        in run_cli("export", *csv_args, *model_args, "--output", f"{tmp_path}/answer")[
            1
        ]
    )


def test_cli_stream_and_query_commands(spark, tmp_path, data_dir, capsys):
    table(spark, "bar_feed", [make_feed_row(1, 5, "A", 4, 1.0)]).write.parquet(
        f"{tmp_path}/feed"
    )
    path_args = [
        "--incoming",
        f"{tmp_path}/feed",
        "--bars",
        f"{data_dir}/bars.parquet",
        "--work",
        f"{tmp_path}/work",
    ]
    assert main(["stream-bars", *path_args]) == 0
    assert BatchTable(spark, f"{tmp_path}/work/appended").read_all().count() == 1
    assert main(["stream-bars", *path_args, "--keep", "predictions"]) == 1

    assert main(["query", "readiness_check", "--data", data_dir]) == 0
    assert "|healthy" in capsys.readouterr().out
    assert main(["query", "close_lags", "--data", str(tmp_path)]) == 1
