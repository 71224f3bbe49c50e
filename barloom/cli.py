"""Command-line interface for the jobs: ``python -m barloom <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barloom.errors import BarloomError, InputError
from barloom.features.extras import EXTRA
from barloom.jobs import predictor
from barloom.jobs.collector import ResponseSource, collect_quotes, new_run_id
from barloom.jobs.combiner import combine_history
from barloom.jobs.cycle import run_cycle
from barloom.jobs.trainer import TrainerSettings, train_and_publish
from barloom.models.boosting import BoostingSettings
from barloom.models.registry import ModelStore
from barloom.models.splits import BY_SYMBOL, BY_TIME
from barloom.plans import analysis, collection, features, history, prediction, training
from barloom.schemas import TABLE_SCHEMAS
from barloom.session import build_session, create_local_df, use_all_cores
from barloom.sources.batches import BatchTable
from barloom.sources.combined_csv import write_combined_csv
from barloom.sources.history import History
from barloom.sources.quote_client import HttpQuoteClient, LiveQuotes
from barloom.sources.tables import read_table
from barloom.streaming.feed import FeedStream
from barloom.streaming.indicators import IndicatorStream
from barloom.streaming.market import MarketContextStream
from barloom.streaming.predictions import PredictionErrorStream, PredictionStream
from barloom.streaming.quotes import QuoteStream
from barloom.streaming.retraining import RetrainingStream
from barloom.symbols import DEFAULT_MARKET

# The stocks collected by default, followed by the optional market series.
DEFAULT_SYMBOLS = (
    "AAPL",
    "NVDA",
    "MSFT",
    "AMZN",
    "GOOGL",
    "TSLA",
    "META",
    "NFLX",
    *DEFAULT_MARKET.optional,
)

QUERIES = {
    name: function
    for module in (collection, history, features, analysis, training, prediction)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_PATH_HELP = {
    "history": "folder of <symbol>.csv histories",
    "models": "folder that models are published to",
    "work": "folder for the job's own tables",
    "bars": "Parquet table of stored bars",
    "incoming": "folder in which new Parquet files appear",
    "csv": "combined CSV file or folder",
    "output": "folder for the result",
    "data": "folder of input tables",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 after reporting a failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return options.run(build_session(f"barloom {options.command}"), options) or 0
    except (BarloomError, AnalysisException) as error:
        print(f"barloom: {error}", file=sys.stderr)
        return 1


def _collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the new bars of the watched symbols to the history."""
    source = _create_response_source(spark, options)
    report = collect_quotes(
        options.history, _create_symbols_df(spark, options), source, fold=options.fold
    )
    print(f"Appended {report.appended.count()} bars.")
    report.raise_for_failures()


def _fold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the bars that were collected with --no-fold to their symbols' histories."""
    History(spark, options.history).fold()


def _combine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Combine the history into one table, and optionally into a combined CSV."""
    combined = combine_history(History(spark, options.history), options.work)
    if options.csv:
        write_combined_csv(combined, options.csv)
    print(f"Combined {combined.count()} bars.")


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train on the history and publish the model as Production."""
    summary = train_and_publish(
        spark,
        options.history,
        options.models,
        options.work,
        settings=_build_trainer_settings(options),
    )
    summary.show(vertical=True, truncate=False)


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict every stock's next return and price from the combined table, or from a combined CSV."""
    store = ModelStore(spark, options.models)
    output_dir = f"{options.work}/predictions"
    if options.csv:
        predictions = predictor.predict_from_csv(spark, options.csv, store, output_dir)
    else:
        predictions = BatchTable(spark, output_dir).write(
            predictor.predict_latest(_read_combined_bars(spark, options), store)
        )
    predictions.orderBy("stock").show(truncate=False)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the predictions for a combined CSV as a JSON document."""
    formatted = predictor.export_predictions(
        spark, options.csv, ModelStore(spark, options.models), options.output
    )
    formatted.drop("entry").orderBy("stock").show(truncate=False)


def _health(spark: SparkSession, options: argparse.Namespace) -> int:
    """Tell whether predictions can be made; the exit status is 1 if not."""
    health_report = predictor.health(
        _read_combined_bars(spark, options), ModelStore(spark, options.models)
    )
    print(json.dumps(health_report))
    return int(health_report["status"] != "healthy")


def _cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    """Collect, combine, train, publish and predict."""
    result = run_cycle(
        options.cycle_id or new_run_id(),
        options.history,
        _create_symbols_df(spark, options),
        _create_response_source(spark, options),
        ModelStore(spark, options.models),
        options.work,
        settings=_build_trainer_settings(options),
        fold=options.fold,
    )
    result.predictions.orderBy("stock").show(truncate=False)


def _stream_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the collector on a stream of quote responses."""
    stream = QuoteStream(
        _create_symbols_df(spark, options),
        options.incoming,
        options.history,
        options.work,
        fold=options.fold,
    )
    stream.start(options.every, prune=options.prune).awaitTermination()


def _stream_bars(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append a stream of polled bars, and keep a table or the model that depends on them current."""
    stream_args = (
        read_table(spark, options.bars, "bars"),
        options.incoming,
        options.work,
    )
    data_streams = {
        "bars": FeedStream,
        "indicators": IndicatorStream,
        "context": MarketContextStream,
    }
    model_streams = {
        "predictions": PredictionStream,
        "errors": PredictionErrorStream,
        "model": RetrainingStream,
    }
    if options.keep in model_streams:
        if not options.models:
            raise InputError(f"--keep {options.keep} needs --models.")
        stream_args += (ModelStore(spark, options.models),)
    stream = (data_streams | model_streams)[options.keep](
        *stream_args, whole_polls=options.whole_polls
    )
    stream.start(options.every, prune=options.prune).awaitTermination()
    if not options.every:
        stream.finish()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _create_symbols_df(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.watchlist:
        return read_table(spark, options.watchlist, "watchlist")
    return create_local_df(
        spark, [(symbol,) for symbol in options.symbols], "stock string"
    )


def _create_response_source(
    spark: SparkSession, options: argparse.Namespace
) -> ResponseSource:
    if options.responses:
        return use_all_cores(read_table(spark, options.responses, "quote_responses"))
    return LiveQuotes(HttpQuoteClient(options.url), f"{options.work}/responses")


def _read_combined_bars(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    schema = f"{TABLE_SCHEMAS['bars']}, {EXTRA} map<string, string>"
    return BatchTable(spark, f"{options.work}/combined", schema).read_latest()


def _build_trainer_settings(options: argparse.Namespace) -> TrainerSettings:
    boosting = BoostingSettings(options.trees, options.learning_rate, options.max_depth)
    return TrainerSettings(
        boosting,
        BY_TIME if options.split == "time" else BY_SYMBOL,
        options.extra_features,
    )


def _watch_options(parser: argparse.ArgumentParser) -> None:
    symbols_group = parser.add_mutually_exclusive_group()
    symbols_group.add_argument(
        "--symbols", nargs="+", default=DEFAULT_SYMBOLS, help="symbols to collect"
    )
    symbols_group.add_argument(
        "--watchlist", help="Parquet table of the symbols to collect"
    )
    parser.add_argument(
        "--no-fold",
        dest="fold",
        action="store_false",
        help="leave new bars for the fold command",
    )


def _fetch_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="address of the quote service; the key is read from QUOTE_API_KEY"
    )
    source_group.add_argument("--responses", help="Parquet table of recorded responses")


def _fit_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--trees", type=int, default=BoostingSettings.trees)
    parser.add_argument(
        "--learning-rate", type=float, default=BoostingSettings.learning_rate
    )
    parser.add_argument("--max-depth", type=int, default=BoostingSettings.max_depth)
    parser.add_argument(
        "--split",
        choices=["symbol", "time"],
        default="symbol",
        help="order of the 80/20 split",
    )
    parser.add_argument(
        "--extra-features",
        action="store_true",
        help="also learn from further numeric CSV columns",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="interval such as '1 minute'; without it, catch up and stop"
    )
    parser.add_argument(
        "--prune",
        action="store_true",
        help="delete superseded table versions that this run wrote",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barloom")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, path_options: str, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options.split():
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("collect", _collect, "history work", _watch_options, _fetch_options)
    add_command("fold", _fold, "history")
    add_command("combine", _combine, "history work").add_argument(
        "--csv", help="folder for a combined CSV"
    )
    add_command("train", _train, "history models work", _fit_options)
    add_command("predict", _predict, "models work").add_argument(
        "--csv", help=_PATH_HELP["csv"]
    )
    add_command("export", _export, "csv models output")
    add_command("health", _health, "models work")
    cycle_parser = add_command(
        "cycle",
        _cycle,
        "history models work",
        _watch_options,
        _fetch_options,
        _fit_options,
    )
    cycle_parser.add_argument(
        "--cycle-id",
        help="name of this cycle; repeat it to finish one that was stopped",
    )
    add_command(
        "stream-quotes",
        _stream_quotes,
        "incoming history work",
        _watch_options,
        _stream_options,
    )
    stream_bars_parser = add_command(
        "stream-bars", _stream_bars, "incoming bars work", _stream_options
    )
    stream_bars_parser.add_argument(
        "--keep",
        choices=["bars", "indicators", "context", "predictions", "errors", "model"],
        default="bars",
    )
    stream_bars_parser.add_argument("--models", help=_PATH_HELP["models"])
    stream_bars_parser.add_argument(
        "--whole-polls",
        action="store_true",
        help="no poll is ever spread over two files",
    )
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES))
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, some rows are shown",
    )
    return parser
