"""Access to the input tables in a data directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from barloom.ingest.cleaning import complete_bars
from barloom.models.registry import ModelTables
from barloom.session import apply_runtime_defaults, use_all_cores
from barloom.sources.symbol_files import SymbolFiles
from barloom.sources.tables import read_table
from barloom.symbols import MarketSymbols


class InputTables:
    """Reads the tables in :data:`barloom.schemas.TABLE_SCHEMAS` from ``<data_dir>/<name>.parquet`` (file or directory)."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = apply_runtime_defaults(spark)
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self._data_dir}/{name}.parquet", name)

    @cached_property
    def bars(self) -> DataFrame:
        return self.table("bars")

    @property
    def complete_bars(self) -> DataFrame:
        return complete_bars(self.bars)

    @cached_property
    def market(self) -> MarketSymbols:
        return MarketSymbols.from_table(self.table("market_symbols"))

    @cached_property
    def models(self) -> ModelTables:
        return ModelTables(self.table("model_versions"), self.table("model_trees"))

    @property
    def symbol_files(self) -> SymbolFiles:
        return SymbolFiles.from_archive(self.table("symbol_files"))

    @property
    def responses(self) -> DataFrame:
        return use_all_cores(self.table("quote_responses"))
