"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barloom.session import new_scratch_path
from barloom.sources.folders import delete_owned_folder
from barloom.sources.tables import write_parquet

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each enclosed write finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ScratchSpace:
    """The tables that one operator call writes for itself, each in a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._purpose = purpose
        self._folders: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = new_scratch_path(self._spark, self._purpose)
        with releasing_shuffles(self._spark):
            table = write_parquet(
                df, path, {"compression": "zstd", "parquet.block.size": str(16 << 20)}
            )
        self._folders[table] = path
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`keep`. They must not be read afterwards."""
        for table in tables:
            delete_owned_folder(self._spark, self._folders.pop(table))
