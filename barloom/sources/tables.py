"""Read and write plain Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from barloom.schemas import TABLE_SCHEMAS

# Computed features have very high cardinality, so Parquet dictionary encoding only adds overhead for them.
WIDE_NUMERIC_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#stock": "true",
}


def read_table(spark: SparkSession, path: str, table_type: str) -> DataFrame:
    """Read a Parquet file or folder with the schema declared for ``table_type``, such as ``bars``."""
    return spark.read.schema(TABLE_SCHEMAS[table_type]).parquet(path)


def write_parquet(
    df: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and return it read back from storage."""
    df.write.options(**(options or {})).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
