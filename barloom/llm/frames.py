"""Column and partitioning helpers shared by the text operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from barloom.session import core_count

# Sentinel for null ids, so that they never sort before a real id.
MAX_ID = 2**63 - 1
GROUPS_PER_TASK = 8


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def id_or_max(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(MAX_ID))


def total_bytes(df: DataFrame, column: str = "text") -> int:
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a top-level column, replacing any column of the same name."""
    temp_column = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_column, struct)
    fields = {
        field: F.col(temp_column)[field]
        for field in struct_df.schema[temp_column].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_column)


def compute_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups needed to keep each within ``group_size``.

    If cores would otherwise be idle, use smaller groups, down to an eighth of ``group_size``.
    """
    return max(
        math.ceil(total_size / group_size),
        min(math.ceil(8 * total_size / group_size), core_count(spark)),
        1,
    )


def partition_round_robin(
    df: DataFrame, group_column: str, num_groups: int
) -> DataFrame:
    """Assign groups numbered from 0 to partitions round-robin.

    This balances the groups across tasks, and the partition count scales with the data.
    """
    num_cores = core_count(df.sparkSession)
    num_partitions = min(
        num_groups, num_cores * math.ceil(num_groups / (GROUPS_PER_TASK * num_cores))
    )
    return df.repartitionById(num_partitions, F.col(group_column))


def group_round_robin(df: DataFrame, group_column: str, num_groups: int) -> GroupedData:
    return partition_round_robin(df, group_column, num_groups).groupBy(group_column)
