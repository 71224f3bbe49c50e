"""Read the text tables in a data directory, each stored as ``<data_dir>/<name>.parquet``.

``documents``      doc_id, text, lang, source, n_chars
``labels``         doc_id, toxic (0 or 1), for a subset of the documents
``benchmark``      item_id, text
``pages``          page_id, url, html
``conversations``  conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.session import core_count

# Text lengths vary too much for a row limit to bound the size of the Arrow batches sent to Python.
ARROW_BATCH_BYTES = 8 << 20
# Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a stored table that is too small to give every core an input split. Larger tables are unchanged."""
    num_cores = core_count(df.sparkSession)
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores) if size_bytes < num_cores * _MIN_SPLIT_BYTES else df
    )
