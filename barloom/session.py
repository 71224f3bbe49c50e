"""Spark session setup, size limits and shared scratch storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.errors import InputError


@dataclass(frozen=True)
class ConfigLimit:
    """A size limit that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))

    def collect(self, df: DataFrame, description: str) -> list[Row]:
        """Collect ``df`` to the driver, raising an :class:`InputError` with the config key if it exceeds the limit."""
        limit = self.get(df.sparkSession)
        rows = df.take(limit + 1)
        if len(rows) > limit:
            raise InputError(
                f"There are more than {limit} {description}. Raise {self.key} to allow that."
            )
        return rows


# Keys with at most this many rows are never split across tasks.
MIN_SPLIT_ROWS = ConfigLimit("spark.barloom.split.minRows", 50_000)
# Keys with more than this many rows are always split across tasks.
MAX_UNSPLIT_ROWS = ConfigLimit("spark.barloom.split.maxRows", 20_000_000)
# Maximum broadcast size; larger tables use a shuffle join.
MAX_BROADCAST_BYTES = ConfigLimit("spark.barloom.broadcast.maxBytes", 64 << 20)
# Maximum training matrix size (rows x features) passed to MLlib, which caches and scans every cell.
MAX_DENSE_CELLS = ConfigLimit("spark.barloom.model.maxDenseCells", 30_000_000)
# A history directory on a mounted filesystem with more entries than this is listed and read on the executors.
MAX_LISTED_FILES = ConfigLimit("spark.barloom.history.maxListedFiles", 2_000)
# Limits on lists that are embedded in query plans or serialized with tasks.
MAX_MODEL_TREES = ConfigLimit("spark.barloom.model.maxTrees", 20_000)
MAX_EXTRA_COLUMNS = ConfigLimit("spark.barloom.extra.maxColumns", 200)
MAX_MARKET_SYMBOLS = ConfigLimit("spark.barloom.market.maxSymbols", 1_000)

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch generates more classes than the default codegen cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_RUNTIME_DEFAULTS = {
    # The JVM does not JIT-compile methods above 8,000 bytes, and the code generated for the full feature set
    # is larger. This makes Spark split it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # With any lower limit, Spark sums the sizes of all columns after every row it sends to Python.
    # Arrow batches are still bounded by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    # Computed features rarely repeat a value, so Snappy leaves most of them at their full eight bytes.
    # Zstandard also compresses their shared sign and exponent bits.
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    app_name: str = "barloom", master: str | None = None, **conf: str
) -> SparkSession:
    """Return a SparkSession tuned for barloom jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_DEFAULTS | conf
    )
    return apply_runtime_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default performance and storage settings without overriding any that are already set."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def use_all_cores(scan: DataFrame) -> DataFrame:
    """Repartition an expensive-to-parse file scan across all cores, unless it has more partitions than cores."""
    num_cores = core_count(scan.sparkSession)
    return (
        scan.repartition(num_cores)
        if scan.rdd.getNumPartitions() <= num_cores
        else scan
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session falls back to a temporary folder, which goes when the process ends.
    On a cluster the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so that reading it does not start Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
