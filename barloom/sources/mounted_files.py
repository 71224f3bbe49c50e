"""List and read large folders of text files on a local or mounted disk from within executor tasks.

This avoids Spark's small-files overhead: its reader fetches every file's metadata on the driver for each read, and
takes far longer to open a small file than to read it.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from itertools import batched, islice
from stat import S_ISREG
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.session import MAX_LISTED_FILES, checkpoint, core_count
from barloom.sources.folders import resolve_local_path

_BATCH_FILES = 10_000
_RANGE_BYTES = 2 << 20
_TASK_BYTES = 32 << 20


def resolve_large_local_folder(spark: SparkSession, folder: str) -> str | None:
    """Return the absolute path of a local or mounted folder with over ``MAX_LISTED_FILES`` entries, otherwise None."""
    root = resolve_local_path(spark, folder)
    if root is None or not os.path.isdir(root):
        return None
    with os.scandir(root) as entries:
        return root if any(islice(entries, MAX_LISTED_FILES.get(spark), None)) else None


def describe_files(spark: SparkSession, root: str) -> DataFrame:
    """Return each entry's ``file_name`` and, for regular files, ``size`` and ``modified`` (epoch milliseconds)."""
    schema = pa.schema(
        {"file_name": pa.string(), "size": pa.int64(), "modified": pa.int64()}
    )

    def list_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            with os.scandir(os.fsencode(root)) as entries:
                for chunk in batched(entries, _BATCH_FILES):
                    yield pa.record_batch(
                        {
                            "file_name": [
                                entry.name.decode(errors="replace") for entry in chunk
                            ]
                        }
                    )

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | _stat_file(root, **row) for row in batch.to_pylist()], schema
            )

    names_df = spark.range(1, numPartitions=1).mapInArrow(
        list_names, "file_name string"
    )
    names_df = names_df.repartition(core_count(spark), "file_name")
    return checkpoint(
        names_df.mapInArrow(
            stat_files, "file_name string, size bigint, modified bigint"
        )
    )


def read_lines(files_df: DataFrame, root: str) -> DataFrame:
    """Read the lines of the given files, a subset of the output of :func:`describe_files`.

    Returns ``encoded_name``, ``file_size``, ``line_id`` and ``value``. Large files are split across tasks.
    An unreadable file produces a row with a null ``value``.
    """
    num_cores = core_count(files_df.sparkSession)
    range_bytes = _RANGE_BYTES

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, buffered_bytes = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            try:
                text = _read_text_in_range(
                    os.path.join(root, split["file_name"]), split["start"], range_bytes
                )
                if not text:
                    continue
                text = text.removesuffix(b"\n").removeprefix(
                    b"" if split["start"] else codecs.BOM_UTF8
                )
                buffered_bytes += len(text)
            except OSError:
                text = None
            parts.append(
                (quote(split["file_name"]), split["size"], split["start"], text)
            )
            if buffered_bytes >= range_bytes:
                yield _to_line_batch(parts)
                parts, buffered_bytes = [], 0
        if parts:
            yield _to_line_batch(parts)

    num_partitions = num_cores * (
        (files_df.agg(F.sum("size")).first()[0] or 0) // (num_cores * _TASK_BYTES) + 1
    )
    return (
        files_df.withColumn(
            "start", F.explode(F.sequence(F.lit(0), "size", F.lit(range_bytes)))
        )
        .repartition(num_partitions, "file_name", "start")
        .mapInArrow(
            read_splits,
            "encoded_name string, file_size bigint, line_id bigint, value binary",
        )
        .withColumn("value", F.col("value").cast("string"))
    )


def _stat_file(root: str, file_name: str) -> dict[str, int]:
    try:
        status = os.stat(os.path.join(root, file_name))
    except OSError:
        return {}
    return (
        {"size": status.st_size, "modified": status.st_mtime_ns // 10**6}
        if S_ISREG(status.st_mode)
        else {}
    )


def _read_text_in_range(path: str, start: int, length: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, start + length)``."""
    with open(path, "rb") as file:
        if start:
            file.seek(start - 1)
            file.readline()
        text = file.read(
            max(min(start + length, os.fstat(file.fileno()).st_size) - file.tell(), 0)
        )
        return text + file.readline() if text and not text.endswith(b"\n") else text


def _to_line_batch(parts: list[tuple[str, int, int, bytes | None]]) -> pa.RecordBatch:
    """Explode ``(encoded_name, file_size, offset, text)`` tuples into lines, with IDs counting up from each offset."""
    names, sizes, offsets, texts = zip(*parts, strict=True)
    lines = pc.split_pattern(pa.array(texts, pa.binary()), b"\n")
    lines = lines.fill_null(pa.scalar([None], lines.type))
    parent_indices = lines.value_parent_indices().to_numpy()
    line_ids = (
        np.arange(len(parent_indices))
        + (np.array(offsets) - lines.offsets.to_numpy()[:-1])[parent_indices]
    )
    columns = [
        pa.array(names).take(parent_indices),
        np.take(sizes, parent_indices),
        line_ids,
        lines.flatten(),
    ]
    return pa.record_batch(columns, ["encoded_name", "file_size", "line_id", "value"])
