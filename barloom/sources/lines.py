"""Read text files as numbered lines, splitting large files across tasks."""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.session import core_count

_RANGE_BYTES = 32 << 20


def monotonic_line_id() -> Column:
    """Return a line ID that increases monotonically within each input file, even across splits.

    The high bits hold the split's offset in KiB and the low 30 bits hold the line counter of the reading task.
    """
    return F.expr(
        "shiftleft(_metadata.file_block_start div 1024, 30) + (monotonically_increasing_id() & 1073741823)"
    )


def decode_path(encoded_path: Column) -> Column:
    """Decode a percent-encoded ``_metadata`` path, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def is_hidden_from_spark(file_name: Column) -> Column:
    """Match file names that Spark's file sources skip or cannot open. Valid symbols such as ``.DJI`` are affected."""
    return file_name.rlike("^[._]|:")


def describe_hidden_files(paths_df: DataFrame) -> DataFrame:
    """Return ``path``, ``size`` and ``modified`` (epoch milliseconds) for each of the given files that exists."""

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, fs_path = _resolve_filesystem(path)
            if (info := file_system.get_file_info(fs_path)).is_file:
                yield pa.record_batch(
                    {
                        "path": [path],
                        "size": [info.size],
                        "modified": [info.mtime_ns // 10**6],
                    }
                )

    return paths_df.select("path").mapInArrow(
        stat_files, "path string, size bigint, modified bigint"
    )


def read_hidden_lines(
    files_df: DataFrame, range_bytes: int = _RANGE_BYTES
) -> DataFrame:
    """Read files from :func:`describe_hidden_files` with Arrow, distributing byte ranges across the executors.

    Returns ``encoded_name``, ``file_size``, ``line_id`` and ``value``. Unreadable files produce no rows.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            file_system, fs_path = _resolve_filesystem(split["path"])
            try:
                with io.BufferedReader(file_system.open_input_file(fs_path)) as file:
                    lines = dict(
                        _read_lines_in_range(
                            file, split["start"], split["start"] + range_bytes
                        )
                    )
            except OSError:
                continue
            if lines:
                name = quote(split["path"].rpartition("/")[2])
                columns = [
                    [name] * len(lines),
                    [split["size"]] * len(lines),
                    list(lines),
                    list(lines.values()),
                ]
                yield pa.record_batch(
                    columns, ["encoded_name", "file_size", "line_id", "value"]
                )

    return (
        files_df.withColumn(
            "start", F.explode(F.sequence(F.lit(0), "size", F.lit(range_bytes)))
        )
        .repartition(core_count(files_df.sparkSession), "path", "start")
        .mapInArrow(
            read_splits,
            "encoded_name string, file_size bigint, line_id bigint, value binary",
        )
        .withColumn("value", F.col("value").cast("string"))
    )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _read_lines_in_range(
    file: BinaryIO, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    offset = start
    if start:
        file.seek(start - 1)
        offset += len(file.readline()) - 1
    while offset < end and (line := file.readline()):
        yield offset, line.removesuffix(b"\n").removeprefix(
            b"" if offset else codecs.BOM_UTF8
        )
        offset += len(line)
