"""Crash-safe output tables.

A table is a folder of numbered batches. Each batch is a regular Spark output folder with a unique name,
and is committed only once Spark has written its ``_SUCCESS`` marker. Nothing is overwritten or renamed,
so readers never see partial writes and failed attempts are harmless. A table supports one writer at a time.

An append-only table is the union of its batches (:meth:`BatchTable.read_all`).
A snapshot table is its latest batch (:meth:`BatchTable.read_latest`).
A :class:`PartitionedTable` is replaced partition by partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.errors import InputError
from barloom.session import create_local_df
from barloom.sources.folders import delete_owned_folder, list_folder

BATCH_NO = "batch_no"
PARTITION = "part"

_SUCCESS_MARKER = "/_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class BatchTable:
    """A table stored as numbered batches.

    Passing ``schema`` skips schema inference and lets a table with no batches be read as an empty DataFrame.
    """

    _partitioned_by: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        options: dict[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._schema = schema
        self._format = file_format
        self._options = options or {}
        self._finished: set[str] = set()
        self._written: list[str] = []

    def paths(
        self, before: int | None = None, after: int = -1, tag: str | None = None
    ) -> list[str]:
        """Return committed batch paths, oldest first, filtered by batch number (bounds exclusive) and tag."""
        return list(self._newest_first(before, after, tag))[::-1]

    def latest_path(self, before: int | None = None) -> str | None:
        return next(self._newest_first(before), None)

    def latest_number(self, before: int | None = None) -> int:
        """Return the latest batch number (below ``before``, if given), or -1 if there is none."""
        path = self.latest_path(before)
        return _parse_batch_number(path) if path else -1

    def write(
        self, df: DataFrame, number: int | None = None, tag: str | None = None
    ) -> DataFrame:
        """Write a batch, by default with the next batch number, and return it read back from storage."""
        number = self.latest_number() + 1 if number is None else number
        path = f"{self.folder}/{number:08d}-{uuid.uuid4().hex[:12]}" + (
            f".{tag}" if tag else ""
        )
        df.write.options(**self._options, **_SUCCESS_MARKER_OPTIONS).save(
            path, self._format, None, [*self._partitioned_by]
        )
        self._written.append(path)
        self._schema = self._schema or df.drop(*self._partitioned_by).schema
        return self._read([path], df.schema)

    def write_once(self, number: int, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return batch ``number``, computing and writing it only if it is not already committed."""
        paths = self.paths(before=number + 1, after=number - 1)
        return self._read(paths[-1:]) if paths else self.write(compute(), number)

    def replace_once(
        self, number: int, update: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like :meth:`write_once`, but compute the batch by applying ``update`` to the previous batch."""
        return self.write_once(number, lambda: update(self.read_latest(before=number)))

    def read_all(
        self, before: int | None = None, after: int = -1, tag: str | None = None
    ) -> DataFrame:
        """Read the union of the batches returned by :meth:`paths`."""
        return self._read(self.paths(before, after, tag))

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch (numbered below ``before``, if given)."""
        return self._read(list(islice(self._newest_first(before), 1)))

    def read_numbered(self) -> DataFrame:
        """Read all batches, adding each row's batch number as the ``BATCH_NO`` column."""
        paths = self.paths()
        number = (
            F.regexp_extract("_metadata.file_path", r"/([0-9]+)-[^/]+/[^/]+$", 1)
            if paths
            else F.lit(None)
        )
        return self._read(paths).withColumn(BATCH_NO, number.cast("bigint"))

    def prune(self, keep: int) -> None:
        """Delete all but the latest ``keep`` batches written by this instance."""
        while len(self._written) > keep:
            delete_owned_folder(self.spark, self._written.pop(0))

    def _newest_first(
        self, before: int | None = None, after: int = -1, tag: str | None = None
    ) -> Iterator[str]:
        """Yield committed batch paths, newest first.

        Batches are filtered by name first, so only matching folders are checked for a success marker.
        """
        for path in reversed(list_folder(self.spark, self.folder)):
            in_range = after < _parse_batch_number(path) and (
                before is None or _parse_batch_number(path) < before
            )
            if in_range and tag in (None, parse_batch_tag(path)):
                if path in self._finished or path + _SUCCESS_MARKER in list_folder(
                    self.spark, path
                ):
                    self._finished.add(path)
                    yield path

    def _read(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or self._schema
        if paths:
            return self.spark.read.options(**self._options).load(
                paths, self._format, schema
            )
        if schema is None:
            raise InputError(f"Nothing has been written to {self.folder} yet.")
        return create_local_df(self.spark, [], schema)


class PartitionedTable(BatchTable):
    """A table partitioned by the integer ``PARTITION`` column, such as a day number.

    Each batch replaces only the partitions it contains. The cost of an update therefore scales with the size of
    the affected partitions, and a read opens one batch per partition regardless of how many batches exist.
    """

    _partitioned_by = (PARTITION,)

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ) -> None:
        super().__init__(spark, folder, schema)
        self._contents: dict[str, dict[int, str]] = {}

    def write(
        self, df: DataFrame, number: int | None = None, tag: str | None = None
    ) -> DataFrame:
        return super().write(df.hint("rebalance", PARTITION), number, tag)

    def partitions(self, before: int | None = None) -> dict[int, str]:
        """Map each partition key, in sorted order, to its latest path among the batches below ``before``."""
        partition_paths = {}
        for batch in self.paths(before):
            if batch not in self._contents:
                entries = (
                    (path.removeprefix(f"{batch}/{PARTITION}="), path)
                    for path in list_folder(self.spark, batch)
                )
                self._contents[batch] = {
                    int(name): path for name, path in entries if name != path
                }
            partition_paths |= self._contents[batch]
        return dict(sorted(partition_paths.items()))

    def read(
        self, keys: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest version of the partitions in ``keys`` (default: all), without the ``PARTITION`` column."""
        paths = self.partitions(before)
        return self._read(
            [
                paths[key]
                for key in (paths if keys is None else paths.keys() & set(keys))
            ]
        )


def parse_batch_tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[2]


def _parse_batch_number(path: str) -> int:
    digits, dash, _ = path.rpartition("/")[2].partition("-")
    return int(digits) if dash and digits.isdecimal() else -1
