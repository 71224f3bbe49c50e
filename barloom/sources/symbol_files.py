"""Read ``<symbol>.csv`` history files whose headers may differ.

Spark's CSV reader applies one schema to all files by position, which silently swaps the columns of a
reordered file. The files are therefore read as text, and each line is parsed against its own file's header.
Fields are comma-separated and never quoted. Empty lines and a leading byte order mark are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.numbers import read_number
from barloom.functions.times import read_time
from barloom.ingest.cleaning import is_complete
from barloom.operators.skew import lookup_join
from barloom.schemas import CSV_COLUMNS, CSV_TIME, CSV_VALUES, LABEL
from barloom.session import checkpoint, core_count, use_all_cores
from barloom.sources.folders import folder_entries
from barloom.sources.lines import (
    decode_path,
    describe_hidden_files,
    is_hidden_from_spark,
    monotonic_line_id,
    read_hidden_lines,
)
from barloom.sources.mounted_files import (
    resolve_large_local_folder,
    describe_files,
    read_lines,
)

SUFFIX = ".csv"
# Exports that may share a folder with the history files and must not be treated as symbols.
DERIVED_FILES = ("combined_stock_data.csv", "combined_stock_data_prepared.csv")
STATUS_OK = "ok"

_NON_FEATURE_COLUMNS = (CSV_TIME, "stock", LABEL)
_FILE_COLUMNS = ("file_name", "stock", "verdict", "header", "places")
_FILE_ROW_BYTES = 512
_CHUNK_LINES = 2_000
_READ_OPTIONS = {
    "pathGlobFilter": f"*{SUFFIX}",
    "ignoreCorruptFiles": "true",
    "ignoreMissingFiles": "true",
}
# Spark's per-file open cost is several megabytes, so small files yield nearly empty tasks. Coalesce by this factor.
_SPLITS_PER_TASK = 8


@dataclass(frozen=True)
class SymbolFiles:
    """File-level metadata and data lines for a set of symbol CSV files.

    Attributes:
        files: One row per file, with ``file_name``, ``stock``, ``verdict`` (validation status), ``header``
            (column names) and ``places`` (indices of the standard columns in the header).
        lines: One row per data line of the files that have a timestamp column, with the same columns plus
            ``cells`` (field values) and a ``line_id`` that increases within the file.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, modified_from: int | None = None
    ) -> SymbolFiles:
        """Validate a folder's files in one pass. Lines are not cached and are re-read from the files on each use.

        A missing folder is treated as empty. Files last modified before ``modified_from`` (epoch
        milliseconds) are not opened and are treated as empty.
        """
        if root := resolve_large_local_folder(spark, folder):
            entries_df = describe_files(spark, root)
            lines = read_lines(
                _filter_nonempty_histories(entries_df, modified_from), root
            )
        else:
            entries_df = _list_entries(spark, folder)
            lines = _read_folder_lines(folder, entries_df, modified_from)
        candidates_df = entries_df.filter(
            F.col("file_name").endswith(SUFFIX) | ~F.col("file_name").rlike("^[._]")
        )
        lines = lines.withColumn(
            "line",
            F.expr(r"IF(endswith(value, '\r'), trim(TRAILING '\r' FROM value), value)"),
        )
        nonempty_line_id = F.when(F.col("line") != "", F.col("line_id"))
        # Detect partial reads by comparing bytes read with file size, allowing three bytes for a byte order mark.
        bytes_read = F.coalesce(F.sum(F.octet_length("value") + 1) + 3, F.lit(0))
        file_stats_df = lines.groupBy("encoded_name").agg(
            F.min(nonempty_line_id).alias("header_id"),
            F.min_by("line", nonempty_line_id).alias("header_line"),
            F.max(_cell_count(F.col("line"))).alias("widest"),
            (
                (bytes_read < F.max("file_size"))
                | ~F.bool_and(F.is_valid_utf8("value"))
            ).alias("unreadable"),
        )
        files = checkpoint(
            candidates_df.select("file_name")
            .join(
                file_stats_df,
                F.col("file_name") == decode_path(F.col("encoded_name")),
                "left",
            )
            .transform(_validate_files)
        )
        joined_df = lookup_join(
            lines,
            files.filter(_has_timestamps()),
            ["encoded_name"],
            row_bytes=_FILE_ROW_BYTES,
        )
        return cls._of(files, joined_df.filter(nonempty_line_id > F.col("header_id")))

    @classmethod
    def from_archive(cls, archive_df: DataFrame) -> SymbolFiles:
        """Parse a DataFrame of ``file_name`` and ``file_text``, where null text indicates an unreadable file."""
        # Wrap the split in a generator so that Spark does not re-evaluate it for every condition.
        split_lines = F.explode_outer(
            F.array(F.array_remove(F.split("file_text", r"\r?\n|\A\uFEFF"), ""))
        )
        files = (
            archive_df.select("file_name", split_lines.alias("lines"))
            .withColumns(
                {
                    "header_line": F.get("lines", 0),
                    "widest": F.array_max(F.transform("lines", _cell_count)),
                    "unreadable": F.isnull("lines"),
                }
            )
            .transform(_validate_files)
        )
        # Each file is a single row. Split it into chunks so that even a small archive is parsed on all cores.
        chunks_sql = f"transform(sequence(0, size(lines), {_CHUNK_LINES}), i -> slice(lines, i + 2, {_CHUNK_LINES}))"
        lines = (
            files.filter(_has_timestamps())
            .selectExpr(
                *_FILE_COLUMNS, f"posexplode_outer({chunks_sql}) AS (chunk_no, chunk)"
            )
            .transform(use_all_cores)
            .selectExpr(
                *_FILE_COLUMNS, "chunk_no", "posexplode_outer(chunk) AS (place, line)"
            )
            .filter(F.isnotnull("line"))
            .withColumn("line_id", F.col("chunk_no") * _CHUNK_LINES + F.col("place"))
        )
        return cls._of(files, lines)

    @classmethod
    def _of(cls, files: DataFrame, lines: DataFrame) -> SymbolFiles:
        line_columns = (
            F.col("line_id").cast("bigint"),
            F.split("line", ",").alias("cells"),
        )
        return cls(
            files.select(*_FILE_COLUMNS), lines.select(*_FILE_COLUMNS, *line_columns)
        )

    def bars(self) -> DataFrame:
        """Return one bar per data line of each valid file, with nulls for missing or unparseable values.

        ``bar_id`` preserves line order. ``extra`` maps the name of each non-standard column to its raw value.
        """
        keys = F.array_except("header", F.lit(list(CSV_COLUMNS)))
        values = F.transform(
            keys,
            lambda name: F.try_element_at(
                "cells", F.array_position("header", name).cast("int")
            ),
        )
        has_extra = F.size("header") > F.size(F.array_remove("places", -1))
        extra = F.when(has_extra, F.map_from_arrays(keys, values)).alias("extra")
        valid_df = self.lines.filter(F.col("verdict") == STATUS_OK)
        return valid_df.select(
            F.col("line_id").alias("bar_id"), "stock", *_parse_bar_columns(), extra
        )

    def marks(self) -> DataFrame:
        """Return the watermark ``last_time`` per ``stock``: the latest parseable timestamp in its file, or null.

        Ragged files (those with more fields in a line than in the header) are included.
        """
        is_history = _is_history_file(F.col("file_name"))
        timestamps_df = self.lines.select("stock", _parse_bar_columns()[0])
        return (
            timestamps_df.unionByName(
                self.files.filter(is_history).select("stock"), allowMissingColumns=True
            )
            .groupBy("stock")
            .agg(F.max("bar_time").alias("last_time"))
        )

    def has_usable_file(self) -> bool:
        return not self.files.filter(F.col("verdict") == STATUS_OK).isEmpty()

    def skipped(self) -> DataFrame:
        """Return ``file_name`` and ``verdict`` for the files excluded from :meth:`bars`."""
        return self.files.filter(F.col("verdict") != STATUS_OK).select(
            "file_name", "verdict"
        )

    def audit(self) -> DataFrame:
        """Return each file's validation status and, for valid files, line counts and missing columns."""
        is_valid = F.col("verdict") == STATUS_OK
        counts_df = (
            self.lines.filter(is_valid)
            .select("file_name", "stock", *_parse_bar_columns())
            .groupBy("file_name")
            .agg(
                F.count("*").alias("line_count"),
                F.count_if(is_complete()).alias("complete_count"),
            )
        )
        missing_columns = F.concat_ws(
            ",", F.array_except(F.lit(list(CSV_VALUES)), "header")
        )
        return self.files.join(counts_df, "file_name", "left").select(
            "file_name",
            "verdict",
            *(
                F.when(is_valid, F.zeroifnull(name)).alias(name)
                for name in ("line_count", "complete_count")
            ),
            F.when(is_valid, missing_columns).alias("missing_columns"),
        )

    def column_report(self) -> DataFrame:
        """Profile each column of the valid files and flag whether it can be used as a model feature.

        An extra column qualifies only if all of its non-empty values, across all files, are numeric.
        """
        is_valid = F.col("verdict") == STATUS_OK
        headers_df = self.files.filter(is_valid).select(
            F.explode("header").alias("column_name"), F.lit(1).alias("file")
        )
        cells_df = self.lines.filter(is_valid).select(
            F.inline(F.arrays_zip("header", "cells")).alias("column_name", "cell")
        )
        name = F.col("column_name")
        all_numeric = F.col("numeric_cells") == F.col("filled_cells")
        return (
            headers_df.unionByName(cells_df, allowMissingColumns=True)
            .groupBy("column_name")
            .agg(
                F.count("file").alias("file_count"),
                F.count_if(F.col("cell") != "").alias("filled_cells"),
                F.count(read_number(F.col("cell"))).alias("numeric_cells"),
            )
            .withColumn(
                "is_feature",
                name.isin(list(CSV_VALUES))
                | (all_numeric & ~name.isin(*_NON_FEATURE_COLUMNS)),
            )
        )


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ``stamp`` struct of name, size and modification time for each history file, without opening it."""
    if root := resolve_large_local_folder(spark, folder):
        return _filter_nonempty_histories(describe_files(spark, root)).select(
            F.struct("*").alias("stamp")
        )
    entries_df = _list_entries(spark, folder)
    metadata_df = _read_visible_histories(folder, entries_df, "binaryFile").select(
        decode_path(F.col("_metadata.file_name")),
        "length",
        F.unix_millis("modificationTime"),
    )
    metadata_df = metadata_df.coalesce(core_count(spark))
    if (hidden_df := _describe_hidden_histories(entries_df)) is not None:
        metadata_df = metadata_df.union(
            hidden_df.select(F.substring_index("path", "/", -1), "size", "modified")
        )
    return metadata_df.toDF("file_name", "size", "modified").select(
        F.struct("*").alias("stamp")
    )


def _list_entries(spark: SparkSession, folder: str) -> DataFrame:
    return folder_entries(spark, folder).withColumn(
        "file_name", F.substring_index("path", "/", -1)
    )


def _is_history_file(name: Column) -> Column:
    return name.endswith(SUFFIX) & ~name.isin(*DERIVED_FILES)


def _filter_nonempty_histories(
    metadata_df: DataFrame, since: int | None = None
) -> DataFrame:
    files = metadata_df.filter(
        _is_history_file(F.col("file_name")) & (F.col("size") > 0)
    )
    return files if since is None else files.filter(F.col("modified") >= since)


def _read_visible_histories(
    folder: str, entries_df: DataFrame, file_format: str, since: int | None = None
) -> DataFrame:
    reader = entries_df.sparkSession.read.options(**_READ_OPTIONS, lineSep="\n")
    name = F.col("_metadata.file_name")
    df = reader.load([] if entries_df.isEmpty() else [folder], file_format)
    df = df.filter(_is_history_file(name) & ~is_hidden_from_spark(name))
    return (
        df
        if since is None
        else df.filter(F.unix_millis("_metadata.file_modification_time") >= since)
    )


def _describe_hidden_histories(
    entries_df: DataFrame, since: int | None = None
) -> DataFrame | None:
    hidden_df = entries_df.filter(
        _is_history_file(F.col("file_name")) & is_hidden_from_spark(F.col("file_name"))
    )
    if hidden_df.isEmpty():
        return None
    files = describe_hidden_files(hidden_df)
    return files if since is None else files.filter(F.col("modified") >= since)


def _read_folder_lines(
    folder: str, entries_df: DataFrame, since: int | None
) -> DataFrame:
    """Read the lines of the history files, plus a metadata-only row per file so that failed reads can be detected."""
    file_columns = (
        F.col("_metadata.file_name").alias("encoded_name"),
        "_metadata.file_size",
    )
    sizes_df = _read_visible_histories(folder, entries_df, "binaryFile", since).select(
        *file_columns
    )
    lines = _read_visible_histories(folder, entries_df, "text", since)
    lines = lines.select(*file_columns, monotonic_line_id().alias("line_id"), "value")
    num_partitions = max(
        core_count(entries_df.sparkSession) + 1,
        lines.rdd.getNumPartitions() // _SPLITS_PER_TASK,
    )
    sizes_df = sizes_df.coalesce(math.ceil(num_partitions / _SPLITS_PER_TASK))
    lines = use_all_cores(lines.coalesce(num_partitions)).unionByName(
        sizes_df, allowMissingColumns=True
    )
    hidden_df = _describe_hidden_histories(entries_df, since)
    return (
        lines if hidden_df is None else lines.unionByName(read_hidden_lines(hidden_df))
    )


def _validate_files(files: DataFrame) -> DataFrame:
    """Derive ``_FILE_COLUMNS`` from ``file_name``, ``header_line``, ``widest`` and ``unreadable``."""
    name = F.col("file_name")
    header = F.split("header_line", ",")
    status = (
        F.when(~name.endswith(SUFFIX), "not_csv")
        .when(name.isin(*DERIVED_FILES), "derived")
        .when(F.col("unreadable"), "unreadable")
        .when(header.isNull(), "empty")
        .when(~F.array_contains(header, CSV_TIME), "no_datetime")
        .when(F.col("widest") > F.size(header), "ragged")
        .otherwise(STATUS_OK)
    )
    column_indices = F.array(
        *(
            (F.array_position(header, csv_name) - 1).cast("int")
            for csv_name in CSV_COLUMNS
        )
    )
    stock = F.left(name, F.length(name) - len(SUFFIX))
    return files.withColumns(
        {"stock": stock, "verdict": status, "header": header, "places": column_indices}
    )


def _has_timestamps() -> Column:
    return F.col("verdict").isin(STATUS_OK, "ragged")


def _cell_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def _parse_bar_columns() -> list[Column]:
    """Parse ``bar_time`` and the five numeric columns of a line, using its file's column indices in ``places``."""
    return [
        (read_time if csv_name == CSV_TIME else read_number)(
            F.expr(f"get(cells, places[{index}])")
        ).alias(name)
        for index, (csv_name, name) in enumerate(CSV_COLUMNS.items())
    ]
