"""Tests for CSV history files, the combined CSV and batch tables. The malformed files are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from barloom.errors import InputError
from barloom.session import MAX_BROADCAST_BYTES, create_local_df
from barloom.sources.batches import PARTITION, BatchTable, PartitionedTable
from barloom.sources.lines import describe_hidden_files, read_hidden_lines
from barloom.sources.symbol_files import SymbolFiles
from tests.samples import CSV_HEADER, START, at_hour, records, table

CSV_LINE = "2025-01-06 01:00:00+01:00,1,2,3,4,5"
FILES = {
    "^A+B C%20.csv": f"\r\n{CSV_HEADER}\r\n{CSV_LINE}\r\n\r\n{CSV_HEADER}\r\n2025-01-06 01:00:00,x,2\r\n{CSV_LINE}",
    "MIXED.csv": "\ufeffClose,Trades,Datetime,Venue\n4,7,2025-01-06,X\n4,,2025-01-07,9\n",
    ".DOT.csv": f"{CSV_HEADER}\n{CSV_LINE}\n",
    "_UNDER.csv": f"\ufeff{CSV_HEADER}\n{CSV_LINE}\n",
    "NY:SE.csv": f"{CSV_HEADER}\n{CSV_LINE}\n",
    "Ø.csv.csv": f"{CSV_HEADER}\n",
    "RAGGED.csv": f"{CSV_HEADER}\n{CSV_LINE}\n2025-01-08,1,2,3,4,5,6\n",
    "MARKED.csv": f"\ufeff{CSV_HEADER}\n{CSV_LINE}\n",
    "DATED.csv": "Date,Close\n2025-01-06,1\n",
    "EMPTY.csv": "",
    "BLANK.csv": "\n\r\n",
    "BROKEN.csv": None,
    "UPPER.CSV": f"{CSV_HEADER}\n{CSV_LINE}\n",
    "combined_stock_data.csv": f"{CSV_HEADER},stock\n{CSV_LINE},A\n",
}


@pytest.fixture(scope="module", params=["folder", "archive"])
def files(request, spark, tmp_path_factory):
    if request.param == "archive":
        return SymbolFiles.from_archive(table(spark, "symbol_files", FILES.items()))
    history_dir = tmp_path_factory.mktemp("history")
    for name, text in FILES.items():
        (history_dir / name).write_bytes(
            f"{CSV_HEADER}\n{CSV_LINE}\n".encode() + b"\xff"
            if text is None
            else text.encode()
        )
    return SymbolFiles.from_folder(spark, str(history_dir))


def test_audit_reports_status_for_every_file(files):
    assert records(files.audit()) == [
        (".DOT.csv", "ok", 1, 1, ""),
        ("BLANK.csv", "empty", None, None, None),
        ("BROKEN.csv", "unreadable", None, None, None),
        ("DATED.csv", "no_datetime", None, None, None),
        ("EMPTY.csv", "empty", None, None, None),
        ("MARKED.csv", "ok", 1, 1, ""),
        ("MIXED.csv", "ok", 2, 0, "Open,High,Low,Volume"),
        ("NY:SE.csv", "ok", 1, 1, ""),
        ("RAGGED.csv", "ragged", None, None, None),
        ("UPPER.CSV", "not_csv", None, None, None),
        ("^A+B C%20.csv", "ok", 4, 2, ""),
        ("_UNDER.csv", "ok", 1, 1, ""),
        ("combined_stock_data.csv", "derived", None, None, None),
        ("Ø.csv.csv", "ok", 0, 0, ""),
    ]


def test_maps_columns_by_header_and_preserves_line_order(files):
    def collect_bars(stock):
        stock_df = (
            files.bars()
            .filter(F.col("stock") == stock)
            .orderBy("bar_id")
            .drop("bar_id", "stock")
        )
        return [tuple(row.values()) for row in stock_df.toArrow().to_pylist()]

    complete_row = (START, 1, 2, 3, 4, 5, None)
    assert collect_bars("^A+B C%20") == [
        complete_row,
        (None,) * 7,
        (at_hour(1), None, 2, None, None, None, None),
        complete_row,
    ]
    assert collect_bars("MIXED")[0] == (
        START,
        None,
        None,
        None,
        4,
        None,
        [("Trades", "7"), ("Venue", "X")],
    )


def test_watermarks_use_ragged_files_but_not_unreadable_files(files):
    watermarks = dict(records(files.marks()))
    assert (watermarks["^A+B C%20"], watermarks["MIXED"], watermarks["RAGGED"]) == (
        at_hour(1),
        at_hour(24),
        at_hour(48),
    )
    stocks_without_watermark = sorted(
        stock for stock, watermark in watermarks.items() if watermark is None
    )
    assert stocks_without_watermark == ["BLANK", "BROKEN", "DATED", "EMPTY", "Ø.csv"]


def test_single_non_numeric_value_disqualifies_extra_column(files):
    report = {column: tuple(stats) for column, *stats in records(files.column_report())}
    assert (report["Trades"], report["Venue"], report["Open"]) == (
        (1, 1, 1, True),
        (1, 2, 1, False),
        (6, 8, 6, True),
    )


def test_splitting_large_file_preserves_line_order(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": "4096", MAX_BROADCAST_BYTES.key: "0"}
    )
    text = "Datetime,Close\n" + "".join(f"2025-01-06,{i}\n" for i in range(4001))
    (tmp_path / "BIG.csv").write_text(text)
    archive_df = table(spark, "symbol_files", [("BIG.csv", text)])
    for source in (
        SymbolFiles.from_folder(spark, str(tmp_path)),
        SymbolFiles.from_archive(archive_df),
    ):
        assert [
            close for _, close in records(source.bars(), "bar_id", "close_price")
        ] == list(range(4001))


def test_byte_range_reads_of_hidden_files_return_every_line(spark, tmp_path):
    lines = ["x" * (i % 23) for i in range(300)]
    (tmp_path / ".A.csv").write_text("\n".join(lines) + "\n")
    paths_df = create_local_df(
        spark,
        [[f"file:{tmp_path}/.A.csv"], [f"file:{tmp_path}/.missing.csv"]],
        "path string",
    )
    lines_df = read_hidden_lines(describe_hidden_files(paths_df), range_bytes=16)
    assert [line for _, line in records(lines_df, "line_id", "value")] == lines


def test_failed_write_leaves_batch_table_unchanged(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    with pytest.raises(InputError):
        batch_table.read_latest()
    batch_table.write(spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        batch_table.write(
            spark.range(8).selectExpr("IF(id = 7, raise_error('stopped'), id) AS id")
        )
    assert records(batch_table.read_latest()) == [(0,)]

    batch_table.replace_once(
        5, lambda previous_df: previous_df.selectExpr("id + 10 AS id")
    )
    batch_table.write_once(5, lambda: pytest.fail("Batch 5 exists."))
    reopened = BatchTable(spark, str(tmp_path))
    assert records(reopened.read_numbered()) == [(0, 0), (10, 5)]
    assert (
        records(reopened.read_latest()),
        records(reopened.read_latest(before=5)),
    ) == ([(10,)], [(0,)])


def test_prune_retains_batches_from_other_runs(spark, tmp_path):
    BatchTable(spark, str(tmp_path)).write(spark.range(1))
    batch_table = BatchTable(spark, str(tmp_path))
    for _ in range(3):
        batch_table.write(spark.range(1))
    batch_table.prune(keep=1)
    assert records(batch_table.read_numbered(), "batch_no") == [(0,), (3,)]


def test_partitioned_table_overwrites_only_written_partitions(spark, tmp_path):
    for rows in ([("a", -1), ("b", 2), ("c", 2)], [], [("d", 2), ("e", 3)]):
        PartitionedTable(spark, str(tmp_path)).write(
            create_local_df(spark, rows, f"value string, {PARTITION} int")
        )
    partitioned_table = PartitionedTable(spark, str(tmp_path), "value string")
    assert records(partitioned_table.read()) == [("a",), ("d",), ("e",)]
    assert (
        records(partitioned_table.read([2, 3], before=2)),
        records(partitioned_table.read([7])),
    ) == ([("b",), ("c",)], [])
