"""Tests that histories with many symbols are never processed file by file on the driver."""

import pytest
from barloom.session import MAX_LISTED_FILES, core_count
from barloom.sources import mounted_files, symbol_files
from barloom.sources.symbol_files import SymbolFiles, file_fingerprints
from tests.samples import CSV_HEADER, at_hour, records, table

# Synthetic symbols that need escaping in a directory name.
STOCKS = ["", "A", "a/b=^+%* ~", ".Ø_-", 'N,"EW"', "007"]


def read_part_files(folder):
    return {
        (file.parts[-4], file.parts[-2]): file.read_bytes()
        for file in folder.glob("_symbols/csv/*/*/*/*.csv")
    }


def test_file_fingerprints_use_one_partition_per_core(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    for i in range(3 * core_count(spark)):
        (tmp_path / f"S{i}.csv").write_text(CSV_HEADER)
    fingerprints_df = file_fingerprints(spark, str(tmp_path))
    assert (fingerprints_df.count(), fingerprints_df.rdd.getNumPartitions()) == (
        3 * core_count(spark),
        core_count(spark),
    )


@pytest.mark.parametrize("range_bytes", [7, 1 << 20])
def test_distributed_listing_and_reading_match_spark_reader(
    spark, tmp_path, configure, monkeypatch, range_bytes
):
    csv_bytes = b"Datetime,Close\n" + b"".join(
        b"2025-01-06,%d\n" % i for i in range(12)
    )
    # Synthetic files, some of them deliberately corrupted.
    contents = {
        "A b+%^.csv": csv_bytes,
        ".DJI.csv": csv_bytes.rstrip(),
        "NY:SE.csv": b"\xef\xbb\xbf" + csv_bytes.replace(b"\n", b"\r\n\n"),
        "BROKEN.csv": csv_bytes + b"\xff",
        "RAGGED.csv": csv_bytes + b"2025-01-07,1,2\n",
        "EMPTY.csv": b"",
        "BLANK.csv": b"\n\n",
        "combined_stock_data.csv": csv_bytes,
        "notes.txt": csv_bytes,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "FOLDER.csv").mkdir()

    def read_folder():
        files = SymbolFiles.from_folder(spark, str(tmp_path))
        closes = [
            (stock, close)
            for stock, _, close in records(
                files.bars(), "stock", "bar_id", "close_price"
            )
        ]
        fingerprints = records(file_fingerprints(spark, str(tmp_path)), "stamp.*")
        return closes, records(files.skipped()), records(files.marks()), fingerprints

    expected = read_folder()
    configure({MAX_LISTED_FILES.key: "3"})
    monkeypatch.setattr(mounted_files, "_RANGE_BYTES", range_bytes)
    monkeypatch.setattr(
        symbol_files,
        "folder_entries",
        lambda *_: pytest.fail("The folder was listed as a whole."),
    )
    assert (len(expected[0]), read_folder()) == (36, expected)


def test_unreadable_file_yields_row_with_null_line(spark, tmp_path):
    (tmp_path / "A.csv").write_text("a\nb\n")
    files_df = spark.createDataFrame(
        [("A.csv", 4), ("GONE.csv", 9)], "file_name string, size bigint"
    )
    expected = [("A.csv", 4, 0, "a"), ("A.csv", 4, 1, "b"), ("GONE.csv", 9, 0, None)]
    assert records(mounted_files.read_lines(files_df, str(tmp_path))) == expected
