"""Tests for appending, merging, compacting and quarantining stored bars."""

import math
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.ingest import maintenance
from barloom.ingest.audits import audit_feed_losses
from barloom.ingest.maintenance import compact, quarantine
from barloom.ingest.marks import compute_watermarks, select_new_feed_rows
from barloom.ingest.store import BarStore
from barloom.schemas import BAR_COLUMNS
from tests.samples import (
    at_hour,
    make_bar,
    make_feed_row,
    edge_case_bars,
    records,
    table,
)

STORED_BARS = [
    make_bar(1, "A", 1, 10.0),
    make_bar(2, "A", 3, 10.0),
    make_bar(3, "A", 3, 11.0),
    make_bar(4, "LATE", 50, None),
]
FEED_ROWS = [
    make_feed_row(1, 5, "A", 2, 10.0),
    make_feed_row(2, 5, "A", 3, 11.0),
    make_feed_row(3, 5, "A", 4, 12.0),
    make_feed_row(3, 5, "A", 4, 12.0),
    make_feed_row(4, 5, "A", 4, 13.0, math.nan),
    make_feed_row(5, 5, "A", 99, math.inf),
    make_feed_row(6, 6, "A", 4, 14.0),
    make_feed_row(7, 6, "A", 1, 10.0, None),
    make_feed_row(8, 6, "A", 5, 15.0),
    make_feed_row(9, 6, "B", 1, 1.0),
    make_feed_row(10, 6, "LATE", 5, 1.0),
    make_feed_row(11, 6, None, 5, 1.0),
]


def snapshot_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture
def store(spark, tmp_path):
    store = BarStore(spark, str(tmp_path))
    store.load(table(spark, "bars", STORED_BARS))
    return store


def test_append_keeps_only_rows_after_watermark(spark, store, tmp_path):
    files_before = snapshot_files(tmp_path)
    appended_df = store.append(table(spark, "bar_feed", FEED_ROWS))
    assert records(appended_df, "feed_id", "volume") == [
        (3, 1),
        (4, None),
        (8, 1),
        (9, 1),
    ]
    files_after = snapshot_files(tmp_path)
    assert files_before.items() < files_after.items()
    assert store.rows().count() == len(STORED_BARS) + 4

    assert store.append(table(spark, "bar_feed", FEED_ROWS)).isEmpty()
    assert snapshot_files(tmp_path) == files_after


def test_watermark_filter_matches_sequential_poll_replay(spark, either_size):
    rng = np.random.default_rng(0)
    poll_hours = [*rng.integers(0, 40, 300).tolist(), *[20] * 150]
    feed_rows = [
        make_feed_row(n, hour, "AAAB"[n % 4], hour + int(rng.integers(-6, 3)), 1.0)
        for n, hour in enumerate(poll_hours)
    ]

    watermarks = {"A": at_hour(9), "B": at_hour(-99)}
    expected = []
    for (_, stock), poll_rows in groupby(
        sorted(feed_rows, key=lambda row: row[1:3]), lambda row: row[1:3]
    ):
        new_rows = [row for row in poll_rows if row[3] > watermarks[stock]]
        watermarks[stock] = max([watermarks[stock], *(row[3] for row in new_rows)])
        expected += new_rows

    watermarks_df = compute_watermarks(table(spark, "bars", [make_bar(1, "A", 9, 1.0)]))
    assert records(
        select_new_feed_rows(table(spark, "bar_feed", feed_rows * 2), watermarks_df)
    ) == sorted(expected)


def test_merge_upserts_corrections_and_backfills(spark, store, tmp_path):
    store.merge(table(spark, "bar_feed", FEED_ROWS))
    assert records(
        store.current().filter("stock = 'A'"),
        "bar_time",
        "close_price",
        "volume",
        "origin",
    ) == [
        (at_hour(1), 10, None, "updated"),
        (at_hour(2), 10, 1, "inserted"),
        (at_hour(3), 11, 1, "loaded"),
        (at_hour(4), 14, 1, "inserted"),
        (at_hour(5), 15, 1, "inserted"),
    ]
    files_after_merge = snapshot_files(tmp_path)
    assert store.merge(table(spark, "bar_feed", FEED_ROWS)).isEmpty()
    assert snapshot_files(tmp_path) == files_after_merge


def test_merge_into_empty_store(spark, tmp_path):
    store = BarStore(spark, str(tmp_path))
    assert (
        store.merge(table(spark, "bar_feed", FEED_ROWS)).count()
        == store.current().count()
        == 7
    )


def test_feed_loss_audit_accounts_for_every_row(spark):
    assert records(
        audit_feed_losses(
            table(spark, "bars", STORED_BARS), table(spark, "bar_feed", FEED_ROWS)
        )
    ) == [
        ("A", 9, 1, 1, 3, 1, 2, 1),
        ("B", 1, 0, 0, 1, 0, 0, 0),
        ("LATE", 1, 0, 0, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize("separate", [compact, quarantine])
def test_each_row_is_written_to_exactly_one_table(
    spark, tmp_path, as_large_data, separate
):
    bars_df = table(spark, "bars", edge_case_bars())
    valid_df, rejected_df = separate(bars_df, f"{tmp_path}/first")
    assert sorted(
        records(valid_df, "bar_id") + records(rejected_df, "bar_id")
    ) == records(bars_df, "bar_id")
    assert {"no_stock", "no_time", "no_price", "no_volume"} < {
        reason for (reason,) in records(rejected_df, "reason")
    }
    assert separate(
        valid_df.select(*BAR_COLUMNS), f"{tmp_path}/second"
    ).set_aside.isEmpty()


def test_compaction_sizes_partitions_by_row_count_and_deduplicates_across_them(
    spark, monkeypatch
):
    monkeypatch.setattr(maintenance, "_TASK_ROWS", 100)
    rows = [make_bar(i, "A", i, 1.0) for i in range(2000)]
    rows += [make_bar(2000 + i, "SAME", 1, 1.0) for i in range(200)]
    rows += [make_bar(3000, "REVISED", 1, 1.0), make_bar(3001, "REVISED", 1, 2.0)]
    deduplicated_df = maintenance.deduplicate(table(spark, "bars", rows))
    assert (
        max(
            size
            for _, size in deduplicated_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 150
    )
    assert records(
        deduplicated_df.filter("copies > 1"),
        "stock",
        "bar_id",
        "close_price",
        "copies",
        "conflicting",
    ) == [
        ("REVISED", 3001, 2, 2, True),
        ("SAME", 2199, 1, 200, False),
    ]
