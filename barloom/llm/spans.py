"""Helpers for spans, which are half-open byte ranges within a text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def spans_to_pairs(spans: pa.Array) -> list[list[tuple[int, int]]]:
    """Convert each row of an Arrow spans column to a list of ``(start, end)`` pairs. Nulls become empty lists."""
    return [
        [(entry["start"], entry["end"]) for entry in row or ()]
        for row in spans.to_pylist()
    ]


def outside(content: bytes, runs: list[tuple[int, int]]) -> list[bytes]:
    """Return the segments of ``content`` before, between and after ``runs``, which must be sorted and disjoint."""
    boundaries = [0, *(offset for run in runs for offset in run), len(content)]
    return [
        content[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove spans from UTF-8 bytes and decode the remainder. Partially removed characters are dropped entirely."""

    @F.arrow_udf("string")
    def strip_spans(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        remaining = map(
            outside, contents.to_pylist(), map(merge, spans_to_pairs(span_lists))
        )
        return pa.array(
            (
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in remaining
            ),
            pa.string(),
        )

    return strip_spans(content, spans)
