"""Detect benchmark contamination in training documents, and remove the matching spans or the whole documents.

A *window* is an n-gram of ``window_words`` words from a benchmark item (see :mod:`barloom.llm.words`); a shorter item
with at least one word is a single window. An index of window hashes is broadcast, documents are scanned without a
shuffle, and every hash match is verified against the actual words to rule out collisions.

Null and empty texts have no words, in both documents and benchmark, and long texts are scanned in full. Items are
counted by distinct ``item_id``, with a null id treated as the empty string. Duplicate documents get the same result.
An empty benchmark leaves all documents uncontaminated, and an empty input produces no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    concat_ranges,
    chunk_by_bytes,
)
from barloom.llm.frames import (
    text_or_empty,
    unique_column_name,
    utf8_bytes,
    expand_struct,
)
from barloom.llm.scratch import ScratchSpace
from barloom.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    spans_to_pairs,
    merge,
    remove_spans,
)
from barloom.llm.words import WORD_PATTERN, normalised_words, word_hashes, word_spans

WINDOW_WORDS = 10
# A benchmark whose index would exceed this size is split into shards, with one document scan per shard.
MAX_INDEX_BYTES = 64 << 20
# Each window takes at most 32 slots, a hash, three 32-bit integers and a text offset.
_BYTES_PER_WORD = 60

_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS_TYPE}"
)
_ARROW_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": ARROW_SPANS_TYPE,
    }
)


def _hash_windows(
    words: list[bytes], lengths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of the ``lengths`` with the hashes of the windows of that length at every position."""
    unigram_hashes = word_hashes(words)
    hashes = np.zeros(len(unigram_hashes) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + unigram_hashes[length - 1 :]
        if length in lengths:
            yield length, hashes


class _WindowIndex(NamedTuple):
    """An index of benchmark windows: a prefilter of occupied hash slots, backed by entries sorted by hash."""

    occupied: np.ndarray
    hashes: np.ndarray
    entries: np.ndarray
    lengths: list[int]
    text: bytes
    word_offsets: np.ndarray
    item_ids: list[str]

    @classmethod
    def build(
        cls, item_ids: list[str], texts: list[bytes], window_words: int
    ) -> _WindowIndex:
        item_words = list(map(normalised_words, texts))
        words = list(chain.from_iterable(item_words))
        word_counts = np.array(list(map(len, item_words)), np.int64)
        lengths = np.clip(word_counts, 1, window_words)
        window_counts = word_counts - lengths + 1
        starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], window_counts)
        item_indices = np.repeat(np.arange(len(item_words)), window_counts)
        distinct_lengths = np.unique(lengths[item_indices]).tolist()

        hashes = np.empty(len(starts), np.uint64)
        for length, window_hashes in _hash_windows(words, distinct_lengths):
            mask = lengths[item_indices] == length
            hashes[mask] = window_hashes[starts[mask]]
        occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        occupied[hashes.view(np.int64) & (len(occupied) - 1)] = True
        order = np.argsort(hashes)
        entries = np.column_stack([starts, lengths[item_indices], item_indices]).astype(
            np.int32
        )[order]
        word_offsets = sizes_to_offsets([len(word) + 1 for word in words])
        return cls(
            occupied,
            hashes[order],
            entries,
            distinct_lengths,
            b" ".join(words),
            word_offsets,
            item_ids,
        )

    def scan(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield the findings for each text. Verification is cached, so each distinct window is checked once per call."""
        words_by_row = list(map(normalised_words, texts))
        words = list(chain.from_iterable(words_by_row))
        bounds = sizes_to_offsets(list(map(len, words_by_row)))
        hits = [[] for _ in words_by_row]
        id_sets_by_row = [set() for _ in words_by_row]
        lookup_items = cache(self._items_with)
        for length, hashes in _hash_windows(words, self.lengths):
            positions = np.flatnonzero(
                self.occupied[hashes.view(np.int64) & (len(self.occupied) - 1)]
            )
            lows, highs = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            rows = np.searchsorted(bounds, positions, "right") - 1
            candidates = np.column_stack([rows, positions - bounds[rows], lows, highs])
            for row, start, low, high in candidates[
                (lows < highs) & (positions + length <= bounds[rows + 1])
            ].tolist():
                if matched_ids := lookup_items(
                    b" ".join(words_by_row[row][start : start + length]), low, high
                ):
                    hits[row].append((start, start + length))
                    id_sets_by_row[row].add(matched_ids)
        for text, row_words, runs, id_sets in zip(
            texts, words_by_row, map(merge, hits), id_sets_by_row, strict=True
        ):
            positions = word_spans(text) if runs else []
            spans = [
                (positions[start][0], positions[end - 1][1]) for start, end in runs
            ]
            yield len(row_words), sum(end - start for start, end in runs), sorted(
                set().union(*id_sets)
            ), spans

    def _items_with(self, window: bytes, low: int, high: int) -> frozenset[str]:
        return frozenset(
            self.item_ids[item_index]
            for start, length, item_index in self.entries[low:high].tolist()
            if self.text[
                self.word_offsets[start] : self.word_offsets[start + length] - 1
            ]
            == window
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    set_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add columns that describe each document's overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_words`` is the word count and ``n_hit`` the number of words covered by a matching window. ``hit_spans`` holds
    the byte ranges of consecutive matched words, and ``item_ids`` the sorted ids of the matching items, as strings.
    """
    df, findings_column = _with_findings(documents, benchmark, window_words, set_bytes)
    return expand_struct(df, F.col(findings_column)).drop(findings_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    set_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the documents that contain any benchmark window."""
    df, findings_column = _with_findings(documents, benchmark, window_words, set_bytes)
    return df.filter(F.col(findings_column)["n_hit"] == 0).drop(findings_column)


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    set_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Remove every span of matched words from ``text``. A null text stays null."""
    df, findings_column = _with_findings(documents, benchmark, window_words, set_bytes)
    cleaned_text = F.when(
        F.col("text").isNotNull(),
        remove_spans(utf8_bytes(), F.col(findings_column)["hit_spans"]),
    )
    return df.withColumn("text", cleaned_text).drop(findings_column)


def _with_findings(
    documents: DataFrame, benchmark: DataFrame, window_words: int, set_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added struct column of findings, and the name of that column."""
    findings_column = unique_column_name(documents, "_found")
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty().alias("text")
    ).distinct()
    word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long") + 1
    index_bytes = items.agg(
        F.sum(
            word_count * _BYTES_PER_WORD
            + F.octet_length("text")
            + F.octet_length("item_id")
        )
    ).first()[0]
    num_shards = math.ceil((index_bytes or 0) / set_bytes)
    if num_shards <= 1:
        return (
            documents.withColumn(
                findings_column,
                _scan_for_contamination(_broadcast_window_index(items, window_words)),
            ),
            findings_column,
        )

    scratch = ScratchSpace(documents.sparkSession, "decontamination")
    digest = F.sha2(utf8_bytes(), 256)
    shard_findings = []
    for shard in range(num_shards):
        index_broadcast = _broadcast_window_index(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
            ),
            window_words,
        )
        scanned = documents.select(
            digest.alias("digest"),
            F.inline(F.array(_scan_for_contamination(index_broadcast))),
        )
        shard_findings.append(
            scratch.keep(scanned.filter("n_hit > 0").dropDuplicates(["digest"]))
        )
        index_broadcast.destroy()
    aggregations = [
        F.flatten(F.collect_list(column)).alias(column)
        for column in ("item_ids", "hit_spans")
    ]
    findings_by_digest = (
        reduce(DataFrame.union, shard_findings)
        .groupBy("digest")
        .agg(*aggregations)
        .select(F.struct("*").alias(findings_column))
    )
    joined = documents.join(
        findings_by_digest, digest == F.col(findings_column)["digest"], "left"
    )
    return (
        joined.withColumn(
            findings_column,
            _merge_findings(
                F.col(findings_column)["item_ids"], F.col(findings_column)["hit_spans"]
            ),
        ),
        findings_column,
    )


def _broadcast_window_index(items: DataFrame, window_words: int) -> Broadcast:
    item_ids, texts = (
        column.to_pylist()
        for column in items.select("item_id", utf8_bytes()).toArrow().columns
    )
    return items.sparkSession.sparkContext.broadcast(
        tuple(_WindowIndex.build(item_ids, texts, window_words))
    )


def _scan_for_contamination(index_broadcast: Broadcast) -> Column:
    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        index = _WindowIndex(*index_broadcast.value)
        return pa.array(
            [
                row
                for chunk in chunk_by_bytes(texts)
                for row in index.scan(chunk.to_pylist())
            ],
            _ARROW_FINDINGS_TYPE,
        )

    return scan(utf8_bytes())


def _merge_findings(item_ids: Column, hit_spans: Column) -> Column:
    """Merge the findings from several shards into one struct, coalescing overlapping and adjacent spans."""

    def merge_row(
        text: bytes, matched_ids: list[str] | None, spans: list[tuple[int, int]]
    ) -> tuple:
        runs = merge(spans)
        gaps = [
            (left[1], right[0]) for left, right in zip(runs, runs[1:], strict=False)
        ]
        runs = merge(
            runs
            + [
                (start, end)
                for start, end in gaps
                if not normalised_words(text[start:end])
            ]
        )
        n_hit = sum(len(normalised_words(text[start:end])) for start, end in runs)
        return len(normalised_words(text)), n_hit, sorted(set(matched_ids or ())), runs

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def merge_shards(
        texts: pa.Array, matched_ids: pa.Array, spans: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    merge_row,
                    texts.to_pylist(),
                    matched_ids.to_pylist(),
                    spans_to_pairs(spans),
                )
            ),
            _ARROW_FINDINGS_TYPE,
        )

    return merge_shards(utf8_bytes(), item_ids, hit_spans)
