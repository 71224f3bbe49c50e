"""Prefilter text that cannot be part of a duplicate substring, so that it can be excluded from suffix sorting.

The *anchors* of a window are its shorter substrings that rank lowest in a pseudo-random order (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Identical windows have identical anchors, so a window whose anchors occur in no
other document is unique and can safely be skipped. Hash collisions only cause false positives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    RecordPacker,
    concat_bytes,
    sliding_integer_view,
    mix64,
    concat_ranges,
    find_run_bounds,
    to_byte_matrix,
    to_uint64,
)
from barloom.llm.frames import (
    partition_round_robin,
    group_round_robin,
    compute_group_count,
)
from barloom.llm.scratch import ScratchSpace

# Average number of anchors between piece boundaries.
ANCHORS_PER_PIECE = 12
_MESSAGE_SCHEMA = "block int, bucket int, hashes binary"


def _sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the sliding-window minimum or maximum over ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class _AnchorFilter:
    """The three executor-side steps: list each block's anchors, match them across blocks and extract the pieces."""

    window: int
    hash_bytes: int
    buckets: int
    packer: RecordPacker

    @property
    def _anchor_bytes(self) -> int:
        return max(8, self.window * 2 // 3 // 8 * 8)

    @property
    def _choices(self) -> int:
        return self.window - self._anchor_bytes + 1

    def _anchors(
        self, content: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's priority, each window's minimum priority, and the anchor positions and hashes."""
        priority = sliding_integer_view(
            content[: len(content) - self._anchor_bytes + 4], "<u4"
        ) * np.uint32(0x9E3779B1)
        priority >>= np.uint32(1)
        window_min = _sliding_extreme(np.minimum, priority, self._choices)
        max_window_min = _sliding_extreme(
            np.maximum, np.pad(window_min, self._choices - 1), self._choices
        )
        positions = np.flatnonzero(priority == max_window_min)
        words = sliding_integer_view(content, "<u8")
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, self._anchor_bytes, 8):
            hashes = mix64(hashes ^ words[positions + offset])
        return (
            priority,
            window_min,
            positions,
            hashes >> np.uint64(64 - 8 * self.hash_bytes),
        )

    def list_anchors(self, chunks: pa.Table) -> pa.Table:
        """Emit a block's distinct anchor hashes, grouped by bucket."""
        hashes = np.sort(self._anchors(concat_bytes(chunks["content"])[0])[-1])
        distinct_hashes = to_byte_matrix(
            hashes[find_run_bounds(hashes)[:-1]], self.hash_bytes
        )
        bucket_ids = (
            to_uint64(distinct_hashes[:, :4]) * np.uint64(self.buckets) >> np.uint64(32)
        ).astype(np.int32)
        bounds = find_run_bounds(bucket_ids)
        key_columns = {
            "block": pa.repeat(chunks["block"][0], len(bounds) - 1),
            "bucket": bucket_ids[bounds[:-1]],
        }
        return pa.table(
            key_columns | {"hashes": self.packer.pack(distinct_hashes, bounds)}
        )

    def match(self, messages: pa.Table) -> pa.Table:
        """Return, for each block, the anchor hashes that also occur in another block."""
        hash_matrix, bounds = self.packer.unpack(messages["hashes"], self.hash_bytes)
        hashes = to_uint64(hash_matrix)
        sorted_hashes = np.sort(hashes)
        shared_indices = np.flatnonzero(
            _isin_sorted(
                hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            )
        )
        bounds = np.searchsorted(shared_indices, bounds)
        matches = messages.drop_columns("hashes").append_column(
            "hashes", self.packer.pack(hash_matrix[shared_indices], bounds)
        )
        return matches.filter(np.diff(bounds) > 0)

    def cut_pieces(self, chunks: pa.Table, matches: pa.Table) -> pa.Table:
        content, offsets = concat_bytes(chunks["content"])
        priority, window_min, positions, hashes = self._anchors(content)
        owners = chunks["owner"].to_numpy()[
            np.searchsorted(offsets, positions, "right") - 1
        ]
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
        owners = owners[order]
        within_block = sorted_hashes[1:][
            (sorted_hashes[1:] == sorted_hashes[:-1]) & (owners[1:] != owners[:-1])
        ]
        across_blocks = to_uint64(
            self.packer.unpack(matches["hashes"], self.hash_bytes)[0]
        )
        is_shared = np.empty(len(positions), bool)
        is_shared[order] = _isin_sorted(
            sorted_hashes, np.sort(np.concatenate([within_block, across_blocks]))
        )

        priority[positions[~is_shared]] = np.iinfo(np.uint32).max
        is_candidate = (
            _sliding_extreme(np.minimum, priority, self._choices) == window_min
        )
        chunk_bounds = offsets[1:-1]
        is_candidate[
            concat_ranges(
                chunk_bounds - self.window + 1,
                np.full(len(chunk_bounds), self.window - 1),
            )
        ] = False

        starts, ends = self._pieces(
            is_candidate, positions[is_shared], hashes[is_shared]
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        pieces = [
            content[start : end + self.window - 1].tobytes()
            for start, end in zip(starts, ends, strict=True)
        ]
        return pa.table(
            {
                "owner": chunks["owner"].take(row_indices),
                "variant": chunks["variant"].take(row_indices),
                "start": chunks["start"].to_numpy()[row_indices]
                + starts
                - offsets[row_indices],
                "piece": pa.array(pieces, pa.binary()),
            }
        )

    def _pieces(
        self, is_candidate: np.ndarray, anchor_positions: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Split runs of candidate windows at shared anchors, so that duplicate passages yield identical pieces."""
        run_bounds = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
        inner_splits = anchor_positions[hashes % np.uint64(ANCHORS_PER_PIECE) == 0]
        inner_splits = inner_splits[np.diff(inner_splits, prepend=0) >= self._choices]
        # Windows that extend past a run's outermost anchors differ between duplicates.
        core_starts = anchor_positions[
            np.searchsorted(anchor_positions, run_bounds[::2])
        ]
        core_ends = (
            anchor_positions[
                np.searchsorted(anchor_positions, run_bounds[1::2] + self._choices - 1)
                - 1
            ]
            - self._choices
            + 2
        )
        is_long_run = core_ends - core_starts >= self._choices
        splits = np.sort(
            np.concatenate(
                [inner_splits, core_starts[is_long_run], core_ends[is_long_run]]
            )
        )
        splits = splits[(np.diff(splits, prepend=0) > 0) & (splits < len(is_candidate))]
        splits = splits[is_candidate[splits] & is_candidate[splits - 1]]
        return np.sort(np.concatenate([run_bounds, splits, splits])).reshape(-1, 2).T


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def find_candidate_pieces(
    texts: DataFrame,
    total_bytes: int,
    window: int,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a scratch table of pieces covering every ``window``-byte substring shared by at least two owners.

    ``texts`` has the columns ``owner``, ``variant`` and ``content``, and ``total_bytes`` is the total size of
    ``content``. Each output row identifies its source text by ``owner`` and ``variant``, with the bytes in ``piece``
    and their offset in ``start``. Adjacent pieces overlap by ``window - 1`` bytes.
    """
    spark = texts.sparkSession
    num_blocks = compute_group_count(spark, total_bytes, block_bytes)
    num_buckets = compute_group_count(spark, total_bytes, 4 * block_bytes)
    hash_bytes = min(max(math.ceil(total_bytes.bit_length() / 8) + 1, 4), 8)
    # Each window contains about five anchors.
    anchor_filter = _AnchorFilter(
        window,
        hash_bytes,
        num_buckets,
        RecordPacker.for_runs_of(5 * total_bytes / window / num_blocks / num_buckets),
    )

    # Split long texts into overlapping chunks and distribute them across blocks.
    stride = max(block_bytes // 16, window)
    starts = F.sequence(F.lit(0), F.octet_length("content") - window, F.lit(stride))
    chunks = (
        texts.filter(F.octet_length("content") >= window)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "content", F.substring("content", F.col("start") + 1, stride + window - 1)
        )
        .withColumn(
            "block",
            F.pmod(F.xxhash64("owner", "variant", "start"), F.lit(num_blocks)).cast(
                "int"
            ),
        )
    )
    by_block = (
        partition_round_robin(chunks, "block", num_blocks)
        .dropDuplicates(["block", "owner", "variant", "start"])
        .groupBy("block")
    )

    anchor_hashes = by_block.applyInArrow(
        lambda table: anchor_filter.list_anchors(table), _MESSAGE_SCHEMA
    )
    by_bucket = group_round_robin(anchor_hashes, "bucket", num_buckets)
    shared_anchors = scratch.keep(
        by_bucket.applyInArrow(
            lambda table: anchor_filter.match(table), _MESSAGE_SCHEMA
        )
    )
    pieces = scratch.keep(
        by_block.cogroup(
            group_round_robin(shared_anchors, "block", num_blocks)
        ).applyInArrow(
            lambda table, matches: anchor_filter.cut_pieces(table, matches),
            "owner long, variant long, start long, piece binary",
        )
    )
    scratch.discard(shared_anchors)
    return pieces
