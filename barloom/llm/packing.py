"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a sequence are split,
into full-length pieces plus a remainder. Pieces are shuffled into groups, and each group is packed independently.

A null or empty text yields only the end id, and a long text is spread across many groups. Every row is packed,
including rows with null or duplicate ids; other columns are ignored. Pieces of equal length are placed in shuffle
order, which is deterministic for a given seed. Empty input produces no pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import concat_ranges, chunk_by_bytes
from barloom.llm.frames import text_or_empty, total_bytes
from barloom.llm.tokens import get_encoder, broadcast_tokenizer

SEQUENCE_TOKENS = 1024
GROUP_TOKENS = 1 << 23
# Only used to estimate the partition count. A task that gets more tokens than expected packs them as several groups.
_BYTES_PER_TOKEN = 2
# A piece's shuffle key depends only on its content, so each task salts a row's duplicates past this count to avoid skew.
_MAX_UNSALTED_DUPLICATES = 4
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum of its two children."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits, in O(log n) time. Return the bin index and the offset within it."""
        remaining, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node > 1 and remaining[node // 2] != (
            max_remaining := max(remaining[node], remaining[node ^ 1])
        ):
            node //= 2
            remaining[node] = max_remaining
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset within that bin."""
    tree = TournamentTree(len(sizes), capacity)
    order = np.argsort(-sizes, kind="stable")
    placements = np.empty((len(sizes), 2), np.int64)
    placements[order] = np.reshape(
        list(map(tree.place, sizes[order].tolist())), (-1, 2)
    )
    return placements[:, 0], placements[:, 1]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    group_tokens: int = GROUP_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents. Return one row per piece, with each sequence's pieces contiguous and in order.

    ``doc_id``, ``start`` and ``length`` locate the piece within the document's ``doc_tokens`` tokens. ``ids`` holds
    its token ids as little-endian uint32 values. ``sequence_id`` and ``offset`` give its position in the output.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    end_bytes = end_id.to_bytes(4, "little")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder(tokenizer)
        row_counts = Counter()
        partition_id = TaskContext.get().partitionId()

        def next_salt(doc_id: int | None, ids: bytes) -> int:
            row_counts[key := (doc_id, xxhash.xxh3_64_intdigest(ids))] += 1
            return (
                0
                if row_counts[key] <= _MAX_UNSALTED_DUPLICATES
                else partition_id << 32 | row_counts[key]
            )

        for batch in batches:
            row_offset = 0
            for texts in chunk_by_bytes(batch["text"], 3 << 20):
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                row_offset = row_offset + len(texts)
                encoded = [ids + end_bytes for ids in encoder.encode(texts.to_pylist())]
                yield _pieces(
                    doc_ids,
                    encoded,
                    list(map(next_salt, doc_ids.to_pylist(), encoded)),
                    sequence_tokens,
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for group in _group_by_token_budget(batches, group_tokens):
            bins, offsets = first_fit_decreasing(
                group["length"].to_numpy(), sequence_tokens
            )
            first_id = (group["task"][0].as_py() << 36) + num_sequences
            num_sequences += int(bins.max()) + 1
            packed = group.drop_columns(["salt", "task"]).append_column(
                "sequence_id", pa.array(first_id + bins)
            )
            packed = packed.append_column("offset", pa.array(offsets))
            yield from packed.take(np.lexsort((offsets, bins))).to_batches(1024)

    num_partitions = total_bytes(documents) // (group_tokens * _BYTES_PER_TOKEN) + 1
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    shuffle_key = F.xxhash64("doc_id", "start", "ids", "salt", F.lit(seed))
    pieces = texts.mapInArrow(
        tokenize_and_split, f"{_PIECE_SCHEMA}, salt long"
    ).withColumn("task", F.pmod(shuffle_key, F.lit(num_partitions)).cast("int"))
    # Fully sort each partition so that a retried task produces the same groups.
    shuffled = pieces.repartitionById(
        num_partitions, F.col("task")
    ).sortWithinPartitions("task", shuffle_key, "doc_tokens")
    return shuffled.mapInArrow(
        pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``n_tokens``, the concatenated ``ids``, and its pieces' ``doc_ids`` and ``offsets``.

    ``ids`` is padded to ``sequence_tokens``, unless ``n_tokens`` is a power of two and can be batched without padding.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_ids = F.rpad(ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("n_tokens"))
        .withColumn(
            "ids", F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
        )
        .withColumns(
            {"doc_ids": F.col("parts.doc_id"), "offsets": F.col("parts.offset")}
        )
        .drop("parts")
    )


def _pieces(
    doc_ids: pa.Array, encoded: list[bytes], salts: list[int], capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.array([len(ids) // 4 for ids in encoded], np.int64)
    piece_counts = -(-doc_tokens // capacity)
    rows = np.repeat(np.arange(len(encoded)), piece_counts)
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ids = [
        encoded[row][4 * start : 4 * (start + capacity)]
        for row, start in zip(rows, starts, strict=True)
    ]
    lengths = np.minimum(doc_tokens[rows] - starts, capacity)
    columns = [
        doc_ids.take(rows),
        starts,
        lengths,
        doc_tokens[rows],
        pa.array(ids, pa.binary()),
        np.take(salts, rows),
    ]
    return pa.record_batch(
        columns, ["doc_id", "start", "length", "doc_tokens", "ids", "salt"]
    )


def _group_by_token_budget(
    batches: Iterator[pa.RecordBatch], group_tokens: int
) -> Iterator[pa.Table]:
    """Split a stream of pieces into groups, closing each group once it reaches or exceeds ``group_tokens``."""
    buffer, remaining_tokens = [], group_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["length"].to_numpy())
            num_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                len(batch),
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[num_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_tokens = [], group_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)
