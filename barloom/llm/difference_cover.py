"""Distributed suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).

DC3 uses the difference cover modulo 3. To sort the suffixes of a string by their first ``depth`` symbols:

1. Sort the symbol triples at the *sample* positions (1 and 2 modulo 3) and use each rank as a lexicographic name.
2. Recurse on the string of those names, with a third of the depth, to rank the sample suffixes.
3. Merge in the remaining suffixes. Any two positions both land in the sample after a shift of 0, 1 or 2, so
   comparing them takes only a few symbols and one rank.

The sort depth is the minimum repeat length. Equal prefixes keep equal ranks throughout, so adjacent entries of the
final array are compared exactly, without hashing and without fetching their text.

The text is partitioned into *blocks*. Every sort is a sample sort across all of them: blocks send their distinct
records to range-partitioned *buckets* and receive the ranks. A symbol at recursion level ``n`` represents ``3**n``
bytes and is stored at the position of the first, so all levels share the same layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    RecordPacker,
    as_byte_strings,
    concat_bytes,
    sliding_integer_view,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_run_bounds,
    hstack_matrices,
    radix_argsort,
    to_byte_matrix,
    to_uint64,
)
from barloom.llm.frames import group_round_robin, compute_group_count
from barloom.llm.scratch import ScratchSpace
from barloom.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE
from barloom.operators.ordering import SortedBlocks

SAMPLES_PER_BUCKET = 256
# Caps the number of bucket splitters, the only data that is collected or broadcast. With more blocks, the buckets grow.
MAX_BUCKETS = 1 << 20

# ``positions`` holds the delta-encoded positions of ``records``. ``twins`` pairs the position of each duplicate record
# with the position of the copy that was sent.
_MESSAGE_SCHEMA = (
    "block int, bucket int, records binary, positions binary, twins binary"
)
_LAYOUT_COLUMNS = ["block", "text", "offsets", "owners"]
_BLOCK_SCHEMA = "block int, text binary, offsets binary, owners binary"


@dataclass(frozen=True)
class _LexicographicNames:
    """Order-preserving names of ``width`` bytes for the substrings of ``length`` bytes at the positions of ``level``.

    Each block stores them in ``column``. If ``column`` is None, the raw substrings serve as the names.
    """

    width: int
    level: int = 0
    length: int = 0
    column: str | None = None


def _build_block_row(pieces: pa.Table) -> pa.Table:
    """Pack the pieces of a block into a single row, in ascending owner order."""
    pieces = pieces.sort_by([("owner", "ascending"), ("piece", "ascending")])
    arrays = *concat_bytes(pieces["piece"], padding=8), pieces["owner"].to_numpy()
    columns = [pieces["block"][:1], *([array.tobytes()] for array in arrays)]
    return pa.table(columns, _LAYOUT_COLUMNS)


class _Block:
    """A deserialized block row, including the lexicographic names assigned by earlier sorts."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        (fields,) = row.to_pylist()
        self.number = fields["block"]
        self.text = np.frombuffer(fields["text"], np.uint8)
        self.offsets, self.piece_owners = (
            np.frombuffer(fields[name], np.int64) for name in ("offsets", "owners")
        )
        self.row = row

    def positions(self, level: int, length: int) -> np.ndarray:
        """Return the positions sampled at recursion ``level`` with at least ``length`` bytes left in their piece."""
        positions = concat_ranges(self.offsets[:-1], np.diff(self.offsets) - length + 1)
        sample_mask = [
            all(residue // 3**digit % 3 for digit in range(level))
            for residue in range(3**level)
        ]
        return (
            positions[np.tile(sample_mask, len(self.text) // 3**level + 1)[positions]]
            if level
            else positions
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.repeat(self.piece_owners, np.diff(self.offsets))[positions]

    def read(self, names: _LexicographicNames) -> np.ndarray:
        """Return the names as a byte matrix indexed by position. Not every position has a name."""
        if names.column is None:
            return np.ascontiguousarray(sliding_window_view(self.text, names.width))
        matrix = np.zeros((len(self.text), names.width), np.uint8)
        stored, _ = RecordPacker(compress=True).unpack(
            self.row[names.column], names.width
        )
        as_byte_strings(matrix)[self.positions(names.level, names.length)] = (
            as_byte_strings(stored)
        )
        return matrix

    def receive(
        self, replies: pa.Table, names: _LexicographicNames, packer: RecordPacker
    ) -> np.ndarray:
        """Decode the replies of a sort and return their results in position order."""
        results = np.zeros((len(self.text), names.width), np.uint8)
        deltas, bounds = packer.unpack(replies["positions"], 4)
        prefix_sums = sizes_to_offsets(to_uint64(deltas).view(np.int64))
        positions = prefix_sums[1:] - np.repeat(
            prefix_sums[bounds[:-1]], np.diff(bounds)
        )
        as_byte_strings(results)[positions] = as_byte_strings(
            packer.unpack(replies["records"], names.width)[0]
        )
        duplicate_pairs, _ = packer.unpack(replies["twins"].drop_null(), 8)
        results[to_uint64(duplicate_pairs[:, :4])] = results[
            to_uint64(duplicate_pairs[:, 4:])
        ]
        return results.take(self.positions(names.level, names.length), axis=0)


def _rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and, in sorted order, each key's rank (the count of smaller keys)."""
    order = radix_argsort(keys)
    bounds = find_run_bounds(keys.take(order, axis=0))
    return order, np.repeat(bounds[:-1], np.diff(bounds))


@dataclass(frozen=True)
class _TupleOrder:
    """Orders the positions of ``level`` by their next ``depth`` symbols, spaced ``stride`` bytes apart."""

    level: int
    depth: int
    stride: int
    symbols: _LexicographicNames

    @property
    def inputs(self) -> tuple[_LexicographicNames, ...]:
        return (self.symbols,)

    @property
    def width(self) -> int:
        return self.depth * self.symbols.width

    def records(self, block: _Block, positions: np.ndarray) -> np.ndarray:
        symbols = block.read(self.symbols)
        return hstack_matrices(
            [
                symbols.take(positions + step * self.stride, axis=0)
                for step in range(self.depth)
            ]
        )

    def ranks(self, records: np.ndarray) -> np.ndarray:
        order, sorted_ranks = _rank_keys(records)
        ranks = np.empty_like(sorted_ranks)
        ranks[order] = sorted_ranks
        return ranks


@dataclass(frozen=True)
class _MergeOrder:
    """Orders all positions of ``level`` by ``depth`` symbols, given the ranks of the ``sample``.

    A record holds the position modulo 3, the first two symbols, the ranks of the two sample positions among the
    next three, and the trailing symbols, which those ranks may not cover.
    """

    level: int
    depth: int
    stride: int
    symbols: _LexicographicNames
    sample: _LexicographicNames

    @staticmethod
    def sample_depth(depth: int) -> int:
        """Return the number of triples that fit in a prefix after a shift of up to two symbols."""
        return (depth - 2) // 3

    @property
    def _tail(self) -> range:
        return range(3 * self.sample_depth(self.depth), self.depth)

    @property
    def inputs(self) -> tuple[_LexicographicNames, ...]:
        return self.symbols, self.sample

    @property
    def width(self) -> int:
        return 1 + (2 + len(self._tail)) * self.symbols.width + 2 * self.sample.width

    def records(self, block: _Block, positions: np.ndarray) -> np.ndarray:
        symbols = block.read(self.symbols)
        sample = block.read(self.sample)
        residue = (positions // self.stride % 3).astype(np.uint8)
        first_step = np.array([1, 0, 0])[residue]
        second_step = np.array([2, 1, 2])[residue]
        fields = [
            (symbols, 0),
            (symbols, 1),
            (sample, first_step),
            (sample, second_step),
            *((symbols, step) for step in self._tail),
        ]
        columns = [
            names.take(positions + step * self.stride, axis=0) for names, step in fields
        ]
        return hstack_matrices([residue[:, None], *columns])

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Rank the records by merging the three residue classes pairwise and summing the smaller suffixes in each."""
        symbol_width = self.symbols.width
        rank_width = self.sample.width
        doubled_ranks = np.zeros(len(records), np.int64)
        for shift, (left, right) in enumerate([(1, 2), (0, 1), (0, 2)]):
            indices = np.flatnonzero((records[:, 0] == left) | (records[:, 0] == right))
            fields = np.split(
                records.take(indices, axis=0),
                np.cumsum([1, 2 * symbol_width, rank_width, rank_width]),
                axis=1,
            )
            residue, head, first_rank, second_rank, tail = fields
            sample_rank = (
                first_rank,
                np.where(residue == 0, first_rank, second_rank),
                second_rank,
            )[shift]
            keys = hstack_matrices(
                [
                    head[:, : shift * symbol_width],
                    sample_rank,
                    tail[:, shift * symbol_width :],
                ]
            )
            order, num_smaller = _rank_keys(keys)
            is_left = residue[order, 0] == left
            num_smaller_left = sizes_to_offsets(is_left)[num_smaller]
            # A suffix is compared with its own residue class in two of the merges, so that count gets half weight.
            doubled_ranks[indices[order]] += 2 * num_smaller - np.where(
                is_left, num_smaller_left, num_smaller - num_smaller_left
            )
        return doubled_ranks // 2


_Order = _TupleOrder | _MergeOrder


def _find_first_duplicates(records: np.ndarray) -> np.ndarray:
    """Return the index of each record's first occurrence.

    After a hash collision the index may be that of a later occurrence, but never one past the record itself.
    """
    hashes = np.zeros(len(records), np.uint64)
    for start in range(0, records.shape[1], 8):
        hashes = mix64(hashes ^ to_uint64(records[:, start : start + 8]))
    order = radix_argsort(to_byte_matrix(hashes, 8)[:, :5])
    bounds = find_run_bounds(records.take(order, axis=0))
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
    return first_indices


def _assign_buckets(
    text: np.ndarray, positions: np.ndarray, splitters: np.ndarray, wave: range
) -> tuple[np.ndarray, ...]:
    """Return the positions that belong to the buckets in ``wave``, and the bucket of each.

    A string's bucket is the number of ``splitters`` below it. Its first eight bytes usually determine this.
    """
    sentinels = np.array([0, 2**64 - 1], np.uint64)
    edges = np.insert(sentinels, 1, to_uint64(splitters[:, :8]))
    prefixes = sliding_integer_view(text, ">u8")[positions].astype(
        np.uint64
    ) >> np.uint64(8 * max(8 - splitters.shape[1], 0))
    candidates = np.flatnonzero(
        (prefixes >= edges[wave.start]) & (prefixes <= edges[wave.stop])
    )
    positions = positions[candidates]
    prefixes = prefixes[candidates]
    buckets = np.searchsorted(edges[1:], prefixes)
    tied = np.flatnonzero(edges[1:][buckets] == prefixes)
    strings = sliding_window_view(text, splitters.shape[1])[positions[tied]]
    buckets[tied] = np.searchsorted(
        as_byte_strings(splitters), as_byte_strings(strings)
    )
    in_wave = (buckets >= wave.start) & (buckets < wave.stop)
    return positions[in_wave], buckets[in_wave]


def _build_requests(
    block: _Block,
    order: _Order,
    splitters: np.ndarray,
    wave: range,
    with_owners: bool,
    packer: RecordPacker,
) -> pa.Table:
    """Build a block's requests to the buckets in ``wave``, deduplicating the records before they are sent."""
    block_id = block.number
    length = order.depth * order.stride
    positions, buckets = _assign_buckets(
        block.text, block.positions(order.level, length), splitters[:, :length], wave
    )
    records = order.records(block, positions)
    first_positions = positions[_find_first_duplicates(records)]
    distinct = np.flatnonzero(first_positions == positions)
    duplicates = np.flatnonzero(first_positions != positions)
    distinct = distinct[radix_argsort(to_byte_matrix(buckets[distinct], 4))]
    duplicate_pairs = hstack_matrices(
        [
            to_byte_matrix(positions[duplicates], 4),
            to_byte_matrix(first_positions[duplicates], 4),
        ]
    )
    positions = positions[distinct]
    buckets = buckets[distinct]
    records = records.take(distinct, axis=0)
    if with_owners:
        records = hstack_matrices([records, to_byte_matrix(block.owners(positions), 8)])

    bounds = find_run_bounds(buckets)
    deltas = np.diff(positions, prepend=0)
    deltas[bounds[:-1]] = positions[bounds[:-1]]
    # The duplicate pairs go in a final message with no records, routed through an arbitrary bucket.
    targets = np.append(buckets[bounds[:-1]], wave[block_id % len(wave)]).astype(
        np.int32
    )
    bounds = np.append(bounds, len(positions))
    packed_pairs = packer.pack(
        duplicate_pairs, sizes_to_offsets([len(duplicate_pairs)])
    )
    return pa.table(
        {
            "block": np.full_like(targets, block_id),
            "bucket": targets,
            "records": packer.pack(records, bounds),
            "positions": packer.pack(to_byte_matrix(deltas, 4), bounds),
            "twins": pa.concat_arrays(
                [pa.nulls(len(targets) - 1, pa.binary()), packed_pairs]
            ),
        }
    )


def _min_owner_per_prefix(ranks: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return, for each suffix, the minimum owner among the suffixes with the same prefix."""
    suffix_array = radix_argsort(to_byte_matrix(ranks, 4))
    bounds = find_run_bounds(ranks[suffix_array])
    min_owners = np.empty_like(owners)
    min_owners[suffix_array] = np.repeat(
        np.minimum.reduceat(owners[suffix_array], bounds[:-1]), np.diff(bounds)
    )
    return min_owners


def _build_replies(
    requests: pa.Table,
    order: _Order,
    name_width: int,
    with_owners: bool,
    packer: RecordPacker,
) -> pa.Table:
    """Sort one bucket and replace each record with its name or, if ``with_owners``, the minimum owner of its prefix."""
    records, bounds = packer.unpack(requests["records"], order.width + 8 * with_owners)
    ranks = order.ranks(records[:, : order.width])
    if with_owners:
        results = _min_owner_per_prefix(
            ranks, to_uint64(records[:, order.width :]).view(np.int64)
        )
    else:
        results = requests["bucket"][0].as_py() << 32 | ranks
    packed = packer.pack(to_byte_matrix(results, name_width), bounds)
    return requests.set_column(
        requests.schema.get_field_index("records"), "records", packed
    )


def _find_repeated_spans(
    block: _Block, min_owners: np.ndarray, window: int
) -> pa.Table:
    """Return, for each piece, the spans covered by windows that also occur under a smaller owner."""
    positions = block.positions(0, window)
    repeated = positions[min_owners.view(">i8")[:, 0] < block.owners(positions)]
    bounds = find_run_bounds(repeated - np.arange(len(repeated)))
    starts = repeated[bounds[:-1]]
    ends = repeated[bounds[1:] - 1] + window
    piece_starts = block.offsets[np.searchsorted(block.offsets, starts, "right") - 1]
    entries = pa.StructArray.from_arrays(
        [starts - piece_starts, ends - piece_starts], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, block.offsets), pa.int32()),
        entries,
        ARROW_SPANS_TYPE,
    )
    pieces = RecordPacker(compress=False).pack(block.text[:, None], block.offsets)
    return pa.table({"owner": block.piece_owners, "piece": pieces, "spans": spans})


class SuffixSorter:
    """Suffix-sorts a table of byte strings (``piece``), each with an ``owner`` and at least ``window`` bytes long.

    Each sort processes the buckets in enough waves to keep every shuffle within ``wave_bytes`` before compression.
    Its results are stored as a column of the block table, and dropped once the recursion no longer needs them.
    """

    def __init__(
        self,
        pieces: DataFrame,
        window: int,
        block_bytes: int,
        wave_bytes: int,
        scratch: ScratchSpace,
    ) -> None:
        self._window = window
        self._wave_bytes = wave_bytes
        self._scratch = scratch
        self._count, self._bytes = pieces.agg(
            F.count("*"), F.zeroifnull(F.sum(F.octet_length("piece")))
        ).first()
        self._blocks = compute_group_count(
            pieces.sparkSession, self._bytes, block_bytes
        )
        assigned_df = pieces.withColumn(
            "block", F.pmod(F.xxhash64("piece"), F.lit(self._blocks)).cast("int")
        )
        self._table = scratch.keep(
            group_round_robin(assigned_df, "block", self._blocks).applyInArrow(
                _build_block_row, _BLOCK_SCHEMA
            )
        )
        self._limits = pieces.sparkSession.sparkContext.broadcast(
            self._bucket_limits(pieces)
        )
        self._packer = RecordPacker.for_runs_of(
            self._positions(window) / self._blocks / (len(self._limits.value) + 1)
        )

    def repeats(self) -> DataFrame:
        """Return a scratch table of each piece's ``owner``, SHA-256 ``digest`` and ``spans`` shared with smaller owners."""
        window = self._window
        replies = self._sort(
            self._suffix_order(0, window, _LexicographicNames(width=1)),
            8,
            with_owners=True,
        )
        spans_df = self._deliver(
            replies,
            _LexicographicNames(8, 0, window),
            _LAYOUT_COLUMNS,
            lambda block, min_owners: _find_repeated_spans(block, min_owners, window),
            f"owner long, piece binary, spans {SPANS_TYPE}",
        )
        result_df = self._scratch.keep(
            spans_df.select(
                "owner", F.unhex(F.sha2("piece", 256)).alias("digest"), "spans"
            )
        )
        self._scratch.discard(self._table, *replies)
        return result_df

    def _positions(self, length: int) -> int:
        """Count the positions with at least ``length`` bytes left in their piece."""
        return self._bytes - self._count * (length - 1)

    def _suffix_order(
        self, level: int, depth: int, symbols: _LexicographicNames
    ) -> _Order:
        """Rank the sample, and return the ordering of the positions of ``level`` by their first ``depth`` symbols."""
        stride = 3**level
        sample_depth = _MergeOrder.sample_depth(depth)
        if sample_depth < 1:
            return _TupleOrder(level, depth, stride, symbols)
        # At level 0 the three raw bytes serve as the name, since they are shorter than any rank.
        triples = (
            self._name(_TupleOrder(level + 1, 3, stride, symbols))
            if level
            else _LexicographicNames(width=3)
        )
        sample_order = self._suffix_order(level + 1, sample_depth, triples)
        return _MergeOrder(
            level,
            depth,
            stride,
            symbols,
            self._name(sample_order, spent=sample_order.inputs),
        )

    def _name(
        self, order: _Order, spent: Sequence[_LexicographicNames] = ()
    ) -> _LexicographicNames:
        """Sort by ``order``, store the ranks in the block table, and drop the columns of the ``spent`` names."""
        width = 4 + math.ceil(len(self._limits.value).bit_length() / 8)
        length = order.depth * order.stride
        names = _LexicographicNames(
            width, order.level, length, f"names_{order.level}_{length}"
        )

        def append_ranks(block: _Block, ranks: np.ndarray) -> pa.Table:
            return block.row.append_column(
                names.column,
                RecordPacker(compress=True).pack(ranks, sizes_to_offsets([len(ranks)])),
            )

        previous_df = self._table
        replies = self._sort(order, width)
        pruned_df = previous_df.drop(
            *(obsolete.column for obsolete in spent if obsolete.column)
        )
        schema = f"{pruned_df.schema.toDDL()}, {names.column} binary"
        self._table = self._scratch.keep(
            self._deliver(replies, names, pruned_df.columns, append_ranks, schema)
        )
        self._scratch.discard(previous_df, *replies)
        return names

    def _sort(
        self, order: _Order, width: int, with_owners: bool = False
    ) -> list[DataFrame]:
        """Run a sample sort by ``order`` and return one DataFrame of replies per wave."""
        num_buckets = len(self._limits.value) + 1
        estimated_records = (
            self._positions(order.depth * order.stride) * (2 / 3) ** order.level
        )
        num_waves = min(
            max(math.ceil(estimated_records * order.width / self._wave_bytes), 1),
            num_buckets,
        )
        bounds = [num_buckets * wave // num_waves for wave in range(num_waves + 1)]
        return [
            self._wave(order, range(*wave_bounds), width, with_owners)
            for wave_bounds in pairwise(bounds)
        ]

    def _wave(
        self, order: _Order, wave: range, width: int, with_owners: bool
    ) -> DataFrame:
        splitters, packer = self._limits, self._packer

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                _Block(batch.slice(row, 1))
                for batch in batches
                for row in range(len(batch))
            ):
                yield from _build_requests(
                    block, order, splitters.value, wave, with_owners, packer
                ).to_batches()

        def sort_bucket(requests: pa.Table) -> pa.Table:
            return _build_replies(requests, order, width, with_owners, packer)

        by_bucket = group_round_robin(
            self._table.mapInArrow(emit_requests, _MESSAGE_SCHEMA), "bucket", len(wave)
        )
        return self._scratch.keep(by_bucket.applyInArrow(sort_bucket, _MESSAGE_SCHEMA))

    def _deliver(
        self,
        replies: list[DataFrame],
        names: _LexicographicNames,
        columns: Sequence[str],
        transform: Callable[[_Block, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with their replies, and call ``transform`` on each block's ``columns`` and sort results."""
        by_block = group_round_robin(
            self._table.select(*columns), "block", self._blocks
        )
        packer = self._packer

        def process_block(row: pa.Table, block_replies: pa.Table) -> pa.Table:
            block = _Block(row)
            return transform(block, block.receive(block_replies, names, packer))

        cogrouped = by_block.cogroup(
            group_round_robin(reduce(DataFrame.union, replies), "block", self._blocks)
        )
        return cogrouped.applyInArrow(process_block, schema)

    def _bucket_limits(self, pieces: DataFrame) -> np.ndarray:
        """Choose evenly spaced windows of a sorted sample as the bucket splitters.

        Names preserve byte order, so the same splitters work for every sort.
        """
        if self._blocks == 1:
            return np.zeros((0, self._window), np.uint8)
        num_buckets = min(self._blocks, MAX_BUCKETS)
        spacing = F.lit(
            math.ceil(
                self._positions(self._window) / (SAMPLES_PER_BUCKET * num_buckets)
            )
        )
        first = F.pmod(F.xxhash64("piece", F.lit("sample")), spacing)
        last = F.octet_length("piece") - self._window
        starts_df = pieces.filter(first <= last).select(
            "piece", F.explode(F.sequence(first, last, spacing))
        )
        windows_df = starts_df.select(
            F.substring("piece", F.col("col").cast("int") + 1, self._window).alias(
                "window"
            )
        )
        sample = SortedBlocks(windows_df, ["window"])
        splitters_df = sample.rows.filter(
            sample.row_number() % (sample.total // num_buckets + 1) == 0
        )
        splitters = sorted(
            set(splitters_df.select("window").toArrow().column(0).to_pylist())
        )
        return np.frombuffer(b"".join(splitters), np.uint8).reshape(-1, self._window)
