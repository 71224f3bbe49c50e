"""NumPy helpers for executor-side code. A *byte matrix* stores one fixed-width, big-endian record per row."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# 2**64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Split an array of non-null texts into chunks of about ``chunk_bytes`` bytes. Individual texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    for start, end in pairwise(find_run_bounds(np.cumsum(sizes) // chunk_bytes)):
        yield texts[start:end]


def concat_bytes(
    values: pa.Array | pa.ChunkedArray, padding: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values followed by ``padding`` zero bytes, and the boundary offsets of the values."""
    buffer = np.frombuffer(
        b"".join([*values.to_numpy(False), bytes(padding)]), np.uint8
    )
    return buffer, sizes_to_offsets(pc.binary_length(values).to_numpy())


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sliding_integer_view(buffer: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view that reads an integer of type ``dtype`` at every byte offset."""
    return np.ndarray(
        len(buffer) - np.dtype(dtype).itemsize + 1, dtype, buffer, strides=1
    )


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of consecutive equal values in an array or a byte matrix."""
    if values.ndim == 2:
        values = as_byte_strings(values)
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def to_byte_matrix(values: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` least significant bytes of each integer as a byte matrix."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]


def to_uint64(matrix: np.ndarray) -> np.ndarray:
    """Convert each row, at most eight bytes wide, to an unsigned integer."""
    padded = np.zeros((len(matrix), 8), np.uint8)
    _copy_rows(padded[:, 8 - matrix.shape[1] :], matrix)
    return padded.view(">u8").ravel().astype(np.uint64)


def hstack_matrices(matrices: list[np.ndarray]) -> np.ndarray:
    bounds = sizes_to_offsets([matrix.shape[1] for matrix in matrices])
    stacked = np.empty((len(matrices[0]), bounds[-1]), np.uint8)
    for matrix, (start, end) in zip(matrices, pairwise(bounds), strict=True):
        _copy_rows(stacked[:, start:end], matrix)
    return stacked


def _copy_rows(target: np.ndarray, source: np.ndarray) -> None:
    """Copy each row as a single element to avoid the overhead of NumPy's per-row inner loop."""
    if source.size:
        row_dtype = f"V{source.shape[1]}"
        target.view(row_dtype)[:] = source.view(row_dtype)


def radix_argsort(matrix: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows.

    This radix sort packs each digit and its row index into one machine word, because NumPy sorts plain integers
    many times faster than it argsorts them.
    """
    index_bits = len(matrix).bit_length()
    digit_bytes = (64 - index_bits) // 8
    order = np.arange(len(matrix))
    row_indices = np.arange(len(matrix), dtype=np.uint64)
    for end in range(matrix.shape[1], 0, -digit_bytes):
        keys = to_uint64(matrix[:, max(end - digit_bytes, 0) : end])[order]
        keys <<= np.uint64(index_bits)
        keys |= row_indices
        keys.sort()
        order = order[keys.view(np.int64) & ((1 << index_bits) - 1)]
    return order


@dataclass(frozen=True)
class RecordPacker:
    """Serializes each run of byte matrix rows into one binary value for a shuffle, and deserializes it again.

    Runs get shorter as more tasks exchange records. Long runs are compressed in column-major order, because similar
    bytes compress better when adjacent. Short runs are plain slices of the matrix, which avoids a Python call per run.
    """

    compress: bool

    @classmethod
    def for_runs_of(cls, rows_per_run: float) -> RecordPacker:
        return cls(compress=rows_per_run >= 128)

    def pack(self, matrix: np.ndarray, bounds: np.ndarray) -> pa.Array:
        if self.compress:
            runs = (
                np.ascontiguousarray(matrix[start:end].T).ravel()
                for start, end in pairwise(bounds)
            )
            return pa.array(
                map(zstandard.ZstdCompressor(1).compress, runs), pa.binary()
            )
        buffers = (bounds * matrix.shape[1]).astype(np.int32), matrix.ravel()
        return pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
        )

    def unpack(
        self, packed: pa.Array | pa.ChunkedArray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of all runs as one byte matrix, and the boundary offsets of the runs."""
        if self.compress:
            runs = list(
                map(zstandard.ZstdDecompressor().decompress, packed.to_numpy(False))
            )
            bounds = sizes_to_offsets([len(run) // width for run in runs])
            matrix = np.empty((bounds[-1], width), np.uint8)
            for run, (start, end) in zip(runs, pairwise(bounds), strict=True):
                matrix[start:end] = np.frombuffer(run, np.uint8).reshape(width, -1).T
            return matrix, bounds
        buffer, offsets = concat_bytes(packed)
        return buffer.reshape(-1, width), offsets // width
