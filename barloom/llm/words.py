"""Split text into words for matching: runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_WORD = re.compile(WORD_PATTERN.encode())
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()


def normalised_words(content: bytes) -> list[bytes]:
    return content.translate(_NORMALISATION_TABLE).split()


def word_spans(content: bytes) -> list[tuple[int, int]]:
    """Return the start and end byte offsets of each word."""
    return [match.span() for match in _WORD.finditer(content)]


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
