"""Encode texts to token ids and decode them on executors, using a ``tokenizers`` library tokenizer file."""

from __future__ import annotations

import json
import os
from functools import cached_property, reduce
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barloom.errors import InputError
from barloom.llm.arrays import sizes_to_offsets, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# About 70 MB.
MAX_CACHED_WORDS = 1_500_000

_PUNCTUATION = ".,;:!?"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file for :func:`get_encoder`. Only the driver needs access to the file.

    If ``path`` is omitted, the default tokenizer is loaded from the ``TOKENIZER_DIR`` directory.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Name a tokenizer file, or set TOKENIZER_DIR.")
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(
        {
            "arguments": (
                tokenizer_json,
                _encodes_words_independently(json.loads(tokenizer_json)),
            )
        }
    )


def get_encoder(broadcast: Broadcast) -> Encoder:
    """Return this worker's encoder. It is stored in the worker's broadcast value, so later tasks reuse its cache."""
    if "encoder" not in broadcast.value:
        broadcast.value["encoder"] = Encoder(*broadcast.value["arguments"])
    return broadcast.value["encoder"]


def _encodes_words_independently(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, where no token spans a :func:`_word_start_mask` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_plain_byte_level
        and not config.get("normalizer")
        and set(ByteLevel.alphabet()) <= set(config["model"]["vocab"])
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(f" \n{_PUNCTUATION}")
            for token in config["added_tokens"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which byte-level tokenizers always start a new token, regardless of context.

    These are whitespace after a visible character, punctuation after a letter, and a letter after a single newline.
    """
    is_visible = (content > 0x20) & (content < 0x7F)
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (content[:-1] >= 0xC3) & (content[:-1] < 0xE0)
    is_newline = content == ord("\n")
    is_punctuation = reduce(
        np.logical_or, (content == ord(char) for char in _PUNCTUATION)
    )
    is_start = np.zeros(len(content) + 1, bool)
    is_start[1:-1] = (is_visible[:-1] & (is_newline | (content == ord(" ")))[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_start[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_letter[2:]
    return is_start


class Encoder:
    """Tokenizer wrapper that produces identical ids, caching them per word if words are encoded independently."""

    def __init__(self, tokenizer_json: str, word_by_word: bool) -> None:
        # Each task has a single core, so extra threads would only busy-wait on it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._word_by_word = word_by_word
        self._forget()

    def _forget(self) -> None:
        """Clear the cache: the words, their concatenated token ids, and each word's offsets into those ids."""
        self._words, self._word_ids, self._bounds = (
            pa.array([], pa.large_string()),
            np.zeros(0, "<u4"),
            sizes_to_offsets([]),
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self.tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    @cached_property
    def _token_contents(self) -> pa.Array:
        """The raw bytes of each token. The vocabulary maps printable bytes to themselves, others to U+0100 onwards."""
        code_points = sorted(map(ord, ByteLevel.alphabet()))
        printable = [code_point for code_point in code_points if code_point < 256]
        code_point_to_byte = dict(
            zip(
                code_points,
                printable + sorted(set(range(256)).difference(printable)),
                strict=True,
            )
        )
        tokens = (
            self.tokenizer.id_to_token(token_id) or ""
            for token_id in range(len(self._token_bytes))
        )
        return pa.array(
            [token.translate(code_point_to_byte).encode("latin-1") for token in tokens],
            pa.binary(),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each slice of ``ids`` between consecutive ``offsets`` into a text."""
        if not self._word_by_word:
            return self.tokenizer.decode_batch(
                [ids[start:end].tolist() for start, end in pairwise(offsets)], False
            )
        token_lists = pa.LargeListArray.from_arrays(
            offsets, self._token_contents.take(ids)
        )
        return [
            content.decode(errors="replace")
            for content in pc.binary_join(token_lists, b"").to_numpy(False)
        ]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Encode each text as little-endian uint32 token ids, without adding special tokens."""
        if not self._word_by_word:
            return [self._ids(text).tobytes() for text in texts]
        utf8_texts = [text.encode() for text in texts]
        content = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets(list(map(len, utf8_texts)))
        is_start = _word_start_mask(np.frombuffer(content, np.uint8))
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()

        cache_indices = self._places_in_cache(words.dictionary)
        id_starts = self._bounds[cache_indices]
        word_indices = words.indices.to_numpy().astype(np.intp)
        token_counts = (self._bounds[cache_indices + 1] - id_starts)[word_indices]
        ids = self._word_ids[concat_ranges(id_starts[word_indices], token_counts)]
        id_offsets = sizes_to_offsets(token_counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return [ids[start:end].tobytes() for start, end in pairwise(id_offsets)]

    def _places_in_cache(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and adding any that are not cached."""
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids = np.concatenate(
            [
                self._word_ids[:0],
                *map(self._ids, batched(new_words.to_numpy(False).tolist(), 128)),
            ]
        )
        end_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            np.cumsum(pc.binary_length(new_words)),
        )
        self._bounds = np.append(self._bounds, len(self._word_ids) + end_offsets)
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new_words]
        ), np.append(self._word_ids, ids)
        # Arrow's memory pool would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _ids(self, text_or_words: str | tuple[str, ...]) -> np.ndarray:
        is_pretokenized = not isinstance(text_or_words, str)
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text_or_words], is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")
