"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same hash functions and are
stored slot by slot, one bit per language, so the AND of an n-gram's slots is a bitmask of the languages that contain
it. For each text, hits are counted per language and corrected for each filter's false positive rate, and the language
with the highest count is predicted.

Texts are never truncated. A text that is null or has no letters is labelled ``und`` with score 0, as is every text if
the model has no languages. Training rows with a null language or no letters are ignored, and duplicate rows are not
removed. Ties are broken by the amount of training text (largest first), then by language name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.errors import InputError
from barloom.llm.arrays import sizes_to_offsets, concat_ranges, chunk_by_bytes
from barloom.llm.frames import text_or_empty, expand_struct
from barloom.llm.scratch import ScratchSpace
from barloom.session import create_local_df

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4, 5)
# One odd multiplier per Bloom filter hash function.
_HASH_MULTIPLIERS = (0x2C1B3C6D, 0x297A2D39)
_PADDING_CHARS = max(NGRAM_ORDERS) - 1


@dataclass(frozen=True)
class FilterSettings:
    """Size limits and n-gram selection thresholds for the per-language Bloom filters.

    Attributes:
        slot_bits: Each filter has ``2 ** slot_bits`` slots.
        min_frequency: Minimum relative frequency of an n-gram in the language. Its inverse bounds the n-gram count.
        min_ratio: Minimum ratio of that frequency to the n-gram's highest frequency in any language.
        max_bytes: Maximum combined size of the filters, which is capped because they are broadcast.
    """

    slot_bits: int = 21
    min_frequency: float = 1e-6
    min_ratio: float = 0.25
    max_bytes: int = 64 << 20


def _normalize_text(column: str = "text") -> Column:
    """Lowercase the text, strip digits and punctuation, and pad with spaces. Text with no letters becomes empty."""
    text = text_or_empty(column)
    words = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(
        text.rlike(r"\p{L}"), F.concat(F.lit(" " * _PADDING_CHARS), words, F.lit(" "))
    ).otherwise("")


def _hash_ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram hashes for each order, and the length of each text excluding its leading padding."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    lengths = np.array(list(map(len, texts)), np.int64)
    is_ngram_end = np.ones(len(code_points), bool)
    is_ngram_end[
        concat_ranges(
            sizes_to_offsets(lengths)[:-1], np.minimum(lengths, _PADDING_CHARS)
        )
    ] = False
    hashes = np.zeros_like(code_points)
    hashes_by_order = []
    for order in range(1, max(NGRAM_ORDERS) + 1):
        hashes = (np.roll(hashes, 1) ^ code_points) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if order in NGRAM_ORDERS:
            hashes_by_order.append(hashes[is_ngram_end])
    return hashes_by_order, np.maximum(lengths - _PADDING_CHARS, 0)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for texts in chunk_by_bytes(
                batch["letters"].filter(pc.equal(batch["lang"], language)), 2 << 20
            ):
                ngrams, counts = np.unique(
                    np.concatenate(_hash_ngrams(texts.to_pylist())[0]),
                    return_counts=True,
                )
                columns = [
                    pa.repeat(language, len(ngrams)),
                    ngrams.astype(np.int64),
                    counts,
                ]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


@dataclass(frozen=True)
class LanguageFilters:
    """A trained language identification model.

    Attributes:
        languages: The languages seen in training, in descending order of training text size.
        masks: One row of slots for every eight languages; bit ``n % 8`` of row ``n // 8`` belongs to language ``n``.
        false_positive_rates: The false positive rate of each language's Bloom filter.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its ``score``, its fraction of all corrected hit counts."""
        broadcast_masks = documents.sparkSession.sparkContext.broadcast(self.masks)
        labels = [*self.languages, UNDETERMINED]
        fp_rates = self.false_positive_rates

        @F.arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            predictions = [
                _predict_languages(chunk.to_pylist(), broadcast_masks.value, fp_rates)
                for chunk in chunk_by_bytes(texts)
            ]
            lang_indices, scores = map(np.concatenate, zip(*predictions, strict=True))
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(lang_indices), scores], ["lang_pred", "score"]
            )

        return expand_struct(documents, identify(_normalize_text()))


def _predict_languages(
    texts: list[str], masks: np.ndarray, fp_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index and score. The index is ``len(fp_rates)`` if undetermined."""
    hashes_by_order, lengths = _hash_ngrams(texts)
    shift = np.uint32(33 - masks.shape[1].bit_length())
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, lengths)
    mask_counts = np.zeros((len(texts), len(masks), 256), np.int32)
    for hashes in hashes_by_order:
        slots = [
            (hashes * np.uint32(multiplier) >> shift).astype(np.intp)
            for multiplier in _HASH_MULTIPLIERS
        ]
        for row_index, row in enumerate(masks):
            matches = np.bitwise_and.reduce([row.take(slot) for slot in slots])
            mask_counts[:, row_index] += np.bincount(
                bin_offsets + matches, minlength=256 * len(texts)
            ).reshape(-1, 256)
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    hits = (mask_counts @ bits).reshape(len(texts), 8 * len(masks))[:, : len(fp_rates)]

    # Correct for false positives: if t of n n-grams are true members, the expected hit count is t + (n - t) * rate.
    expected_fp = len(NGRAM_ORDERS) * lengths[:, None] * fp_rates
    corrected_hits = np.pad(
        np.maximum(hits - expected_fp, 0) / np.maximum(1 - fp_rates, 1e-9),
        ((0, 0), (0, 1)),
    )
    scores = corrected_hits.max(axis=1) / np.maximum(corrected_hits.sum(axis=1), 1e-9)
    return np.where(lengths > 0, corrected_hits.argmax(axis=1), len(fp_rates)), scores


def train_language_filters(
    labelled: DataFrame, settings: FilterSettings = FilterSettings()
) -> LanguageFilters:
    """Count the n-grams in ``text`` by ``lang`` and build a Bloom filter for each language."""
    spark = labelled.sparkSession
    scratch = ScratchSpace(labelled.sparkSession, "language")
    texts = labelled.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), _normalize_text()
    )
    partial_counts = texts.toDF("lang", "letters").mapInArrow(
        _count_ngrams, "lang string, gram long, count long"
    )
    counts = scratch.keep(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )

    max_languages = 8 * (settings.max_bytes >> settings.slot_bits)
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("total"))
        .orderBy(F.desc("total"), "lang")
        .take(max_languages + 1)
    )
    if len(totals) > max_languages:
        raise InputError(
            f"The filters have room for {max_languages} languages. Raise max_bytes or lower slot_bits."
        )
    indexed_totals = [
        (language, total, index) for index, (language, total) in enumerate(totals)
    ]
    frequency = F.col("count") / F.col("total")
    selected_ngrams = (
        counts.join(
            F.broadcast(
                create_local_df(
                    spark, indexed_totals, "lang string, total long, number int"
                )
            ),
            "lang",
        )
        .filter(frequency >= settings.min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= settings.min_ratio * F.col("highest"))
    )
    slots = [
        F.shiftright(F.col("gram") * multiplier % 2**32, 32 - settings.slot_bits)
        for multiplier in _HASH_MULTIPLIERS
    ]
    byte_offset = F.shiftleft(F.expr("number div 8"), settings.slot_bits) + F.col(
        "slot"
    )
    # Pack eight slots into each long so the driver collects at most twice the size of the filters.
    packed_slots = (
        selected_ngrams.select("number", F.explode(F.array(*slots)).alias("slot"))
        .groupBy(F.shiftright(byte_offset, 3).alias("word"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + number % 8)))").alias(
                "bits"
            )
        )
        .toArrow()
    )
    scratch.discard(counts)

    masks = np.zeros(((len(totals) + 7) // 8, 1 << settings.slot_bits), np.uint8)
    masks.reshape(-1).view("<i8")[packed_slots["word"].to_numpy()] = packed_slots[
        "bits"
    ].to_numpy()
    fill_ratios = np.array(
        [np.mean(masks[index // 8] >> index % 8 & 1) for index in range(len(totals))]
    )
    return LanguageFilters(
        tuple(row.lang for row in totals), masks, fill_ratios ** len(_HASH_MULTIPLIERS)
    )
