"""Deduplicate exact substrings across documents using a suffix array.

A byte is *repeated* if it is part of a substring of ``min_bytes`` bytes that also occurs in a document with a smaller
``doc_id``. Texts are compared as UTF-8 bytes in their original form, and matches never cross document boundaries.

Only candidate duplicates are sorted (:mod:`barloom.llm.anchors`), and each distinct text or piece is sorted once, so
thousands of copies cost no more to sort than one. :mod:`barloom.llm.difference_cover` builds the suffix array.

Null texts are treated as empty, and null ids sort last. Rows with the same id are not deduplicated against each other,
and duplicate rows get the same result. Long texts are processed in chunks. Empty input produces an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.anchors import find_candidate_pieces
from barloom.llm.difference_cover import SuffixSorter
from barloom.llm.frames import id_or_max, unique_column_name, utf8_bytes, expand_struct
from barloom.llm.scratch import ScratchSpace
from barloom.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    spans_to_pairs,
    merge,
    outside,
    span,
    remove_spans,
)
from barloom.operators.skew import lookup_join

MIN_BYTES = 50
# Bytes of text that a task suffix-sorts at a time. Sorting needs about 150 times this much memory.
BLOCK_BYTES = 1 << 20


def find_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``repeated_spans`` (the merged spans of repeated bytes) and ``kept_bytes`` (the rest, concatenated)."""

    @F.arrow_udf(f"repeated_spans {SPANS_TYPE}, kept_bytes binary")
    def apply_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        merged_spans = list(map(merge, spans_to_pairs(spans)))
        kept_bytes = pa.array(
            map(b"".join, map(outside, contents.to_pylist(), merged_spans)), pa.binary()
        )
        return pa.StructArray.from_arrays(
            [pa.array(merged_spans, ARROW_SPANS_TYPE), kept_bytes],
            ["repeated_spans", "kept_bytes"],
        )

    joined, spans_column = _with_duplicate_spans(documents, min_bytes, block_bytes)
    return expand_struct(joined, apply_spans(utf8_bytes(), spans_column)).drop(
        spans_column
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated bytes from ``text``, dropping any partially removed characters. Null texts stay null."""
    joined, spans_column = _with_duplicate_spans(documents, min_bytes, block_bytes)
    return joined.withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(), remove_spans(utf8_bytes(), F.col(spans_column))
        ),
    ).drop(spans_column)


def _with_duplicate_spans(
    documents: DataFrame, min_bytes: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of unsorted, possibly overlapping duplicate spans. Return the DataFrame and the column name."""
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    scratch = ScratchSpace(documents.sparkSession, "substrings")
    # The text hash distinguishes different texts with the same id.
    owner_id = id_or_max().alias("owner")
    text_hash = F.xxhash64(utf8_bytes()).alias("variant")
    texts = documents.select(owner_id, text_hash, utf8_bytes().alias("content"))

    exact_duplicates, corpus_bytes = _find_exact_duplicates(texts, min_bytes, scratch)
    originals = lookup_join(texts, exact_duplicates, ["owner", "variant"], "left_anti")
    pieces = find_candidate_pieces(
        originals, corpus_bytes, min_bytes, 3 * block_bytes, scratch
    )
    distinct_pieces = scratch.keep(
        pieces.groupBy("piece").agg(F.min("owner").alias("owner"))
    )
    # Limit each of the sorter's shuffles to the corpus size, with a floor for small corpora.
    repeats = SuffixSorter(
        distinct_pieces,
        min_bytes,
        block_bytes,
        max(corpus_bytes, 256 * block_bytes),
        scratch,
    ).repeats()

    # Each piece or text was sorted only under its smallest owner id. For any later owner, all of it is a duplicate.
    start = F.col("start")
    matched_spans = F.transform(
        "spans", lambda match: span(start + match["start"], start + match["end"])
    )
    full_span = F.array(span(start, start + F.col("size")))
    join_key = unique_column_name(documents, "_text")
    spans_column = unique_column_name(documents, "_spans")
    spans_by_text = scratch.keep(
        pieces.withColumns(
            {"digest": F.unhex(F.sha2("piece", 256)), "size": F.octet_length("piece")}
        )
        .join(repeats, ["owner", "digest"], "left")
        .unionByName(
            exact_duplicates.withColumn("start", F.lit(0)), allowMissingColumns=True
        )
        .groupBy(F.struct("owner", "variant").alias(join_key))
        .agg(
            F.flatten(F.collect_list(F.coalesce(matched_spans, full_span))).alias(
                spans_column
            )
        )
        .filter(F.size(spans_column) > 0)
    )
    scratch.discard(exact_duplicates, pieces, distinct_pieces, repeats)
    return (
        documents.join(
            spans_by_text, F.struct(owner_id, text_hash) == F.col(join_key), "left"
        ).drop(join_key),
        spans_column,
    )


def _find_exact_duplicates(
    texts: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Find texts that exactly duplicate a text with a smaller owner id, ignoring texts shorter than ``min_bytes``.

    Return their ``owner``, ``variant`` and ``size``, and the total size in bytes of all texts considered.
    """
    content_columns = {
        "digest": F.unhex(F.sha2("content", 256)),
        "size": F.octet_length("content"),
    }
    digest_index = scratch.keep(
        texts.withColumns(content_columns)
        .drop("content")
        .filter(F.col("size") >= min_bytes)
    )
    owner_ranges = digest_index.groupBy("digest").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last")
    )
    duplicate_digests = scratch.keep(owner_ranges.filter("first < last"))
    later_occurrences = lookup_join(digest_index, duplicate_digests, ["digest"]).filter(
        "owner > first"
    )
    duplicates = scratch.keep(
        later_occurrences.select("owner", "variant", "size").distinct()
    )
    (corpus_bytes,) = digest_index.agg(F.sum("size")).first()
    scratch.discard(digest_index, duplicate_digests)
    return duplicates, corpus_bytes or 0
