"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Words are split on ASCII whitespace, and only A-Z are lowercased. Every shingle of ``shingle_words`` words is hashed,
including duplicates; a shorter text is a single shingle. A fingerprint bit is set if it is set in more than half of
the hashes.

Null, empty and blank texts have fingerprint 0 and are matched like any other text. Texts are never truncated. Null
ids sort last. Rows that share an id are treated as separate documents. Empty input produces an empty result.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.components import connected_components
from barloom.llm.frames import id_or_max, unique_column_name, utf8_bytes
from barloom.llm.hamming import MAX_CELL_ROWS, find_spanning_links
from barloom.llm.scratch import ScratchSpace
from barloom.operators.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def _simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_weights = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, 2**15 - 1), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16)
        bit_weights -= len(batch)
    return int.from_bytes(
        np.packbits(bit_weights > 0, bitorder="little"), "little", signed=True
    )


def fingerprint(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed long."""

    @F.arrow_udf("long")
    def simhash(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(content.as_py(), shingle_words) for content in contents],
            pa.int64(),
        )

    return simhash(utf8_bytes(column))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``cell_rows`` only tunes
    performance and does not affect the result.
    """
    groups = _assign_duplicate_groups(
        documents,
        shingle_words,
        max_distance,
        cell_rows,
        ScratchSpace(documents.sparkSession, "simhash"),
    )
    return groups.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest id per group. All columns are preserved."""
    scratch = ScratchSpace(documents.sparkSession, "simhash")
    join_key = unique_column_name(documents, "_identity")
    groups = _assign_duplicate_groups(
        documents, shingle_words, max_distance, cell_rows, scratch
    )
    by_key = groups.groupBy(
        F.col("identity").alias(join_key),
        (F.col("identity") == F.col("leader")).alias("leads"),
    )
    duplicate_keys = scratch.keep(by_key.count().filter("count > 1 OR NOT leads"))

    keyed_docs = documents.withColumn(join_key, _document_key())
    deduplicated = lookup_join(
        keyed_docs, duplicate_keys.select(join_key), [join_key], "left_anti"
    )
    duplicate_canonical_keys = duplicate_keys.filter("leads").select(join_key)
    if not duplicate_canonical_keys.isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(
                keyed_docs, duplicate_canonical_keys, [join_key], "left_semi"
            ).dropDuplicates([join_key])
        )
    return deduplicated.drop(join_key)


def _document_key() -> Column:
    """Build a key that sorts documents by id and distinguishes different texts with the same id."""
    return F.struct(
        id_or_max().alias("place"),
        F.xxhash64("text").alias("variant"),
        F.col("doc_id").alias("doc_id"),
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    cell_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each document's key (``identity``), ``fingerprint`` and its group's canonical, smallest key (``leader``)."""
    doc_fingerprints = scratch.keep(
        documents.select(_document_key(), fingerprint("text", shingle_words)).toDF(
            "identity", "fingerprint"
        )
    )
    # Collapse documents with the same fingerprint into one row for the remaining steps.
    distinct_fingerprints = scratch.keep(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("identity").alias("own"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        find_spanning_links(distinct_fingerprints, max_distance, cell_rows, scratch),
        scratch,
    )

    nodes = distinct_fingerprints.withColumn("node", F.xxhash64("fingerprint")).join(
        components, "node", "left"
    )
    duplicates = scratch.keep(
        nodes.filter("n > 1 OR root IS NOT NULL").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    canonical_by_root = scratch.keep(
        duplicates.groupBy("root").agg(F.min("own").alias("leader"))
    )
    canonical_by_fingerprint = scratch.keep(
        lookup_join(duplicates, canonical_by_root, ["root"]).select(
            "fingerprint", "leader"
        )
    )
    scratch.discard(distinct_fingerprints, duplicates, canonical_by_root)
    return lookup_join(
        doc_fingerprints, canonical_by_fingerprint, ["fingerprint"], "left"
    ).withColumn("leader", F.coalesce("leader", "identity"))
