"""Write web pages as WARC archives, and read archives back with their segmented records reassembled.

Null html is written as an empty payload, and a null id or url is omitted from the record. Long pages are split into
segments. Every row gets its own record: if rows with the same payload tie for the smallest id, one becomes the
response and the others become revisits. Null ids sort last, other columns are ignored, and an empty table produces a
folder that reads back as zero records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barloom.llm.frames import id_or_max, utf8_bytes, expand_struct
from barloom.llm.scratch import ScratchSpace, releasing_shuffles
from barloom.llm.warc_format import (
    BLANK_LINE,
    decode_message,
    encode_response,
    encode_segments,
    parse_records,
    record_id,
)
from barloom.operators.skew import lookup_join
from barloom.sources.folders import list_folder, rename

# The standard WARC profile for a revisit that has the same payload as the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = "fields map<string, string>, block binary"
_ARROW_RECORD_SCHEMA = pa.schema(
    {"fields": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
)
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Attributes:
        min_revisit_bytes: Smaller payloads are not deduplicated, since a revisit record would save no space.
        segment_bytes: Maximum size of a record block; at most 8 MiB.
        chunk_bytes: Maximum size of an HTTP body chunk.
    """

    min_revisit_bytes: int = 100
    segment_bytes: int = 8192
    chunk_bytes: int = 2048


def write_archives(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new folder of ``.warc.gz`` files, compressed per record.

    Payloads are deduplicated: the page with the smallest id is written as a response and the others as revisits.
    """
    if settings.segment_bytes > 8 << 20:
        raise ValueError("segment_bytes must be at most 8 MiB.")
    spark = pages.sparkSession
    scratch = ScratchSpace(pages.sparkSession, "warc")
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    page_id = F.col("page_id").cast("long").alias("page_id")
    digest = F.sha2(utf8_bytes("html"), 256).alias("digest")
    payloads = pages.select(
        page_id, F.col("url").alias("url"), utf8_bytes("html").alias("payload"), digest
    )

    large_payloads = payloads.filter(
        F.octet_length("payload") >= settings.min_revisit_bytes
    )
    digest_counts = large_payloads.groupBy("digest").agg(
        F.min(id_or_max("page_id")).alias("first"), F.count("*").alias("count")
    )
    duplicate_digests = scratch.keep(digest_counts.filter("count > 1").drop("count"))
    ranked = lookup_join(payloads, duplicate_digests, ["digest"], "left").withColumn(
        "turn", F.lit(0)
    )
    if not duplicate_digests.isEmpty():
        # Shuffle only the rows that could become the response record for a duplicated payload.
        has_min_id = id_or_max("page_id").eqNullSafe(F.col("first"))
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy("url"))
        ranked = ranked.filter(~has_min_id).union(
            ranked.filter(has_min_id).withColumn("turn", row_number)
        )
    stored_payload = F.when(
        F.col("first").isNull() | (F.col("turn") == 1), F.col("payload")
    )
    output_pages = ranked.withColumns(
        {"payload": stored_payload, "row": F.monotonically_increasing_id()}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                record
                for page in batch.to_pylist()
                for record in _encode_page_records(page, folder, date, settings)
            )
            yield pa.record_batch(
                [
                    pa.array(
                        (zlib.compress(r, 1, 31)[:-1] for r in records), pa.binary()
                    )
                ],
                ["member"],
            )

    # Spark appends a separator to every row. A gzip member under 16 MiB always ends in a zero byte, so that byte is
    # stripped above and restored by the separator.
    gzip_members = output_pages.mapInArrow(encode, "member binary").select(
        F.col("member").cast("string")
    )
    with releasing_shuffles(spark):
        gzip_members.write.text(folder, compression="none", lineSep="\0")
    scratch.discard(duplicate_digests)
    for part_file in list_folder(spark, folder):
        if part_file.endswith(".txt"):
            rename(spark, part_file, part_file.removesuffix(".txt") + ".warc.gz")


def _encode_page_records(
    page: dict, folder: str, date: str, settings: ArchiveSettings
) -> Iterator[bytes]:
    original_id = record_id(f"{folder} {page['digest']}")
    is_revisit = page["payload"] is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            original_id if page["turn"] == 1 else record_id(f"{folder} {page['row']}")
        ),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": original_id if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_segments(
        fields,
        encode_response(page["payload"], settings.chunk_bytes),
        settings.segment_bytes,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to``, all ``fields`` by lower-case
    name, ``n_segments``, the HTTP ``status`` and ``content_type``, and the ``payload`` without transfer encoding.

    Segments may be in any file, out of order or duplicated; only segments are shuffled. A corrupt record has a null
    payload and a ``problem`` of ``truncated``, ``missing_segment``, ``length_mismatch`` or ``bad_chunks``.
    """
    chunks = _read_file_chunks(spark, folder)
    is_truncated = ~F.octet_length("block").eqNullSafe(_field_as_long("content-length"))
    unsegmented = chunks.mapInArrow(
        lambda batches: _parse_batches(batches, segments=False), _RECORD_SCHEMA
    )
    unsegmented = unsegmented.withColumns(
        {"n_segments": F.lit(1), "problem": F.when(is_truncated, "truncated")}
    )
    records = unsegmented.unionByName(
        _reassemble_segments(
            chunks.mapInArrow(
                lambda batches: _parse_batches(batches, True), _RECORD_SCHEMA
            )
        )
    )

    @F.arrow_udf("status int, content_type string, payload binary")
    def decode(blocks: pa.Array, content_types: pa.Array) -> pa.Array:
        rows = [
            (
                decode_message(block)
                if block is not None and content_type.startswith("application/http")
                else (None, content_type, block)
            )
            for block, content_type in zip(
                blocks.to_pylist(), content_types.fill_null("").to_pylist(), strict=True
            )
        ]
        return pa.array(
            rows,
            pa.struct(
                {
                    "status": pa.int32(),
                    "content_type": pa.string(),
                    "payload": pa.binary(),
                }
            ),
        )

    fields = F.col("fields")
    is_revisit = F.col("fields")["warc-type"].eqNullSafe("revisit")
    decoded = expand_struct(
        records,
        decode(F.when(F.isnull("problem"), F.col("block")), fields["content-type"]),
    )
    return decoded.select(
        fields["warc-record-id"].alias("record_id"),
        fields["warc-type"].alias("record_type"),
        _field_as_long("page-id").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-refers-to"].alias("refers_to"),
        "fields",
        "n_segments",
        "status",
        "content_type",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.coalesce(
            "problem", F.when(~is_revisit & F.isnull("payload"), "bad_chunks")
        ).alias("problem"),
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str], row_bytes: int = 512
) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record a revisit refers to, or null if there is none.

    ``row_bytes`` is an upper estimate of those columns' size, used to decide whether the originals can be broadcast.
    """
    scratch = ScratchSpace(records.sparkSession, "revisits")
    materialised = scratch.keep(records.drop("original"))
    revisits = materialised.filter(F.col("refers_to").isNotNull())
    targets = materialised.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    referenced = targets.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    originals = scratch.keep(referenced.dropDuplicates(["refers_to"]))
    resolved = lookup_join(revisits, originals, ["refers_to"], "left", row_bytes)
    return materialised.filter(F.isnull("refers_to")).unionByName(
        resolved, allowMissingColumns=True
    )


def _field_as_long(field: str) -> Column:
    return F.col("fields")[field].try_cast("long")


def _read_file_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path`` and ``chunk`` rows. One task reads each file in order, with blank lines delimiting the chunks.

    Compressed archives, the common case, are streamed. An uncompressed archive is read as a single chunk, since Spark
    would otherwise split it across tasks.
    """
    path = F.col("_metadata.file_path").alias("path")
    compressed = spark.read.text(
        folder, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc"
    ).select(path, "content")
    return compressed.select(path, F.col("value").cast("binary").alias("chunk")).union(
        uncompressed
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], segments: bool
) -> Iterator[pa.RecordBatch]:
    """Parse file chunks, yielding only segment records if ``segments`` is true and only unsegmented ones otherwise."""
    chunks = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    buffer, buffered_bytes = [], 0
    for _, file_rows in groupby(chunks, itemgetter(0)):
        for fields, block in parse_records(
            BLANK_LINE + chunk for _, chunk in file_rows
        ):
            if ("warc-segment-number" in fields) == segments:
                buffer.append({"fields": fields, "block": block})
                buffered_bytes += len(block) + 1024
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _ARROW_RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _ARROW_RECORD_SCHEMA)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin id, concatenate them in order, and validate them against the declared total length."""

    @F.arrow_udf("binary")
    def concat_blocks(blocks: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, blocks.to_pylist()), pa.binary())

    segment_number = _field_as_long("warc-segment-number")
    origin_id = F.coalesce(
        F.col("fields")["warc-segment-origin-id"], F.col("fields")["warc-record-id"]
    )
    grouped = segments.groupBy(origin_id).agg(
        F.min_by("fields", segment_number).alias("fields"),
        F.array_distinct(
            F.sort_array(
                F.collect_set(F.struct(segment_number.alias("number"), "block"))
            )
        ).alias("parts"),
        F.max(_field_as_long("warc-segment-total-length")).alias("total"),
    )
    is_complete = F.col("total").isNotNull() & (
        F.col("parts.number") == F.sequence(F.lit(1), F.size("parts"))
    )
    problem = F.when(~is_complete, "missing_segment").when(
        F.octet_length("block") != F.col("total"), "length_mismatch"
    )
    return grouped.withColumn("block", concat_blocks("parts.block")).select(
        "fields", "block", F.size("parts").alias("n_segments"), problem.alias("problem")
    )
