"""Predefined queries that each run one operator, with default settings, on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.chat import (
    build_prefix_trees,
    digest_conversations,
    find_oversized_conversations,
)
from barloom.llm.decontamination import find_contamination
from barloom.llm.frames import utf8_bytes
from barloom.llm.html_text import extract_text
from barloom.llm.language import train_language_filters
from barloom.llm.packing import pack_documents
from barloom.llm.quality import assess_quality
from barloom.llm.scratch import ScratchSpace
from barloom.llm.simhash import find_near_duplicate_groups
from barloom.llm.substrings import find_repeats
from barloom.llm.tables import repartition_if_small, read_table
from barloom.llm.tokens import broadcast_tokenizer
from barloom.llm.toxicity import train_toxicity_model
from barloom.llm.warc import read_archives, resolve_revisits, write_archives
from barloom.operators.skew import lookup_join
from barloom.session import new_scratch_path

TOXICITY_THRESHOLD = 0.7


def is_held_out() -> Column:
    """Return true for the holdout set: a deterministic third of the ids, whose labels are never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and spans that duplicate an earlier document, and hash the remaining bytes."""
    n_bytes = F.octet_length(utf8_bytes()).cast("long")
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on the documents outside the holdout set."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    filters = train_language_filters(documents.filter(~is_held_out()))
    return filters.identify(documents).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity.

    The model is trained on the documents outside the holdout set. Those labelled toxic are the positive examples, and
    the full training set is the unlabelled data. The class prior is the fraction of training labels that are toxic.
    """
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    train_docs = documents.filter(~is_held_out()).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    toxic_docs = lookup_join(
        train_docs,
        labels.filter("toxic = 1").select("doc_id").distinct(),
        ["doc_id"],
        "left_semi",
    )
    scratch = ScratchSpace(spark, "toxicity")
    positives = scratch.keep(toxic_docs)
    model = train_toxicity_model(
        positives, train_docs, prior=labels.agg(F.avg("toxic")).first()[0] or 0.0
    )
    scratch.discard(positives)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and count and hash the matching item ids."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return extract_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarize each record. ``refers_to`` is a page id."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        repartition_if_small(read_table(spark, data_dir, "pages")), archive_dir
    )
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_archives(spark, archive_dir).withColumns(payload_columns)
    index = records.select(
        "record_id", "record_type", "refers_to", "page_id", *payload_columns
    )
    return resolve_revisits(index, ["page_id", *payload_columns]).select(
        "page_id",
        *(F.coalesce(name, f"original.{name}").alias(name) for name in payload_columns),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Build prefix trees from conversations, then hash the turns and training text reconstructed from the trees."""
    tokenizer = broadcast_tokenizer(conversations.sparkSession)
    trees = build_prefix_trees(conversations, tokenizer)
    return digest_conversations(
        trees, tokenizer, find_oversized_conversations(conversations)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is kept, and the signals that are outliers for its group."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = assess_quality(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return verdicts.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )
