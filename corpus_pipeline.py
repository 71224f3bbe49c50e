"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns.
The quality rules filter out null and empty texts; see each operator's module for how it handles null ids,
duplicate rows and long texts. An empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.decontamination import drop_contaminated
from barloom.llm.frames import unique_column_name
from barloom.llm.packing import pack_documents
from barloom.llm.quality import filter_by_quality
from barloom.llm.scratch import ScratchSpace
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.substrings import remove_repeats
from barloom.llm.tables import limit_arrow_batch_size, repartition_if_small, read_table
from barloom.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers within their language and source."""
    return filter_by_quality(repartition_if_small(docs))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, update ``n_chars`` and drop documents left empty."""
    limit_arrow_batch_size(spark)
    original_bytes_col = unique_column_name(docs, "_bytes_before")
    deduped_df = remove_repeats(
        docs.withColumn(original_bytes_col, F.octet_length("text"))
    )
    is_unchanged = F.octet_length("text").eqNullSafe(F.col(original_bytes_col))
    deduped_df = deduped_df.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    )
    return deduped_df.filter(is_unchanged | (F.col("text") != "")).drop(
        original_bytes_col
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared folder."""
    scratch = ScratchSpace(spark, "corpus")
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            scratch.discard(previous_df)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a text corpus."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
