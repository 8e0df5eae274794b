"""Corpus pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes the session, the previous stage's output and the corpus directory, which also contains ``labels``
and ``benchmark``. Every stage except the last preserves its input columns. Null text is treated as empty, extra
columns pass through unchanged, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.quality import fit_quality_model, filter_by_quality
from orderloom.llm.queries import (
    QUALITY_THRESHOLD,
    pack_with_checksums,
    read_table,
    read_trusted_ids,
)
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.substrings import remove_duplicate_substrings
from orderloom.session import build_session
from orderloom.sources.scratch import ScratchTable, freeing_shuffles


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if none has a positive label."""
    return filter_by_quality(
        docs,
        fit_quality_model(docs, read_trusted_ids(spark, sf_dir)),
        QUALITY_THRESHOLD,
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, drop fully duplicated documents, and recompute ``n_chars``."""
    deduplicated = remove_duplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, returning one row per segment with its token ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            stage_output = ScratchTable(stage(spark, docs, sf_dir), name)
            if previous_output:
                previous_output.discard()
            docs, previous_output = stage_output.rows, stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="the folder with documents, labels and benchmark as <table>.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
