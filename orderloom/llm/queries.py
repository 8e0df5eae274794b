"""Queries that run each operator on a full table in a corpus directory, returning digests instead of long texts.

The directory contains ``<table>.parquet`` for ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, lower, lpad, sha2

from orderloom.llm.decontamination import mark_contamination
from orderloom.llm.embeddings import cluster_embeddings
from orderloom.llm.license_templates import LICENSE_PHRASES
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.packing import pack_documents
from orderloom.llm.quality import fit_quality_model, quality_score
from orderloom.llm.sharding import shard_table
from orderloom.llm.simhash import cluster_by_simhash
from orderloom.llm.substrings import mark_duplicate_substrings
from orderloom.llm.toxicity import fit_toxicity_model, score_toxicity
from orderloom.llm.words import split_on_whitespace

# Predicates that select the held-out evaluation set for each classifier.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 24

# Per-record overhead in a shard, excluding the text.
_RECORD_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids labelled as high quality, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(
        f"quality = 1 AND NOT ({QUALITY_HELD_OUT})"
    )


def pack_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and checksum each chunk's token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_json = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).read_text("utf-8")
    return pack_documents(
        documents, tokenizer_json, EOS_TOKEN_ID, by_word=True
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the positive labels and the unlabelled corpus."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_trusted_ids(spark, data_dir))
    return _predict_labels(
        documents, quality_score(spark, model), QUALITY_HELD_OUT, QUALITY_THRESHOLD
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document names or quotes, and the positions of the three base phrases."""

    def labels_expr(matches_col: str) -> str:
        return f"array_join(array_sort(array_distinct({matches_col}.label)), ',')"

    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.withColumn(
        "base",
        F.filter("licenses", lambda match: match.template < len(LICENSE_PHRASES)),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        f"{labels_expr('base')} AS base_labels",
        f"{labels_expr('licenses')} AS labels",
        "coalesce(array_max(licenses.coverage), 0D) AS score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with language models trained on the labelled toxic and non-toxic documents."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents,
        read_table(spark, data_dir, "labels").filter(f"NOT ({TOXICITY_HELD_OUT})"),
    )
    return _predict_labels(
        score_toxicity(documents, model),
        col("toxicity"),
        TOXICITY_HELD_OUT,
        TOXICITY_THRESHOLD,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return removed word counts and a digest of what remains."""
    kept_digest = sha2(
        array_join(split_on_whitespace(col("repeats.kept_text")), " "), 256
    ).alias("kept_sha256")
    marked = mark_duplicate_substrings(read_table(spark, data_dir, "documents"))
    return marked.select("doc_id", "repeats.n_words", "repeats.n_removed", kept_digest)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity 0.98, its cluster, and whether it is retained."""
    clusters = cluster_embeddings(read_table(spark, data_dir, "embeddings"))
    return clusters.withColumn("kept", expr("vec_id <=> component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within the 4,096-token training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 24 shards of equal row counts."""
    return shard_table(spark, f"{data_dir}/documents.parquet", NUM_SHARDS).selectExpr(
        "doc_id",
        f"bigint(octet_length(coalesce(text, ''))) + {_RECORD_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _predict_labels(
    documents: DataFrame, score: Column, held_out_expr: str, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", expr(held_out_expr).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
