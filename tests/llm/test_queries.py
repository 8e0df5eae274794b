"""Test every query against plain Python references or held-out labels.

The queries run on the sample corpus with edge-case rows added, and on empty tables.
"""

import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.plain_sql import load_statements
from tests.llm import brute_force
from tests.llm.support import (
    alphanumeric,
    make_edge_case_rows,
    read_sample_rows,
    spaced,
    write_corpus,
)
from tests.support import assert_same_rows, run_sql, get_sample_dir

QUERIES = (
    queries.quality_scores,
    queries.license_report,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.near_duplicate_texts,
    queries.benchmark_overlap,
    queries.near_duplicate_vectors,
    queries.packed_sequences,
    queries.shuffled_shards,
)


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def is_held_out(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def run_queries(spark, folder: str, selected_queries=QUERIES) -> dict:
    with ThreadPoolExecutor(3) as pool:
        return dict(
            zip(
                selected_queries,
                pool.map(
                    lambda query: query(spark, folder).collect(), selected_queries
                ),
                strict=True,
            )
        )


@pytest.fixture(scope="module")
def tables():
    license_notices = "CC-BY-NC-SA, cc by cc by nc; under\nthe MIT-License, not under the MIT licenses. All rights reserved"
    vectors = read_sample_rows("embeddings", "embedding", "label")
    return {
        "documents": [
            *read_sample_rows("documents", "doc_id", "text"),
            *make_edge_case_rows(1000),
            (2000, license_notices),
        ],
        "labels": [
            *read_sample_rows("labels", "doc_id", "quality", "toxic"),
            (None, 1, 1),
            (3, None, None),
        ],
        "benchmark": read_sample_rows("benchmark", "item_id", "text"),
        "embeddings": [
            (vec_id, *row) for vec_id, row in enumerate(vectors + vectors[400:])
        ],
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tables):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), **tables)


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_queries(spark, folder)


@pytest.mark.parametrize(
    "name", ["repeated_passages", "benchmark_overlap", "near_duplicate_vectors"]
)
def test_results_match_reference_sql(folder, results, name):
    assert_same_rows(
        results[getattr(queries, name)],
        run_sql(load_statements()[name], folder).fetchall(),
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    assert not any(run_queries(spark, write_corpus(spark, tmp_path)).values())


def test_classifiers_meet_min_recall_on_held_out_labels(spark):
    classifier_results = run_queries(
        spark,
        get_sample_dir("sf0.1"),
        (queries.quality_scores, queries.toxicity_scores),
    )
    for rows, label_col, min_positive_recall in zip(
        classifier_results.values(), ("quality", "toxic"), (0.98, 0.85), strict=True
    ):
        true_labels = dict(
            read_sample_rows("labels", "doc_id", label_col, scale="sf0.1")
        )
        for label, min_recall in ((0, 0.98), (1, min_positive_recall)):
            predictions = [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
            assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, tmp_path, tables, results):
    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id, 3, 1), toxic ^ is_held_out(doc_id, 4, 2))
        for doc_id, quality, toxic in tables["labels"][:-2]
    ]
    params_by_query = {
        queries.quality_scores: (3, 1, 0.5),
        queries.toxicity_scores: (4, 2, 0.3),
    }
    flipped_dir = write_corpus(spark, tmp_path, **tables | {"labels": flipped_labels})
    for query, rows in run_queries(spark, flipped_dir, tuple(params_by_query)).items():
        *fold_args, threshold = params_by_query[query]
        assert_same_rows(rows, results[query])
        assert_same_rows(
            (row[:2] for row in rows),
            [(id_, is_held_out(id_, *fold_args)) for id_, _ in tables["documents"]],
        )
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
            for row in rows
        )


def test_license_report(tables, results):
    label_by_phrase = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    expected = []
    for doc_id, text in tables["documents"]:
        words = alphanumeric(text)
        ngrams = {
            (pos, " ".join(words[pos : pos + size]))
            for pos in range(len(words))
            for size in (3, 4)
        }
        positions = [pos for pos, ngram in ngrams if ngram in label_by_phrase]
        labels = ",".join(
            sorted(
                {
                    label_by_phrase[ngram]
                    for _, ngram in ngrams
                    if ngram in label_by_phrase
                }
            )
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                min(positions, default=None),
                max(positions, default=None),
                labels,
            )
        )
    rows = results[queries.license_report]
    assert_same_rows((row[:6] for row in rows), expected)
    assert [row[-2:] for row in rows if row.doc_id == 2000] == [
        ("all-rights-reserved,cc-by-nc,mit", 1)
    ]
    assert all(bool(row.labels) == (row.score > 0) for row in rows)


def test_repeated_passages(tables, results):
    deduplicated_docs = brute_force.deduplicate_passages(tables["documents"], 50)
    expected = [
        (
            doc_id,
            len(spaced(text)),
            len(spaced(text)) - len(words),
            sha256_hex(" ".join(words)),
        )
        for (doc_id, text), words in zip(
            tables["documents"], deduplicated_docs, strict=True
        )
    ]
    assert_same_rows(results[queries.repeated_passages], expected)


def test_near_duplicate_texts(tables, results):
    doc_ids, texts = zip(*tables["documents"], strict=True)
    fingerprints = list(map(brute_force.simhash, texts))
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        brute_force.cluster_by_hamming_distance(doc_ids, fingerprints, 4),
        strict=True,
    )
    assert_same_rows(results[queries.near_duplicate_texts], expected)


def test_benchmark_overlap(tables, results):
    overlaps = brute_force.find_ngram_overlaps(
        [text for _, text in tables["documents"]], tables["benchmark"], 10
    )
    expected = [
        (
            doc_id,
            len(alphanumeric(text)),
            len(hit_positions),
            len(item_ids),
            sha256_hex(",".join(sorted(map(str, item_ids)))),
            bool(hit_positions),
        )
        for (doc_id, text), (hit_positions, item_ids) in zip(
            tables["documents"], overlaps, strict=True
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(results[queries.benchmark_overlap], expected)


def test_near_duplicate_vectors(tables, results):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force.cluster_by_cosine_similarity(tables["embeddings"], 0.98)
    ]
    assert_same_rows(results[queries.near_duplicate_vectors], expected)


def test_packed_sequences(tables, results):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = []
    for doc_id, text in tables["documents"]:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(token_ids), 4096):
            chunk = token_ids[start : start + 4096]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    rows = results[queries.packed_sequences]
    sequence_lengths = {}
    assert_same_rows((row[:5] for row in rows), expected)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert (
        max(sequence_lengths.values()) <= 4096
        and np.mean(list(sequence_lengths.values())) > 0.97 * 4096
    )


def test_shuffled_shards(tables, results):
    rows = results[queries.shuffled_shards]
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in tables["documents"]
    ]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_docs
    ]
    assert_same_rows(((*row[:4], row.grown_shard) for row in rows), expected)
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(range(len(rows)))
