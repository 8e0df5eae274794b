import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from orderloom.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows

GOOD = 200
JUNK, COPY, NEAR_COPY, QUOTING, PATCHWORK, LEAK = range(GOOD, GOOD + 6)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Build a synthetic corpus of clean documents plus one injected case for each filtering rule in the pipeline."""
    rng = random.Random(0)
    clean_texts = [generate_text(rng, rng.randint(100, 900)) for _ in range(GOOD)]
    benchmark_text = generate_text(rng, 20)
    injected_texts = [
        clean_texts[0].upper().replace(" ", "!! "),
        clean_texts[1],
        clean_texts[2].replace(" ", "\n", 1),
        f"{generate_text(rng, 200)} Quote: {' '.join(clean_texts[3].split()[:60])}",
        f"{clean_texts[4]} {clean_texts[5]}",
        f"{generate_text(rng, 200)} {benchmark_text}",
    ]
    low_quality_rows = [
        (500 + i, generate_text(rng, 100).upper().replace(" ", "!! "))
        for i in range(40)
    ]
    rows = [
        *enumerate(clean_texts + injected_texts),
        (6, clean_texts[6]),
        *low_quality_rows,
        *make_edge_case_rows(1000),
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(GOOD)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return rows, write_corpus(
        spark,
        corpus_dir,
        documents=rows,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    rows, corpus_dir = corpus
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        )
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
        stage_outputs.append(docs_df.collect())
    return stage_outputs


def test_each_stage_removes_only_expected_content(corpus, outputs):
    ids_by_stage = [
        sorted(
            row.doc_id for row in rows if row.doc_id is not None and row.doc_id < 1000
        )
        for rows in outputs[:4]
    ]
    clean_ids = list(range(GOOD))
    assert ids_by_stage[0] == sorted(
        [*clean_ids, 6, COPY, NEAR_COPY, QUOTING, PATCHWORK, LEAK]
    )
    assert ids_by_stage[1:] == [
        [*clean_ids, QUOTING, PATCHWORK, LEAK],
        [*clean_ids, QUOTING, LEAK],
        [*clean_ids, QUOTING],
    ]

    expected_texts = dict(corpus[0])
    expected_texts[QUOTING] = expected_texts[QUOTING].partition("Quote:")[0] + "Quote:"
    for row in outputs[3]:
        assert row[3:] == CONFLICTING_COLUMNS
        assert row.doc_id is None or (row.text, row.n_chars or 0) == (
            expected_texts[row.doc_id],
            len(row.text or ""),
        )
    assert {row.doc_id for row in outputs[4]} == {row.doc_id for row in outputs[3]}


def test_end_to_end_run_matches_final_stage_output(spark, corpus, outputs):
    chunks = corpus_pipeline.run(spark, corpus[1]).collect()
    assert_same_rows((row[:5] for row in chunks), (row[:5] for row in outputs[4]))


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
