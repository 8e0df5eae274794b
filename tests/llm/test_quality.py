import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.positive_unlabelled import (
    L2_PENALTY,
    estimate_prior,
    minimise_risk,
    fit_ranking_weights,
)
from orderloom.llm.quality import fit_quality_model, filter_by_quality, quality_score
from orderloom.llm.text_statistics import STATISTICS, compute_text_statistics
from orderloom.tables import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def generate_corrupted_text(rng: random.Random) -> str:
    """Generate synthetic text and apply one of four corruptions at random."""
    words = generate_text(rng, rng.randint(40, 200)).split()
    corrupt_word = rng.choice(
        [
            lambda w: f"{w.upper()}!!",
            lambda w: f"{w}###",
            lambda w: f"{w} |",
            lambda w: words[0],
        ]
    )
    return " ".join(map(corrupt_word, words))


def make_positive_unlabeled_data(
    prior: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < prior
    positives = rng.normal(2, 1, (2000, 2))
    unlabeled = rng.normal(np.where(is_positive, 2, -2)[:, None], 1, (6000, 2))
    return (
        *(
            np.column_stack([features, np.ones(len(features))])
            for features in (positives, unlabeled)
        ),
        is_positive,
    )


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.9])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    positives, unlabeled, is_positive = make_positive_unlabeled_data(prior)

    def aggregate(func):
        return func(positives, unlabeled)

    estimated_prior = estimate_prior(
        aggregate, fit_ranking_weights(aggregate, np.zeros(3))
    )
    assert estimated_prior == pytest.approx(prior, abs=0.02)
    assert (
        np.mean(
            (unlabeled @ minimise_risk(aggregate, estimated_prior, np.zeros(3)) > 0)
            == is_positive
        )
        > 0.98
    )


@pytest.mark.parametrize("assumed_prior", [0.3, 0.7])
def test_weights_minimize_non_negative_risk(assumed_prior):
    positives, unlabeled, _ = make_positive_unlabeled_data(0.5)

    def compute_risk(weights):
        loss_as_positive, loss_as_negative, unlabeled_loss = (
            np.logaddexp(0, x @ weights).mean()
            for x in (-positives, positives, unlabeled)
        )
        clipped_negative_risk = max(
            0, unlabeled_loss - assumed_prior * loss_as_negative
        )
        return (
            assumed_prior * loss_as_positive
            + clipped_negative_risk
            + L2_PENALTY * weights @ weights / 2
        )

    best_weights = minimise_risk(
        lambda func: func(positives, unlabeled), assumed_prior, np.zeros(3)
    )
    assert (
        compute_risk(best_weights)
        <= min(
            compute_risk(best_weights + noise)
            for noise in np.random.default_rng(1).normal(0, 0.1, (300, 3))
        )
        + 1e-4
    )


def test_text_statistics_match_hand_computed_values():
    text_stats, empty_stats, null_stats = (
        dict(zip(STATISTICS, row))
        for row in compute_text_statistics(pa.array(["GO go go | 12.", "", None]))
    )
    expected_ratios = {
        "upper_case": 2 / 14,
        "markup": 1 / 14,
        "bare_symbols": 1 / 5,
        "echoed_words": 1 / 5,
        "short_words": 1,
    }
    assert {name: text_stats[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )
    assert set(empty_stats.values()) == set(null_stats.values()) == {0}


def test_drops_low_quality_documents_and_scores_edge_cases(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, rng.randint(40, 400)) for _ in range(300)]
    rows = [
        *enumerate([*clean_texts, *(generate_corrupted_text(rng) for _ in range(100))]),
        *make_edge_case_rows(1000),
    ]
    corpus_df = with_conflicting_columns(create_documents_df(spark, rows))
    trusted_df = create_local_dataframe(
        spark, [(doc_id,) for doc_id in [*range(120), 5, 5, None, 9999]], "doc_id int"
    )
    model = fit_quality_model(corpus_df, trusted_df, warm_start_rows=100)
    assert model.prior == pytest.approx(300 / len(rows), abs=0.04)

    retained_rows = filter_by_quality(corpus_df, model).collect()
    assert all(row[2:] == CONFLICTING_COLUMNS for row in retained_rows)
    assert len({row.doc_id for row in retained_rows} & set(range(300))) >= 295
    assert not {row.doc_id for row in retained_rows} & set(range(300, 400))

    scored_rows = corpus_df.select("text", quality_score(spark, model)).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        len(set(scored_rows)) == len(dict(scored_rows))
        and dict(scored_rows)[None] == dict(scored_rows)[""]
    )
    # The noise follows a clean prefix, so it is only detected if the full text is scored.
    assert model.scores(pa.array([clean_texts[0] + " ###" * 100_000]))[0].as_py() < 0.5


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    corpus_df = create_documents_df(spark, make_edge_case_rows(0))
    assert (
        filter_by_quality(
            corpus_df, fit_quality_model(corpus_df, corpus_df.limit(0))
        ).count()
        == corpus_df.count()
    )
