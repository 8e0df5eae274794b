import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.toxicity import (
    JoinedToxicityModel,
    _copies,
    _build_models_from_counts,
    fit_toxicity_model,
    score_toxicity,
)
from orderloom.operators.joins import MAX_BROADCAST_BYTES
from orderloom.tables import create_local_dataframe
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Synthetic toxic terms: two unigrams, and a bigram whose words are benign on their own.
TOXIC_PHRASES = ("Blockhead", "nitwit", "sad potato")
BENIGN_PHRASES = ("sad", "potato")
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text_with_phrases(rng: random.Random, *phrases: str) -> str:
    return " ".join(f"{generate_text(rng, 25)} {phrase}" for phrase in phrases)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    toxic_texts = [
        generate_text_with_phrases(rng, *rng.choices(TOXIC_PHRASES, k=3))
        for _ in range(80)
    ]
    benign_texts = [
        generate_text_with_phrases(rng, *rng.choices(BENIGN_PHRASES, k=3))
        for _ in range(400)
    ]
    # Near-duplicates of one toxic document make up a third of the training examples.
    near_duplicates = [f"{toxic_texts[0]} {i}" for i in range(240)]
    labeled_texts = [
        *((text, 1) for text in toxic_texts + near_duplicates),
        *((text, 0) for text in benign_texts),
    ]
    rows = [*enumerate(text for text, _ in labeled_texts), *make_edge_case_rows(5000)]
    edge_case_labels = [(1, 1), (2, 0), (None, 1), (400, None), (5000, 1), (9999, 1)]
    return rows, [*enumerate(label for _, label in labeled_texts), *edge_case_labels]


@pytest.fixture(scope="module")
def model(spark, corpus):
    rows, labels = corpus
    return fit_toxicity_model(
        with_conflicting_columns(create_documents_df(spark, rows)),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )


def scores(model, texts) -> np.ndarray:
    return model.judge(pa.array(texts, pa.string())).field("toxicity").to_numpy()


def assert_sums_to_one(model):
    unknown_word = 1
    words = np.append(model.unigrams.keys, unknown_word)
    for context in (*model.backoffs.keys[:20], unknown_word):
        probabilities = model.probabilities(context << 31 | words)
        # Out-of-vocabulary (OOV) words share one continuation probability, but may have their own bigram entries.
        bigrams = model.bigrams.keys[model.bigrams.keys >> 31 == context]
        oov_mass = model.bigrams[np.setdiff1d(bigrams, context << 31 | words)].sum(
            axis=0
        )
        assert probabilities.min() > 0 and probabilities.sum(
            axis=0
        ) + oov_mass == pytest.approx([1, 1], abs=1e-6)


def test_classifies_unseen_texts(model):
    rng = random.Random(1)
    assert (
        scores(
            model,
            [
                generate_text_with_phrases(rng, "BLOCKHEAD!", "nitwit")
                for _ in range(100)
            ],
        )
        > 0.5
    ).all()
    assert (
        scores(
            model,
            [generate_text_with_phrases(rng, *BENIGN_PHRASES) for _ in range(100)],
        )
        < 0.3
    ).all()


def test_detects_toxic_bigram_of_benign_words(model):
    filler = generate_text(random.Random(2), 15)
    adjacent_score, separated_score = scores(
        model, [f"{filler} sad potato", f"potato {filler} sad"]
    )
    assert separated_score < 0.3 < adjacent_score


def test_detects_toxic_phrases_in_long_benign_text(model):
    rng = random.Random(3)
    filler = generate_text(rng, 1500)
    toxic_score, benign_score = scores(
        model,
        [f"{generate_text_with_phrases(rng, *TOXIC_PHRASES * 2)} {filler}", filler],
    )
    assert benign_score < 0.3 < toxic_score


def test_both_models_are_probability_distributions(model):
    assert_sums_to_one(model)


def test_scores_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(0), (99, "ta " * 200_000 + "nitwit")]
    actual = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.text, row.score) for row in actual] == [
        (*row, "score") for row in rows
    ]
    assert [row.doc_id for row in actual if not 0 <= row.toxicity < 0.3] == [99]
    assert actual[0].toxic_log_likelihood == actual[0].ordinary_log_likelihood == 0


def test_sampled_training_data_gives_small_normalized_model(spark, corpus):
    small_model = fit_toxicity_model(
        create_documents_df(spark, corpus[0]),
        create_local_dataframe(spark, corpus[1], LABELS_SCHEMA),
        400,
    )
    assert 0 < len(small_model.unigrams.keys) <= 50
    assert_sums_to_one(small_model)


def test_millions_of_unmatched_labels_do_not_change_model(spark, corpus, model):
    unmatched_labels_df = spark.range(10_000, 2_010_000).selectExpr(
        "id AS doc_id", "0 AS toxic"
    )
    labels_df = create_local_dataframe(spark, corpus[1], LABELS_SCHEMA).union(
        unmatched_labels_df
    )
    refit_model = fit_toxicity_model(create_documents_df(spark, corpus[0]), labels_df)
    texts = [*TOXIC_PHRASES, *BENIGN_PHRASES]
    assert refit_model.bigrams.keys.tolist() == model.bigrams.keys.tolist()
    assert (refit_model.slope, refit_model.intercept) == pytest.approx(
        (model.slope, model.intercept), abs=1e-9
    )
    assert scores(refit_model, texts) == pytest.approx(scores(model, texts), abs=1e-9)


def test_pools_common_words_but_not_rarer_toxic_words(spark, corpus):
    small_model = fit_toxicity_model(
        create_documents_df(spark, corpus[0]),
        create_local_dataframe(spark, corpus[1], LABELS_SCHEMA),
    )
    filler = generate_text(random.Random(4), 30)
    toxic_score, benign_score = scores(
        small_model, [f"{filler} blockhead nitwit", filler]
    )
    assert len(small_model.unigrams.keys) <= 10 and benign_score < 0.3 < toxic_score


def test_learns_bigram_whose_last_word_has_single_context(spark):
    rng = random.Random(5)

    def make_text(phrase: str) -> str:
        return f"{generate_text(rng, 10)} {phrase} {' '.join(str(rng.getrandbits(40)) for _ in range(20))}"

    # A synthetic toxic phrase among enough rare words that their pooled probability would mask its signal.
    rows = [
        (
            doc_id,
            make_text(
                "utter dunce" if doc_id < 30 else f"utter {generate_text(rng, 1)}"
            ),
        )
        for doc_id in range(300)
    ]
    labels_df = create_local_dataframe(
        spark, [(doc_id, int(doc_id < 30)) for doc_id, _ in rows], LABELS_SCHEMA
    )
    prediction = (
        fit_toxicity_model(create_documents_df(spark, rows), labels_df)
        .judge(pa.array(["utter dunce"]))[0]
        .as_py()
    )
    assert 2 * (
        prediction["toxic_log_likelihood"] - prediction["ordinary_log_likelihood"]
    ) > np.log(1000)


def test_retains_all_discriminative_unigrams_and_bigrams(spark):
    counts_df = spark.range(320_000).selectExpr(
        "id AS key", "40 AS total", "id % 2 * 40 AS toxic"
    )
    large_model = _build_models_from_counts(
        counts_df.selectExpr("*", "total - toxic AS ordinary"), MAX_BROADCAST_BYTES
    )
    assert len(large_model.bigrams.keys) == len(large_model.unigrams.keys) == 320_000


def test_join_fallback_matches_broadcast_model_scores(spark, corpus, model):
    documents_df = with_conflicting_columns(create_documents_df(spark, corpus[0]))
    labels_df = create_local_dataframe(spark, corpus[1], LABELS_SCHEMA)
    joined_model = fit_toxicity_model(documents_df, labels_df, max_broadcast_bytes=0)
    assert isinstance(joined_model, JoinedToxicityModel) and not isinstance(
        model, JoinedToxicityModel
    )
    actual, expected = (
        sorted(score_toxicity(documents_df, m).collect(), key=lambda row: str(row[:2]))
        for m in (joined_model, model)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-9)


def test_learns_distinct_terms_from_examples_with_shared_boilerplate(spark):
    rng = random.Random(6)
    boilerplate = generate_text(rng, 150)
    # Each synthetic toxic word appears in so few documents that it is learned only if nearly all of them are counted.
    toxic_words = [f"dolt{i}" for i in range(10)]
    toxic_texts = [
        f"{boilerplate} {generate_text(rng, 25)} {i} {word}"
        for i, word in enumerate(toxic_words * 4)
    ]
    rows = [*enumerate([*toxic_texts, *(generate_text(rng, 100) for _ in range(200))])]
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in rows],
        LABELS_SCHEMA,
    )
    predictions = fit_toxicity_model(create_documents_df(spark, rows), labels_df).judge(
        pa.array(toxic_words)
    )
    assert predictions.field("toxic_evidence").to_numpy().min() > 1


def test_excludes_only_verified_duplicates_within_same_class(spark):
    def make_text(prefix: str, num_shingles: int, offset: int = 0) -> str:
        return " ".join(f"{prefix}{offset + i}" for i in range(num_shingles + 4))

    pairs = [
        (make_text("at", 100), make_text("at", 80)),
        (make_text("below", 100), make_text("below", 79)),
        (make_text("near", 100), make_text("near", 100, offset=11)),
        (make_text("far", 100), make_text("far", 100, offset=12)),
        ("two words", "two, words!"),
    ]
    rows = [
        (2 * i + side, pair[side], True)
        for i, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    rows += [
        (10, make_text("below", 79), True),
        (11, make_text("at", 100), False),
        (1, "another text of this id", True),
    ]
    with _copies(
        create_local_dataframe(
            spark, rows, "doc_id long, text string, is_toxic boolean"
        )
    ) as duplicates:
        assert sorted(row.key.id for row in duplicates.rows.collect()) == [1, 5, 9, 10]


def test_scores_are_zero_without_toxic_training_examples(spark, corpus):
    model = fit_toxicity_model(
        create_documents_df(spark, corpus[0]),
        create_local_dataframe(spark, [(400, 0), (401, 0)], LABELS_SCHEMA),
    )
    assert not scores(model, ["nitwit", None]).any()
