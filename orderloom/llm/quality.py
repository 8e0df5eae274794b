"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and the unlabelled corpus."""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from orderloom.llm.arrays import to_matrix, to_list_array, sigmoid
from orderloom.llm.frames import Batches, bounded_sample, apply_arrow_udf, map_batches
from orderloom.llm.positive_unlabelled import (
    BatchStatistic,
    estimate_prior,
    minimise_risk,
    fit_ranking_weights,
)
from orderloom.llm.text_statistics import STATISTICS, compute_text_statistics
from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import ScratchTable

WARM_START_ROWS = 20_000

_NUM_FEATURES = len(STATISTICS)
# Prevents extreme z-scores for features that have zero variance among the trusted documents.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over the positive and negative z-scores of text statistics, relative to trusted documents."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.centre) / self.spread
        one_sided = np.maximum(np.hstack([z_scores, -z_scores]), 0)
        return np.column_stack(
            [np.log1p(one_sided**2 / 4), np.full(len(statistics), 4.0)]
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                (self.inputs(compute_text_statistics(texts)) * self.weights).sum(axis=1)
            )
        )


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    warm_start_rows: int = WARM_START_ROWS,
) -> QualityModel:
    """Fit a quality model, using documents whose ``doc_id`` is in ``trusted`` as positives and all as unlabelled.

    ``prior`` is the fraction of high-quality documents and is estimated if omitted. The texts are scanned once to build
    a statistics table, and both the prior and the risk are aggregated over that whole table. Samples of at most
    ``warm_start_rows`` trusted and unlabelled rows are used only to fit the ranking for prior estimation and to
    warm-start the weights, which avoids most full passes.

    Null, duplicate and unmatched ids in ``trusted`` are ignored. With no trusted documents, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            compute_text_statistics(texts).ravel(), np.full(len(texts), _NUM_FEATURES)
        )

    statistics = apply_arrow_udf(
        documents.sparkSession, extract_features, "array<float>", "text"
    ).alias("statistics")
    doc_id = col("doc_id").cast("long")
    trusted_ids = trusted.select(doc_id, lit(True).alias("is_known")).distinct()
    examples = lookup_join(
        documents.select(doc_id, statistics), trusted_ids, "doc_id"
    ).fillna(False, "is_known")
    with ScratchTable(
        examples, "statistics", rows=count("*"), known=count_if("is_known")
    ) as table:
        model = QualityModel(
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            np.zeros(2 * _NUM_FEATURES + 1),
            0.5,
        )
        if not table.measured["known"]:
            return model
        mean, mean_square = (
            _aggregate_examples(table.rows, _positive_moments) / table.measured["known"]
        )
        model = replace(
            model,
            centre=mean.round(8),
            spread=np.sqrt(mean_square - mean**2 + _MIN_STDDEV**2).round(8),
        )

        unlabelled = bounded_sample(table.rows, table.measured["rows"], warm_start_rows)
        positives = bounded_sample(
            table.rows.filter("is_known"), table.measured["known"], warm_start_rows
        )
        sample = (
            unlabelled.withColumn("is_known", lit(False))
            .unionByName(positives)
            .toArrow()
        )
        inputs = model.inputs(
            to_matrix(sample["statistics"].combine_chunks(), _NUM_FEATURES)
        )
        is_positive = sample["is_known"].to_numpy()

        def aggregate_sample(summand: BatchStatistic) -> np.ndarray:
            return summand(inputs[is_positive], inputs[~is_positive])

        def aggregate_corpus(summand: BatchStatistic) -> np.ndarray:
            return _aggregate_examples(
                table.rows, partial(_apply_to_model_inputs, model, summand)
            )

        if prior is None:
            prior = estimate_prior(
                aggregate_corpus, fit_ranking_weights(aggregate_sample, model.weights)
            )
        weights = minimise_risk(
            aggregate_corpus,
            prior,
            minimise_risk(aggregate_sample, prior, model.weights),
        )
        # Round away floating-point differences caused by the order in which partial sums are merged.
        return replace(model, weights=weights.round(6), prior=prior)


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return the probability that the full text is high quality. Null text is scored as an empty string."""
    return apply_arrow_udf(spark, model.scores, "double", text)


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with a quality score of at least ``threshold``, unchanged."""
    return documents.filter(quality_score(documents.sparkSession, model) >= threshold)


def _aggregate_examples(examples: DataFrame, summand: BatchStatistic) -> np.ndarray:
    """Sum ``summand(trusted rows, all rows)`` over batches. Each task emits one array; Spark sums them element-wise."""
    empty = np.zeros((0, _NUM_FEATURES))
    zero = summand(empty, empty).astype(float)

    def sum_partition(batches: Batches) -> Batches:
        sums = zero.copy()
        for batch in batches:
            statistics = to_matrix(batch["statistics"], _NUM_FEATURES).astype(float)
            sums += summand(
                statistics[batch["is_known"].to_numpy(zero_copy_only=False)], statistics
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    totals = (
        map_batches(examples.drop("doc_id"), sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(indices, values, zero.size).reshape(zero.shape)


def _positive_moments(known: np.ndarray, everyone: np.ndarray) -> np.ndarray:
    return np.stack([known.sum(axis=0), (known**2).sum(axis=0)])


def _apply_to_model_inputs(
    model: QualityModel,
    summand: BatchStatistic,
    known: np.ndarray,
    everyone: np.ndarray,
) -> np.ndarray:
    return summand(model.inputs(known), model.inputs(everyone))
