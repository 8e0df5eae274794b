"""Toxicity scoring with two Kneser-Ney bigram models (toxic and ordinary text) that share their backoff counts.

Each class interpolates its bigram counts with its continuation counts, and those with a shared distribution built from
the mass discounted from both classes. As in modified Kneser-Ney, the discount grows with the count: it is
:data:`DISCOUNT` plus the count attributable to chance. Common and rare n-grams therefore get the same probability under
both models, and only discriminative n-grams contribute to the difference between a text's two likelihoods.

The model stores every discriminative word and bigram, plus the second word of each such bigram. All other words share
one out-of-vocabulary (OOV) entry. This does not affect scores, as their probabilities cancel in the likelihood ratio.
"""

from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    sha2,
    shiftright,
    sqrt,
    struct,
    tanh,
    unhex,
    when,
)

from orderloom.llm.arrays import (
    group_offsets,
    first_occurrence_mask,
    to_struct_array,
    mix64,
    sigmoid,
)
from orderloom.llm.frames import (
    Batches,
    join_as_struct,
    bounded_sample,
    apply_arrow_udf,
    document_key,
    filter_by_key,
    map_batches,
    temp_column_name,
    with_struct_fields,
)
from orderloom.llm.words import ALPHANUMERIC, RollingHash, WordBatch
from orderloom.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    prefilter_by_join_keys,
    lookup_join,
)
from orderloom.sources.scratch import ScratchTable, freeing_shuffles

DISCOUNT = 0.75
# Counts up to this many standard deviations above their expected value are attributed to chance.
SIGNIFICANCE_Z_SCORE = 3
# Minimum Jaccard similarity of five-word shingles for two examples to count as near-duplicates.
NEAR_DUPLICATE_THRESHOLD = 0.8

_CLASSES = ("ordinary", "toxic")
_WORD_BITS = 31
_WORD_MASK = 2**_WORD_BITS - 1
_LABEL_BYTES = 64
# Size of a key and its two values, which a task holds in both serialized and deserialized form.
_ENTRY_BYTES = 48
# MinHash parameters: five-word shingles and four hash functions.
_MARK_WORDS, _MARKS = 5, 4
_WORD_CHARACTER = r"[\p{Alnum}\P{ASCII}]"


@dataclass(frozen=True)
class _Table:
    """Lookup table from sorted keys to one value per class. The last row holds the defaults for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def collect(cls, entries: DataFrame, defaults: tuple[float, float]) -> "_Table":
        table = entries.toArrow().sort_by("key")
        values = np.column_stack([table[name].to_numpy() for name in _CLASSES])
        return cls(table["key"].to_numpy(), np.vstack([values, defaults]))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        dict_encoded = pa.array(keys).dictionary_encode()
        distinct_keys = dict_encoded.dictionary.to_numpy()
        row_idx = np.searchsorted(self.keys, distinct_keys)
        row_idx[np.append(self.keys, -1)[row_idx] != distinct_keys] = -1
        return self.values[row_idx].take(dict_encoded.indices.to_numpy(), axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """In-memory language models for both classes, with a linear calibration from evidence to log-odds."""

    bigrams: _Table
    backoffs: _Table
    unigrams: _Table
    slope: float = 0.0
    intercept: float = -np.inf

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(second word | first word) for each bigram under the ordinary and toxic models."""
        return (
            self.bigrams[bigrams]
            + self.backoffs[bigrams >> _WORD_BITS] * self.unigrams[bigrams & _WORD_MASK]
        )

    def judge(self, texts: pa.Array) -> pa.StructArray:
        bigrams, text_idx = _distinct_bigrams(texts)
        lengths = np.bincount(text_idx, minlength=len(texts))
        log_prob_sums = (
            np.bincount(text_idx, np.log(p), len(texts))
            for p in self.probabilities(bigrams).T
        )
        ordinary, toxic = (total / np.maximum(lengths, 1) for total in log_prob_sums)
        oov_ordinary, oov_toxic = np.log(self.unigrams.values[-1])
        evidence = ((toxic - ordinary) - (oov_toxic - oov_ordinary)) * np.sqrt(lengths)
        return to_struct_array(
            toxic_log_likelihood=toxic,
            ordinary_log_likelihood=ordinary,
            toxic_evidence=evidence,
            toxicity=sigmoid(self.slope * evidence + self.intercept),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        schema = "toxic_log_likelihood double, ordinary_log_likelihood double, toxic_evidence double, toxicity double"
        return with_struct_fields(
            documents,
            apply_arrow_udf(
                documents.sparkSession, self.judge, schema, make_valid_utf8("text")
            ),
        )


@dataclass(frozen=True)
class JoinedToxicityModel:
    """A DataFrame-backed :class:`ToxicityModel` with no size limit. ``unlisted`` holds the OOV probabilities."""

    bigrams: DataFrame
    backoffs: DataFrame
    unigrams: DataFrame
    unlisted: tuple[float, float]
    slope: float = 0.0
    intercept: float = -np.inf

    def collect(self) -> ToxicityModel:
        tables = (
            (self.bigrams, (0, 0)),
            (self.backoffs, (1, 1)),
            (self.unigrams, self.unlisted),
        )
        return ToxicityModel(
            *(_Table.collect(*table) for table in tables), self.slope, self.intercept
        )

    def score(self, documents: DataFrame) -> DataFrame:
        text = make_valid_utf8("text")
        stats_col = temp_column_name()
        digest = unhex(sha2(text, 256))
        likelihoods = self._likelihoods(
            documents.select(digest.alias("key"), text.alias("text"))
        )
        ordinary, toxic, length = (
            coalesce(col(stats_col)[name], lit(0.0)) for name in (*_CLASSES, "length")
        )
        oov_ordinary, oov_toxic = np.log(self.unlisted).tolist()
        evidence = ((toxic - ordinary) - (oov_toxic - oov_ordinary)) * sqrt(length)
        scores = struct(
            toxic.alias("toxic_log_likelihood"),
            ordinary.alias("ordinary_log_likelihood"),
            evidence.alias("toxic_evidence"),
            ((1 + tanh((evidence * self.slope + self.intercept) / 2)) / 2).alias(
                "toxicity"
            ),
        )
        return with_struct_fields(
            join_as_struct(documents, digest, likelihoods, stats_col), scores
        ).drop(stats_col)

    def _likelihoods(self, texts: DataFrame) -> DataFrame:
        """Return the count and per-class mean log-probability of each text's distinct bigrams, by ``key``."""

        def explode_bigrams(batches: Batches) -> Batches:
            for batch in batches:
                bigrams, text_idx = _distinct_bigrams(batch["text"])
                lengths = np.bincount(text_idx)[text_idx]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(text_idx),
                        "length": lengths,
                        "bigram": bigrams,
                    }
                )

        exploded = map_batches(
            texts, explode_bigrams, "key binary, length long, bigram long"
        ).withColumns(
            {
                "context": shiftright("bigram", _WORD_BITS),
                "word": col("bigram").bitwiseAND(_WORD_MASK),
            }
        )
        for join_key, lookup in {
            "bigram": self.bigrams,
            "context": self.backoffs,
            "word": self.unigrams,
        }.items():
            value_exprs = (f"{name} AS {join_key}_{name}" for name in _CLASSES)
            exploded = lookup_join(
                exploded,
                lookup.selectExpr(f"key AS {join_key}", *value_exprs),
                join_key,
            )

        def avg_log_prob(name: str, oov_prob: float) -> Column:
            backoff_prob = coalesce(f"context_{name}", lit(1.0)) * coalesce(
                f"word_{name}", lit(oov_prob)
            )
            return avg(log(coalesce(f"bigram_{name}", lit(0.0)) + backoff_prob)).alias(
                name
            )

        # Duplicate texts share a key and repeat every bigram equally, so they do not affect the means.
        return exploded.groupBy("key").agg(
            *map(avg_log_prob, _CLASSES, self.unlisted), F.max("length").alias("length")
        )


Model = ToxicityModel | JoinedToxicityModel


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int | None = None,
    *,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Model:
    """Fit and calibrate the bigram models on the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    All labelled documents are used unless ``max_examples`` limits a trial run to a uniform sample of ids. To keep a
    heavily duplicated page from dominating its class, an example is dropped if its similarity to an earlier one in the
    same class is found to reach :data:`NEAR_DUPLICATE_THRESHOLD`. Examples that only share a passage are kept.

    All discriminative words and bigrams are retained. A model of up to ``max_broadcast_bytes`` is broadcast to every
    task. A larger one stays in scratch storage until the application ends and computes the same scores using joins.

    Label rows containing nulls are ignored, and conflicting labels resolve to toxic. If there are no toxic examples,
    all scores are 0.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    with (
        freeing_shuffles(documents.sparkSession),
        ScratchTable(
            labels_by_doc.agg(expr("max(toxic = 1) AS is_toxic")),
            "labels",
            rows=F.count("*"),
        ) as labelled,
        ExitStack() as stack,
    ):
        doc_labels, label_count = labelled.rows, labelled.measured["rows"]
        if max_examples is not None:
            doc_labels, label_count = bounded_sample(
                doc_labels, label_count, max_examples
            ), min(label_count, max_examples)
        texts = documents.select("doc_id", make_valid_utf8("text").alias("text"))
        texts_with_words = texts.filter(col("text").rlike(_WORD_CHARACTER))
        examples = texts_with_words.join(
            broadcast_if_small(doc_labels, label_count * _LABEL_BYTES), "doc_id"
        )
        if label_count * _LABEL_BYTES > MAX_BROADCAST_BYTES:
            # The labels are too large to broadcast. Materialize the join to avoid reshuffling the texts on every pass.
            examples = stack.enter_context(ScratchTable(examples, "examples")).rows
        with _copies(examples) as duplicates:
            deduplicated = filter_by_key(
                examples, duplicates.rows, duplicates.measured["rows"], "left_anti"
            )
            return _calibrate_model(
                _fit_language_models(deduplicated, max_broadcast_bytes), deduplicated
            )


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Add document-level ``toxic_log_likelihood``, ``ordinary_log_likelihood``, ``toxic_evidence`` and ``toxicity``.

    Log-likelihoods are averaged over distinct bigrams, so repeated phrases neither inflate nor dilute them. Evidence is
    their difference, minus the OOV baseline, times the square root of the bigram count. This scaling reflects the
    higher confidence of a larger sample, so abuse is still detected in long texts and one unusual word does not flag a
    short one. ``toxicity`` is the calibrated probability derived from the evidence.

    Log-likelihoods and evidence are 0 for texts that are null or have no words. Because common words share the OOV
    entry, the log-likelihoods are only meaningful for comparing the classes and do not measure fluency.
    """
    return model.score(documents)


def _distinct_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct bigrams and their text indices.

    A bigram packs two word hashes into one integer. Hash 0 is the start-of-text marker.
    """
    words = WordBatch(pc.utf8_lower(texts), ALPHANUMERIC)
    hashes = (words.hashes() >> 64 - _WORD_BITS).view(np.int64)
    bigrams = hashes.copy()
    starts = words.run_starts(2)
    bigrams[starts + 1] |= hashes[starts] << _WORD_BITS
    is_first = first_occurrence_mask(mix64(bigrams), words.text_of)
    return bigrams[is_first], words.text_of[is_first]


def _distinct_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct five-word shingle hashes and their text indices. Shorter texts yield one shingle."""
    words = WordBatch(texts, ALPHANUMERIC)
    ends = np.minimum(
        np.arange(len(words)) + _MARK_WORDS, words.edges[words.text_of + 1]
    )
    hashes = RollingHash(words.hashes()).between(
        np.maximum(ends - _MARK_WORDS, words.edges[words.text_of]), ends
    )
    is_first = first_occurrence_mask(hashes, words.text_of)
    return hashes[is_first], words.text_of[is_first]


def _jaccard_similarities(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Return the Jaccard similarity of each pair of texts, based on five-word shingles."""
    hashes, pair_idx = map(
        np.concatenate, zip(_distinct_shingles(texts), _distinct_shingles(others))
    )
    union_sizes = np.bincount(
        pair_idx[first_occurrence_mask(hashes, pair_idx)], minlength=len(texts)
    )
    intersection_sizes = np.bincount(pair_idx, minlength=len(texts)) - union_sizes
    return pa.array(intersection_sizes / np.maximum(union_sizes, 1))


def _copies(examples: DataFrame) -> ScratchTable:
    """Return the keys of examples whose similarity to an earlier candidate reaches :data:`NEAR_DUPLICATE_THRESHOLD`."""
    keyed = examples.select(document_key().alias("key"), "is_toxic", "text")
    with _find_duplicate_candidates(keyed) as candidates:
        pairs = candidates.rows
        for join_key, text_col in (("first", "first_text"), ("key", "text")):
            texts = keyed.select(
                col("key").alias(join_key), col("text").alias(text_col)
            )
            candidate_texts = prefilter_by_join_keys(
                texts, candidates.rows, [join_key], candidates.measured["rows"]
            )
            pairs = lookup_join(pairs, candidate_texts.distinct(), join_key, "inner")
        similarity = apply_arrow_udf(
            examples.sparkSession, _jaccard_similarities, "double", "text", "first_text"
        )
        duplicates = pairs.select("key", similarity.alias("similarity")).filter(
            col("similarity") >= NEAR_DUPLICATE_THRESHOLD
        )
        return ScratchTable(
            duplicates.select("key").distinct(), "copies", rows=F.count("*")
        )


def _find_duplicate_candidates(examples: DataFrame) -> ScratchTable:
    """Return candidate pairs (``key``, ``first``), where ``first`` is the lowest same-class key in a shared bucket."""

    def compute_signatures(batches: Batches) -> Batches:
        for batch in batches:
            hashes, text_idx = _distinct_shingles(batch["text"])
            shingle_counts = np.bincount(text_idx)
            starts = group_offsets(shingle_counts)[:-1]
            # Also hash the full shingle set, so exact duplicates are paired even if a longer text comes first in all
            # of their MinHash buckets.
            signature = [np.add.reduceat(hashes, starts)]
            for _ in range(_MARKS):
                signature.append(np.minimum.reduceat(hashes := mix64(hashes), starts))
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(shingle_counts)
            )
            yield from (
                with_size.append_column("mark", pa.array(buckets.view(np.int64)))
                for buckets in signature
            )

    schema = examples.drop("text").selectExpr("*", "0L AS size", "0L AS mark").schema
    bucketed = map_batches(examples, compute_signatures, schema).select(
        "key", "size", struct("mark", "is_toxic").alias("mark")
    )
    with ScratchTable(bucketed, "marks") as bucket_table:
        first_per_bucket = bucket_table.rows.groupBy("mark").agg(
            F.min(struct("key", "size")).alias("holder")
        )
        matches = lookup_join(
            bucket_table.rows, first_per_bucket, "mark", "inner"
        ).filter("key != holder.key")
        # The Jaccard similarity of two sets cannot exceed the ratio of their sizes.
        candidates = matches.filter(
            least("size", "holder.size") / greatest("size", "holder.size")
            >= NEAR_DUPLICATE_THRESHOLD
        )
        pairs = candidates.select("key", col("holder.key").alias("first")).distinct()
        return ScratchTable(pairs, "suspects", rows=F.count("*"))


def _fit_language_models(examples: DataFrame, max_broadcast_bytes: int) -> Model:
    def explode_bigrams(batches: Batches) -> Batches:
        for batch in batches:
            bigrams, text_idx = _distinct_bigrams(batch["text"])
            yield pa.record_batch(
                {"key": bigrams, "is_toxic": batch["is_toxic"].take(text_idx)}
            )

    exploded = map_batches(examples, explode_bigrams, "key long, is_toxic boolean")
    counts = exploded.groupBy("key").agg(
        F.count("*").alias("total"), count_if("is_toxic").alias("toxic")
    )
    with ScratchTable(counts, "bigrams") as table:
        return _build_models_from_counts(
            table.rows.withColumn("ordinary", expr("total - toxic")),
            max_broadcast_bytes,
        )


def _build_models_from_counts(counts: DataFrame, max_broadcast_bytes: int) -> Model:
    """Build both language models from each bigram's ``total`` and per-class document frequencies."""
    bigrams = _compute_bigram_probabilities(counts)
    by_context = bigrams.rows.groupBy(shiftright("key", _WORD_BITS).alias("key"))
    backoff_weights = by_context.agg(
        *((1 - F.sum(name)).alias(name) for name in _CLASSES)
    )
    backoffs = ScratchTable(backoff_weights, "backoffs", rows=F.count("*"))
    unigrams, oov_probs = _compute_continuation_probabilities(counts, bigrams.rows)

    tables = bigrams, backoffs, unigrams
    model = JoinedToxicityModel(*(table.rows for table in tables), oov_probs)
    if (
        sum(table.measured["rows"] for table in tables) * _ENTRY_BYTES
        > max_broadcast_bytes
    ):
        return model
    with bigrams, backoffs, unigrams:
        return model.collect()


def _compute_bigram_probabilities(counts: DataFrame) -> ScratchTable:
    """Return the discounted bigram probabilities per class, omitting bigrams where both are zero."""
    counts = counts.withColumn("context", shiftright("key", _WORD_BITS))
    contexts = counts.groupBy("context").agg(
        *(F.sum(name).alias(f"all_{name}") for name in (*_CLASSES, "total"))
    )

    def discounted_prob(name: str) -> Column:
        discounted = _discount_count(
            col(name), col("total"), col(f"all_{name}") / col("all_total")
        )
        return (
            when(discounted > 0, discounted / col(f"all_{name}"))
            .otherwise(0.0)
            .alias(name)
        )

    shared_contexts = contexts.filter("all_ordinary > 0 AND all_toxic > 0")
    repeated_bigrams = lookup_join(
        counts.filter("total > 1"), shared_contexts, "context", "inner"
    )
    probabilities = repeated_bigrams.select("key", *map(discounted_prob, _CLASSES))
    return ScratchTable(
        probabilities.filter("ordinary + toxic > 0"), "expressions", rows=F.count("*")
    )


def _compute_continuation_probabilities(
    counts: DataFrame, bigrams: DataFrame
) -> tuple[ScratchTable, tuple[float, float]]:
    """Return the continuation probabilities of the vocabulary words and of the OOV entry.

    The vocabulary consists of the discriminative words and the second words of ``bigrams``. Each distinct bigram
    contributes a count of one, split proportionally between the classes.
    """
    word = col("key").bitwiseAND(_WORD_MASK).alias("key")
    total = col("total")
    continuations = counts.groupBy(word).agg(
        F.count("*").alias("total"),
        *(F.round(F.sum(col(name) / total), 9).alias(name) for name in _CLASSES),
    )
    suffixes = bigrams.select(word, lit(True).alias("is_ending")).distinct()
    class_sums = {name: F.sum(name) for name in _CLASSES}
    with ScratchTable(continuations, "words", **class_sums) as words:
        # Add one pseudocount per class for unseen words.
        totals = np.array([words.measured[name] or 0 for name in _CLASSES]).round(3) + 1
        discounted = {
            name: greatest(_discount_count(col(name), total, class_share), lit(0.0))
            for name, class_share in zip(_CLASSES, (totals / totals.sum()).tolist())
        }
        vocab = lookup_join(words.rows.withColumns(discounted), suffixes, "key").filter(
            "ordinary + toxic > 0 OR is_ending"
        )
        vocab_table = ScratchTable(vocab, "listed", total=F.sum(total), **class_sums)
    with vocab_table:
        retained_mass = np.array([vocab_table.measured[name] or 0 for name in _CLASSES])
        backoff_mass = totals - retained_mass
        shared_prob = expr("total - ordinary - toxic") / float(backoff_mass.sum())
        probabilities = (
            ((col(name) + shared_prob * class_backoff) / class_total).alias(name)
            for name, class_backoff, class_total in zip(
                _CLASSES, backoff_mass.tolist(), totals.tolist()
            )
        )
        oov_share = (
            1
            - ((vocab_table.measured["total"] or 0) - retained_mass.sum())
            / backoff_mass.sum()
        )
        unigrams = ScratchTable(
            vocab_table.rows.select("key", *probabilities),
            "unigrams",
            rows=F.count("*"),
        )
    return unigrams, tuple((oov_share * backoff_mass / totals).tolist())


def _discount_count(count, total, prior):
    """Reduce ``count`` by :data:`DISCOUNT` and the part of ``total`` attributable to chance given a class ``prior``."""
    return (
        count
        - DISCOUNT
        - total * prior
        - SIGNIFICANCE_Z_SCORE * (total * prior * (1 - prior)) ** 0.5
    )


def _calibrate_model(model: Model, examples: DataFrame) -> Model:
    """Fit the slope and intercept by Platt scaling on a histogram of the evidence. Skipped if no example is toxic."""
    histogram = (
        score_toxicity(examples, model)
        .groupBy(F.round("toxic_evidence", 2), "is_toxic")
        .count()
        .collect()
    )
    if not any(row.is_toxic for row in histogram):
        return model
    evidence, is_toxic, counts = np.array(sorted(histogram), float).T
    toxic_count = counts @ is_toxic
    ordinary_count = counts @ (1 - is_toxic)
    targets = np.where(
        is_toxic, (toxic_count + 1) / (toxic_count + 2), 1 / (ordinary_count + 2)
    )
    features = np.column_stack([evidence, np.ones(len(counts))])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = sigmoid(features @ coefficients)
        hessian = (
            features.T * (counts * scores * (1 - scores))
        ) @ features + 1e-6 * np.eye(2)
        coefficients -= (
            np.linalg.solve(hessian, (counts * (scores - targets)) @ features) / 2
        )
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )
