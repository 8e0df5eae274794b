"""Fit linear models on the TRAIN split of a table and score all of its rows.

Examples have a ``data_split`` column. Only TRAIN labels are used for encoding and fitting, to prevent target leakage.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    col,
    exp,
    expm1,
    expr,
    from_json,
    greatest,
    least,
    lit,
    log1p,
    unwrap_udt,
    when,
    zip_with,
)

from orderloom.operators.joins import lookup_join
from orderloom.sources.scratch import ScratchTable, materialize

TRAIN, TEST = "TRAIN", "TEST"

NUM_FOLDS = 5
# Target encoding smoothing: each category gets this many pseudo-observations at the global mean.
PRIOR_ROWS = 10
L2_PENALTY = 0.003
# Propensity scores need to balance the groups rather than generalise, so regularisation is minimal.
PROPENSITY_L2_PENALTY = 1e-4
NUM_HASHED_FEATURES = 2**15

# Keeps predictions finite for examples far outside the training distribution.
_MAX_LOG_PREDICTION = 20.0


@dataclass(frozen=True)
class Features:
    """A feature set of nullable numeric SQL expressions and categorical columns of any cardinality."""

    numbers: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()

    def __add__(self, other: "Features") -> "Features":
        return Features(
            self.numbers + other.numbers, self.categories + other.categories
        )


def predict_probability(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    features: Features,
    output_col: str,
) -> DataFrame:
    """Fit a logistic regression and return each example's key, split, 0/1 label and positive-class probability."""
    encoded_df, target_mean, target_varies = _encode_features(
        examples, key_col, label_col, col(label_col), features
    )
    probability = lit(0.5 if target_mean is None else target_mean)
    if target_varies:
        probability = _sigmoid(
            _linear_score(
                LogisticRegression(regParam=L2_PENALTY, tol=1e-4).fit(
                    _build_training_set(encoded_df)
                )
            )
        )
    return encoded_df.select(
        key_col, "data_split", label_col, probability.alias(output_col)
    )


def predict_value(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    features: Features,
    output_col: str,
) -> DataFrame:
    """Fit a linear regression and return each example's key, split, label and non-negative prediction.

    Labels are expected to be non-negative and are log-transformed. For skewed labels such as waiting times, the model
    therefore approximates the median, which minimises absolute error.
    """
    encoded_df, target_mean, target_varies = _encode_features(
        examples, key_col, label_col, log1p(greatest(label_col, lit(0))), features
    )
    score = lit(target_mean or 0.0)
    if target_varies:
        score = _linear_score(
            LinearRegression(regParam=L2_PENALTY, solver="normal").fit(
                _build_training_set(encoded_df)
            )
        )
    prediction = expm1(least(greatest(score, lit(0.0)), lit(_MAX_LOG_PREDICTION)))
    return encoded_df.select(
        key_col, "data_split", label_col, prediction.alias(output_col)
    )


def with_propensity(
    df: DataFrame, treatment_col: str, confounders: Sequence[str]
) -> DataFrame:
    """Add ``propensity``, the probability that ``treatment_col`` is 1, from a logistic regression fitted on all rows.

    String and boolean confounders are one-hot encoded with feature hashing, which bounds the model size.
    """
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(confounders),
        outputCol="features",
    )
    hashed_df = hasher.transform(df)
    model = LogisticRegression(
        labelCol=treatment_col, regParam=PROPENSITY_L2_PENALTY, tol=1e-5
    ).fit(hashed_df)

    nonzero_weights = {
        index: weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
        if weight
    }
    weights = from_json(lit(json.dumps(nonzero_weights)), "map<string, double>")
    feature_vector = unwrap_udt("features")
    terms = zip_with(
        feature_vector["indices"],
        feature_vector["values"],
        lambda index, value: value * weights[index.cast("string")],
    )
    score = aggregate(
        array_compact(terms), lit(model.intercept), lambda acc, term: acc + term
    )
    return hashed_df.withColumn("propensity", _sigmoid(score)).drop("features")


def _encode_features(
    examples: DataFrame,
    key_col: str,
    label_col: str,
    target: Column,
    features: Features,
) -> tuple[DataFrame, float | None, bool]:
    """Return the examples with ``target`` and an ``inputs`` array, the target's TRAIN mean, and whether it varies in TRAIN."""
    numeric_exprs = {
        f"number_{index}": expression
        for index, expression in enumerate(features.numbers)
    }
    train_values = {
        name: when(col("data_split") == TRAIN, col(name))
        for name in ("target", *numeric_exprs)
    }
    table = ScratchTable(
        examples.withColumn("target", target.cast("double")).selectExpr(
            *(key_col, "data_split", label_col, "target", *features.categories),
            *(
                f"double({expression}) AS {name}"
                for name, expression in numeric_exprs.items()
            ),
            f"if(data_split = '{TRAIN}', int(pmod(xxhash64({key_col}), {NUM_FOLDS})), {NUM_FOLDS}) AS fold",
        ),
        "examples",
        varies=F.min(train_values["target"]) < F.max(train_values["target"]),
        **{name: avg(value) for name, value in train_values.items()},
    )
    df = table.rows
    target_mean = table.measured["target"]
    for category_col in features.categories:
        df = lookup_join(
            df,
            _compute_target_encoding(table.rows, category_col, target_mean or 0.0),
            category_col,
        )

    # Features are centred on their TRAIN means, so nulls are imputed as 0. Rounding removes floating-point noise from the means.
    feature_exprs = [
        f"{name} - {table.measured[name] or 0.0!r}D" for name in numeric_exprs
    ]
    feature_exprs += [
        f"{category_col}_lifts[fold]" for category_col in features.categories
    ]
    features_sql = ", ".join(
        f"rint(coalesce({expression}, 0) * 1e9) / 1e9" for expression in feature_exprs
    )
    encoded_df = df.selectExpr(
        key_col, "data_split", label_col, "target", f"array({features_sql}) AS inputs"
    )
    with table:
        return (
            materialize(encoded_df, "inputs"),
            target_mean,
            bool(table.measured["varies"]),
        )


def _compute_target_encoding(
    df: DataFrame, category_col: str, target_mean: float
) -> DataFrame:
    """Compute smoothed out-of-fold target encodings per category value and fold, as offsets from ``target_mean``.

    A TRAIN row's encoding never includes its own label. The last fold holds the non-TRAIN rows and uses all TRAIN labels.
    """
    encodings_sql = ", ".join(
        f"sum(if(fold = {fold}, 0, target - {target_mean!r}D)) / (count_if(fold <> {fold}) + {PRIOR_ROWS})"
        for fold in range(NUM_FOLDS + 1)
    )
    return (
        df.filter(col("data_split") == TRAIN)
        .groupBy(category_col)
        .agg(expr(f"array({encodings_sql}) AS {category_col}_lifts"))
    )


def _build_training_set(df: DataFrame) -> DataFrame:
    train_df = df.filter(col("data_split") == TRAIN)
    return train_df.select(
        col("target").alias("label"), array_to_vector("inputs").alias("features")
    )


def _sigmoid(score: Column) -> Column:
    return 1 / (1 + exp(-score))


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor as a column expression, so scoring uses codegen without serialising the model to tasks."""
    terms = (
        f"{weight!r}D * inputs[{index}]"
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return model.intercept + expr(" + ".join(terms))
