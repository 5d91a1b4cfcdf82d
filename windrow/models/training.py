"""Shared training utilities: the training cutoff and logistic regression fitting."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from windrow.workspace import materialize, materialize_with_metrics

# Cutoff in epoch seconds. Models train on readings before it and score readings at or after it.
TRAINING_END = int(datetime(2025, 3, 31, tzinfo=UTC).timestamp())
# The loss is smooth and strictly convex, so reaching this limit indicates a solver failure.
_FAILURE_ITERATIONS = 1_000


def fit_probability(examples: DataFrame, features: list[Column], label: str) -> Column:
    """Fit a logistic regression, and return its predicted probability as a column expression.

    The fit uses all examples without sampling or weighting, and raises if it does not converge.
    The result uses only built-in arithmetic, which keeps scoring within whole-stage codegen.
    """
    feature_array = array(*(feature.cast("double") for feature in features))
    training = examples.select(
        feature_array.alias("values"), col(label).cast("double").alias("label")
    )
    training, counts = materialize_with_metrics(
        training, materialize, all=count("*"), true=count_if(training.label == 1)
    )
    if counts["true"] in (0, counts["all"]):
        return lit((counts["true"] + 1) / (counts["all"] + 2))
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5, maxIter=_FAILURE_ITERATIONS)
    model = estimator.fit(training.withColumn("features", array_to_vector("values")))
    if model.summary.totalIterations >= _FAILURE_ITERATIONS:
        raise ArithmeticError(f"The fit of {label} has not converged")
    terms = (
        float(w) * feature.cast("double")
        for w, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
