"""Regressions that are fitted on the cluster and returned as plain column expressions.

Scoring with an expression stays within whole-stage codegen and needs no per-row feature vector.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log, zeroifnull

from haulbook.functions.lines import sum_if
from haulbook.functions.text import as_column
from haulbook.sources.workspace import materialize

# Minimal regularization to keep the fit solvable under collinearity or perfect separation.
RIDGE_PENALTY = 1e-4
# Variance below this fraction of a feature's mean square is treated as rounding error.
ROUNDING_TOLERANCE = 1e-9
# Number of pseudo-observations used to shrink a small group's mean toward the global mean.
PRIOR_ROWS = 20


def _weighted_sum(
    intercept: float, coefficients: Sequence[float], features: Sequence[str]
) -> Column:
    terms = (
        col(feature) * float(coef) for feature, coef in zip(features, coefficients)
    )
    return sum(terms, lit(float(intercept)))


def fit_linear(
    df: DataFrame, features: Sequence[str], *labels: str, weight: str | None = None
) -> list[Column]:
    """Fit least squares and return a prediction expression per label, or 0 for empty input.

    A single aggregation sums all pairwise column products, which suffices for any number of labels.
    Spark ML would scan the data twice per label, and its solver is unreliable on constant features.
    """
    columns = [lit(1.0), *(col(name).cast("double") for name in (*features, *labels))]
    row_idx, col_idx = np.triu_indices(len(columns))
    weighted = [column * col(weight) for column in columns] if weight else columns
    sums = df.agg(
        *(F.sum(weighted[i] * columns[j]) for i, j in zip(row_idx, col_idx))
    ).first()
    if not (total_weight := sums[0]):
        return [lit(0.0) for _ in labels]
    moments = np.empty((len(columns), len(columns)))
    moments[row_idx, col_idx] = moments[col_idx, row_idx] = (
        np.array(sums) / total_weight
    )

    means, products = moments[0, 1:], moments[1:, 1:]
    covariance = products - np.outer(means, means)
    penalty = np.diag(
        RIDGE_PENALTY * covariance.diagonal()
        + ROUNDING_TOLERANCE * (products.diagonal() + 1)
    )
    x = slice(len(features))
    y = slice(len(features), None)
    coefficients = np.linalg.solve((covariance + penalty)[x, x], covariance[x, y]).T
    intercepts = means[y] - coefficients @ means[x]
    return [
        _weighted_sum(*params, features) for params in zip(intercepts, coefficients)
    ]


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: Column | str,
    weight: str | None = None,
    decimals: int = 1,
) -> Column:
    """Fit a logistic regression and return the probability that the boolean `label` is true.

    Features should have roughly unit scale. They are rounded to `decimals` places and identical
    rows are aggregated, so the solver iterates over a small grid and the input is scanned once.
    """
    rounded = [
        F.round(col(name).cast("double"), decimals).alias(name) for name in features
    ]
    grid = materialize(
        df.groupBy(*rounded, as_column(label).cast("double").alias("label")).agg(
            (F.sum(weight) if weight else F.count("*")).alias("weight")
        )
    )
    total, positive = grid.agg(
        F.sum("weight"), sum_if(col("label") == 1, "weight")
    ).first()
    if not positive or positive == total:
        return lit(((positive or 0) + 1) / ((total or 0) + 2))
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, weightCol="weight", tol=1e-5)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(grid))
    return 1 / (
        1 + exp(-_weighted_sum(model.intercept, model.coefficients.toArray(), features))
    )


def shrunk_mean(total: Column, count: Column, prior_mean: Column | float) -> Column:
    """Shrink a group's mean toward `prior_mean` based on its size. Unseen groups get the prior."""
    return (zeroifnull(total) + PRIOR_ROWS * prior_mean) / (
        zeroifnull(count) + PRIOR_ROWS
    )


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))
