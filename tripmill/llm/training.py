"""Fit small classifiers on a bounded sample of labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, exp, lit, xxhash64

_TOLERANCE = 1e-9


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return the `text` and binary `label` of at most `max_rows` documents, sampled by id hash.

    Labels other than 0 or 1 are ignored, as are ids that are null, have conflicting labels or
    match multiple documents.
    """
    mean_labels = (
        labels.filter(col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
    )
    unique_ids = docs.groupBy("doc_id").count().filter("count = 1").select("doc_id")
    valid_labels = mean_labels.filter("label IN (0, 1)").join(unique_ids, "doc_id")
    sampled = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("text", "label")
    )


def fit_logistic(
    sample: DataFrame,
    features: Sequence[Column],
    prior: Sequence[float],
    stiffness: float,
) -> tuple[float, ...]:
    """Fit a logistic regression to `label` in a bounded `sample`; return the intercept and weights.

    A Gaussian prior (an L2 penalty of strength `stiffness`) shrinks them towards `prior`, which is
    returned unchanged if either class is missing. Runs Newton's method with step halving until
    the loss converges.
    """
    feature_cols = [
        feature.cast("double").alias(f"x{index}")
        for index, feature in enumerate(features)
    ]
    table = sample.select("label", lit(1.0), *feature_cols).toArrow()
    values = np.column_stack([column.to_numpy() for column in table.columns])
    values = values[np.lexsort(values.T)]
    labels, inputs = values[:, 0], values[:, 1:]
    if len(np.unique(labels)) < 2:
        return tuple(prior)

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return log_loss + stiffness / 2 * np.sum((weights - prior) ** 2)

    weights = np.array(prior, float)
    while True:
        probs = np.exp(-np.logaddexp(0, -inputs @ weights))
        gradient = inputs.T @ (probs - labels) + stiffness * (weights - prior)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + stiffness * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
        if not prev_loss - loss(weights) > _TOLERANCE:
            return tuple(weights.tolist())


def log_odds(weights: Sequence[float], features: Sequence[Column]) -> Column:
    """Compute log odds from `features` using the intercept and weights from `fit_logistic`."""
    terms = (
        weight * feature for weight, feature in zip(weights[1:], features, strict=True)
    )
    return sum(terms, lit(weights[0]))


def sigmoid(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-logit))
