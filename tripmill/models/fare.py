"""Predict the fare of a metered trip from its distance, duration, service and rate code.

The regression is fitted in log space, so errors are relative to the fare and rare 100x outliers
have little influence. Solving the normal equations takes a single pass over the trips.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from tripmill.functions.times import TRIP_DURATION_SECONDS
from tripmill.models.training import (
    clipped_log_sql,
    build_feature_vector,
    fall_back_to_priors,
)

INPUT_COLUMNS = ("service", "pickup_time", "dropoff_time", "distance", "rate_code_id")

# Rate codes with their own tariff: two airports, out-of-town, negotiated fares and group rides.
_SPECIAL_RATE_CODES = (2, 3, 4, 5, 6)

_DEFAULT_FARE = 10.0


def train(trips: DataFrame, path: str) -> None:
    examples = _with_features(fall_back_to_priors(trips, {"fare": _DEFAULT_FARE}))
    labelled = examples.selectExpr(
        "features", f"{clipped_log_sql('fare', 0.01, 10_000)} AS label"
    )
    LinearRegression(solver="normal", regParam=1e-5).fit(labelled).save(path)


def score(trips: DataFrame, path: str) -> DataFrame:
    """Add `predicted_fare` using the model saved at `path`."""
    scored = LinearRegressionModel.load(path).transform(_with_features(trips))
    return scored.selectExpr(
        *trips.columns, "exp(least(prediction, ln(10000))) AS predicted_fare"
    )


def _with_features(trips: DataFrame) -> DataFrame:
    # Durations under 30 seconds or over 4 hours indicate a clock error, so rely on distance instead.
    log_scaled = trips.selectExpr(
        "*",
        f"{clipped_log_sql('distance', 0.1, 100)} AS miles",
        f"IF({TRIP_DURATION_SECONDS} BETWEEN 30 AND 4 * 3600, ln({TRIP_DURATION_SECONDS} / 60), NULL) AS minutes",
    )
    polynomial_terms = [
        "miles",
        "minutes",
        "miles * miles",
        "minutes * minutes",
        "miles * minutes",
    ]
    conditions = ["minutes IS NULL", "service = 'green'"]
    conditions += [f"rate_code_id = {code}" for code in _SPECIAL_RATE_CODES]
    distance_terms = ("1", "miles", "miles * miles")
    interaction_terms = [
        f"IF({condition}, {term}, 0)"
        for condition in conditions
        for term in distance_terms
    ]
    return log_scaled.withColumn(
        "features", build_feature_vector([*polynomial_terms, *interaction_terms])
    )
