"""Predict the probability that a card trip gets a generous tip (at least 20% of the fare).

Uses logistic regression on hashed features, so model size is independent of the number of zones,
vendors and rate codes, and unseen categories do not cause errors.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tripmill.functions.numbers import to_cents
from tripmill.models.training import clipped_log_sql, fall_back_to_priors

logger = logging.getLogger(__name__)

INPUTS = (
    "service",
    "vendor_id",
    "rate_code_id",
    "pickup_time",
    "pickup_location_id",
    "dropoff_location_id",
    "fare",
    "congestion_surcharge",
)

_CARD_PAYMENT = 1

# FeatureHasher treats string columns as categorical and numeric columns as continuous.
_FEATURES = {
    "in_service": "service",
    "in_vendor": "string(vendor_id)",
    "in_rate": "string(rate_code_id)",
    "in_hour": "string(hour(pickup_time))",
    "in_origin": "string(pickup_location_id)",
    "in_destination": "string(dropoff_location_id)",
    "in_centre": "string(congestion_surcharge > 0)",
    "in_fare": clipped_log_sql("fare / 10", 0.1, 20),
}

# L2 regularization strength, expressed as a number of trips. Prevents overfitting to rare zones.
_PRIOR_TRIPS = 10


def label_card_trips(trips: DataFrame) -> DataFrame:
    """Filter to card trips with a recorded tip and add the boolean `generous` label."""
    card_trips = trips.filter(f"payment_type = {_CARD_PAYMENT} AND tip IS NOT NULL")
    is_generous_sql = f"5 * {to_cents('tip')} >= {to_cents('fare')}"
    return card_trips.selectExpr(
        "*", f"coalesce({is_generous_sql}, 5 * tip >= fare) AS generous"
    )


def train(trips: DataFrame, path: str, max_iterations: int = 100) -> bool:
    """Train and save a model on the output of `label_card_trips`.

    Returns whether the fit converged within `max_iterations`.
    """
    trips = fall_back_to_priors(trips, {"generous": True}, {"generous": False})
    regression = LogisticRegression(
        family="binomial",
        regParam=_PRIOR_TRIPS / trips.count(),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 14
    )
    training_df = _with_features(trips).selectExpr(
        *_FEATURES, "double(generous) AS label"
    )
    model = Pipeline(stages=[hasher, regression]).fit(training_df)
    model.save(path)
    converged = model.stages[-1].summary.totalIterations < max_iterations
    if not converged:
        logger.warning(
            "the tip model has not converged after %d iterations", max_iterations
        )
    return converged


def score(trips: DataFrame, path: str) -> DataFrame:
    """Add the `probability` of a generous tip."""
    scored_df = PipelineModel.load(path).transform(_with_features(trips))
    return scored_df.select(
        *trips.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    )
