"""Predict a trip's rate code from its own features instead of imputing the file's mode.

Rate codes have distinctive patterns, such as a flat fare, a surcharge or no tax, which a shallow
decision tree can learn.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame

from tripmill.frames import aggregate
from tripmill.functions.times import TRIP_DURATION_SECONDS
from tripmill.models.training import build_feature_vector, fall_back_to_priors
from tripmill.plans.cleaning import clean_trips
from tripmill.services import ROUTE, Service

_MEASURES = (
    "distance",
    "fare",
    "extra",
    "mta_tax",
    "tolls_amount",
    "congestion_surcharge",
    *ROUTE,
)
_FEATURES = (
    *_MEASURES,
    "try_divide(fare, distance)",
    f"try_divide(fare, {TRIP_DURATION_SECONDS})",
)

INPUTS = ("pickup_time", "dropoff_time", *_MEASURES)

_STANDARD_RATE_CODE = 1


def trips_with_reported_code(raw_df: DataFrame, service: Service) -> DataFrame:
    """Clean a metered service's trips, keeping the pre-imputation rate code as `reported_code`."""
    return clean_trips(
        raw_df, service, keep={"reported_code": "try_cast(ratecodeid AS BIGINT)"}
    )


def train(trips: DataFrame, path: str, max_depth: int = 8) -> None:
    """Train and save a classifier on all labeled rows of `trips_with_reported_code`.

    The tree has at most 2 ** `max_depth` leaves, each of which predicts one rate code.
    """
    labeled_df = fall_back_to_priors(
        trips.filter("reported_code IS NOT NULL"),
        {"reported_code": _STANDARD_RATE_CODE},
    )
    code_counts = aggregate(labeled_df, ["reported_code"], trips="count(*)").collect()
    codes = [
        str(code) for code, _ in sorted(code_counts, key=lambda row: (-row.trips, row))
    ]
    indexer = StringIndexerModel.from_labels(codes, "reported_code", "label")
    stages = [
        DecisionTreeClassifier(
            impurity="entropy",
            maxDepth=max_depth,
            maxBins=128,
            minInstancesPerNode=3,
            seed=0,
        ),
        IndexToString(inputCol="prediction", outputCol="code", labels=codes),
    ]
    Pipeline(stages=stages).fit(indexer.transform(_with_features(labeled_df))).save(
        path
    )


def score(trips: DataFrame, path: str) -> DataFrame:
    """Add `predicted_code`, which is always a rate code seen during training."""
    scored_df = PipelineModel.load(path).transform(_with_features(trips))
    return scored_df.selectExpr(*trips.columns, "bigint(code) AS predicted_code")


def _with_features(trips: DataFrame) -> DataFrame:
    # A zero charge is informative, so encode nulls with a distinct sentinel value.
    return trips.withColumn("features", build_feature_vector(_FEATURES, missing=-1))
