"""Train, save and score models, using the latest monthly file as the holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.times import TRIP_DURATION_SECONDS
from tripmill.models import demand_forecast, duration, fare, rate_code, tip, zone_types
from tripmill.models.training import split_train_holdout
from tripmill.plans.cleaning import TIME_COLUMNS
from tripmill.queries.dataset import Dataset
from tripmill.queries.workspace import Workspace
from tripmill.services import FILE_KEY, METERED, ROUTE, YELLOW


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier months and predict fares for the latest file's metered trips."""
    trips = Dataset(spark, data_dir).trips(METERED)
    train_df, holdout_df = split_train_holdout(
        trips.select(*fare.INPUT_COLUMNS, *ROUTE, "fare", *FILE_KEY)
    )
    model_path = Workspace(spark).path("fare_model")
    fare.train(train_df, model_path)
    scored = fare.score(holdout_df, model_path)
    return scored.select(
        "service", *TIME_COLUMNS, *ROUTE, "distance", "fare", "predicted_fare"
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict durations for the latest file's trips with both locations and a positive duration."""
    trips = Dataset(spark, data_dir).trips().filter("dropoff_time > pickup_time")
    trips_with_duration = trips.selectExpr(
        "service",
        "pickup_time",
        *ROUTE,
        f"{TRIP_DURATION_SECONDS} AS duration_seconds",
        *FILE_KEY,
    )
    train_df, holdout_df = split_train_holdout(trips_with_duration.dropna())
    model_path = Workspace(spark).path("duration_model")
    duration.train(train_df, model_path)
    return duration.score(holdout_df.drop(*FILE_KEY), model_path)


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a tip of at least 20% for the latest file's card-paid trips."""
    trips = tip.label_card_trips(Dataset(spark, data_dir).trips(METERED))
    train_df, holdout_df = split_train_holdout(
        trips.select(*tip.INPUTS, "tip", "generous", *FILE_KEY)
    )
    model_path = Workspace(spark).path("tip_model")
    tip.train(train_df, model_path)
    scored = tip.score(holdout_df, model_path)
    return scored.select(
        "service", "pickup_time", *ROUTE, "fare", "tip", "generous", "probability"
    )


def rate_code_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rate codes for the latest file's yellow trips and for earlier ones with no code."""
    trips = rate_code.trips_with_reported_code(
        Dataset(spark, data_dir).raw(YELLOW), YELLOW
    )
    train_df, holdout_df = split_train_holdout(
        trips.select(*rate_code.INPUTS, "reported_code", *FILE_KEY)
    )
    model_path = Workspace(spark).path("rate_code_model")
    rate_code.train(train_df, model_path)
    scored = rate_code.score(
        holdout_df.union(train_df.filter("reported_code IS NULL")), model_path
    )
    output_columns = [*FILE_KEY, *TIME_COLUMNS, *ROUTE, "fare"]
    return scored.select(*output_columns, "reported_code", "predicted_code")


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each zone's forecast and actual daily pickups for the latest month."""
    dataset = Dataset(spark, data_dir)
    forecast = demand_forecast.backtest(dataset.trips(), dataset.zones())
    return Workspace(spark).store("zone_demand_forecast", forecast)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by daily demand profile and write the centroids."""
    dataset = Dataset(spark, data_dir)
    clustered = zone_types.cluster_zones(
        zone_types.build_daily_profiles(dataset.trips(), dataset.zones())
    )
    centroids = Workspace(spark).store(
        "zone_type_centres", zone_types.compute_centroids(clustered)
    )
    return zone_types.with_centroid_distances(clustered, centroids)
