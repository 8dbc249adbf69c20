"""Models outperform naive baselines on a held-out month and handle missing training data."""

import shutil
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.builders import row_counts, make_raw_df
from tests.compare import open_tables
from tripmill.frames import create_literal_df
from tripmill.models import demand_forecast, rate_code, tip, zone_types
from tripmill.plans.cleaning import clean_all_trips
from tripmill.queries import models
from tripmill.queries.dataset import Dataset
from tripmill.queries.expected import prepend_view_ctes
from tripmill.runtime import run_concurrently
from tripmill.services import METERED, SERVICES, YELLOW
from tripmill.sources.csv_files import ZONE_TYPES


@pytest.fixture(scope="module")
def trips(medium_data):
    statement = """
        SELECT *, date_diff('second', pickup_time, dropoff_time) AS seconds,
               (file_year, file_month) = max((file_year, file_month)) OVER () AS newest,
               pickup_location_id IN (SELECT locationid FROM zone_lookup) AS known_zone
        FROM trips
    """
    return open_tables(medium_data).sql(prepend_view_ctes(statement)).df()


def median_absolute_error(actual, predicted):
    assert np.isfinite(predicted).all()
    return np.median(np.abs(actual - predicted))


def test_fare_model(spark, medium_data, trips):
    metered = trips[trips.service != "fhv"]
    result = models.fare_model(spark, medium_data).toPandas()
    assert sorted(result.fare) == sorted(metered[metered.newest].fare)
    baseline = median_absolute_error(
        result.fare, metered[~metered.newest].fare.median()
    )
    assert median_absolute_error(result.fare, result.predicted_fare) <= 0.5 * baseline


def test_trip_duration_model(spark, medium_data, trips):
    valid = trips.dropna(
        subset=["pickup_location_id", "dropoff_location_id", "seconds"]
    )
    valid = valid[valid.seconds > 0]
    result = models.trip_duration_model(spark, medium_data).toPandas()
    assert sorted(result.duration_seconds) == sorted(valid[valid.newest].seconds)
    baseline = median_absolute_error(
        result.duration_seconds, valid[~valid.newest].seconds.median()
    )
    assert (
        median_absolute_error(result.duration_seconds, result.predicted_seconds)
        <= 0.75 * baseline
    )


def test_tip_model(spark, medium_data, trips):
    result = models.tip_model(spark, medium_data).toPandas()
    assert (
        len(result)
        == (trips.newest & (trips.payment_type == 1) & trips.tip.notna()).sum()
    )
    assert result.probability.between(0, 1).all()
    positives = result.generous.sum()
    negatives = (~result.generous).sum()
    rank_sum = result.probability.rank()[result.generous].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert roc_auc >= 0.62


def test_rate_code_model(spark, medium_data, trips):
    result = models.rate_code_model(spark, medium_data).toPandas()
    latest_trips = trips[trips.newest & (trips.service == "yellow")]
    year = latest_trips.file_year.max()
    month = latest_trips.file_month.max()
    in_latest_month = (result.file_year == year) & (result.file_month == month)
    assert in_latest_month.sum() == len(latest_trips)
    assert result[~in_latest_month].reported_code.isna().all()
    assert result.predicted_code.notna().all()
    labelled = result.dropna(subset=["reported_code"])
    baseline = (labelled.reported_code != labelled.reported_code.mode()[0]).sum()
    assert (labelled.reported_code != labelled.predicted_code).sum() <= 0.8 * baseline


def test_zone_demand_forecast(spark, medium_data, trips):
    result = models.zone_demand_forecast(spark, medium_data).toPandas()
    daily_counts = trips.groupby(
        [trips.pickup_time.dt.date, "pickup_location_id"]
    ).size()
    date_zone_keys = list(zip(result.pickup_date, result.location_id, strict=True))
    assert list(result.actual_trips) == list(
        daily_counts.reindex(date_zone_keys, fill_value=0)
    )
    assert (result.predicted_trips >= 0).all()
    previous_day = result.pickup_date.min() - np.timedelta64(1, "D").item()
    naive_forecast = (
        daily_counts[previous_day].reindex(result.location_id, fill_value=0).to_numpy()
    )
    baseline = np.linalg.norm(result.actual_trips - naive_forecast)
    assert (
        np.linalg.norm(result.actual_trips - result.predicted_trips) <= 0.85 * baseline
    )


def test_zones_are_assigned_to_nearest_centroid(spark, medium_data, trips):
    result = (
        models.zone_profile_clusters(spark, medium_data)
        .toPandas()
        .set_index("location_id")
    )
    matched = trips[trips.known_zone.eq(True)]
    counts = matched.groupby(["pickup_location_id", matched.pickup_time.dt.hour]).size()
    hourly_counts = counts.unstack(fill_value=0)
    assert dict(result.trips) == dict(hourly_counts.sum(axis=1))
    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0).loc[result.index]
    centroids = profiles.groupby(result.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1)) == list(result.cluster_id)
    assert list(result.squared_distance) == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("different", [1, 3, 4])
def test_rare_and_near_identical_profiles_get_separate_clusters(spark, different):
    profiles = [[1.0, 0.0], [0.0, 1.0], [0.0001, 0.9999], [0.0002, 0.9998]][:different]
    rows = [[profile] for profile in profiles[:1] * 50 + profiles]
    clustered_df = zone_types.cluster_zones(
        create_literal_df(spark, rows, {"profile": "array<double>"})
    )
    assert {row.cluster_id for row in clustered_df.collect()} == set(range(different))


@pytest.fixture(scope="module")
def first_month(spark, tmp_path_factory):
    """Write tables with a single monthly file, leaving no training data after the holdout."""
    data_dir = tmp_path_factory.mktemp("first_month")
    null_fields = dict.fromkeys(
        ["pickup_datetime", "pulocationid", "vendorid", "ratecodeid"]
    )
    for service in SERVICES:
        make_raw_df(spark, service, {}, null_fields).write.parquet(
            f"{data_dir}/{service.name}_raw.parquet"
        )
    zones = create_literal_df(spark, [(1, "North", "Quay", "Inner")], ZONE_TYPES)
    zones.write.parquet(f"{data_dir}/zone_lookup.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (models.fare_model, 4),
        (models.trip_duration_model, 3),
        (models.tip_model, 4),
        (models.rate_code_model, 2),
        (models.zone_demand_forecast, 31),
    ],
)
def test_first_month_is_scored_without_training_data(spark, first_month, query, rows):
    predictions = [row[-1] for row in query(spark, first_month).collect()]
    assert len(predictions) == rows
    assert np.isfinite(predictions).all()


@pytest.mark.parametrize(
    "query",
    [
        models.fare_model,
        models.trip_duration_model,
        models.tip_model,
        models.rate_code_model,
        models.zone_demand_forecast,
        models.zone_profile_clusters,
    ],
)
def test_edge_case_rows_produce_finite_results(spark, awkward_data, query):
    results = np.array([row[-1] for row in query(spark, awkward_data).collect()])
    assert results.size > 0
    assert (np.isfinite(results) & (results >= 0)).all()


def test_rate_code_model_learns_rarest_of_many_classes(spark, tmp_path):
    rows = [
        {"ratecodeid": float(code), "fare_amount": 10.0 * code, "tip_amount": float(i)}
        for code in range(1, 41)
        for i in range(10 if code == 40 else 20)
    ]
    trips = rate_code.trips_with_reported_code(
        make_raw_df(spark, YELLOW, *rows), YELLOW
    )
    rate_code.train(trips, f"{tmp_path}/model")
    scored_df = rate_code.score(trips, f"{tmp_path}/model")
    assert row_counts(scored_df.where("reported_code = 40"), "predicted_code") == {
        40: 10
    }


def test_tip_model_reports_non_convergence(spark, small_data, tmp_path):
    trips = tip.label_card_trips(Dataset(spark, small_data).trips(METERED))
    assert not tip.train(trips, f"{tmp_path}/model", max_iterations=1)


def test_forecast_includes_zone_without_recent_trips(spark):
    rows = [
        {"pulocationid": 1},
        {"pulocationid": 2, "file_month": 4, "pickup_datetime": "2019-04-29 08:00:00"},
        {"pulocationid": 2, "file_month": 5, "pickup_datetime": "2019-05-06 08:00:00"},
    ]
    trips = clean_all_trips({YELLOW: make_raw_df(spark, YELLOW, *rows)})
    zones = create_literal_df(spark, [(1, "North", "Quay", "Inner")], ZONE_TYPES)
    forecast_df = demand_forecast.backtest(trips, zones).where("predicted_trips > 0")
    assert row_counts(forecast_df, "weekday(pickup_date)") == {0: 4}


@pytest.mark.parametrize(
    ("query", "label", "value"),
    [
        (models.fare_model, "fare_amount", lambda fares: fares * 3),
        (
            models.trip_duration_model,
            "dropoff_datetime",
            lambda times: times.str[:-2] + "59",
        ),
        (models.tip_model, "tip_amount", lambda tips: tips * 0),
        (models.rate_code_model, "ratecodeid", lambda codes: codes * 0 + 4),
        (models.zone_demand_forecast, "pulocationid", lambda zones: zones * 0 + 1),
    ],
)
def test_predictions_do_not_depend_on_held_out_labels(
    spark, small_data, tmp_path, query, label, value
):
    data_dirs = [tmp_path / "original", tmp_path / "altered"]
    for data_dir in data_dirs:
        data_dir.mkdir()
        shutil.copy(f"{small_data}/zone_lookup.parquet", data_dir)
    for service in SERVICES:
        file_name = f"{service.name}_raw.parquet"
        raw = pd.read_parquet(f"{small_data}/{file_name}", dtype_backend="pyarrow")
        pickup, dropoff = (
            raw[service.feed_name(col)] for col in ("pickup_time", "dropoff_time")
        )
        in_latest_year = raw.file_year == raw.file_year.max()
        # Use only rows whose label does not affect whether cleaning keeps or drops them.
        valid_times = (pickup < dropoff) & dropoff.str.fullmatch(r"[\d-]{10} [\d:]{8}")
        raw = raw[
            ~in_latest_year
            | (valid_times & ~pickup.duplicated(keep=False)).fillna(False)
        ].copy()
        raw.to_parquet(data_dirs[0] / file_name, index=False)
        for column in raw.filter(like=label):
            raw[column] = raw[column].where(
                ~in_latest_year[raw.index], value(raw[column])
            )
        raw.to_parquet(data_dirs[1] / file_name, index=False)

    def collect_predictions(data_dir):
        return sorted(row[-1] for row in query(spark, str(data_dir)).collect())

    original, altered = run_concurrently(
        spark, [partial(collect_predictions, data_dir) for data_dir in data_dirs]
    )
    assert original
    assert altered == pytest.approx(original, rel=1e-6)
