"""Check that sample- and sketch-based estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_raw_df
from tests.compare import open_tables
from tripmill.queries import reports
from tripmill.queries.dataset import Dataset
from tripmill.queries.expected import prepend_view_ctes
from tripmill.reports.estimates import estimate_pickup_shares
from tripmill.services import FHV, ROUTE, SERVICES


@pytest.fixture(scope="module")
def trips(either_data) -> pd.DataFrame:
    return open_tables(either_data).sql(prepend_view_ctes("SELECT * FROM trips")).df()


def test_sampled_shares(spark, either_data, trips):
    raw_dfs = {
        service: Dataset(spark, either_data).raw(service) for service in SERVICES
    }
    shares = estimate_pickup_shares(raw_dfs, error=0.025, seed=3).toPandas()
    assert len(shares) == 17
    assert shares.sample_trips.max() == pytest.approx(min(len(trips), 12_000), rel=0.1)
    assert list(shares.groupby("dimension").share.sum()) == pytest.approx([1, 1, 1])
    for dimension, label, share, _ in shares.itertuples(index=False):
        assert share == pytest.approx((trips[dimension] == label).mean(), abs=0.025)


def test_subsampled_shares_are_within_one_percentage_point(spark, large_data):
    shares = reports.approx_pickup_shares(spark, large_data).toPandas()
    labels_sql = "SELECT season, pickup_timeofday, day_of_week FROM trips"
    population = open_tables(large_data).sql(prepend_view_ctes(labels_sql)).df()
    assert shares.sample_trips.max() < len(population) / 3
    for dimension, label, share, _ in shares.itertuples(index=False):
        assert share == pytest.approx((population[dimension] == label).mean(), abs=0.01)


def test_resamples_when_cleaned_sample_is_too_small(spark):
    raw_df = make_raw_df(spark, FHV, *[{}] * 500, {"pickup_datetime": None})
    shares_df = estimate_pickup_shares({FHV: raw_df}, error=0.3).where(
        "dimension = 'season' AND share > 0"
    )
    assert {row[1:] for row in shares_df.collect()} == {
        ("winter", 0.5, 2),
        ("0", 0.5, 2),
    }


def test_quantile_ranks(spark, either_data, trips):
    trips_by_file = dict(list(trips.groupby(["service", "file_year", "file_month"])))
    estimates = reports.approx_trip_quantiles(spark, either_data).collect()
    assert len(estimates) == 9 * sum(service != "fhv" for service, *_ in trips_by_file)
    for *file_key, measure, pct, n, estimate in estimates:
        values = np.sort(trips_by_file[tuple(file_key)][measure].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert n == len(values)
        assert np.abs(ranks - n * pct / 100).min() <= 0.005 * n + 1


def test_distinct_routes(spark, either_data, trips):
    trips_with_route = trips.dropna(subset=list(ROUTE))
    groups = dict(
        list(trips_with_route.groupby(["service", "file_year", "file_month"]))
    )
    groups |= {
        (service, None, None): service_trips
        for service, service_trips in trips_with_route.groupby("service")
    }
    groups["ALL", None, None] = trips_with_route
    estimates = reports.approx_distinct_routes(spark, either_data).collect()
    assert len(estimates) == len(groups)
    for *key, trip_count, route_count in estimates:
        group = groups[tuple(key)]
        assert trip_count == len(group)
        assert route_count == pytest.approx(
            group.groupby(list(ROUTE)).ngroups, rel=0.05, abs=2
        )


def test_heavy_hitter_routes(spark, either_data, trips):
    counts = trips.groupby(list(ROUTE)).size()
    error_bound = counts.sum() / 1000
    routes = reports.approx_heavy_routes(spark, either_data).collect()
    estimates = {row[:2]: row.trips for row in routes}
    assert set(counts[counts >= 2 * error_bound].index) <= estimates.keys()
    for route, estimate in estimates.items():
        assert counts[route] >= error_bound
        assert estimate == pytest.approx(counts[route], abs=error_bound)
