"""Demand, revenue, fleet and network reports over the cleaned trips."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tripmill.audits import fares
from tripmill.functions.calendar import build_seasons
from tripmill.operators.rules import apply_rule
from tripmill.queries.dataset import Dataset
from tripmill.queries.workspace import Workspace
from tripmill.reports import demand, estimates, fleet, network, revenue, routes
from tripmill.services import FHV, FILE_KEY, METERED, SERVICES


def label_custom_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per season, using season ranges for every year from 2000 to 2099."""
    return demand.trips_by_season(
        Dataset(spark, data_dir).trips(), build_seasons(2000, 2099)
    )


def pickup_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by service, season, weekday and time of day, with all subtotals."""
    return demand.pickup_cube(Dataset(spark, data_dir).trips())


def top_zones_by_season_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup zones for each season and time of day."""
    dataset = Dataset(spark, data_dir)
    return demand.top_pickup_zones(dataset.trips(), dataset.zones())


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups on a full weekday-by-hour grid, with one column per service."""
    return demand.weekday_hour_demand(Dataset(spark, data_dir).trips())


def daily_trips_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per service, with a seven-day rolling mean and a running total."""
    return demand.daily_trips_rolling(Dataset(spark, data_dir).trips())


def monthly_service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's pickup share and month-over-month growth per borough and month."""
    dataset = Dataset(spark, data_dir)
    return demand.monthly_service_share(dataset.trips(), dataset.zones())


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net vehicle flow (drop-offs minus pickups) per zone and hour of the day."""
    dataset = Dataset(spark, data_dir)
    return demand.zone_hourly_net_flow(dataset.trips(), dataset.zones())


def demand_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone's daily pickups against the same weekday in the surrounding weeks."""
    return demand.demand_anomaly_scores(Dataset(spark, data_dir).trips())


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up drop-off revenue by zone name and borough, split by service."""
    dataset = Dataset(spark, data_dir)
    return revenue.borough_revenue_rollup(dataset.trips(METERED), dataset.zones())


def net_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per drop-off zone name, net of refunded trips."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.trips(METERED)
    matched_refunds = fares.match_refunds_to_trips(
        trips, dataset.per_service(fares.refunds, METERED)
    )
    return revenue.net_zone_revenue(trips, matched_refunds, dataset.zones())


def tips_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tips by service, payment type and time of day."""
    return revenue.tips_by_payment(Dataset(spark, data_dir).trips(METERED))


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips, shared rides, active days, pickup zones and cross-base trips per FHV base."""
    return fleet.base_activity(Dataset(spark, data_dir).trips([FHV]))


def apply_user_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a `base_code` for each for-hire trip with a user-defined Python rule."""

    def derive_base_code(base_number: str | None) -> str:
        trimmed = (base_number or "").strip(" ")
        if not trimmed:
            return "MISSING"
        return trimmed.upper() if re.fullmatch("[A-Za-z][0-9]+", trimmed) else "INVALID"

    trips = Dataset(spark, data_dir).trips([FHV])
    coded_trips = apply_rule(
        trips, "affiliated_base_num", derive_base_code, "string", "base_code"
    )
    return coded_trips.select(
        "dispatching_base_num",
        "pickup_time",
        "affiliated_base_num",
        "base_code",
        *FILE_KEY,
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per service and day."""
    return fleet.peak_concurrent_trips(Dataset(spark, data_dir).trips())


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median time from a drop-off to the next pickup in the same zone."""
    return fleet.dropoff_to_next_pickup(Dataset(spark, data_dir).trips())


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix, with trip counts, duration percentiles and revenue."""
    return routes.route_matrix(Dataset(spark, data_dir).trips())


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that could be pooled: same route, picked up within five minutes."""
    return routes.poolable_trips(Dataset(spark, data_dir).trips())


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank centrality in the trip graph."""
    dataset = Dataset(spark, data_dir)
    return network.zone_pagerank(dataset.trips(), dataset.zones())


def zone_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into market areas by linking each to its most frequent destination."""
    dataset = Dataset(spark, data_dir)
    return network.zone_market_areas(dataset.trips(), dataset.zones())


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between zones, including pairs with no direct trips."""
    dataset = Dataset(spark, data_dir)
    return network.zone_travel_times(dataset.trips(), dataset.zones())


def approx_pickup_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip shares by season, time of day and weekday from a random sample."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_pickup_shares(
        {service: dataset.raw(service) for service in SERVICES}
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of distance, fare and total amount."""
    return estimates.trip_quantiles(Dataset(spark, data_dir).trips(METERED))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a route sketch per file and estimate distinct route counts from the sketches."""
    sketches = estimates.build_route_sketches(Dataset(spark, data_dir).trips())
    return estimates.estimate_distinct_routes(
        Workspace(spark).store("route_sketches", sketches)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes, with approximate trip counts."""
    return estimates.heavy_routes(Dataset(spark, data_dir).trips())
