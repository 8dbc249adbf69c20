"""Registry of the reports and audits that run on loaded tables, keyed by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripmill.audits import coverage, fares
from tripmill.reports import demand, estimates, fleet, network, revenue, routes
from tripmill.services import FHV, METERED, SERVICES, Service


class Report(NamedTuple):
    """A report whose `plan` takes the trips for `services`, plus the zone lookup if `needs_zones`."""

    plan: Callable[..., DataFrame]
    services: Sequence[Service] = SERVICES
    needs_zones: bool = False


REPORTS = {
    "pickup_cube": Report(demand.pickup_cube),
    "top_zones_by_season_period": Report(demand.top_pickup_zones, needs_zones=True),
    "weekday_hour_demand": Report(demand.weekday_hour_demand),
    "daily_trips_rolling": Report(demand.daily_trips_rolling),
    "monthly_service_share": Report(demand.monthly_service_share, needs_zones=True),
    "zone_hourly_net_flow": Report(demand.zone_hourly_net_flow, needs_zones=True),
    "demand_anomaly_scores": Report(demand.demand_anomaly_scores),
    "borough_revenue_rollup": Report(
        revenue.borough_revenue_rollup, METERED, needs_zones=True
    ),
    "tips_by_payment": Report(revenue.tips_by_payment, METERED),
    "fhv_base_activity": Report(fleet.base_activity, [FHV]),
    "peak_concurrent_trips": Report(fleet.peak_concurrent_trips),
    "dropoff_to_next_pickup": Report(fleet.dropoff_to_next_pickup),
    "route_matrix": Report(routes.route_matrix),
    "poolable_trips": Report(routes.poolable_trips),
    "zone_pagerank": Report(network.zone_pagerank, needs_zones=True),
    "zone_market_areas": Report(network.zone_market_areas, needs_zones=True),
    "zone_travel_times": Report(network.zone_travel_times, needs_zones=True),
    "approx_trip_quantiles": Report(estimates.trip_quantiles, METERED),
    "approx_heavy_routes": Report(estimates.heavy_routes),
    "late_rows_by_file": Report(coverage.late_rows_by_file),
    "unmatched_locations": Report(coverage.unmatched_locations, needs_zones=True),
    "unlabelled_seasons": Report(coverage.unlabelled_seasons),
    "implausible_trips": Report(coverage.implausible_trips),
    "fare_reconciliation": Report(fares.fare_reconciliation, METERED),
    "route_fare_outliers": Report(fares.route_fare_outliers, METERED),
    "fare_drift_by_file": Report(fares.fare_drift_by_file, METERED),
}
