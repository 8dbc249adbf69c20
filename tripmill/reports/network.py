"""Graph analyses with zones as nodes and observed routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.frames import aggregate
from tripmill.functions.times import SECONDS_PER_DAY, TRIP_DURATION_SECONDS
from tripmill.operators import graph
from tripmill.operators.commonest import compute_mode
from tripmill.operators.running import lower_median_sql, running_totals
from tripmill.reports.zone_join import join_zone_lookup
from tripmill.runtime import materialize

_EDGE_KEY = ["source", "target"]


def zone_pagerank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank centrality, with edges weighted by trip count."""
    edges = materialize(_build_weighted_edges(trips, zones))
    scores = graph.pagerank(zones.selectExpr("locationid AS node"), edges, damping)
    return scores.selectExpr("node AS location_id", "score")


def zone_market_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find connected components after linking each zone to its top destination other than itself."""
    edges = _build_weighted_edges(trips, zones).filter("source != target")
    top_destinations = compute_mode(edges, ["source"], "target", "weight")
    zone_destinations = materialize(
        zones.selectExpr("locationid AS source").join(
            top_destinations, "source", "left"
        )
    )
    roots = graph.find_component_roots(
        zone_destinations.selectExpr("source", "coalesce(commonest, source) AS target")
    )
    areas = aggregate(roots, ["root"], area_id="min(source)", area_zones="count(*)")
    return (
        zone_destinations.join(roots, "source")
        .join(areas, "root")
        .select("source", "commonest", "area_id", "area_zones")
        .withColumnsRenamed({"source": "location_id", "commonest": "main_destination"})
    )


def zone_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times, with edges weighted by median trip duration."""
    interzone_trips = trips.filter(
        "dropoff_time > pickup_time AND pickup_location_id != dropoff_location_id"
    )
    histogram = materialize(
        _build_weighted_edges(
            interzone_trips, zones, f"{TRIP_DURATION_SECONDS} AS seconds"
        )
    )
    cumulative_counts = running_totals(
        histogram, _EDGE_KEY, "seconds", ["weight"], SECONDS_PER_DAY
    )
    edges = materialize(
        aggregate(
            cumulative_counts, _EDGE_KEY, length=lower_median_sql("seconds", "weight")
        )
    )
    return (
        graph.shortest_paths(edges)
        .join(edges.withColumnRenamed("length", "direct"), _EDGE_KEY, "left")
        .toDF("from_id", "to_id", "best_seconds", "direct_seconds")
    )


def _build_weighted_edges(
    trips: DataFrame, zones: DataFrame, *extra_keys: str
) -> DataFrame:
    """Build `source` to `target` edges between known zones, with the trip count as `weight`."""
    group_keys = [
        "pickup_location_id AS source",
        "dropoff_location_id AS target",
        *extra_keys,
    ]
    edges = aggregate(trips, group_keys, weight="count(*)")
    for endpoint in _EDGE_KEY:
        edges = join_zone_lookup(edges, zones, endpoint, "left_semi")
    return edges
