"""Pickup demand reports by time and location.

All window functions run over daily, monthly or hourly aggregates, so partition sizes are bounded
by the date range rather than the trip volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.frames import aggregate
from tripmill.functions.calendar import UNKNOWN_SEASON, TimeRange, first_matching_range
from tripmill.functions.numbers import sum_money
from tripmill.functions.text import literal
from tripmill.operators.ranking import top_n_per_group
from tripmill.plans.cleaning import TIME_COLUMNS
from tripmill.reports.zone_join import join_zone_lookup
from tripmill.services import SERVICES


def trips_by_season(
    trips: DataFrame, seasons: Sequence[TimeRange], default_label: str = UNKNOWN_SEASON
) -> DataFrame:
    """Count trips per service and time range in `seasons`, which may have arbitrary labels."""
    labelled_trips = trips.selectExpr(
        "service", f"{first_matching_range(TIME_COLUMNS, seasons)} AS span"
    )
    group_keys = [
        "service",
        f"coalesce(span.label, {literal(default_label)}) AS season",
        "to_date(span.start) AS range_start",
    ]
    return aggregate(labelled_trips, group_keys, trips="count(*)")


def pickup_cube(trips: DataFrame) -> DataFrame:
    """Cube trips by service, season, weekday and time of day, labelling subtotals 'ALL'."""
    dimensions = ["service", "season", "day_of_week", "pickup_timeofday"]
    # Pre-aggregate to the finest grain, since the cube expands each row into 16 grouping sets.
    pre_aggregated = aggregate(
        trips,
        dimensions,
        trips="count(*)",
        pickups="count(pickup_time)",
        amount=sum_money("total_amount"),
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        expr("sum(trips) AS trips"),
        expr("sum(pickups) AS pickups"),
        expr("double(sum(amount)) AS total_amount"),
    )
    return cube.fillna("ALL", dimensions)


def top_pickup_zones(trips: DataFrame, zones: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` pickup zone names by trip count for each season and time of day."""
    group_keys = ["season", "pickup_timeofday"]
    location_counts = aggregate(
        trips, [*group_keys, "pickup_location_id"], trips="count(*)"
    )
    zone_counts = aggregate(
        join_zone_lookup(location_counts, zones, "pickup_location_id"),
        [*group_keys, "zone_name"],
        trips="sum(trips)",
    )
    ranked = top_n_per_group(zone_counts, group_keys, "trips", "zone_name", limit)
    return ranked.select(*group_keys, "place", "zone_name", "trips")


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Count pickups on the full grid of 7 weekdays by 24 hours, with one column per service."""
    count_exprs = {
        f"{service.name}_trips": f"count_if(service = '{service.name}')"
        for service in SERVICES
    }
    slot_expr = "weekday(pickup_time) * 24 + hour(pickup_time) AS slot"
    grid = trips.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    counts = grid.join(
        aggregate(trips, [slot_expr], **count_exprs), "slot", "left"
    ).fillna(0)
    total_expr = " + ".join(count_exprs)
    return counts.selectExpr(
        "int(slot DIV 24) AS pickup_day",
        "slot % 24 AS hour_of_day",
        *count_exprs,
        f"try_divide({total_expr}, sum({total_expr}) OVER ()) AS share",
    )


def daily_trips_rolling(trips: DataFrame) -> DataFrame:
    """Count daily trips per service, with a 7-day rolling mean, 7-day lag and running total."""
    daily_counts = aggregate(
        trips, ["service", "to_date(pickup_time) AS pickup_date"], trips="count(*)"
    )
    date_window = "PARTITION BY service ORDER BY unix_date(pickup_date)"
    prior_week_window = f"{date_window} RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return daily_counts.filter("pickup_date IS NOT NULL").selectExpr(
        "*",
        f"sum(trips) OVER ({date_window} RANGE 6 PRECEDING) / 7 AS mean_7d",
        f"coalesce(sum(trips) OVER ({prior_week_window}), 0) AS week_before",
        f"sum(trips) OVER ({date_window}) AS running_trips",
    )


def monthly_service_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each service's pickup share and month-over-month growth per borough and month."""
    month_start_expr = "trunc(to_date(pickup_time), 'month') AS month_start"
    location_counts = aggregate(
        trips, ["pickup_location_id", month_start_expr, "service"], trips="count(*)"
    )
    borough_counts = aggregate(
        join_zone_lookup(
            location_counts.filter("month_start IS NOT NULL"),
            zones,
            "pickup_location_id",
        ),
        ["borough", "month_start", "service"],
        trips="sum(trips)",
    )
    prior_month_window = """
        PARTITION BY borough, service ORDER BY year(month_start) * 12 + month(month_start)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    """
    return borough_counts.selectExpr(
        "*",
        "trips / sum(trips) OVER (PARTITION BY borough, month_start) AS share",
        f"trips / sum(trips) OVER ({prior_month_window}) AS growth",
    )


def zone_hourly_net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups for every zone and hour of the day, with a running total."""
    events = trips.selectExpr("""stack(
        2,
        pickup_location_id, hour(pickup_time), 1, 0,
        dropoff_location_id, hour(dropoff_time), 0, 1
    ) AS (location_id, hour_of_day, pickups, dropoffs)""")
    group_keys = ["location_id", "hour_of_day"]
    counts = aggregate(
        events, group_keys, pickups="sum(pickups)", dropoffs="sum(dropoffs)"
    )
    grid = zones.selectExpr(
        "locationid AS location_id", "explode(sequence(0, 23)) AS hour_of_day"
    )
    cumulative_window = "PARTITION BY location_id ORDER BY hour_of_day"
    return (
        grid.join(counts, group_keys, "left")
        .fillna(0)
        .selectExpr(
            "*",
            "dropoffs - pickups AS net_flow",
            f"sum(dropoffs - pickups) OVER ({cumulative_window}) AS running_flow",
        )
    )


def daily_zone_pickups(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Count trips per `location_id`, `pickup_date` and any `extra_keys`, including null keys."""
    group_keys = [
        "pickup_location_id AS location_id",
        "to_date(pickup_time) AS pickup_date",
        *extra_keys,
    ]
    return aggregate(trips, group_keys, trips="count(*)")


def demand_anomaly_scores(trips: DataFrame, weeks: int = 4) -> DataFrame:
    """Score each zone's daily pickups against the same-weekday mean over `weeks` weeks either side.

    The score is a Poisson z-score, smoothed for low-volume zones.
    """
    baseline_window = f"""
        PARTITION BY location_id, weekday(pickup_date) ORDER BY unix_date(pickup_date)
        RANGE BETWEEN {7 * weeks} PRECEDING AND {7 * weeks} FOLLOWING
    """
    return (
        daily_zone_pickups(trips)
        .dropna()
        .selectExpr(
            "*",
            f"(sum(trips) OVER ({baseline_window}) - trips) / {2 * weeks} AS baseline",
        )
        .selectExpr("*", "(trips - baseline) / sqrt(baseline + 1) AS score")
    )
