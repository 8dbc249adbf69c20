"""Audit late, implausible and unlabelled trips that load but are omitted or misreported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.frames import aggregate
from tripmill.functions.calendar import DEFAULT_SEASONS, UNKNOWN_SEASON, TimeRange
from tripmill.functions.numbers import sum_money
from tripmill.functions.text import literal
from tripmill.functions.times import TRIP_DURATION_SECONDS
from tripmill.plans.cleaning import TIME_COLUMNS
from tripmill.reports.zone_join import join_zone_lookup
from tripmill.services import FILE_KEY


def late_rows_by_file(trips: DataFrame) -> DataFrame:
    """Count each file's trips by lateness, in calendar months from pickup to the file's month."""
    lateness_expr = (
        "(file_year - year(pickup_time)) * 12 + file_month - month(pickup_time)"
    )
    keys = ["service", *FILE_KEY, f"{lateness_expr} AS months_late"]
    counts_df = aggregate(trips, keys, trips="count(*)")
    return counts_df.selectExpr(
        "*",
        "trips / sum(trips) OVER (PARTITION BY service, file_year, file_month) AS share",
    )


def unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips and revenue per pickup or drop-off ID that is null or not in the zone lookup."""
    unpivoted_df = trips.selectExpr(
        "service",
        """stack(
            2, 'pickup', pickup_location_id, 'dropoff', dropoff_location_id
        ) AS (side, location_id)""",
        "total_amount",
    )
    keys = ["service", "side", "location_id"]
    totals_df = aggregate(
        unpivoted_df,
        keys,
        trips="count(*)",
        total_amount=f"double({sum_money('total_amount')})",
    )
    return join_zone_lookup(totals_df, zones, "location_id", "left_anti").select(
        *totals_df.columns
    )


def unlabelled_seasons(
    trips: DataFrame,
    seasons: Sequence[TimeRange] = DEFAULT_SEASONS,
    fallback: str = UNKNOWN_SEASON,
) -> DataFrame:
    """Count trips with no season by file and reason, given the `seasons` used to load them."""
    pickup_in_season, dropoff_in_season = (
        f"({' OR '.join(['false', *(season.holds(time_col) for season in seasons)])})"
        for time_col in TIME_COLUMNS
    )
    reason_expr = f"""CASE
        WHEN pickup_time IS NULL OR dropoff_time IS NULL THEN 'missing_time'
        WHEN {pickup_in_season} AND {dropoff_in_season} THEN 'crosses_edge'
        WHEN {pickup_in_season} OR {dropoff_in_season} THEN 'one_end_outside'
        ELSE 'outside_ranges'
    END AS reason"""
    unlabelled_df = trips.filter(f"season = {literal(fallback)}")
    return aggregate(
        unlabelled_df, ["service", *FILE_KEY, reason_expr], trips="count(*)"
    )


def implausible_trips(
    trips: DataFrame, max_hours: int = 24, max_mph: int = 100
) -> DataFrame:
    """Count trips with an implausible duration or speed per file. Loading does not drop them."""
    return aggregate(
        trips.selectExpr("*", f"{TRIP_DURATION_SECONDS} AS seconds"),
        ["service", *FILE_KEY],
        trips="count(*)",
        backwards="count_if(seconds < 0)",
        instant="count_if(seconds = 0)",
        too_long=f"count_if(seconds > {max_hours * 3600})",
        too_fast=f"count_if(seconds > 0 AND distance * 3600 > {max_mph} * seconds)",
    )
