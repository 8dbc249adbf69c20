"""Route-level reports. A route is an ordered pair of pickup and drop-off locations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.frames import aggregate
from tripmill.functions.numbers import sum_money
from tripmill.functions.times import (
    SECONDS_PER_DAY,
    TRIP_DURATION_SECONDS,
    to_epoch_seconds,
)
from tripmill.operators.running import quantile_sql, running_totals
from tripmill.operators.timeline import count_neighbours
from tripmill.runtime import materialize
from tripmill.services import ROUTE


def route_matrix(trips: DataFrame) -> DataFrame:
    """Compute trip count, exact median and 90th percentile duration, and revenue per route."""
    duration_histogram = aggregate(
        trips.selectExpr(
            "*",
            f"IF(dropoff_time > pickup_time, {TRIP_DURATION_SECONDS}, NULL) AS seconds",
        ),
        [*ROUTE, "seconds"],
        trips="count(*)",
        timed="count(seconds)",
        amount=sum_money("total_amount"),
    )
    return aggregate(
        running_totals(
            materialize(duration_histogram),
            ROUTE,
            "seconds",
            ["timed"],
            SECONDS_PER_DAY,
        ),
        ROUTE,
        trips="sum(trips)",
        timed_trips="sum(timed)",
        median_seconds=quantile_sql("seconds", "timed", 0.5),
        p90_seconds=quantile_sql("seconds", "timed", 0.9),
        total_amount="double(sum(amount))",
    )


def poolable_trips(trips: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Count the pairs of trips on each route picked up within `max_gap_seconds` of each other.

    Pairs are never enumerated. Each adds one to the neighbour count of both its trips, so the
    total is halved.
    """
    pickups = trips.selectExpr(
        *ROUTE, f"{to_epoch_seconds('pickup_time')} AS second"
    ).dropna()
    return aggregate(
        count_neighbours(pickups, ROUTE, max_gap_seconds),
        ROUTE,
        trips="sum(events)",
        pairs="sum(events * neighbours) DIV 2",
        poolable_trips="sum(IF(neighbours > 0, events, 0))",
    )
