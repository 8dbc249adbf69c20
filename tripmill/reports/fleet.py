"""Fleet utilisation reports: base activity, peak concurrency and idle time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.frames import aggregate
from tripmill.functions.calendar import day_period
from tripmill.functions.text import normalize_base_number
from tripmill.functions.times import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    to_epoch_seconds,
)
from tripmill.operators.running import quantile_sql, running_totals
from tripmill.operators.timeline import (
    compute_peak_concurrency,
    compute_time_to_next_target,
)
from tripmill.runtime import materialize


def base_activity(trips: DataFrame) -> DataFrame:
    """Count trips, shared rides, active days, pickup zones and cross-base trips per FHV base."""
    normalized_trips = trips.selectExpr(
        f"{normalize_base_number('dispatching_base_num')} AS base",
        f"{normalize_base_number('affiliated_base_num')} AS car_base",
        "to_date(pickup_time) AS pickup_date",
        "pickup_location_id",
        "sr_flag",
    )
    return aggregate(
        normalized_trips,
        ["base"],
        trips="count(*)",
        shared_trips="count_if(sr_flag = '1')",
        active_days="count(DISTINCT pickup_date)",
        pickup_zones="count(DISTINCT pickup_location_id)",
        borrowed_trips="count_if(base != car_base)",
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per service and date, and when the peak is first reached."""
    intervals = trips.selectExpr(
        "service",
        f"{to_epoch_seconds('pickup_time')} AS start",
        f"{to_epoch_seconds('dropoff_time')} AS end",
    ).filter("end > start")
    return compute_peak_concurrency(intervals, ["service"], SECONDS_PER_DAY).selectExpr(
        "service",
        f"to_date({from_epoch_seconds('second')}) AS pickup_date",
        "peak AS peak_trips",
        f"{from_epoch_seconds('second')} AS peak_time",
    )


def dropoff_to_next_pickup(trips: DataFrame) -> DataFrame:
    """Compute the median wait from a drop-off to the service's next pickup in that zone, by period."""
    events = trips.selectExpr(
        "service",
        f"""stack(
            2,
            pickup_location_id, {to_epoch_seconds("pickup_time")}, true,
            dropoff_location_id, {to_epoch_seconds("dropoff_time")}, false
        ) AS (location_id, second, is_target)""",
    ).dropna()
    period_expr = day_period(f"pmod(second, {SECONDS_PER_DAY}) DIV 3600")
    # Put the highest-cardinality key first, so it resolves most sort comparisons on its own.
    wait_times = compute_time_to_next_target(events, ["location_id", "service"])
    group_keys = ["location_id", "service", "dropoff_timeofday"]
    wait_histogram = aggregate(
        wait_times.selectExpr("*", f"{period_expr} AS dropoff_timeofday"),
        [*group_keys, "wait"],
        dropoffs="sum(events)",
        matched="sum(IF(wait IS NULL, 0, events))",
    )
    return aggregate(
        running_totals(
            materialize(wait_histogram),
            group_keys,
            "wait",
            ["matched"],
            SECONDS_PER_DAY,
        ),
        ["service", "location_id", "dropoff_timeofday"],
        dropoffs="sum(dropoffs)",
        matched="sum(matched)",
        median_wait_seconds=quantile_sql("wait", "matched", 0.5),
    )
