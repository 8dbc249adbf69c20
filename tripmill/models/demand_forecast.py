"""Forecast a month of daily pickups per zone from recent demand and day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tripmill.frames import aggregate, create_literal_df
from tripmill.months import Month, month_filter, collect_file_months
from tripmill.reports.demand import daily_zone_pickups
from tripmill.runtime import materialize
from tripmill.services import FILE_KEY

BACKTEST_TYPES = {
    "location_id": "bigint",
    "pickup_date": "date",
    "actual_trips": "bigint",
    "predicted_trips": "double",
}

# Trip count at which a zone's weekly seasonality gets the same weight as the citywide prior.
_PATTERN_PRIOR_TRIPS = 500


def forecast_demand(
    history: DataFrame,
    cutoff_date: date,
    zones: DataFrame,
    month: Month,
    level_weeks: int = 4,
    long_run_weight: float = 0.2,
) -> DataFrame:
    """Forecast `predicted_trips` for each zone and date in `month`.

    `history` is the output of `daily_zone_pickups`, used up to and including `cutoff_date`. Weekday
    seasonality is estimated from all history, and the citywide level from the last `level_weeks`.
    A zone's share of that level blends its recent share with its long-run share, weighted by
    `long_run_weight`, so that a temporary drop in demand does not zero out its forecast.
    """
    lookback_start = cutoff_date - timedelta(weeks=level_weeks)
    join_keys = ["location_id", "day"]
    weekday_totals = aggregate(
        history.filter(f"pickup_date <= DATE '{cutoff_date}'"),
        ["location_id", "weekday(pickup_date) AS day"],
        day_trips="sum(trips)",
        recent_trips=f"sum(IF(pickup_date > DATE '{lookback_start}', trips, 0))",
    )
    city_shares = aggregate(
        weekday_totals,
        ["day"],
        city_share="sum(day_trips) / sum(sum(day_trips)) OVER ()",
    )
    recent_share = weekday_totals.selectExpr(
        "coalesce(sum(recent_trips) / sum(day_trips), 0)"
    ).first()[0]
    blended_trips = (
        f"{1 - long_run_weight}D * sum(recent_trips)"
        f" + {long_run_weight * recent_share}D * sum(day_trips)"
    )
    zone_levels = aggregate(
        weekday_totals,
        ["location_id"],
        zone_trips="sum(day_trips)",
        weekly=f"({blended_trips}) / {level_weeks}",
    )
    dates = f"explode(sequence(DATE '{month.first_day}', DATE '{month.last_day}')) AS pickup_date"
    day_share = f"(day_trips + {_PATTERN_PRIOR_TRIPS} * city_share) / (zone_trips + {_PATTERN_PRIOR_TRIPS})"
    return (
        zones.selectExpr("locationid AS location_id", dates)
        .selectExpr("*", "weekday(pickup_date) AS day")
        .join(weekday_totals, join_keys, "left")
        .join(zone_levels, "location_id", "left")
        .join(city_shares, "day", "left")
        .fillna(0)
        .selectExpr(
            "location_id", "pickup_date", f"weekly * {day_share} AS predicted_trips"
        )
    )


def backtest(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Forecast the latest file month from earlier files and return predictions alongside actuals."""
    daily_pickups = materialize(daily_zone_pickups(trips, *FILE_KEY))
    months = collect_file_months(daily_pickups)
    if not months:
        return create_literal_df(trips.sparkSession, [], BACKTEST_TYPES)
    *train_months, target_month = months
    cutoff_date = max(train_months, default=target_month.plus(-1)).last_day
    predicted = forecast_demand(
        daily_pickups.filter(month_filter(train_months)),
        cutoff_date,
        zones,
        target_month,
    )
    join_keys = ["location_id", "pickup_date"]
    actual = aggregate(daily_pickups, join_keys, actual_trips="sum(trips)")
    return predicted.join(actual, join_keys, "left").fillna(0).select(*BACKTEST_TYPES)
