"""Revenue reports for metered trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.frames import aggregate, union_all
from tripmill.functions.numbers import try_cast_bigint, to_cents, sum_money
from tripmill.reports.zone_join import join_zone_lookup
from tripmill.services import METERED


def borough_revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up drop-off revenue to the 'zone', 'borough' and 'city' levels, split by service."""
    amount_exprs = {
        f"{service.name}_amount": sum_money(
            f"IF(service = '{service.name}', total_amount, NULL)"
        )
        for service in METERED
    } | {"total_amount": sum_money("total_amount")}
    location_totals = aggregate(
        trips, ["dropoff_location_id"], trips="count(*)", **amount_exprs
    )
    rollup_totals = (
        join_zone_lookup(location_totals, zones, "dropoff_location_id")
        .rollup("borough", "zone_name")
        .agg(
            expr("decode(grouping_id(), 0, 'zone', 1, 'borough', 'city') AS level"),
            *[
                expr(f"sum({column}) AS {column}")
                for column in ("trips", *amount_exprs)
            ],
        )
    )
    # A rollup of empty input has no rows, so add a placeholder to always report the city total.
    return aggregate(
        union_all([rollup_totals, trips.sparkSession.sql("SELECT 'city' AS level")]),
        ["level", "borough", "zone_name"],
        trips="coalesce(sum(trips), 0)",
        **{column: f"coalesce(double(sum({column})), 0)" for column in amount_exprs},
    )


def tips_by_payment(trips: DataFrame) -> DataFrame:
    """Compute tipped trip counts and tip rate by service, payment type and time of day."""
    return aggregate(
        trips,
        ["service", "payment_type", "pickup_timeofday"],
        trips="count(*)",
        tipped_trips="count_if(tip > 0)",
        tip_rate="try_divide(sum(tip), sum(fare) FILTER (WHERE tip IS NOT NULL))",
    )


def net_zone_revenue(
    trips: DataFrame, matched_refunds: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute gross, cancelled and net revenue in cents per drop-off zone name.

    `matched_refunds` is the output of `audits.fares.match_refunds_to_trips`. A total is null if it
    overflows a bigint or includes a refund that does.
    """
    gross_amounts = trips.selectExpr(
        "dropoff_location_id", f"{to_cents('total_amount')} AS gross"
    )
    cancelled_amounts = matched_refunds.filter("loaded_trips > 0").selectExpr(
        "dropoff_location_id",
        "CAST(cancelled_cents AS DECIMAL(32, 0)) AS cancelled",
        "int(cancelled_cents IS NULL) AS unknown",
    )
    sum_exprs = {
        column: f"try_sum(coalesce({column}, 0))"
        for column in ("gross", "cancelled", "unknown")
    }
    location_totals = aggregate(
        union_all([gross_amounts, cancelled_amounts]),
        ["dropoff_location_id"],
        **sum_exprs,
    )
    zone_totals = aggregate(
        join_zone_lookup(location_totals, zones, "dropoff_location_id"),
        ["zone_name"],
        **sum_exprs,
    )
    cancelled_expr = "IF(unknown = 0, cancelled, NULL)"
    return zone_totals.selectExpr(
        "zone_name",
        f"{try_cast_bigint('gross')} AS gross_cents",
        f"{try_cast_bigint(cancelled_expr)} AS cancelled_cents",
        f"{try_cast_bigint(f'gross - {cancelled_expr}')} AS net_cents",
    )
