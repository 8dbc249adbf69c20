"""Audit metered trip amounts: reconciliation, refunds, outliers and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tripmill.frames import aggregate, union_all
from tripmill.functions.numbers import try_cast_bigint, to_cents
from tripmill.functions.times import is_unreadable_time, parse_timestamp
from tripmill.operators.running import quantile_sql, running_totals
from tripmill.plans.cleaning import TIME_COLUMNS, normalize_raw_rows
from tripmill.runtime import materialize
from tripmill.services import FILE_KEY, ROUTE, Service

CHARGES = (
    "fare",
    "extra",
    "mta_tax",
    "tip",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)

# Fares are sorted in buckets of this width, each with at most a few thousand distinct amounts.
_FARE_BUCKET_SIZE = 50


def fare_reconciliation(trips: DataFrame) -> DataFrame:
    """Count trips by vendor and `gap_cents`, the total amount minus the sum of the charges.

    `gap_cents` is null if it overflows a bigint or the trip has no total.
    """
    charges_expr = " + ".join(f"coalesce({to_cents(charge)}, 0)" for charge in CHARGES)
    gap_expr = try_cast_bigint(f"{to_cents('total_amount')} - ({charges_expr})")
    return aggregate(
        trips, ["service", "vendor_id", f"{gap_expr} AS gap_cents"], trips="count(*)"
    )


def refunds(raw: DataFrame, service: Service) -> DataFrame:
    """Extract refunds from the raw rows. Cleaning drops these because their fare is negative."""
    time_cols = {name: service.feed_name(name) for name in TIME_COLUMNS}
    has_invalid_time = " OR ".join(map(is_unreadable_time, time_cols.values()))
    return (
        normalize_raw_rows(raw, service)
        .filter(f"fare_amount < 0 AND total_amount < 0 AND NOT ({has_invalid_time})")
        .distinct()
        .selectExpr(
            *[
                f"{parse_timestamp(raw_col)} AS {name}"
                for name, raw_col in time_cols.items()
            ],
            *[f"{service.feed_name(name)} AS {name}" for name in ROUTE],
            "-total_amount AS total_amount",
        )
    )


def match_refunds_to_trips(trips: DataFrame, refunds_df: DataFrame) -> DataFrame:
    """Match each service's `refunds` to loaded trips on timestamps, locations and amount.

    Trips have no ID, so both sides are unioned and counted per key. This is also null-safe and
    avoids the row explosion of a many-to-many join on duplicates. Cent amounts that overflow a
    bigint still match exactly, but are returned as null.
    """
    combined_df = union_all([trips, refunds_df.selectExpr("*", "true AS is_refund")])
    counts_df = aggregate(
        combined_df,
        [
            "service",
            *TIME_COLUMNS,
            *ROUTE,
            f"{to_cents('total_amount')} AS amount_cents",
        ],
        refunds="count(is_refund)",
        loaded_trips="count_if(is_refund IS NULL)",
    )
    cancelled_expr = "try_multiply(amount_cents, least(refunds, loaded_trips))"
    return counts_df.filter("refunds > 0").selectExpr(
        "service",
        *TIME_COLUMNS,
        *ROUTE,
        f"{try_cast_bigint('amount_cents')} AS amount_cents",
        "refunds",
        "loaded_trips",
        f"{try_cast_bigint(cancelled_expr)} AS cancelled_cents",
    )


def route_fare_outliers(trips: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return trips with a fare more than `iqr_multiplier` IQRs outside their route's quartiles."""
    keys = ["service", *ROUTE]
    fares_df = materialize(
        trips.select(*keys, "pickup_time", "distance", "fare").dropna(subset=keys)
    )
    counts_df = aggregate(fares_df, [*keys, "fare"], trips="count(*)")
    # With both join sides materialized, Spark broadcasts the quartiles if they are small enough,
    # and otherwise splits the skewed shuffle partitions of high-volume routes.
    quartiles_df = materialize(
        aggregate(
            running_totals(counts_df, keys, "fare", ["trips"], _FARE_BUCKET_SIZE),
            keys,
            q1=quantile_sql("fare", "trips", 0.25),
            q3=quantile_sql("fare", "trips", 0.75),
        )
    )
    margin = f"{iqr_multiplier}D * (q3 - q1)"
    return fares_df.join(quartiles_df, keys).filter(
        f"fare < q1 - {margin} OR fare > q3 + {margin}"
    )


def fare_drift_by_file(trips: DataFrame) -> DataFrame:
    """Return each file's median fare and fare distribution drift.

    Drift is the Kolmogorov-Smirnov distance from the same service's previous file.
    """
    keys = ["service", *FILE_KEY]
    counts_df = materialize(aggregate(trips, [*keys, "fare"], trips="count(*)"))
    window_spec = "PARTITION BY service ORDER BY file_year, file_month"
    next_files_df = (
        counts_df.select(*keys)
        .distinct()
        .selectExpr(
            "*", f"lead(struct(file_year, file_month)) OVER ({window_spec}) AS next"
        )
    )
    # Emit each count for its own file and, as `earlier`, for the next file.
    # The broadcast table has only one row per service and month.
    stacked_df = counts_df.join(broadcast(next_files_df), keys).selectExpr(
        "service",
        "fare",
        """stack(
            2, file_year, file_month, trips, 0L, next.file_year, next.file_month, 0L, trips
        ) AS (file_year, file_month, trips, earlier)""",
    )
    paired_counts_df = aggregate(
        stacked_df.dropna(), [*keys, "fare"], trips="sum(trips)", earlier="sum(earlier)"
    )
    return aggregate(
        running_totals(
            paired_counts_df, keys, "fare", ["trips", "earlier"], _FARE_BUCKET_SIZE
        ),
        keys,
        trips="sum(trips)",
        median_fare=quantile_sql("fare", "trips", 0.5),
        drift="max(abs(trips_through / trips_total - try_divide(earlier_through, earlier_total)))",
    )
