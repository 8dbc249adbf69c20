"""A stored summary of revenue per pickup date and drop-off zone that follows republished files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.frames import aggregate, union_all
from tripmill.functions.numbers import try_cast_bigint, to_cents
from tripmill.months import Month
from tripmill.plans.shares import replacing_shares
from tripmill.runtime import materialize
from tripmill.services import FILE_KEY, FILE_KEY_TYPES, Service
from tripmill.sources.warehouse import Table, Warehouse

KEY = ("pickup_date", "dropoff_location_id")

_SUMMARY_TYPES = {
    "pickup_date": "date",
    "dropoff_location_id": "bigint",
    "trips": "bigint",
    "total_cents": "bigint",
    "pickup_year": "int",
}


class DailyRevenue:
    """Maintains the summary table, partitioned by year, and its per-file partial aggregates.

    The partial aggregates (`shares`) are exact. A total that overflows a bigint is null.
    """

    def __init__(self, warehouse: Warehouse, service: Service) -> None:
        name = f"{service.name}_zone_day_revenue"
        self.warehouse = warehouse
        self.summary = Table(name, _SUMMARY_TYPES, ["pickup_year"])
        partial_types = (
            _SUMMARY_TYPES | {"total_cents": "decimal(38,0)"} | FILE_KEY_TYPES
        )
        self.shares = Table(f"{name}_by_file", partial_types, FILE_KEY)

    def read(self) -> DataFrame:
        return self.warehouse.open(self.summary).drop("pickup_year")

    def apply(self, trips_df: DataFrame, months: Sequence[Month]) -> DataFrame:
        """Update the summary, treating `trips_df` as the full contents of the files for `months`.

        Returns the changed keys, marked 'inserted', 'updated' or 'deleted'. Totals are recomputed
        from the partial aggregates rather than incremented, so applying a delivery is idempotent.
        """
        summary_df = self.warehouse.open(self.summary)
        partials_df = _aggregate_by_file(trips_df)
        with replacing_shares(
            self.warehouse, self.shares, partials_df, months, "pickup_year"
        ) as affected:
            diff_df = materialize(
                _diff_summary(summary_df.filter(affected.condition), affected.shares)
            )
            remaining_df = diff_df.filter("change_kind != 'deleted'").drop(
                "change_kind"
            )
            self.warehouse.replace_partitions(
                self.summary, remaining_df, affected.partitions
            )
        return diff_df.filter("change_kind != 'unchanged'").select(*KEY, "change_kind")


def with_change_kind(summary_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Add the `change_kind` reported by `DailyRevenue.apply` to each summary row."""
    join_condition = [summary_df[name].eqNullSafe(changes_df[name]) for name in KEY]
    joined_df = summary_df.join(changes_df, join_condition, "left").select(
        summary_df["*"], "change_kind"
    )
    return joined_df.fillna({"change_kind": "unchanged"})


def _aggregate_by_file(trips_df: DataFrame) -> DataFrame:
    """Aggregate totals per key and file. Trips with a null pickup time are assigned to year 0."""
    keys = [
        "to_date(pickup_time) AS pickup_date",
        "dropoff_location_id",
        "coalesce(year(pickup_time), 0) AS pickup_year",
        *FILE_KEY,
    ]
    amount_expr = f"try_sum(coalesce({to_cents('total_amount')}, 0))"
    return aggregate(trips_df, keys, trips="count(*)", total_cents=amount_expr)


def _diff_summary(summary_df: DataFrame, partials_df: DataFrame) -> DataFrame:
    """Sum the partial aggregates and classify each key's change relative to `summary_df`."""
    old_df = summary_df.withColumnsRenamed(
        {"trips": "old_trips", "total_cents": "old_cents"}
    )
    sum_exprs = {name: f"sum({name})" for name in ("trips", "old_trips", "old_cents")}
    no_null_amounts = "count(total_cents) = count(trips)"
    sum_exprs["total_cents"] = try_cast_bigint(
        f"IF({no_null_amounts}, try_sum(total_cents), NULL)"
    )
    totals_df = aggregate(
        union_all([partials_df, old_df]), [*KEY, "pickup_year"], **sum_exprs
    )
    return totals_df.selectExpr(
        *_SUMMARY_TYPES,
        """CASE
            WHEN old_trips IS NULL THEN 'inserted'
            WHEN trips IS NULL THEN 'deleted'
            WHEN trips != old_trips OR NOT total_cents <=> old_cents THEN 'updated'
            ELSE 'unchanged'
        END AS change_kind""",
    )
