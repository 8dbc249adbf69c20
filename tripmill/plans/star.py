"""Star schema for reporting tools: a trip fact table with zone, date and base dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tripmill.frames import aggregate, union_all
from tripmill.functions.calendar import day_name
from tripmill.functions.text import normalize_base_number
from tripmill.plans.tables import read_stored_trips
from tripmill.runtime import run_concurrently
from tripmill.services import FILE_KEY, ROUTE
from tripmill.sources.warehouse import Table, Warehouse

FACT_TABLE = "fact_trips"

# Maps each foreign key of the fact table to the dimension it references.
_FOREIGN_KEYS = {
    "pickup_zone_key": "zone",
    "dropoff_zone_key": "zone",
    "date_key": "date",
    "base_key": "base",
}

_SERVICE_FILE_KEY = ("service", *FILE_KEY)
_MEASURES = ("passengers", "distance", "fare", "tip", "total_amount")
_NORMALIZED_BASE = normalize_base_number("dispatching_base_num")


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key does not match exactly one dimension row."""


class StarSchema:
    """Publishes and reads the `fact_trips`, `dim_zone`, `dim_date` and `dim_base` tables.

    Surrogate keys are derived from natural keys, so they are stable across runs and can be added
    to facts without a join or shuffle. Nulls and unknown zone IDs get their own dimension rows.
    `trip_key` is unique only within a single publish, because trips have no source ID.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def publish(self, zones: DataFrame) -> None:
        """Rebuild all four tables from the stored trips and the zone lookup, then validate them."""
        write_tasks = [
            partial(self._write_zones, zones),
            self._write_dates,
            self._write_bases,
            self._write_facts,
        ]
        run_concurrently(self.warehouse.spark, write_tasks)
        self.check()

    def check(self) -> None:
        """Raise `ReferentialIntegrityError` unless every foreign key matches exactly one row."""
        stack_args = ", ".join(
            f"'{dimension}', {key}" for key, dimension in _FOREIGN_KEYS.items()
        )
        stack_expr = f"stack({len(_FOREIGN_KEYS)}, {stack_args}) AS (dimension, key)"
        fact_keys = self.warehouse.read(FACT_TABLE).selectExpr(stack_expr)
        dim_keys = [
            self._dimension(name).selectExpr(
                f"'{name}' AS dimension", f"{name}_key AS key", "true AS is_member"
            )
            for name in dict.fromkeys(_FOREIGN_KEYS.values())
        ]
        counts = aggregate(
            union_all([fact_keys, *dim_keys]),
            fact_keys.columns,
            members="count(is_member)",
        )
        for dimension, key, match_count in counts.filter("members != 1").take(1):
            raise ReferentialIntegrityError(
                f"key {key} has {match_count} members in dim_{dimension}"
            )

    def read(self) -> DataFrame:
        """Return the fact table joined to its dimensions."""
        joined = self.warehouse.read(FACT_TABLE)
        # Only dim_base can be too large to broadcast. Join it first to keep shuffled rows narrow.
        for name in ("base", "date"):
            joined = joined.join(self._dimension(name), f"{name}_key")
        for prefix in ("pickup", "dropoff"):
            zones = self._dimension("zone")
            zones = zones.toDF(*(f"{prefix}_{column}" for column in zones.columns))
            joined = joined.join(zones, f"{prefix}_zone_key")
        zone_columns = ("location_id", "zone", "borough")
        return joined.select(
            "trip_key",
            *_SERVICE_FILE_KEY,
            "pickup_time",
            "dropoff_time",
            joined["date"].alias("pickup_date"),
            "day_of_week",
            *(
                f"{prefix}_{column}"
                for prefix in ("pickup", "dropoff")
                for column in zone_columns
            ),
            "base_key",
            "base",
            "total_amount",
        )

    def _dimension(self, name: str) -> DataFrame:
        return self.warehouse.read(f"dim_{name}")

    def _write_dimension(self, name: str, df: DataFrame) -> None:
        self.warehouse.overwrite(Table.like(f"dim_{name}", df), df)

    def _write_zones(self, zones: DataFrame) -> None:
        location_expr = f"explode(array({', '.join(ROUTE)})) AS locationid"
        trip_locations = (
            read_stored_trips(self.warehouse).selectExpr(location_expr).distinct()
        )
        dim_zone = trip_locations.join(zones, "locationid", "full").selectExpr(
            "xxhash64(locationid) AS zone_key",
            "locationid AS location_id",
            "zone_name AS zone",
            "borough",
            "service_zone",
        )
        self._write_dimension("zone", dim_zone)

    def _write_dates(self) -> None:
        dates = (
            read_stored_trips(self.warehouse)
            .selectExpr("to_date(pickup_time) AS date")
            .distinct()
        )
        dim_date = dates.selectExpr(
            f"{_date_key_sql('date')} AS date_key",
            "date",
            "year(date) AS year",
            "month(date) AS month",
            f"{day_name('weekday(date)')} AS day_of_week",
        )
        self._write_dimension("date", dim_date)

    def _write_bases(self) -> None:
        bases = (
            read_stored_trips(self.warehouse)
            .selectExpr(f"{_NORMALIZED_BASE} AS base")
            .distinct()
        )
        self._write_dimension(
            "base", bases.selectExpr("xxhash64(base) AS base_key", "base")
        )

    def _write_facts(self) -> None:
        facts = read_stored_trips(self.warehouse).selectExpr(
            "monotonically_increasing_id() AS trip_key",
            "xxhash64(pickup_location_id) AS pickup_zone_key",
            "xxhash64(dropoff_location_id) AS dropoff_zone_key",
            f"{_date_key_sql('pickup_time')} AS date_key",
            f"xxhash64({_NORMALIZED_BASE}) AS base_key",
            "pickup_time",
            "dropoff_time",
            *_MEASURES,
            *_SERVICE_FILE_KEY,
        )
        table = Table.like(FACT_TABLE, facts, _SERVICE_FILE_KEY)
        old_partitions = (
            self.warehouse.open(table).select(*_SERVICE_FILE_KEY).distinct().collect()
        )
        self.warehouse.replace_partitions(table, facts, old_partitions)


def _date_key_sql(date_expr: str) -> str:
    """Return a SQL expression that encodes a date as the integer yyyymmdd, or -1 for null."""
    return f"coalesce(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}), -1L)"
