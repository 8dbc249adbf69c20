"""Feed and warehouse schema definitions for the three trip services."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# Trips are partitioned by the month of their source file, regardless of their own timestamps.
FILE_KEY = ("file_year", "file_month")
FILE_KEY_TYPES = {"file_year": "int", "file_month": "int"}

# Derived calendar columns that follow the feed columns in every trip table, stored as strings.
CALENDAR_COLUMNS = (
    "season",
    "hour_of_day",
    "dropoff_hour",
    "pickup_day",
    "pickup_timeofday",
    "dropoff_timeofday",
    "day_of_week",
)

# Map column in which the lake stores undeclared columns as strings, keyed by lowercase name.
ADDED_COLUMNS = "added_columns"

ROUTE = ("pickup_location_id", "dropoff_location_id")


@dataclass(frozen=True)
class Field:
    """Mapping from a feed column to a warehouse column.

    Fields without a `name` are not loaded and are listed last. For those, `follows` names the
    preceding column in the feed header.
    """

    feed_name: str
    feed_type: str
    name: str | None = None
    type: str | None = None
    follows: str | None = None


@dataclass(frozen=True)
class Service:
    """A publisher of monthly trip files. Metered services report distances and fares."""

    name: str
    metered: bool
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"{self.name}_tripdata"

    @property
    def feed_columns(self) -> list[str]:
        return [field.feed_name for field in self.fields]

    @property
    def header_columns(self) -> list[str]:
        """The feed columns in the order in which they are published."""
        columns = [field.feed_name for field in self.fields if not field.follows]
        for field in self.fields:
            if field.follows:
                columns.insert(columns.index(field.follows) + 1, field.feed_name)
        return columns

    @property
    def loaded_fields(self) -> list[Field]:
        return [field for field in self.fields if field.name]

    @property
    def lake_types(self) -> dict[str, str]:
        """Column types of the service's lake files."""
        return {
            field.feed_name: field.feed_type for field in self.fields
        } | FILE_KEY_TYPES

    @property
    def table_types(self) -> dict[str, str]:
        """Column types of the service's warehouse table."""
        loaded_types = {field.name: field.type for field in self.loaded_fields}
        return loaded_types | dict.fromkeys(CALENDAR_COLUMNS, "string") | FILE_KEY_TYPES

    def feed_name(self, name: str) -> str:
        """Return the feed column that maps to table column `name`."""
        return {field.name: field.feed_name for field in self.loaded_fields}[name]


# Feed and warehouse columns of each service, in table order.
FHV = Service(
    name="fhv",
    metered=False,
    fields=(
        Field("dispatching_base_num", "string", "dispatching_base_num", "string"),
        Field("pickup_datetime", "string", "pickup_time", "timestamp_ntz"),
        Field("dropoff_datetime", "string", "dropoff_time", "timestamp_ntz"),
        Field("pulocationid", "bigint", "pickup_location_id", "bigint"),
        Field("dolocationid", "bigint", "dropoff_location_id", "bigint"),
        Field("sr_flag", "double", "sr_flag", "string"),
        Field("affiliated_base_number", "string", "affiliated_base_num", "string"),
    ),
)

GREEN = Service(
    name="green",
    metered=True,
    fields=(
        Field("vendorid", "double", "vendor_id", "bigint"),
        Field("lpep_pickup_datetime", "string", "pickup_time", "timestamp_ntz"),
        Field("lpep_dropoff_datetime", "string", "dropoff_time", "timestamp_ntz"),
        Field("store_and_fwd_flag", "string", "store_and_fwd_flag", "string"),
        Field("ratecodeid", "double", "rate_code_id", "bigint"),
        Field("pulocationid", "bigint", "pickup_location_id", "bigint"),
        Field("dolocationid", "bigint", "dropoff_location_id", "bigint"),
        Field("passenger_count", "double", "passengers", "bigint"),
        Field("trip_distance", "double", "distance", "double"),
        Field("fare_amount", "double", "fare", "double"),
        Field("extra", "double", "extra", "double"),
        Field("mta_tax", "double", "mta_tax", "double"),
        Field("tip_amount", "double", "tip", "double"),
        Field("tolls_amount", "double", "tolls_amount", "double"),
        Field("improvement_surcharge", "double", "improvement_surcharge", "double"),
        Field("total_amount", "double", "total_amount", "double"),
        Field("payment_type", "double", "payment_type", "bigint"),
        Field("congestion_surcharge", "double", "congestion_surcharge", "double"),
        Field("trip_type", "double", follows="payment_type"),
        Field("ehail_fee", "double", follows="tolls_amount"),
    ),
)

YELLOW = Service(
    name="yellow",
    metered=True,
    fields=(
        Field("vendorid", "double", "vendor_id", "bigint"),
        Field("tpep_pickup_datetime", "string", "pickup_time", "timestamp_ntz"),
        Field("tpep_dropoff_datetime", "string", "dropoff_time", "timestamp_ntz"),
        Field("passenger_count", "double", "passengers", "bigint"),
        Field("trip_distance", "double", "distance", "double"),
        Field("ratecodeid", "double", "rate_code_id", "bigint"),
        Field("store_and_fwd_flag", "string", "sf_flag", "string"),
        Field("pulocationid", "bigint", "pickup_location_id", "bigint"),
        Field("dolocationid", "bigint", "dropoff_location_id", "bigint"),
        Field("payment_type", "double", "payment_type", "bigint"),
        Field("fare_amount", "double", "fare", "double"),
        Field("extra", "double", "extra", "double"),
        Field("mta_tax", "double", "mta_tax", "double"),
        Field("tip_amount", "double", "tip", "double"),
        Field("tolls_amount", "double", "tolls_amount", "double"),
        Field("improvement_surcharge", "double", "improvement_surcharge", "double"),
        Field("total_amount", "double", "total_amount", "double"),
        Field("congestion_surcharge", "double", "congestion_surcharge", "double"),
    ),
)

SERVICES = (FHV, GREEN, YELLOW)
METERED = (GREEN, YELLOW)


def get_services_by_name(names: Iterable[str]) -> list[Service]:
    """Return the named services without duplicates. Raise ValueError for an unknown name."""
    requested = set(names)
    known = [service.name for service in SERVICES]
    if unknown := requested.difference(known):
        raise ValueError(
            f"unknown services {sorted(unknown)}; trip services are {known}"
        )
    return [service for service in SERVICES if service.name in requested]
