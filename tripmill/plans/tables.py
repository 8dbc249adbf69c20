"""Load the four warehouse tables from the lake and read them by name."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tripmill.frames import aggregate, union_all
from tripmill.months import Month, month_filter, collect_file_months
from tripmill.plans.cleaning import CleaningOptions, union_trips, union_by_service
from tripmill.plans.loading import LOADED, TripLoader
from tripmill.plans.options import TableOptions
from tripmill.runtime import run_concurrently
from tripmill.services import FILE_KEY, SERVICES, Service, get_services_by_name
from tripmill.sources.csv_files import read_zones
from tripmill.sources.lake import Lake
from tripmill.sources.warehouse import Table, Warehouse

# Pseudo-service name used to load the zone lookup.
ZONE_SERVICE = "taxi"
ZONE_TABLE = Table("zone", {"locationid": "bigint", "zone": "string"})

TABLE_NAMES = {ZONE_SERVICE: ZONE_TABLE.name} | {
    service.name: service.table for service in SERVICES
}


def load_services(
    service_names: Iterable[str],
    lake: Lake,
    warehouse: Warehouse,
    options: CleaningOptions | None = None,
    *,
    reload: Collection[Month] = (),
    strict: bool = False,
) -> dict[tuple[str, Month], str]:
    """Load the named services concurrently, using the stored options of existing tables.

    Already loaded files are skipped unless their month is in `reload`. With `strict`, invalid files
    are rejected entirely and the reasons are returned, keyed by service name and month. Unknown
    service names or `options` that conflict with a table's raise before any rows are written.
    """
    service_names = sorted(set(service_names))
    services = get_services_by_name(
        name for name in service_names if name != ZONE_SERVICE
    )
    for service in services:
        TableOptions(warehouse, service).check(options)
    rejection_reasons = {}

    def load_trips(service: Service) -> None:
        loader = TripLoader(warehouse, service, options)
        warehouse.declare(loader.trips)
        raw_df = lake.read(service)
        months = lake.months(service)
        reload_months = [month for month in months if month in reload]
        if strict:
            statuses = loader.load_strictly(
                raw_df.filter(month_filter({*reload_months, *loader.pending(months)}))
            )
            failures = (
                (month, status)
                for month, status in statuses.items()
                if status != LOADED
            )
            rejection_reasons.update(
                {(service.name, month): reason for month, reason in failures}
            )
            return
        if reload_months:
            loader.load(raw_df, reload_months)
        loader.load_new(raw_df, months)

    load_tasks = [partial(load_trips, service) for service in services]
    if ZONE_SERVICE in service_names:
        load_tasks.append(
            lambda: load_zones(read_zones(lake.spark, lake.zone_file), warehouse)
        )
    run_concurrently(lake.spark, load_tasks)
    return rejection_reasons


def load_zones(zones: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the `zone` table with the IDs and names from a zone lookup."""
    warehouse.overwrite(ZONE_TABLE, zones.selectExpr("locationid", "zone_name AS zone"))


def apply_delivery(
    delivery: DataFrame, service: Service, lake: Lake, warehouse: Warehouse
) -> list[Month]:
    """Write reissued or new monthly files to the lake and reload only those months.

    Rows are cleaned with the table's stored options.
    """
    months = collect_file_months(delivery)
    lake.replace_months(service, delivery)
    TripLoader(warehouse, service).load(lake.read(service), months)
    return months


def register_tables(warehouse: Warehouse) -> None:
    """Register the four tables in the session catalog, including any existing data."""
    warehouse.declare(ZONE_TABLE)
    for service in SERVICES:
        warehouse.declare(TripLoader(warehouse, service).trips)


def read_stored_trips(
    warehouse: Warehouse, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Return the union of the given services' trip tables."""
    return union_trips({service: warehouse.read(service.table) for service in services})


def read_stored_zones(warehouse: Warehouse) -> DataFrame:
    """Read the `zone` table with the column names of the zone lookup."""
    return warehouse.read(ZONE_TABLE.name).withColumnRenamed("zone", "zone_name")


def get_table_sizes(warehouse: Warehouse, service_names: Iterable[str]) -> DataFrame:
    """Return row and column counts for each named service's table, excluding file key columns."""

    def get_table_size(service_name: str) -> DataFrame:
        df = warehouse.read(TABLE_NAMES[service_name])
        return df.selectExpr(
            f"'{service_name}' AS service",
            f"'{TABLE_NAMES[service_name]}' AS table_name",
            "count(*) AS row_count",
            f"{len(set(df.columns).difference(FILE_KEY))} AS column_count",
        )

    return union_all(map(get_table_size, sorted(set(service_names))))


def read_load_history(
    warehouse: Warehouse, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Return the rows loaded per file and each table's running total, from the load logs."""
    logs = {
        service: warehouse.read(TripLoader(warehouse, service).log.name)
        for service in services
    }
    rows_per_file = aggregate(
        union_by_service(logs),
        ["service", *FILE_KEY],
        rows_loaded="max_by(rows_loaded, commit_no)",
    )
    return rows_per_file.selectExpr(
        "*",
        "sum(rows_loaded) OVER (PARTITION BY service ORDER BY file_year, file_month) AS table_rows",
    )
