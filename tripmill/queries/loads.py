"""Load raw monthly files into warehouse tables: initial loads, incremental loads and reissues."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.frames import aggregate, create_literal_df
from tripmill.functions.calendar import build_seasons
from tripmill.months import collect_file_months
from tripmill.plans import tables
from tripmill.plans.cleaning import (
    DEFAULT_OPTIONS,
    CleaningOptions,
    clean_trips,
    collect_file_stats,
)
from tripmill.plans.daily_revenue import DailyRevenue, with_change_kind
from tripmill.plans.export import export_trips
from tripmill.plans.loading import TripLoader
from tripmill.plans.star import StarSchema
from tripmill.queries.dataset import Dataset
from tripmill.queries.workspace import Workspace
from tripmill.runtime import run_concurrently
from tripmill.services import (
    FHV,
    FILE_KEY,
    FILE_KEY_TYPES,
    GREEN,
    SERVICES,
    YELLOW,
    Service,
)
from tripmill.sources.csv_files import write_csv


def etl_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the for-hire files into the warehouse via the lake and return the table."""
    return _load_service(spark, data_dir, FHV).warehouse.read(FHV.table)


def etl_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the green files into the warehouse via the lake and return the table."""
    return _load_service(spark, data_dir, GREEN).warehouse.read(GREEN.table)


def etl_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow files into the warehouse via the lake and return the table."""
    return _load_service(spark, data_dir, YELLOW).warehouse.read(YELLOW.table)


def etl_fhv_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the for-hire files with the legacy values that older consumers depend on."""
    workspace = _load_service(spark, data_dir, FHV, CleaningOptions(legacy_values=True))
    return workspace.warehouse.read(FHV.table)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the green trips, dropping rows with missing values."""
    raw_df = Dataset(spark, data_dir).raw(GREEN)
    return clean_trips(raw_df, GREEN, CleaningOptions(complete_rows_only=True))


def load_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup from a CSV file into the `zone` table and return it."""
    workspace = Workspace(spark)
    write_csv(Dataset(spark, data_dir).zones(), workspace.lake.zone_file)
    tables.load_services([tables.ZONE_SERVICE], workspace.lake, workspace.warehouse)
    return workspace.warehouse.read(tables.ZONE_TABLE.name)


def etl_all_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four tables from the lake and return their row and column counts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    lake = workspace.lake
    write_tasks = [
        partial(lake.replace_months, service, dataset.raw(service))
        for service in SERVICES
    ]
    run_concurrently(
        spark, [*write_tasks, partial(write_csv, dataset.zones(), lake.zone_file)]
    )
    tables.load_services(tables.TABLE_NAMES, lake, workspace.warehouse)
    return tables.get_table_sizes(workspace.warehouse, tables.TABLE_NAMES)


def load_files_strictly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file all-or-nothing and return its status and stored row count."""
    dataset = Dataset(spark, data_dir)
    warehouse = Workspace(spark).warehouse

    def load_files(service: Service) -> list[tuple]:
        statuses = TripLoader(warehouse, service).load_strictly(dataset.raw(service))
        return [(service.name, *month, status) for month, status in statuses.items()]

    results = run_concurrently(
        spark, [partial(load_files, service) for service in SERVICES]
    )
    schema = {"service": "string", **FILE_KEY_TYPES, "status": "string"}
    file_statuses = create_literal_df(
        spark, [row for rows in results for row in rows], schema
    )
    join_keys = ["service", *FILE_KEY]
    row_counts = aggregate(
        tables.read_stored_trips(warehouse), join_keys, rows_stored="count(*)"
    )
    return file_statuses.join(row_counts, join_keys, "left").fillna(0)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between write and commit, resume each load and return the load log.

    The first run commits half of the files and writes one more without logging it.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Workspace(spark).warehouse

    def interrupt_and_resume(service: Service) -> None:
        raw_df = dataset.raw(service)
        file_stats = collect_file_stats(raw_df, service)
        months = list(file_stats.rows)
        midpoint = len(months) // 2
        interrupted_loader = TripLoader(warehouse, service)
        interrupted_loader.write(raw_df, months[: midpoint + 1], file_stats)
        interrupted_loader.record(file_stats, months[:midpoint])
        TripLoader(warehouse, service).load_new(raw_df, months)

    run_concurrently(
        spark, [partial(interrupt_and_resume, service) for service in SERVICES]
    )
    return tables.read_load_history(warehouse)


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow files, overwrite or add months from a later delivery and return the table."""
    workspace = _load_service(spark, data_dir, YELLOW)
    delivery = Dataset(spark, data_dir).reissues(YELLOW)
    tables.apply_delivery(delivery, YELLOW, workspace.lake, workspace.warehouse)
    return workspace.warehouse.read(YELLOW.table)


def backfill_table_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three trip tables with 2000-2099 seasons, then load a later delivery into each.

    The for-hire table uses legacy values. The delivery inherits each table's stored options.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    lake = workspace.lake
    warehouse = workspace.warehouse

    def backfill_and_apply_delivery(service: Service) -> None:
        lake.replace_months(service, dataset.raw(service))
        loader = TripLoader(
            warehouse, service, CleaningOptions(legacy_values=service == FHV)
        )
        loader.load(lake.read(service))
        loader.switch_seasons(build_seasons(2000, 2099))
        tables.apply_delivery(dataset.reissues(service), service, lake, warehouse)

    run_concurrently(
        spark, [partial(backfill_and_apply_delivery, service) for service in SERVICES]
    )
    return tables.read_stored_trips(warehouse).select(
        "service",
        *FILE_KEY,
        "pickup_time",
        "dropoff_time",
        "pickup_location_id",
        "dropoff_location_id",
        "rate_code_id",
        "total_amount",
        "dispatching_base_num",
        "sr_flag",
        "season",
        "dropoff_timeofday",
    )


def trip_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return the facts joined to the zone, date and base dimensions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Workspace(spark).warehouse
    load_tasks = [
        partial(TripLoader(warehouse, service).load, dataset.raw(service))
        for service in SERVICES
    ]
    run_concurrently(spark, load_tasks)
    star_schema = StarSchema(warehouse)
    star_schema.publish(dataset.zones())
    return star_schema.read()


def upsert_zone_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily revenue per zone, upsert a later delivery and label each row's change type."""
    dataset = Dataset(spark, data_dir)
    revenue = DailyRevenue(Workspace(spark).warehouse, YELLOW)
    initial_df = dataset.raw(YELLOW)
    reissue_df = dataset.reissues(YELLOW)
    revenue.apply(clean_trips(initial_df, YELLOW), collect_file_months(initial_df))
    changes = revenue.apply(
        clean_trips(reissue_df, YELLOW), collect_file_months(reissue_df)
    )
    return with_change_kind(revenue.read(), changes)


def export_trips_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the for-hire trips as monthly gzip CSV files and read them back."""
    trips = clean_trips(Dataset(spark, data_dir).raw(FHV), FHV)
    columns = [*(field.name for field in FHV.loaded_fields), "season", *FILE_KEY]
    return export_trips(trips.selectExpr(*columns), Workspace(spark).path("export"))


def union_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of cleaned trips from all three services."""
    return Dataset(spark, data_dir).trips()


def _load_service(
    spark: SparkSession,
    data_dir: str,
    service: Service,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> Workspace:
    workspace = Workspace(spark)
    workspace.lake.replace_months(service, Dataset(spark, data_dir).raw(service))
    tables.load_services([service.name], workspace.lake, workspace.warehouse, options)
    return workspace
