"""Ingestion jobs, audits and end-to-end pipelines for the archived CSV feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.audits import feed_text
from tripmill.frames import aggregate, create_literal_df, union_all
from tripmill.plans.landing import build_file_manifest, land_feed, read_landed_rows
from tripmill.plans.refresh import refresh, summarize_stored_data
from tripmill.plans.tables import (
    TABLE_NAMES,
    ZONE_SERVICE,
    load_services,
    read_stored_trips,
)
from tripmill.queries.dataset import Dataset
from tripmill.queries.workspace import Workspace
from tripmill.reports.questions import compute_answers
from tripmill.runtime import materialize, run_concurrently
from tripmill.services import ADDED_COLUMNS, FILE_KEY, FILE_KEY_TYPES, SERVICES
from tripmill.sources.csv_files import write_csv
from tripmill.sources.feed_archive import restore_feed_files

YEARS = (2019,)


def etl_csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a year of CSV files for all services in a Parquet lake and return the landed rows."""
    workspace = Workspace(spark)
    _land_dataset(Dataset(spark, data_dir), workspace)
    return read_landed_rows(workspace.lake)


def csv_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV files, load the warehouse and answer the four business questions."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    write_zones = partial(write_csv, dataset.zones(), workspace.lake.zone_file)
    run_concurrently(spark, [partial(_land_dataset, dataset, workspace), write_zones])
    load_services(TABLE_NAMES, workspace.lake, workspace.warehouse)
    return compute_answers(workspace.warehouse)


def land_added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land two deliveries and return each landed row with its file's extra columns exploded."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    for feed_dir in _publish_deliveries(dataset, workspace):
        land_feed(feed_dir, workspace.lake, SERVICES)
    return read_landed_rows(workspace.lake, with_added=True).selectExpr(
        "service",
        *FILE_KEY,
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "total_amount",
        "sr_flag",
        f"explode_outer({ADDED_COLUMNS}) AS (column_name, cell)",
    )


def refresh_from_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables from one delivery, refresh from the next and return monthly row counts."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    lake = workspace.lake
    warehouse = workspace.warehouse
    initial_dir, reissue_dir = _publish_deliveries(dataset, workspace)
    write_csv(dataset.zones(), lake.zone_file)
    load_services([ZONE_SERVICE], lake, warehouse)

    join_keys = ["service", *FILE_KEY]
    actions = dict.fromkeys(refresh(initial_dir, lake, warehouse), "kept")
    counts_before = materialize(
        aggregate(read_stored_trips(warehouse), join_keys, rows_before="count(*)")
    )
    actions |= refresh(reissue_dir, lake, warehouse)
    rows = [(service, *month, action) for (service, month), action in actions.items()]
    return (
        create_literal_df(
            spark, rows, {"service": "string", **FILE_KEY_TYPES, "action": "string"}
        )
        .join(counts_before, join_keys, "left")
        .join(summarize_stored_data(lake, warehouse), join_keys, "left")
        .fillna(0, ["rows_before", "rejected_lines", "rows_landed", "rows_loaded"])
    )


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift (missing, added or moved columns) per CSV file in two deliveries."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        feed_text.header_drift(*delivery).selectExpr(f"{delivery_no} AS delivery", "*")
        for delivery_no, delivery in enumerate(
            [dataset.feed_archive(), dataset.feed_reissues()], 1
        )
    )


def monthly_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly files that a landing run expects and whether each was delivered."""
    return build_file_manifest(
        *Dataset(spark, data_dir).feed_archive(), SERVICES, YEARS
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and first five rows of every delivered file."""
    return feed_text.preview_rows(*Dataset(spark, data_dir).feed_archive())


def scan_csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from a full scan."""
    return feed_text.infer_column_types(*Dataset(spark, data_dir).feed_archive())


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines rejected during landing to a quarantine directory and return them."""
    rejected = feed_text.find_rejected_lines(
        *Dataset(spark, data_dir).feed_archive(), YEARS
    )
    quarantine_dir = Workspace(spark).path("quarantine")
    rejected.write.parquet(quarantine_dir)
    return spark.read.schema(rejected.schema).parquet(quarantine_dir)


def _land_dataset(dataset: Dataset, workspace: Workspace) -> None:
    restore_feed_files(*dataset.feed_archive(), workspace.path("feed"))
    land_feed(workspace.path("feed"), workspace.lake, SERVICES, YEARS)


def _publish_deliveries(dataset: Dataset, workspace: Workspace) -> list[str]:
    """Write the initial and later deliveries as gzip files and return their directories."""
    deliveries = {
        workspace.path("feed"): dataset.feed_archive(),
        workspace.path("later_feed"): dataset.feed_reissues(),
    }
    write_tasks = [
        partial(restore_feed_files, *archive, path)
        for path, archive in deliveries.items()
    ]
    run_concurrently(dataset.spark, write_tasks)
    return list(deliveries)
