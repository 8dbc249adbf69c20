"""Data quality audits: raw file profiles, rows removed by cleaning and remaining anomalies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.audits import coverage, fares, raw_files
from tripmill.plans.cleaning import union_by_service, get_rejected_rows
from tripmill.plans.loading import TripLoader
from tripmill.queries.dataset import Dataset
from tripmill.queries.workspace import Workspace
from tripmill.runtime import run_concurrently
from tripmill.services import METERED, SERVICES, YELLOW, Service


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit of per-file row counts before and after each cleaning step."""
    counts = Dataset(spark, data_dir).per_service(raw_files.cleaning_row_counts)
    return Workspace(spark).store("cleaning_row_counts", counts)


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and report rows with values that do not fit the target table's schema."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)

    def quarantine_rows(service: Service) -> DataFrame:
        rejected = get_rejected_rows(dataset.raw(service), service)
        quarantined = workspace.store(f"{service.name}_quarantine", rejected)
        return raw_files.summarize_rejections(quarantined, service)

    summaries = run_concurrently(
        spark, [partial(quarantine_rows, service) for service in SERVICES]
    )
    return union_by_service(dict(zip(SERVICES, summaries, strict=True)))


def rate_code_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's most frequent rate code, used to impute nulls, and its support."""
    return Dataset(spark, data_dir).per_service(raw_files.rate_code_support, METERED)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and ranges for every feed column in every file."""
    return Dataset(spark, data_dir).per_service(raw_files.column_profile)


def dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate yellow rows, including cross-file duplicates that per-file cleaning misses."""
    return raw_files.deduplicate_across_files(
        Dataset(spark, data_dir).raw(YELLOW), YELLOW
    )


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw yellow rows added or removed by a later delivery."""
    dataset = Dataset(spark, data_dir)
    return raw_files.diff_delivery(
        dataset.raw(YELLOW), dataset.reissues(YELLOW), YELLOW
    )


def stale_table_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months of the yellow table are stale after a later delivery is landed."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    lake = workspace.lake
    warehouse = workspace.warehouse
    lake.replace_months(YELLOW, dataset.raw(YELLOW))
    TripLoader(warehouse, YELLOW).load(lake.read(YELLOW))
    lake.replace_months(YELLOW, dataset.reissues(YELLOW))
    return raw_files.reconcile_table_months(
        lake.read(YELLOW), warehouse.read(YELLOW.table), YELLOW
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's trips by the offset between the trip month and the file month."""
    return coverage.late_rows_by_file(Dataset(spark, data_dir).trips())


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue dropped by an inner join to the zone lookup."""
    dataset = Dataset(spark, data_dir)
    return coverage.unmatched_locations(dataset.trips(), dataset.zones())


def unlabelled_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why trips have no season label."""
    return coverage.unlabelled_seasons(Dataset(spark, data_dir).trips())


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's trips with a negative, zero or over-24-hour duration, or excess speed."""
    return coverage.implausible_trips(Dataset(spark, data_dir).trips())


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between trip totals and the sum of their charges, per vendor."""
    return fares.fare_reconciliation(Dataset(spark, data_dir).trips(METERED))


def refunded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the loaded trips whose revenue they reverse."""
    dataset = Dataset(spark, data_dir)
    return fares.match_refunds_to_trips(
        dataset.trips(METERED), dataset.per_service(fares.refunds, METERED)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route."""
    return fares.route_fare_outliers(Dataset(spark, data_dir).trips(METERED))


def fare_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare distribution."""
    return fares.fare_drift_by_file(Dataset(spark, data_dir).trips(METERED))
