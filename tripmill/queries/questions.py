"""Answer the four business questions from freshly loaded tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.loading import TripLoader
from tripmill.plans.tables import load_zones, read_stored_trips, read_stored_zones
from tripmill.queries.dataset import Dataset
from tripmill.queries.workspace import Workspace
from tripmill.reports import questions
from tripmill.runtime import run_concurrently
from tripmill.services import METERED, SERVICES, Service
from tripmill.sources.warehouse import Warehouse


def busiest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season with the most pickups across all three services."""
    return questions.busiest_season(
        read_stored_trips(_load_warehouse(spark, data_dir, SERVICES))
    )


def busiest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period of the day with the most pickups across all three services."""
    return questions.busiest_period(
        read_stored_trips(_load_warehouse(spark, data_dir, SERVICES))
    )


def busiest_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week with the most pickups across all three services."""
    return questions.busiest_weekday(
        read_stored_trips(_load_warehouse(spark, data_dir, SERVICES))
    )


def top_revenue_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-off zone with the highest total amount paid across green and yellow trips."""
    warehouse = _load_warehouse(spark, data_dir, METERED, zones=True)
    return questions.top_revenue_zone(
        read_stored_trips(warehouse, METERED), read_stored_zones(warehouse)
    )


def sql_question_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full rankings for all four questions with a SQL script over the loaded tables."""
    return questions.rankings(_load_warehouse(spark, data_dir, SERVICES, zones=True))


def _load_warehouse(
    spark: SparkSession, data_dir: str, services: Sequence[Service], zones: bool = False
) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    warehouse = Workspace(spark).warehouse
    load_tasks = [
        partial(TripLoader(warehouse, service).load, dataset.raw(service))
        for service in services
    ]
    if zones:
        load_tasks.append(partial(load_zones, dataset.zones(), warehouse))
    run_concurrently(spark, load_tasks)
    return warehouse
