"""Summary tables that are updated incrementally as monthly files arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmill.frames import aggregate, create_literal_df, union_all
from tripmill.functions.numbers import sum_money
from tripmill.months import Month, month_filter
from tripmill.operators.spread import plan_file_batches
from tripmill.plans.cleaning import (
    DEFAULT_OPTIONS,
    TRIP_TYPES,
    union_trips,
    clean_files,
    collect_file_stats,
)
from tripmill.plans.options import TableOptions
from tripmill.reports.zone_join import join_zone_lookup
from tripmill.services import FILE_KEY, METERED, SERVICES, Service
from tripmill.sources.lake import Lake
from tripmill.sources.warehouse import Table, Warehouse
from tripmill.streaming.arrivals import Arrivals, stream_lake_arrivals

_SERVICE_FILE_KEY = ("service", *FILE_KEY)


@dataclass(frozen=True)
class IncrementalSummary:
    """Maintains the summary table `name` from one small partial aggregate per monthly file.

    `share` computes partial aggregates keyed by service and file, and `combine` merges them into
    the summary. The partial aggregates are the stream's state. They are stored by file, so only
    new files are cleaned, and reprocessing a file overwrites its partial aggregate. Each update
    rewrites the whole summary, so this suits summaries whose size does not grow with trip volume.
    Files are cleaned with the options of their service's table, if the warehouse has one. A very
    large backlog is cleaned in batches of whole files, shuffled separately to bound task size.
    """

    name: str
    services: Sequence[Service]
    share: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def follow(
        self,
        lake: Lake,
        warehouse: Warehouse,
        checkpoint: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        empty_partials_df = self.share(create_literal_df(lake.spark, [], TRIP_TYPES))
        partials_table = Table.like(
            f"{self.name}_by_file", empty_partials_df, _SERVICE_FILE_KEY
        )
        summary_table = Table.like(self.name, self.combine(empty_partials_df))
        warehouse.declare(summary_table)

        def clean_months(service: Service, months: Sequence[Month]) -> DataFrame:
            options = TableOptions(warehouse, service).read() or DEFAULT_OPTIONS
            raw_df = lake.read(service)
            file_stats = collect_file_stats(
                raw_df.filter(month_filter(months)), service
            )
            return union_all(
                union_trips(
                    {service: clean_files(raw_df, service, batch, file_stats, options)}
                )
                for batch, _ in plan_file_batches(file_stats.rows)
            )

        def update_summary(arrivals: Arrivals) -> None:
            trips_df = union_all(clean_months(*arrival) for arrival in arrivals.items())
            partitions = [
                (service.name, *month)
                for service in arrivals
                for month in arrivals[service]
            ]
            new_partials_df = self.share(trips_df).hint("rebalance", *_SERVICE_FILE_KEY)
            warehouse.replace_partitions(partials_table, new_partials_df, partitions)
            warehouse.overwrite(
                summary_table, self.combine(warehouse.read(partials_table.name))
            )

        return stream_lake_arrivals(
            lake, self.services, update_summary, checkpoint, trigger_interval, max_files
        )


def pickup_counts() -> IncrementalSummary:
    """Build trip counts by season, time of day and weekday. Seasons exclude null pickup times."""

    def aggregate_by_file(trips_df: DataFrame) -> DataFrame:
        group_keys = [*_SERVICE_FILE_KEY, "season", "pickup_timeofday", "day_of_week"]
        return aggregate(
            trips_df, group_keys, trips="count(*)", timed="count(pickup_time)"
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        unpivoted_df = partials_df.selectExpr("""stack(
            3,
            'season', season, timed,
            'pickup_timeofday', pickup_timeofday, trips,
            'day_of_week', day_of_week, trips
        ) AS (dimension, label, trips)""")
        return aggregate(unpivoted_df, ["dimension", "label"], trips="sum(trips)")

    return IncrementalSummary(
        "pickup_counts", SERVICES, aggregate_by_file, merge_partials
    )


def build_zone_revenue_summary(zones_df: DataFrame) -> IncrementalSummary:
    """Build a summary of metered trip counts and total amounts by drop-off zone name."""

    def aggregate_by_file(trips_df: DataFrame) -> DataFrame:
        group_keys = [*_SERVICE_FILE_KEY, "dropoff_location_id"]
        return aggregate(
            trips_df, group_keys, trips="count(*)", amount=sum_money("total_amount")
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return aggregate(
            join_zone_lookup(partials_df, zones_df, "dropoff_location_id"),
            ["zone_name"],
            trips="sum(trips)",
            total_amount="double(sum(amount))",
        )

    return IncrementalSummary(
        "zone_revenue", METERED, aggregate_by_file, merge_partials
    )
