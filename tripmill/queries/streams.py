"""Replay the source files through the streaming jobs.

The files arrive out of order in two batches. The stream stops after the first and restarts from its
checkpoint for the second, as it does between scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.frames import aggregate
from tripmill.functions.file_names import feed_name_parts
from tripmill.functions.numbers import sum_money
from tripmill.plans.landing import read_landed_rows
from tripmill.queries.dataset import Dataset
from tripmill.queries.workspace import Workspace
from tripmill.runtime import run_concurrently
from tripmill.services import FHV, FILE_KEY, YELLOW, Service
from tripmill.sources.feed_archive import restore_feed_files
from tripmill.streaming import ingest, summaries
from tripmill.streaming.hourly import HourlyPickups
from tripmill.streaming.sessions import BaseSessions

_ARRIVAL_BATCH_FILTERS = ("file_month > 6", "file_month <= 6 OR file_month IS NULL")


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files from any year into the lake as they arrive, and summarise the landed rows."""
    headers, lines = Dataset(spark, data_dir).feed_archive()
    dated_headers = headers.selectExpr("*", *feed_name_parts("file_name"))
    workspace = Workspace(spark)
    feed_dir = workspace.path("feed")
    for batch_filter in _ARRIVAL_BATCH_FILTERS:
        restore_feed_files(dated_headers.filter(batch_filter), lines, feed_dir)
        query = ingest.land_arrivals(
            feed_dir, workspace.lake, workspace.path("progress")
        )
        query.awaitTermination()
    return aggregate(
        read_landed_rows(workspace.lake),
        ["service", *FILE_KEY],
        row_count="count(*)",
        located_rows="count(dolocationid)",
        total_amount=f"double({sum_money('total_amount')})",
    )


def load_files_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yellow taxi files as they arrive in the lake, and return the resulting table."""
    workspace = Workspace(spark)
    start_query = partial(
        ingest.load_arrivals, workspace.lake, workspace.warehouse, [YELLOW]
    )
    _replay_arrivals(Dataset(spark, data_dir), [YELLOW], workspace, start_query)
    return workspace.warehouse.read(YELLOW.table)


def stream_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update pickup counts per season, time of day and weekday as files arrive."""
    return _run_streaming_summary(Dataset(spark, data_dir), summaries.pickup_counts())


def stream_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update revenue per drop-off zone name as green and yellow taxi files arrive."""
    dataset = Dataset(spark, data_dir)
    return _run_streaming_summary(
        dataset, summaries.build_zone_revenue_summary(dataset.zones())
    )


def stream_base_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each for-hire base's dispatch activity as files arrive."""
    workspace = Workspace(spark)
    sessions = BaseSessions(workspace.warehouse)
    _replay_arrivals(
        Dataset(spark, data_dir),
        [FHV],
        workspace,
        partial(sessions.follow, workspace.lake),
    )
    return sessions.read()


def stream_hourly_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow taxi pickups per zone and clock hour, deduplicating redelivered rows."""
    workspace = Workspace(spark)
    pickups = HourlyPickups(workspace.warehouse, YELLOW)

    def start_query(checkpoint_dir: str) -> StreamingQuery:
        stream_df = workspace.lake.read_stream(YELLOW)
        parallelism = spark.sparkContext.defaultParallelism
        return pickups.follow(stream_df, checkpoint_dir, state_partitions=parallelism)

    _replay_arrivals(Dataset(spark, data_dir), [YELLOW], workspace, start_query)
    return pickups.read()


def _run_streaming_summary(
    dataset: Dataset, summary: summaries.IncrementalSummary
) -> DataFrame:
    workspace = Workspace(dataset.spark)
    start_query = partial(summary.follow, workspace.lake, workspace.warehouse)
    _replay_arrivals(dataset, summary.services, workspace, start_query)
    return workspace.warehouse.read(summary.name)


def _replay_arrivals(
    dataset: Dataset,
    services: Sequence[Service],
    workspace: Workspace,
    start_query: Callable[[str], StreamingQuery],
) -> None:
    write_batch = workspace.lake.replace_months
    for batch_filter in _ARRIVAL_BATCH_FILTERS:
        run_concurrently(
            dataset.spark,
            [
                partial(write_batch, s, dataset.raw(s).filter(batch_filter))
                for s in services
            ],
        )
        start_query(workspace.path("progress")).awaitTermination()
