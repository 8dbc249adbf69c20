"""Stream published CSV files into the lake, and new lake files into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.file_names import (
    FEED_SUFFIX,
    extract_feed_name,
    parse_file_name,
)
from tripmill.plans.cleaning import CleaningOptions
from tripmill.plans.landing import land_files
from tripmill.plans.loading import TripLoader
from tripmill.runtime import run_concurrently
from tripmill.services import SERVICES, Service
from tripmill.sources.feed import find_feed_files
from tripmill.sources.files import FILE_STREAM_OPTIONS
from tripmill.sources.lake import Lake
from tripmill.sources.warehouse import Warehouse
from tripmill.streaming.arrivals import Arrivals, stream_lake_arrivals, start

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def land_arrivals(
    feed_dir: str, lake: Lake, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each validly named file once as it appears in `feed_dir`, regardless of year.

    The stream contains only paths. Each file is then read as CSV using its own header.
    """

    def land_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_keys = {
            parse_file_name(name, FEED_SUFFIX)
            for (name,) in batch_df.distinct().collect()
        }
        land_files(
            find_feed_files(lake.spark, feed_dir, lambda *key: key in new_keys), lake
        )

    lake.create(SERVICES)
    files_df = lake.spark.readStream.load(
        feed_dir,
        "binaryFile",
        _FILE_SCHEMA,
        recursiveFileLookup=True,
        **FILE_STREAM_OPTIONS,
    )
    file_names_df = files_df.selectExpr(extract_feed_name("path"))
    return start(file_names_df.writeStream.foreachBatch(land_batch), checkpoint, every)


def load_arrivals(
    lake: Lake,
    warehouse: Warehouse,
    services: Sequence[Service],
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
    options: CleaningOptions | None = None,
) -> StreamingQuery:
    """Clean each monthly file that arrives in the lake and commit it to its service's table."""
    loaders = {service: TripLoader(warehouse, service, options) for service in services}
    for loader in loaders.values():
        warehouse.declare(loader.trips)

    def load_batch(arrivals: Arrivals) -> None:
        load_tasks = [
            partial(loaders[service].load, lake.read(service), months)
            for service, months in arrivals.items()
        ]
        run_concurrently(lake.spark, load_tasks)

    return stream_lake_arrivals(
        lake, services, load_batch, checkpoint, every, max_files
    )
