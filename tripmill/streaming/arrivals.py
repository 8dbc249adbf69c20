"""Convert a file stream into handler calls for complete monthly files.

Cleaning requires an entire monthly file, but a large one has many part files that can be split
across micro-batches. The stream therefore only detects which months have new data, and those are
then read in full. Handlers overwrite their stored output for a month, so replayed batches, months
split across batches and republished months are all handled the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmill.months import Month
from tripmill.plans.cleaning import union_by_service
from tripmill.services import FILE_KEY, Service
from tripmill.sources.lake import Lake

Arrivals = Mapping[Service, Sequence[Month]]


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or `availableNow` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stream_lake_arrivals(
    lake: Lake,
    services: Sequence[Service],
    handler: Callable[[Arrivals], None],
    checkpoint: str,
    trigger_interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` with the months in which each service has new rows."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        file_keys = sorted(batch_df.distinct().collect())
        months_by_service = {
            service: [Month(*key) for name, *key in file_keys if name == service.name]
            for service in services
        }
        if arrivals := {
            service: months for service, months in months_by_service.items() if months
        }:
            handler(arrivals)

    streams = {
        service: lake.read_stream(service, max_files).select(*FILE_KEY)
        for service in services
    }
    return start(
        union_by_service(streams).writeStream.foreachBatch(process_batch),
        checkpoint,
        trigger_interval,
    )
