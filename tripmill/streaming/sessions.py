"""Incrementally sessionize each for-hire base's pickups as monthly files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.text import normalize_base_number
from tripmill.functions.times import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    to_epoch_seconds,
)
from tripmill.months import Month, month_filter
from tripmill.operators.timeline import merge_sessions
from tripmill.plans.cleaning import clean_trips
from tripmill.plans.shares import replacing_shares
from tripmill.services import FHV, FILE_KEY, FILE_KEY_TYPES
from tripmill.sources.lake import Lake
from tripmill.sources.warehouse import Table, Warehouse
from tripmill.streaming.arrivals import Arrivals, stream_lake_arrivals

_PERIOD_SECONDS = 32 * SECONDS_PER_DAY

_SPAN_TYPES = {"base": "string", "start": "bigint", "end": "bigint", "events": "bigint"}


class BaseSessions:
    """Groups each base's pickups into sessions, split at gaps longer than `max_gap_seconds`.

    The session count grows with trip volume, so a batch must avoid re-merging the full history.
    Sessions are stored in three tables, each merged from the previous one:

    - `by_file`: sessions within one file and one period of about a month;
    - `by_period`: sessions within a period, recomputed only for periods affected by a batch;
    - `across_periods`: sessions near a period boundary (at most two per base and period), merged.
    """

    def __init__(self, warehouse: Warehouse, max_gap_seconds: int = 30 * 60) -> None:
        self.warehouse = warehouse
        self.max_gap = max_gap_seconds
        column_types = _SPAN_TYPES | {"period": "bigint"}
        self.by_file = Table(
            "base_sessions_by_file", column_types | FILE_KEY_TYPES, FILE_KEY
        )
        self.by_period = Table(
            "base_sessions_by_period", column_types | {"edge": "boolean"}, ["period"]
        )
        self.across_periods = Table("base_sessions_across_periods", _SPAN_TYPES)

    def follow(
        self,
        lake: Lake,
        checkpoint: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        def update_sessions(arrivals: Arrivals) -> None:
            months = arrivals[FHV]
            self.apply(
                clean_trips(lake.read(FHV).filter(month_filter(months)), FHV), months
            )

        return stream_lake_arrivals(
            lake, [FHV], update_sessions, checkpoint, trigger_interval, max_files
        )

    def read(self) -> DataFrame:
        """Return `base`, `first_pickup`, `last_pickup` and `trips` for every session."""
        interior_df = (
            self.warehouse.open(self.by_period).filter("NOT edge").select(*_SPAN_TYPES)
        )
        return interior_df.unionByName(
            self.warehouse.open(self.across_periods)
        ).selectExpr(
            "base",
            f"{from_epoch_seconds('start')} AS first_pickup",
            f"{from_epoch_seconds('end')} AS last_pickup",
            "events AS trips",
        )

    def apply(self, trips_df: DataFrame, months: Sequence[Month]) -> None:
        """Update sessions, treating `trips_df` as the full contents of the files for `months`."""
        file_sessions_df = self._within_files(trips_df)
        with replacing_shares(
            self.warehouse, self.by_file, file_sessions_df, months, "period"
        ) as affected:
            sessions_df = self._within_periods(affected.shares).hint(
                "rebalance", "period"
            )
            self.warehouse.replace_partitions(
                self.by_period, sessions_df, affected.partitions
            )
        boundary_df = self.warehouse.open(self.by_period).filter("edge")
        self.warehouse.overwrite(
            self.across_periods, merge_sessions(boundary_df, ["base"], self.max_gap)
        )

    def _within_files(self, trips_df: DataFrame) -> DataFrame:
        pickups_df = trips_df.selectExpr(
            *FILE_KEY,
            f"{normalize_base_number('dispatching_base_num')} AS base",
            f"{to_epoch_seconds('pickup_time')} AS start",
        )
        spans_df = pickups_df.dropna().selectExpr(
            "*",
            "start AS end",
            "1 AS events",
            f"{_period_index_sql('start')} AS period",
        )
        return merge_sessions(spans_df, [*FILE_KEY, "period", "base"], self.max_gap)

    def _within_periods(self, spans_df: DataFrame) -> DataFrame:
        period_bounds = _period_index_sql(f"start - {self.max_gap}"), _period_index_sql(
            f"end + {self.max_gap}"
        )
        sessions_df = merge_sessions(spans_df, ["period", "base"], self.max_gap)
        return sessions_df.selectExpr("*", f"{' != '.join(period_bounds)} AS edge")


def _period_index_sql(epoch_seconds: str) -> str:
    return f"floor(({epoch_seconds}) / {_PERIOD_SECONDS})"
