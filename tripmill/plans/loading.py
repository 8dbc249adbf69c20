"""Load a service's raw rows into its table, in units of whole monthly files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripmill.frames import aggregate, validate_schema, create_literal_df, union_all
from tripmill.functions.calendar import UNKNOWN_SEASON, TimeRange, range_label
from tripmill.months import Month, month_filter, collect_file_months
from tripmill.operators.spread import plan_file_batches
from tripmill.plans.cleaning import (
    NOT_AN_INTEGER,
    TIME_COLUMNS,
    UNREADABLE_TIME,
    RawFileStats,
    CleaningOptions,
    clean_files,
    normalize_raw_rows,
    get_rejected_rows,
    collect_file_stats,
)
from tripmill.plans.options import TableOptions
from tripmill.runtime import run_concurrently
from tripmill.services import FILE_KEY, FILE_KEY_TYPES, Service
from tripmill.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

LOADED = "loaded"
NO_RATE_CODE = "no_rate_code"

# Reasons a strict load rejects a file. The first that applies is reported.
_FAILURE_REASONS = (NO_RATE_CODE, UNREADABLE_TIME, NOT_AN_INTEGER)


class FileCounts(NamedTuple):
    """Row counts from loading one file."""

    rows_read: int = 0
    rows_quarantined: int = 0
    rows_loaded: int = 0


class TripLoader:
    """Manages a service's trip table, quarantine table, and logs of loaded and rejected files.

    A load writes the files' partitions first and then records them in the log. Partitions are
    overwritten, so a file that was written but never recorded can be reloaded without duplicates.

    The first load persists its `options` with the table. Later loads may omit them; passing
    different options raises `OptionsMismatchError` before anything is written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        service: Service,
        options: CleaningOptions | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.service = service
        self._wanted_options = options
        self._table_options = TableOptions(warehouse, service)
        error_types = {"bad_column": "string", "reason": "string"}
        count_types = dict.fromkeys([*FileCounts._fields, "commit_no"], "bigint")
        self.trips = Table(service.table, service.table_types, FILE_KEY)
        self.quarantine = Table(
            f"{service.name}_quarantine", service.lake_types | error_types, FILE_KEY
        )
        self.log = Table(f"{service.name}_load_log", FILE_KEY_TYPES | count_types)
        rejection_types = FILE_KEY_TYPES | {
            "reason": "string",
            "after_commit_no": "bigint",
        }
        self.refusals = Table(f"{service.name}_refusals", rejection_types)

    def options(self) -> CleaningOptions:
        """Resolve this loader's options, persisting them if the table has none yet."""
        return self._table_options.settle(self._wanted_options)

    def load(
        self, raw_df: DataFrame, months: Sequence[Month] | None = None
    ) -> dict[Month, FileCounts]:
        """Load the given monthly files (all by default), overwriting earlier versions.

        `raw_df` is scanned three times: one column for stats, then for trips and for the quarantine.
        """
        stats = collect_file_stats(
            raw_df if months is None else raw_df.filter(month_filter(months)),
            self.service,
        )
        months = list(stats.rows) if months is None else months
        self.write(raw_df, months, stats)
        return self.record(stats, months)

    def load_new(
        self,
        raw_df: DataFrame,
        months: Sequence[Month] | None = None,
        files_per_commit: int = 24,
    ) -> dict[Month, FileCounts]:
        """Incrementally load the files that are not yet in the log, oldest first.

        Used both for the monthly run and to resume after a failure, which requires reprocessing at
        most `files_per_commit` files.
        """
        validate_schema(
            raw_df, self.service.lake_types, f"raw {self.service.name} rows"
        )
        pending = self.pending(
            collect_file_months(raw_df) if months is None else months
        )
        counts = {}
        for start in range(0, len(pending), files_per_commit):
            counts |= self.load(raw_df, pending[start : start + files_per_commit])
        return counts

    def load_strictly(self, raw_df: DataFrame) -> dict[Month, str]:
        """Load only files that pass validation, and return `LOADED` or a rejection reason per file.

        A rejected file leaves any earlier version of its month in place and is logged in `refusals`.
        """
        statuses = self._validate(raw_df)
        self.load(
            raw_df, [month for month, status in statuses.items() if status == LOADED]
        )
        if rejections := {
            month: status for month, status in statuses.items() if status != LOADED
        }:
            commit_no = _last_commit_no(self._log_entries())
            rows = [(*month, reason, commit_no) for month, reason in rejections.items()]
            self._commit(self.refusals, rows)
        for month, reason in rejections.items():
            logger.warning("%s %s is refused: %s", self.service.name, month, reason)
        return statuses

    def refused(self) -> dict[Month, str]:
        """Return the reason for each file rejected by a strict load and not loaded since."""
        entries = sorted(self._log_entries(), key=lambda entry: entry.commit_no)
        last_commit_by_month = {Month(*entry[:2]): entry.commit_no for entry in entries}
        rejections = (
            self.warehouse.open(self.refusals).orderBy("after_commit_no").collect()
        )
        return {
            Month(*key): reason
            for *key, reason, after_commit_no in rejections
            if last_commit_by_month.get(Month(*key), 0) <= after_commit_no
        }

    def switch_seasons(
        self, seasons: Sequence[TimeRange], fallback: str = UNKNOWN_SEASON
    ) -> list[Month]:
        """Backfill season labels on the stored trips and use these seasons for all later loads.

        Rewrites and returns only the months in which a label changes. If interrupted, rerun it to
        complete the backfill.
        """
        options = replace(
            self.options(), seasons=tuple(seasons), season_fallback=fallback
        )
        season = expr(range_label(TIME_COLUMNS, seasons, fallback))
        trips_df = self.warehouse.open(self.trips)
        if months := collect_file_months(
            trips_df.filter(~season.eqNullSafe(col("season")))
        ):
            relabelled_df = trips_df.filter(month_filter(months)).withColumn(
                "season", season
            )
            self.warehouse.overwrite(self.trips, relabelled_df)
        self._table_options.record(options)
        self._wanted_options = None
        return months

    def write(
        self, raw_df: DataFrame, months: Sequence[Month], stats: RawFileStats
    ) -> None:
        """Overwrite these files' trip and quarantine partitions without updating the load log.

        Large inputs are cleaned and written in batches of whole files to keep task size bounded.
        """
        options = self.options()
        row_counts = {month: stats.rows.get(month, 0) for month in months}

        def write_trips() -> None:
            for batch, _ in plan_file_batches(row_counts):
                trips_df = clean_files(raw_df, self.service, batch, stats, options)
                self.warehouse.replace_partitions(self.trips, trips_df, batch)

        def write_quarantine() -> None:
            for batch, _ in plan_file_batches(row_counts):
                batch_stats = stats._replace(
                    rows={month: row_counts[month] for month in batch}
                )
                rejected_df = get_rejected_rows(
                    raw_df.filter(month_filter(batch)), self.service, batch_stats
                )
                self.warehouse.replace_partitions(self.quarantine, rejected_df, batch)

        run_concurrently(raw_df.sparkSession, [write_trips, write_quarantine])

    def record(
        self, stats: RawFileStats, months: Sequence[Month]
    ) -> dict[Month, FileCounts]:
        """Count the stored rows for these files and append the counts to the load log."""
        counts, entries = run_concurrently(
            self.warehouse.spark,
            [partial(self._count, stats, months), self._log_entries],
        )
        commit_no = _last_commit_no(entries) + 1
        self._commit(
            self.log,
            [
                (*month, *file_counts, commit_no)
                for month, file_counts in counts.items()
            ],
        )

        for month, file_counts in counts.items():
            logger.info("%s %s: %s", self.service.name, month, file_counts)
        num_rows = sum(
            file_counts.rows_loaded
            for file_counts in (_get_latest_file_counts(entries) | counts).values()
        )
        num_columns = len(self.trips.data_columns)
        logger.info(
            "%s has %d rows and %d columns", self.trips.name, num_rows, num_columns
        )
        return counts

    def recorded(self) -> dict[Month, FileCounts]:
        """Return the row counts from the latest load of each file in the log."""
        return _get_latest_file_counts(self._log_entries())

    def pending(self, months: Sequence[Month]) -> list[Month]:
        """Return the `months` that are not yet in the load log, oldest first."""
        return sorted(set(months).difference(self.recorded()))

    def _log_entries(self) -> list:
        """Collect the full load log, which has one row per load of a monthly file."""
        return self.warehouse.open(self.log).collect()

    def _commit(self, table: Table, rows: list[tuple]) -> None:
        """Append rows as a single small file so that the commit is atomic."""
        entries_df = create_literal_df(self.warehouse.spark, rows, table.types)
        self.warehouse.append(table, entries_df.coalesce(1))

    def _count(
        self, stats: RawFileStats, months: Sequence[Month]
    ) -> dict[Month, FileCounts]:
        """Count rows per file at each stage. Stored row counts come from Parquet footers."""
        tagged_df = union_all(
            self.warehouse.read(table.name)
            .filter(month_filter(months))
            .selectExpr(*FILE_KEY, f"{table is self.trips} AS is_trip")
            for table in (self.quarantine, self.trips)
        )
        totals_df = aggregate(
            tagged_df, FILE_KEY, bad="count_if(NOT is_trip)", good="count_if(is_trip)"
        )
        stored_counts = {
            Month(year, month): counts for year, month, *counts in totals_df.collect()
        }
        return {
            month: FileCounts(stats.rows.get(month, 0), *stored_counts.get(month, ()))
            for month in months
        }

    def _validate(self, raw_df: DataFrame) -> dict[Month, str]:
        all_codes_null = "count(ratecodeid) = 0" if self.service.metered else "false"
        code_checks_df = aggregate(
            normalize_raw_rows(raw_df, self.service),
            FILE_KEY,
            reason=f"IF({all_codes_null}, '{NO_RATE_CODE}', NULL)",
        )
        rejections_df = (
            get_rejected_rows(raw_df, self.service)
            .select(*FILE_KEY, "reason")
            .distinct()
        )
        results = {
            (Month(*key), reason)
            for *key, reason in code_checks_df.union(rejections_df).collect()
        }
        return {
            month: next(
                (reason for reason in _FAILURE_REASONS if (month, reason) in results),
                LOADED,
            )
            for month in sorted({month for month, _ in results})
        }


def _last_commit_no(entries: list) -> int:
    return max((entry.commit_no for entry in entries), default=0)


def _get_latest_file_counts(entries: list) -> dict[Month, FileCounts]:
    sorted_entries = sorted(entries, key=lambda entry: entry.commit_no)
    return {
        Month(year, month): FileCounts(*counts)
        for year, month, *counts, _ in sorted_entries
    }
