"""Clean a service's raw rows into trips, as one lazy plan over any number of monthly files.

The following steps are applied in order within each file:

1. Deduplicate rows on all feed columns.
2. Impute missing rate codes with the file's mode.
3. Filter metered trips to those with a positive distance and fare.
4. Reject rows with a value that is invalid for the table's column types.
5. Rename and cast columns to the warehouse schema, and add calendar labels.

The file key is only used as an extra grouping column, so a large file is distributed over all
tasks. Step 1 is the only full-row shuffle. It is sized from file stats, which are collected
beforehand by scanning at most one column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.frames import aggregate, validate_schema, union_all
from tripmill.functions import calendar
from tripmill.functions.numbers import is_not_integer, format_number
from tripmill.functions.times import is_unreadable_time, parse_timestamp
from tripmill.months import Month, month_filter, month_filter_sql
from tripmill.operators.spread import repartition_by_keys, repartition_by_file
from tripmill.runtime import run_concurrently
from tripmill.services import FHV, FILE_KEY, GREEN, Field, Service

# Columns validated against the table's types. A rejected row reports its first invalid column.
TIME_COLUMNS = ("pickup_time", "dropoff_time")
INTEGER_COLUMNS = ("vendor_id", "passengers", "rate_code_id", "payment_type")

UNREADABLE_TIME = "unreadable_time"
NOT_AN_INTEGER = "not_an_integer"

_INVALID_RATE_CODE = is_not_integer("nanvl(ratecodeid, NULL)")
_HAS_FILE_KEY = "file_year IS NOT NULL AND file_month IS NOT NULL"

# Unified schema for all services. Yellow has the same columns as green, with one named differently.
TRIP_TYPES = {"service": "string"} | GREEN.table_types | FHV.table_types
_COLUMN_ALIASES = {"sf_flag": "store_and_fwd_flag"}

# Sentinel strings stored in place of nulls in tables loaded with `legacy_values`.
_LEGACY_NULL_SENTINELS = {
    "dispatching_base_num": "None",
    "sr_flag": "nan",
    "affiliated_base_num": "None",
}


@dataclass(frozen=True)
class CleaningOptions:
    """Options that affect the data written by a load.

    seasons: time ranges; a trip is labelled with the first that contains both its timestamps.
    season_fallback: the label for trips that match no range.
    complete_rows_only: drop trips that still have a null feed column after imputation.
    legacy_values: stay compatible with older readers by storing the drop-off hour instead of its
        day period, and missing for-hire values as sentinel strings.
    """

    seasons: Sequence[calendar.TimeRange] = calendar.DEFAULT_SEASONS
    season_fallback: str = calendar.UNKNOWN_SEASON
    complete_rows_only: bool = False
    legacy_values: bool = False


DEFAULT_OPTIONS = CleaningOptions()


class RawFileStats(NamedTuple):
    """Raw row counts per file (`rows`) and the files with an invalid rate code (`doubtful`)."""

    rows: dict[Month, int]
    doubtful: list[Month]


def collect_file_stats(raw_df: DataFrame, service: Service) -> RawFileStats:
    """Collect per-file stats once for reuse by downstream plans, scanning at most one column."""
    validate_schema(raw_df, service.lake_types, f"raw {service.name} rows")
    invalid_expr = _INVALID_RATE_CODE if service.metered else "false"
    stats_rows = sorted(
        aggregate(
            raw_df, FILE_KEY, rows="count(*)", unfit=f"bool_or({invalid_expr})"
        ).collect()
    )
    return RawFileStats(
        {Month(*key): row_count for *key, row_count, _ in stats_rows},
        [Month(*key) for *key, _, has_invalid_code in stats_rows if has_invalid_code],
    )


def normalize_raw_rows(raw_df: DataFrame, service: Service) -> DataFrame:
    """Validate the raw schema, select columns in declared order and replace NaN with null."""
    validate_schema(raw_df, service.lake_types, f"raw {service.name} rows")
    return raw_df.selectExpr(*_normalized_column_exprs(service))


def clean_trips(
    raw_df: DataFrame,
    service: Service,
    options: CleaningOptions = DEFAULT_OPTIONS,
    keep: Mapping[str, str] | None = None,
    stats: RawFileStats | None = None,
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Clean `raw_df` and return the rows to load into the service's table.

    `keep` maps extra output columns to expressions over feed columns. Imputing `rate_code_id` costs
    nothing if the consumer does not use it, because Spark eliminates an unused left join on unique
    keys. Otherwise, imputation reads the deduplication shuffle a second time.

    `deal` overrides that shuffle for callers that need custom partitioning. It receives the feed
    rows and may add columns, as long as their values are identical across duplicate rows.
    """
    keep = keep or {}
    feed = normalize_raw_rows(raw_df, service)
    stats = stats or _collect_feed_stats(feed, service)
    feed = deal(feed) if deal else _repartition_for_dedup(feed, stats)
    columns = {
        name: name for name in [*service.table_types, *keep]
    } | _calendar_label_exprs(options)
    typed_sql = _typed_rows_sql(service, options, keep, stats)
    return _query_feeds(
        f"SELECT {_select_list_sql(columns)} FROM ({typed_sql})", {service: feed}
    )


def clean_files(
    raw_df: DataFrame,
    service: Service,
    months: Sequence[Month],
    stats: RawFileStats,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Clean the given files like `clean_trips`, with few files per task for well-sized part files.

    Timestamps are parsed once, before the shuffle, which also reduces the data to move and compare.
    """
    row_counts = {month: stats.rows[month] for month in months if month in stats.rows}
    feed = _parse_times(
        normalize_raw_rows(raw_df, service).filter(month_filter(months)), service
    )
    columns = {name: name for name in service.table_types} | _calendar_label_exprs(
        options
    )
    typed_sql = _typed_rows_sql(
        service, options, {name: name for name in TIME_COLUMNS}, stats
    )
    return _query_feeds(
        f"SELECT {_select_list_sql(columns)} FROM ({typed_sql})",
        {service: repartition_by_file(feed, row_counts)},
    )


def clean_all_trips(
    raw_dfs: Mapping[Service, DataFrame],
    options: CleaningOptions = DEFAULT_OPTIONS,
    only: Callable[[Service], str] = lambda service: "true",
) -> DataFrame:
    """Clean and union all services in one query, equivalent to `clean_trips` then `union_trips`.

    `only` returns a SQL predicate that selects the raw rows to process. Rate code modes are still
    computed over whole files.
    """
    feeds = {
        service: normalize_raw_rows(df, service) for service, df in raw_dfs.items()
    }
    jobs = [
        partial(_collect_feed_stats, feed, service) for service, feed in feeds.items()
    ]
    stats = dict(
        zip(feeds, run_concurrently(next(iter(raw_dfs.values())).sparkSession, jobs))
    )
    selects = [
        f"""SELECT {_select_list_sql(_unified_column_exprs(service) | _calendar_label_exprs(options))}
        FROM ({_typed_rows_sql(service, options, {}, stats[service], only(service))})"""
        for service in raw_dfs
    ]
    repartitioned_feeds = {
        service: _repartition_for_dedup(feed, stats[service])
        for service, feed in feeds.items()
    }
    return _query_feeds(" UNION ALL ".join(selects), repartitioned_feeds)


def validate_rows(raw_df: DataFrame, service: Service) -> DataFrame:
    """Return `copies`, `billable` and the first `bad_column` (if any) per distinct row of a file."""
    feed = normalize_raw_rows(raw_df, service)
    stats = _collect_feed_stats(feed, service)
    query = f"""
        SELECT file_year, file_month, copies, {is_billable(service)} AS billable,
               {_first_invalid_column_sql(service)} AS bad_column
        FROM (SELECT *, count(*) AS copies FROM {_feed_placeholder(service)} GROUP BY ALL)
        {_join_suspect_rate_code_mode_sql(service, stats)}
    """
    return _query_feeds(query, {service: _repartition_for_dedup(feed, stats)})


def get_rejected_rows(
    raw_df: DataFrame, service: Service, stats: RawFileStats | None = None
) -> DataFrame:
    """Return the full feed rows that `clean_trips` rejects, with `bad_column` and `reason`.

    Validation runs before deduplication, so only rejected rows are shuffled.
    """
    feed = normalize_raw_rows(raw_df, service)
    stats = stats or _collect_feed_stats(feed, service)
    reason_expr = (
        f"IF(bad_column IN {TIME_COLUMNS}, '{UNREADABLE_TIME}', '{NOT_AN_INTEGER}')"
    )
    query = f"""
        SELECT DISTINCT *, {reason_expr} AS reason
        FROM (
            SELECT feed.*, {_first_invalid_column_sql(service)} AS bad_column
            FROM {{unshuffled}} AS feed
            {_join_suspect_rate_code_mode_sql(service, stats)}
        )
        WHERE {is_billable(service)} AND bad_column IS NOT NULL
    """
    return _query_feeds(
        query, {service: _repartition_for_dedup(feed, stats)}, unshuffled=feed
    )


def is_billable(service: Service) -> str:
    """Return the SQL predicate for billable feed rows (step 3). A null distance or fare fails it."""
    return (
        "coalesce(trip_distance > 0 AND fare_amount > 0, false)"
        if service.metered
        else "true"
    )


def union_by_service(dfs: Mapping[Service, DataFrame]) -> DataFrame:
    """Union per-service DataFrames, adding a leading `service` column."""
    return union_all(
        df.selectExpr(f"'{service.name}' AS service", "*")
        for service, df in dfs.items()
    )


def union_trips(trip_dfs: Mapping[Service, DataFrame]) -> DataFrame:
    """Union per-service trips under the unified schema, filling missing columns with null."""
    aligned_dfs = (
        df.selectExpr(
            *[
                f"{expr} AS {name}"
                for name, expr in _unified_column_exprs(service).items()
            ]
        )
        for service, df in trip_dfs.items()
    )
    return union_all(aligned_dfs)


def _collect_feed_stats(feed: DataFrame, service: Service) -> RawFileStats:
    return collect_file_stats(feed.filter(_HAS_FILE_KEY), service)


def _parse_times(feed: DataFrame, service: Service) -> DataFrame:
    """Add parsed timestamps as `TIME_COLUMNS`, keeping the source string only if parsing fails.

    Each valid timestamp has exactly one string representation, so deduplication is unaffected.
    """
    source_columns = {name: service.feed_name(name) for name in TIME_COLUMNS}
    parsed_df = feed.withColumns(
        {
            name: F.expr(parse_timestamp(source))
            for name, source in source_columns.items()
        }
    )
    return parsed_df.withColumns(
        {
            source: F.expr(f"IF({name} IS NULL, {source}, NULL)")
            for name, source in source_columns.items()
        }
    )


def _repartition_for_dedup(feed: DataFrame, stats: RawFileStats) -> DataFrame:
    """Repartition feed rows into partitions of bounded size, co-locating duplicates."""
    return repartition_by_keys(feed, feed.columns, sum(stats.rows.values()))


def _query_feeds(
    query: str, feeds: Mapping[Service, DataFrame], **extra_dfs: DataFrame
) -> DataFrame:
    """Build a DataFrame from a SQL query, binding `feeds` and `extra_dfs` to its placeholders."""
    feed_dfs = {service.name: df for service, df in feeds.items()}
    return next(iter(feeds.values())).sparkSession.sql(query, **feed_dfs, **extra_dfs)


def _feed_placeholder(service: Service) -> str:
    """Return the SQL placeholder for a service's feed DataFrame."""
    return f"{{{service.name}}}"


def _normalized_column_exprs(service: Service) -> list[str]:
    return [
        f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
        for name, dtype in service.lake_types.items()
    ]


def _distinct_rows_sql(service: Service, only: str = "true") -> str:
    # Joining on the file key adds a not-null filter to one side. Applying it to both sides keeps
    # their shuffles identical.
    return f"""
        SELECT *, count(*) AS copies FROM {_feed_placeholder(service)} WHERE {_HAS_FILE_KEY} AND ({only})
        GROUP BY ALL
    """


def _typed_rows_sql(
    service: Service,
    options: CleaningOptions,
    keep: Mapping[str, str],
    stats: RawFileStats,
    only: str = "true",
) -> str:
    """Build the query that casts valid rows to the table schema, without calendar labels.

    An expression in `keep` overrides the table column of the same name.
    """
    column_exprs = {
        field.name: _table_column_sql(field, options) for field in service.loaded_fields
    }
    imputation_join = (
        _join_rate_code_mode_sql(_distinct_rows_sql(service), "fill")
        if service.metered
        else ""
    )
    # Referencing `copies` prevents filter pushdown below the shuffle, so imputation can reuse it.
    query = f"""
        SELECT {_select_list_sql({**column_exprs, **keep})}, file_year, file_month
        FROM ({_distinct_rows_sql(service, only)}) {_join_suspect_rate_code_mode_sql(service, stats)} {imputation_join}
        WHERE IF(copies > 0 AND {is_billable(service)}, {_first_invalid_column_sql(service)}, 'unpaid') IS NULL
    """
    if options.complete_rows_only:
        return f"SELECT * FROM ({query}) WHERE {' AND '.join(f'{name} IS NOT NULL' for name in column_exprs)}"
    return query


def _first_invalid_column_sql(service: Service) -> str:
    """Build SQL naming the first invalid column. Null rate codes are validated after imputation."""
    invalid_conditions = {
        name: is_unreadable_time(service.feed_name(name)) for name in TIME_COLUMNS
    }
    if service.metered:
        integer_exprs = {name: service.feed_name(name) for name in INTEGER_COLUMNS}
        integer_exprs["rate_code_id"] = "coalesce(ratecodeid, doubtful.code)"
        invalid_conditions |= {
            name: is_not_integer(expr) for name, expr in integer_exprs.items()
        }
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in invalid_conditions.items()
    )
    return f"CASE {cases} END"


def _join_suspect_rate_code_mode_sql(service: Service, stats: RawFileStats) -> str:
    """Build a join to the rate code mode, limited to files where the mode could be invalid.

    These are the files that contain an invalid code. `stats` normally lists none, in which case
    Spark eliminates the join.
    """
    if not service.metered:
        return ""
    suspect_file_filter = month_filter_sql(stats.doubtful)
    return _join_rate_code_mode_sql(
        _distinct_rows_sql(service, suspect_file_filter), "doubtful"
    )


def _join_rate_code_mode_sql(distinct_sql: str, alias: str) -> str:
    """Build a join adding each file's rate code mode as `{alias}.code`. Broadcasts a row per month."""
    # Spark reuses the shuffle only if `copies` is also referenced here.
    return f"""LEFT JOIN (
        SELECT /*+ BROADCAST */ file_year AS year, file_month AS month,
               mode(ratecodeid, true) AS code
        FROM ({distinct_sql})
        WHERE copies > 0
        GROUP BY file_year, file_month
    ) AS {alias} ON file_year = {alias}.year AND file_month = {alias}.month"""


def _unified_column_exprs(service: Service) -> dict[str, str]:
    """Map each `union_trips` output column to its SQL expression for the service."""
    service_exprs = {
        _COLUMN_ALIASES.get(name, name): name for name in service.table_types
    }
    service_exprs["service"] = f"'{service.name}'"
    return {
        name: service_exprs.get(name, f"CAST(NULL AS {dtype})")
        for name, dtype in TRIP_TYPES.items()
    }


def _table_column_sql(field: Field, options: CleaningOptions) -> str:
    """Build the SQL expression that derives a table column from a valid row's feed columns."""
    expr = field.feed_name
    if field.name == "rate_code_id":
        expr = f"coalesce({expr}, fill.code)"
    if (field.feed_type, field.type) == ("double", "string"):
        expr = format_number(expr, whole_suffix=".0" if options.legacy_values else "")
    elif field.feed_type != field.type:
        # Use try_cast: Spark may evaluate a downstream filter before invalid rows are rejected.
        expr = f"try_cast({expr} AS {field.type})"
    if options.legacy_values and field.name in _LEGACY_NULL_SENTINELS:
        expr = f"coalesce({expr}, '{_LEGACY_NULL_SENTINELS[field.name]}')"
    return expr


def _calendar_label_exprs(options: CleaningOptions) -> dict[str, str]:
    labels = {
        "season": calendar.range_label(
            TIME_COLUMNS, options.seasons, options.season_fallback
        ),
        "hour_of_day": "string(hour(pickup_time))",
        "dropoff_hour": "string(hour(dropoff_time))",
        "pickup_day": "string(weekday(pickup_time))",
        "pickup_timeofday": calendar.day_period("hour(pickup_time)"),
        "dropoff_timeofday": calendar.day_period("hour(dropoff_time)"),
        "day_of_week": calendar.day_name("weekday(pickup_time)"),
    }
    if options.legacy_values:
        labels["dropoff_timeofday"] = labels["dropoff_hour"]
    return labels


def _select_list_sql(expressions: Mapping[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
