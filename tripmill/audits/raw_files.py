"""Audits of one service's raw monthly files that can run without loading them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tripmill.frames import aggregate, union_all
from tripmill.months import Month, month_filter, collect_file_months
from tripmill.operators.commonest import compute_mode
from tripmill.operators.copies import (
    diff_row_counts,
    compare_row_counts,
    deduplicate_across_batches,
)
from tripmill.operators.profile import profile_columns
from tripmill.operators.spread import plan_file_batches, repartition_by_keys
from tripmill.plans.cleaning import (
    TIME_COLUMNS,
    clean_trips,
    normalize_raw_rows,
    validate_rows,
)
from tripmill.services import FILE_KEY, Service


def cleaning_row_counts(raw_df: DataFrame, service: Service) -> DataFrame:
    """Count the rows in each file before and after each cleaning step."""
    return aggregate(
        validate_rows(raw_df, service),
        FILE_KEY,
        rows_read="sum(copies)",
        rows_distinct="count(*)",
        rows_valid="count_if(billable)",
        rows_quarantined="count_if(billable AND bad_column IS NOT NULL)",
        rows_loaded="count_if(billable AND bad_column IS NULL)",
    )


def rate_code_support(raw_df: DataFrame, service: Service) -> DataFrame:
    """Return each file's modal rate code, used to impute nulls, and its distinct row count."""
    feed_df = normalize_raw_rows(raw_df, service)
    mode_df = compute_mode(
        repartition_by_keys(feed_df, feed_df.columns, feed_df.count()).distinct(),
        FILE_KEY,
        "ratecodeid",
    )
    return mode_df.withColumnsRenamed(
        {
            "commonest": "mode_code",
            "commonest_rows": "mode_rows",
            "present_rows": "coded_rows",
        }
    )


def column_profile(raw_df: DataFrame, service: Service) -> DataFrame:
    """Profile the nulls, distinct values and range of every feed column in each file."""
    return profile_columns(normalize_raw_rows(raw_df, service), FILE_KEY)


def deduplicate_across_files(raw_df: DataFrame, service: Service) -> DataFrame:
    """Deduplicate rows, keeping the earliest file and adding `copies` and `file_count`."""
    numbered_df = normalize_raw_rows(raw_df, service).selectExpr(
        *service.feed_columns, "file_year * 100 + file_month AS file_no"
    )
    return deduplicate_across_batches(numbered_df, "file_no").selectExpr(
        *service.feed_columns,
        "int(first_batch DIV 100) AS file_year",
        "first_batch % 100 AS file_month",
        "copies",
        "batches AS file_count",
    )


def diff_delivery(
    raw_df: DataFrame, delivery_df: DataFrame, service: Service
) -> DataFrame:
    """Return the rows that a delivery would add to or remove from the files it replaces."""
    replaced_df = raw_df.filter(month_filter(collect_file_months(delivery_df)))
    return diff_row_counts(
        normalize_raw_rows(replaced_df, service),
        normalize_raw_rows(delivery_df, service),
    )


def reconcile_table_months(
    raw_df: DataFrame, stored_df: DataFrame, service: Service
) -> DataFrame:
    """Reconcile `stored_df`, per file, against what a fresh load of `raw_df` would produce.

    A month with missing or surplus rows was re-landed or edited manually, and needs a reload.
    """
    keys_df = raw_df.select(*FILE_KEY).union(stored_df.select(*FILE_KEY)).dropna()
    row_counts = {
        Month(*key): row_count
        for *key, row_count in keys_df.groupBy(*FILE_KEY).count().collect()
    }
    return union_all(
        _reconcile_files(
            raw_df.filter(month_filter(batch)),
            stored_df.filter(month_filter(batch)),
            service,
            row_count,
        )
        for batch, row_count in plan_file_batches(row_counts)
    )


def _reconcile_files(
    raw_df: DataFrame, stored_df: DataFrame, service: Service, row_count: int
) -> DataFrame:
    """Reconcile one batch of files with `row_count` raw and stored rows in total.

    Both sides are partitioned by a hash of the values that loading preserves, which co-locates each
    raw row with its stored trip. Cleaning and full-row comparison then need one shuffle per side.
    """

    def repartition_by_hash(df: DataFrame, hash_exprs: list[str]) -> DataFrame:
        hashed_df = df.selectExpr("*", f"hash({', '.join(hash_exprs)}) AS kept_hash")
        return repartition_by_keys(hashed_df, ["kept_hash"], row_count)

    # Valid timestamps have a single format, so casting back to string restores the raw value.
    preserved_fields = [
        field
        for field in service.loaded_fields
        if field.feed_type == field.type or field.name in TIME_COLUMNS
    ]
    actual_df = repartition_by_hash(
        stored_df,
        [f"CAST({field.name} AS {field.feed_type})" for field in preserved_fields],
    )
    repartition_feed = partial(
        repartition_by_hash, hash_exprs=[field.feed_name for field in preserved_fields]
    )
    expected_df = clean_trips(
        raw_df, service, keep={"kept_hash": "kept_hash"}, deal=repartition_feed
    )
    return aggregate(
        compare_row_counts(actual_df, expected_df),
        FILE_KEY,
        stored_rows="sum(old_copies)",
        missing_rows="sum(greatest(new_copies - old_copies, 0))",
        surplus_rows="sum(greatest(old_copies - new_copies, 0))",
    )


def summarize_rejections(quarantined_df: DataFrame, service: Service) -> DataFrame:
    """Project a service's quarantine table onto the columns shared by all services."""
    return quarantined_df.selectExpr(
        *FILE_KEY,
        f"{service.feed_name('pickup_time')} AS pickup_text",
        f"{service.feed_name('dropoff_time')} AS dropoff_text",
        "pulocationid AS pickup_location_id",
        "dolocationid AS dropoff_location_id",
        "bad_column",
        "reason",
    )
