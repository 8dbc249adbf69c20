"""Approximate reports with known error bounds, based on sampling and mergeable sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tripmill.frames import aggregate, create_literal_df, union_all
from tripmill.functions import calendar
from tripmill.plans.cleaning import clean_all_trips
from tripmill.runtime import materialize
from tripmill.services import FILE_KEY, ROUTE, Service

DIMENSION_LABELS = {
    "season": (*calendar.SEASON_NAMES, calendar.UNKNOWN_SEASON),
    "pickup_timeofday": (*calendar.DAY_PERIODS, calendar.DEFAULT_DAY_PERIOD),
    "day_of_week": (*calendar.DAY_NAMES, calendar.INVALID_DAY),
}

# Maximum probability that any estimated share falls outside its error bound.
_SAMPLE_FAILURE_PROBABILITY = 1e-4

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_ROUTE_SKETCH_BITS = 14

# Pre-merge sketches into this many groups, so no single task receives one from every upstream task.
_MERGE_GROUPS = 256

_ROUTE_KEY_SQL = "pickup_location_id || '>' || dropoff_location_id"


def estimate_pickup_shares(
    raw_by_service: Mapping[Service, DataFrame], error: float = 0.01, seed: int = 0
) -> DataFrame:
    """Estimate the share of trips per season, time-of-day and weekday label, to within `error`.

    Raw rows are sampled by a seeded hash. Duplicates are kept or dropped together, so every trip
    has the same inclusion probability and only the sample needs cleaning. The sample size comes
    from Hoeffding's inequality. If too few rows remain after cleaning, a larger sample is drawn.
    """
    if not 0 < error < 1:
        raise ValueError("error must lie between 0 and 1")
    label_pairs = [
        (dimension, label)
        for dimension, labels in DIMENSION_LABELS.items()
        for label in labels
    ]
    min_sample_size = math.log(2 * len(label_pairs) / _SAMPLE_FAILURE_PROBABILITY) / (
        2 * error**2
    )
    fraction = 1.0
    row_count = union_all(df.select() for df in raw_by_service.values()).count()
    while True:
        fraction = min(1.0, fraction * 1.25 * min_sample_size / max(row_count, 1))
        sample = clean_all_trips(
            raw_by_service,
            only=partial(_sample_filter_sql, fraction=fraction, seed=seed),
        )
        sample_counts = materialize(
            aggregate(sample, list(DIMENSION_LABELS), trips="count(*)")
        )
        row_count = sample_counts.selectExpr("coalesce(sum(trips), 0)").first()[0]
        if row_count >= min_sample_size or fraction == 1:
            break

    observed_counts = sample_counts.unpivot(
        "trips", list(DIMENSION_LABELS), "dimension", "label"
    )
    all_labels = create_literal_df(
        sample_counts.sparkSession,
        label_pairs,
        {"dimension": "string", "label": "string"},
    )
    return aggregate(
        union_all([observed_counts, all_labels]),
        ["dimension", "label"],
        share=f"coalesce(sum(trips), 0) / {max(row_count, 1)}",
        sample_trips=f"{row_count}L",
    )


def _sample_filter_sql(service: Service, fraction: float, seed: int) -> str:
    num_buckets = 1 << 53
    hash_inputs = (
        f"nanvl(coalesce({column}, 0), 0)" if data_type == "double" else column
        for column, data_type in service.lake_types.items()
    )
    row_hash = f"xxhash64({seed:d}L, {', '.join(hash_inputs)})"
    return f"pmod({row_hash}, {num_buckets}) < {math.ceil(fraction * num_buckets)}"


def trip_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of distance, fare and total amount per service and file.

    Each estimate is an observed value with a relative rank error of at most `rank_error`.
    """
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summary_exprs = {measure: f"""struct(
            count({measure}) AS n,
            percentile_approx({measure}, array({quantiles_sql}), {math.ceil(1 / rank_error)}) AS values
        )""" for measure in ("distance", "fare", "total_amount")}
    group_keys = ["service", *FILE_KEY]
    percentile_map_expr = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), summary.values)"
    )
    return (
        aggregate(trips, group_keys, **summary_exprs)
        .unpivot(group_keys, list(summary_exprs), "measure", "summary")
        .selectExpr(
            *group_keys,
            "measure",
            "summary.n",
            f"explode({percentile_map_expr}) AS (pct, estimate)",
        )
        .select(*group_keys, "measure", "pct", "n", "estimate")
    )


def build_route_sketches(trips: DataFrame) -> DataFrame:
    """Build a HyperLogLog route sketch and trip count per service and file, skipping null locations."""
    return aggregate(
        trips.dropna(subset=list(ROUTE)),
        ["service", *FILE_KEY],
        trips="count(*)",
        sketch=f"hll_sketch_agg(xxhash64({', '.join(ROUTE)}), {_ROUTE_SKETCH_BITS})",
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per file, per service and overall ('ALL') from `build_route_sketches`."""
    group_keys = ["service", *FILE_KEY]
    merged = sketches.groupingSets([group_keys, ["service"], []], *group_keys).agg(
        expr("sum(trips) AS trips"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS routes"),
    )
    return merged.fillna({"service": "ALL"})


def heavy_routes(trips: DataFrame, share: float = 0.002) -> DataFrame:
    """Return every route with at least `share` of the trips, and none with less than `share / 2`.

    Trips with a null location are excluded. Fixed-size frequent-items sketches bound the count
    error to `share / 4` of all trips, so the filter threshold is `0.75 * share`.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    sketches = aggregate(
        trips.dropna(subset=list(ROUTE)).withColumn("task", spark_partition_id()),
        [f"task % {_MERGE_GROUPS}"],
        trips="count(*)",
        sketch=f"approx_top_k_accumulate({_ROUTE_KEY_SQL}, {max_items_tracked})",
    )
    # Group by a constant so that empty input yields no rows. Combining zero sketches would fail.
    merged = aggregate(
        sketches,
        ["'all'"],
        all_trips="sum(trips)",
        sketch="approx_top_k_combine(sketch)",
    )
    return (
        merged.selectExpr(
            "all_trips", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count >= {0.75 * share}D * all_trips")
        .selectExpr(
            "bigint(substring_index(item, '>', 1)) AS pickup_location_id",
            "bigint(substring_index(item, '>', -1)) AS dropoff_location_id",
            "count AS trips",
        )
    )
