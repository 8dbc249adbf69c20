"""Time series operators: as-of joins, range counts, peak concurrency and sessionization.

Timestamps are whole seconds. Events are pre-aggregated by key and second before the shuffle, and
ordering is only needed within a time block. Each sort therefore covers at most one row per second
of a block, regardless of key skew, and event pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_first, explode, expr

from tripmill.frames import aggregate, union_all
from tripmill.runtime import materialize

# About twelve days.
BLOCK_SECONDS = 1 << 20


def compute_time_to_next_target(
    events: DataFrame, keys: Sequence[str], block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Perform a forward as-of self-join on a DataFrame of `keys`, `second` and `is_target`.

    Returns one row per key and second that has non-target `events`. `wait` is the time until that
    key's first strictly later target, with no upper limit, or null if there is none.
    """
    per_second_df = materialize(
        aggregate(
            events,
            [*keys, "second"],
            events="count_if(NOT is_target)",
            target="IF(bool_or(is_target), second, NULL)",
        )
    ).selectExpr("*", f"floor(second / {block_seconds}) AS block")
    # Append a sentinel row to each block with non-target events, holding the first later target.
    sentinel_rows = (
        aggregate(
            per_second_df, [*keys, "block"], target="min(target)", events="sum(events)"
        )
        .withColumn("target", _next_target_time(keys, desc("block")))
        .filter("events > 0")
        .drop("events")
    )
    next_target = _next_target_time([*keys, "block"], desc_nulls_first("second"))
    return (
        union_all([per_second_df, sentinel_rows])
        .withColumn("next_target", next_target)
        .filter("events > 0")
        .selectExpr(*keys, "second", "events", "next_target - second AS wait")
    )


def _next_target_time(keys: Sequence[str], descending_order: Column) -> Column:
    window = Window.partitionBy(*keys).orderBy(descending_order)
    return F.min("target").over(window.rowsBetween(Window.unboundedPreceding, -1))


def count_neighbours(
    events: DataFrame,
    keys: Sequence[str],
    radius: int,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Count the matches of a range self-join on a DataFrame of `keys` and `second`.

    Returns one row per key and second, with the number of `events` and each event's `neighbours`:
    the number of other events with that key at most `radius` seconds away.
    """
    # Replicate rows near a block boundary into every block within the radius.
    overlapping_blocks_sql = f"""sequence(
        floor((second - {radius}) / {block_seconds}), floor((second + {radius}) / {block_seconds})
    )"""
    window = Window.partitionBy(*keys, "block").orderBy("second")

    def count_events_until(offset: int) -> Column:
        # Two expanding window frames take one pass; a sliding frame is recomputed for every row.
        return F.sum("events").over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )

    return (
        aggregate(events, [*keys, "second"], events="count(*)")
        .withColumn("block", explode(expr(overlapping_blocks_sql)))
        .withColumns(
            {
                "reached": count_events_until(radius),
                "passed": count_events_until(-radius - 1),
            }
        )
        .filter(f"block = floor(second / {block_seconds})")
        .selectExpr(
            *keys, "second", "events", "reached - coalesce(passed, 0) - 1 AS neighbours"
        )
    )


def compute_peak_concurrency(
    intervals: DataFrame, keys: Sequence[str], period_seconds: int
) -> DataFrame:
    """Return the peak number of concurrent intervals per key and period in which one starts.

    Intervals are half-open, [`start`, `end`), with `end` after `start`. `peak` is the maximum
    concurrency at any start time in the period, and `second` is the earliest start that reaches it.
    """
    deltas = aggregate(
        intervals.selectExpr(*keys, "stack(2, start, 1, end, -1) AS (second, step)"),
        [*keys, "second"],
        period=f"floor(second / {period_seconds})",
        change="sum(step)",
        starts="bool_or(step > 0)",
    )
    # Carryover from earlier periods is a constant offset, so add it after finding the peak.
    within_period = Window.partitionBy(*keys, "period").orderBy("second")
    period_stats = aggregate(
        deltas.withColumn("level", F.sum("change").over(within_period)),
        [*keys, "period"],
        best="max(IF(starts, struct(level, -second AS earliness), NULL))",
        change="sum(change)",
    )
    across_periods = Window.partitionBy(*keys).orderBy("period")
    return (
        period_stats.withColumn("open_at_end", F.sum("change").over(across_periods))
        .filter("best IS NOT NULL")
        .selectExpr(
            *keys,
            "open_at_end - change + best.level AS peak",
            "-best.earliness AS second",
        )
    )


def merge_sessions(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Merge intervals (`start`, `end`, `events`) that overlap or are at most `max_gap` apart.

    A single event is a zero-length interval. Sessions are also intervals, so merging sessions from
    separate batches gives the same result as sessionizing the full dataset.
    """
    merge_aggs = {"start": "min(start)", "end": "max(end)", "events": "sum(events)"}
    # Intervals starting in the same time bucket always merge, so keep one row per key and bucket.
    buckets = aggregate(
        intervals, [*keys, f"floor(start / {max_gap + 1}) AS slot"], **merge_aggs
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = expr(f"count_if(start - reached > {max_gap})").over(window)
    sessionized_df = buckets.withColumn("reached", max_previous_end).withColumn(
        "session", session_id
    )
    return aggregate(sessionized_df, [*keys, "session"], **merge_aggs).drop("session")
