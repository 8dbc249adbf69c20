"""Repartition DataFrames based on row count to bound memory usage per task.

Grouping by entire rows gains almost nothing from partial aggregation. By default, it holds a full
input split in one hash table, and then a fraction of all rows that depends on the session's shuffle
partitions. Repartitioning by the grouping keys first lets the aggregation run within each
partition, and still needs only one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tripmill.months import Month

TASK_ROWS = 500_000

# Default of spark.shuffle.sort.bypassMergeThreshold. With more partitions than this, Spark sorts
# each input split during the shuffle and may spill to disk.
_UNSORTED_TASKS = 200


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Hash-partition approximately `count` rows by `keys`, unless they fit in a single task."""
    if count <= TASK_ROWS:
        return rows
    return rows.repartition(_task_count(rows, count), *keys)


def repartition_by_file(rows: DataFrame, row_counts: Mapping[Month, int]) -> DataFrame:
    """Repartition to colocate duplicates while keeping few files in each partition.

    Each file gets a contiguous offset range sized by `row_counts`, and the combined range is split
    into equal partitions. A row's hash determines its offset within its file. Large files therefore
    span many partitions, while small files share one. Adds the partition id as `task`.
    """
    total_rows = sum(row_counts.values())
    if not total_rows:
        return rows.selectExpr("*", "0 AS task")
    num_partitions = min(_task_count(rows, total_rows), total_rows)
    file_ranges_sql = ", ".join(
        f"{year * 100 + month}, array({start}L, {count}L)"
        for ((year, month), count), start in zip(
            row_counts.items(), accumulate(row_counts.values(), initial=0)
        )
    )
    range_sql = f"try_element_at(map({file_ranges_sql}), file_year * 100 + file_month)"
    offset_sql = f"{range_sql}[0] + pmod(xxhash64(*), {range_sql}[1])"
    assigned_df = rows.selectExpr(
        "*", f"int(({offset_sql}) * {num_partitions} DIV {total_rows}) AS task"
    )
    return assigned_df.repartitionById(num_partitions, "task")


def plan_file_batches(row_counts: Mapping[Month, int]) -> list[tuple[list[Month], int]]:
    """Group whole files into batches small enough to shuffle without sorting.

    Returns at least one (months, row count) pair. A file that exceeds the limit gets its own batch.
    """
    batches, batch_months, batch_size = [], [], 0
    for month, count in sorted(row_counts.items()):
        if batch_months and batch_size + count > _UNSORTED_TASKS * TASK_ROWS:
            batches.append((batch_months, batch_size))
            batch_months, batch_size = [], 0
        batch_months.append(month)
        batch_size += count
    return [*batches, (batch_months, batch_size)]


def _task_count(rows: DataFrame, count: int) -> int:
    """Return the number of tasks for `count` rows, rounded up to a multiple of the core count.

    Allows up to twice `TASK_ROWS` per task when that avoids a sort-based shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = cores * math.ceil(count / (cores * TASK_ROWS))
    return (
        _UNSORTED_TASKS
        if cores <= _UNSORTED_TASKS < tasks <= 2 * _UNSORTED_TASKS
        else tasks
    )
