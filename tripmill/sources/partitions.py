"""Partition replacement helpers that supplement Spark's dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, struct


def partition_path(columns: Sequence[str], values: Sequence) -> str:
    """Build a Hive-style partition path. Values must be numbers or strings needing no escaping."""
    return "/".join(
        f"{column}={value}" for column, value in zip(columns, values, strict=True)
    )


def write_and_find_stale_partitions(
    df: DataFrame,
    columns: Sequence[str],
    target_partitions: Collection[tuple],
    write: Callable[[DataFrame], None],
) -> list[tuple]:
    """Run `write` on `df` and return the `target_partitions` that received no rows.

    A dynamic overwrite leaves their old rows in place, so the caller must truncate them. Written
    partitions are observed during the write itself, which avoids computing `df` twice.
    """
    if not target_partitions:
        write(df)
        return []
    observation = Observation()
    write(df.observe(observation, collect_set(struct(*columns)).alias("partitions")))
    written = {tuple(partition) for partition in observation.get["partitions"]}
    return [
        partition for partition in target_partitions if tuple(partition) not in written
    ]
