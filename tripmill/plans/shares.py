"""Incrementally maintain a summary from stored per-file partial aggregates ("shares").

Late-arriving rows mean that one summary period can span several monthly files. Storing partial
aggregates allows the affected periods to be recomputed without rescanning other files' trips.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tripmill.months import Month, month_filter
from tripmill.runtime import materialize
from tripmill.services import FILE_KEY
from tripmill.sources.warehouse import Table, Warehouse


class AffectedPeriods(NamedTuple):
    """The periods affected by a delivery, a filter for them, and their updated partial aggregates."""

    partitions: list[tuple]
    condition: Column
    shares: DataFrame


@contextmanager
def replacing_shares(
    warehouse: Warehouse,
    table: Table,
    partials_df: DataFrame,
    months: Sequence[Month],
    period_column: str,
) -> Iterator[AffectedPeriods]:
    """Overwrite the partial aggregates for `months` after the `with` block rewrites the summary.

    Only the old aggregates identify the periods a file no longer contributes to, so they are
    overwritten last. This makes it safe to retry a run that fails at any point. `period_column`
    should have low cardinality, such as a year.
    """
    stored_df = warehouse.open(table)
    incoming_df = materialize(partials_df.hint("rebalance", *FILE_KEY))
    old_and_new_df = incoming_df.unionByName(stored_df.filter(month_filter(months)))
    partitions = [
        tuple(row) for row in old_and_new_df.select(period_column).distinct().collect()
    ]
    condition = col(period_column).isin([value for (value,) in partitions])
    updated_df = incoming_df.unionByName(stored_df.filter(~month_filter(months)))
    yield AffectedPeriods(partitions, condition, updated_df.filter(condition))
    warehouse.replace_partitions(table, incoming_df, months)
