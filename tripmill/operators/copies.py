"""Deduplicate rows and count duplicates, using null-safe comparison of entire rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.frames import aggregate
from tripmill.operators.spread import repartition_by_keys


def deduplicate_across_batches(df: DataFrame, batch_col: str) -> DataFrame:
    """Deduplicate on all columns except `batch_col`, recording each row's `first_batch`.

    Adds `copies`, the number of occurrences, and `batches`, the number of batches with the row.
    `batch_col` must be a low-cardinality integer, such as a month. Batches are counted with a
    bitmask, which avoids the second full-row shuffle that a distinct count would require.
    """
    batch_sizes = dict(aggregate(df, [batch_col], copies="count(*)").collect())
    batch_ids = [str(batch_id) for batch_id in batch_sizes if batch_id is not None]
    bit_index = f"int(array_position(array({', '.join(batch_ids) or 0}), {batch_col}))"
    masks = [
        f"bit_or(IF({bit_index} DIV 64 = {word_index}, shiftleft(1L, {bit_index} % 64), 0))"
        for word_index in range(len(batch_ids) // 64 + 1)
    ]
    keys = [name for name in df.columns if name != batch_col]
    return aggregate(
        repartition_by_keys(df, keys, sum(batch_sizes.values())),
        keys,
        first_batch=f"min({batch_col})",
        copies="count(*)",
        batches=" + ".join(f"bigint(bit_count({mask}))" for mask in masks),
    )


def compare_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both inputs as `old_copies` and `new_copies`."""
    combined_df = old_df.selectExpr("*", "false AS is_new").unionByName(
        new_df.selectExpr("*", "true AS is_new")
    )
    return aggregate(
        combined_df,
        old_df.columns,
        old_copies="count_if(NOT is_new)",
        new_copies="count_if(is_new)",
    )


def diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows from `compare_row_counts` whose old and new counts differ."""
    return compare_row_counts(old_df, new_df).filter("old_copies != new_copies")
