"""Running totals and exact quantiles for groups of any size.

A window over an entire group sorts it in a single task. To avoid that, each group is split into
blocks by its ordering column, and only one summary row per block is sorted at the group level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tripmill.frames import aggregate, union_all


def running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weights: Sequence[str],
    block_width: int,
) -> DataFrame:
    """Compute cumulative sums of `weights` per group, in ascending order of numeric `value_col`.

    `counts` must have one row per group and value. For each weight column `w`, adds `w_through`,
    the running total including the current row, and `w_total`, the group total. Null values sort
    first. Values are only sorted within blocks of width `block_width`.
    """
    blocked_df = counts.withColumn("block", expr(f"floor({value_col} / {block_width})"))
    group_window = Window.partitionBy(*keys).orderBy("block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # Prepend an offset row to each block, holding the sum of all preceding blocks.
    block_sums = aggregate(
        blocked_df, [*keys, "block"], **{name: f"sum({name})" for name in weights}
    )
    block_offsets = block_sums.select(
        *keys,
        "block",
        expr("true AS opens_block"),
        *[F.sum(weight).over(preceding_blocks).alias(weight) for weight in weights],
        *[
            F.sum(weight).over(all_blocks).alias(f"{weight}_total")
            for weight in weights
        ],
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(desc("opens_block"), value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{weight}_through": F.sum(weight).over(running_window) for weight in weights
    }
    totals = {
        f"{weight}_total": F.max(f"{weight}_total").over(running_window)
        for weight in weights
    }
    return (
        union_all([blocked_df, block_offsets])
        .withColumns(running_sums | totals)
        .filter("opens_block IS NULL")
        .drop("block", "opens_block")
    )


def quantile_sql(value_col: str, weight_col: str, fraction: float) -> str:
    """Return a SQL aggregate that computes a quantile from the output of `running_totals`.

    The quantile is the value at zero-based position `fraction` * (n - 1), linearly interpolated
    between adjacent values. It is null for a group with no weight.
    """
    position = f"{fraction}D * ({weight_col}_total - 1)"
    lower = _value_at_position_sql(value_col, weight_col, f"floor({position})")
    upper = _value_at_position_sql(value_col, weight_col, f"ceil({position})")
    return f"({lower} + max({position} - floor({position})) * ({upper} - {lower}))"


def lower_median_sql(value_col: str, weight_col: str) -> str:
    """Return a SQL aggregate that computes the lower median from the output of `running_totals`."""
    return _value_at_position_sql(
        value_col, weight_col, f"({weight_col}_total - 1) DIV 2"
    )


def _value_at_position_sql(value_col: str, weight_col: str, position: str) -> str:
    return f"min(IF({weight_col} > 0 AND {weight_col}_through > {position}, {value_col}, NULL))"
