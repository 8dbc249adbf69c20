"""Compute the mode (most frequent value) of a column within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.frames import aggregate


def compute_mode(
    df: DataFrame, keys: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    """Return each group's most frequent non-null value of `column` as `commonest`.

    Ties resolve to the smallest value. `commonest_rows`, `present_rows` and `missing_rows` sum
    `weight` over the rows where `column` is the mode, non-null and null, respectively.
    """
    value_counts = aggregate(df, [*keys, column], copies=f"sum({weight})")
    mode_sql = (
        f"min(IF({column} IS NULL, NULL, struct(-copies AS rarity, {column} AS value)))"
    )
    return aggregate(
        value_counts,
        keys,
        commonest=f"{mode_sql}.value",
        commonest_rows=f"coalesce(-{mode_sql}.rarity, 0)",
        present_rows=f"sum(IF({column} IS NULL, 0, copies))",
        missing_rows=f"sum(IF({column} IS NULL, copies, 0))",
    )
