"""Top-N rankings with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, expr, row_number


def top_n(df: DataFrame, score_expr: str, tiebreak_col: str, n: int) -> DataFrame:
    """Return the top `n` rows by descending `score_expr`, then by `tiebreak_col`, nulls last."""
    return df.orderBy(*_ranking_order(score_expr, tiebreak_col)).limit(n)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], score_expr: str, tiebreak_col: str, n: int
) -> DataFrame:
    """Return the `top_n` rows of each group, with a one-based rank in `place`.

    Each task retains only its local top rows.
    """
    window = Window.partitionBy(*keys).orderBy(
        *_ranking_order(score_expr, tiebreak_col)
    )
    return df.withColumn("place", row_number().over(window)).filter(f"place <= {n:d}")


def _ranking_order(score_expr: str, tiebreak_col: str) -> list[Column]:
    return [expr(score_expr).desc_nulls_last(), asc_nulls_last(tiebreak_col)]
