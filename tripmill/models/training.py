"""Shared model utilities for train/holdout splitting and feature preparation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.frames import create_literal_df
from tripmill.months import month_filter, collect_file_months
from tripmill.runtime import materialize


def split_train_holdout(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into training and holdout sets, holding out the latest monthly file.

    The input is materialized first so that cleaning is not recomputed on every training pass.
    """
    trips = materialize(trips)
    is_latest_month = month_filter(collect_file_months(trips)[-1:])
    return trips.filter(~is_latest_month), trips.filter(is_latest_month)


def build_feature_vector(features: Sequence[str], missing: float = 0) -> Column:
    """Assemble SQL expressions into a dense vector, replacing nulls with `missing`."""
    values_sql = ", ".join(
        f"coalesce(double({feature}), {missing}D)" for feature in features
    )
    return array_to_vector(F.expr(f"array({values_sql})"))


def clipped_log_sql(expr: str, low: float, high: float) -> str:
    """Return SQL for the natural log of `expr`, clipped first to limit the effect of outliers."""
    return f"IF({expr} IS NULL, NULL, ln(least(greatest({expr}, {low}D), {high}D)))"


def fall_back_to_priors(trips: DataFrame, *priors: dict[str, object]) -> DataFrame:
    """Return `trips` or, if it is empty, one row per prior with all other columns null.

    MLlib cannot fit an empty dataset. A model fitted to the fallback rows predicts their values,
    so the first month can be scored without any history.
    """
    if not trips.isEmpty():
        return trips
    dtypes = dict(trips.dtypes)
    return create_literal_df(
        trips.sparkSession, [map(prior.get, dtypes) for prior in priors], dtypes
    )
