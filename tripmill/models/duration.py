"""Predict trip duration from features available at pickup.

The model is a table of mean log durations: overall, per zone pair, per pickup and drop-off zone,
and per time of day. Pairs with few trips are shrunk towards a baseline from their two zones, and
unseen pairs fall back to that baseline. Training is a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.frames import aggregate
from tripmill.models.training import clipped_log_sql

# Maps each categorical effect to the two SQL expressions that identify a trip's level.
_EFFECTS = {
    "pair": (
        "least(pickup_location_id, dropoff_location_id)",
        "greatest(pickup_location_id, dropoff_location_id)",
    ),
    "origin": ("pickup_location_id", "pickup_location_id = dropoff_location_id"),
    "destination": ("dropoff_location_id", "0"),
    "traffic": ("hour(pickup_time)", "weekday(pickup_time) >= 5"),
}

# Pseudo-counts that shrink pairs towards their zone baseline and other levels to the global mean.
_PAIR_PRIOR_TRIPS = 0.5
_LEVEL_PRIOR_TRIPS = 5

_DEFAULT_DURATION_SECONDS = 900


def train(trips: DataFrame, path: str) -> None:
    """Fit and save the model. Expects trips with a positive `duration_seconds`."""
    levels = ", ".join(
        f"struct('{name}' AS effect, {_effect_level_sql(name)} AS level)"
        for name in _EFFECTS
    )
    examples = trips.selectExpr(
        f"inline(array({levels}))",
        f"{clipped_log_sql('duration_seconds', 60, 3 * 3600)} AS log_seconds",
    )
    means = aggregate(
        examples, ["effect", "level"], trips="count(*)", mean="avg(log_seconds)"
    )
    means.write.partitionBy("effect").parquet(path)


def score(trips: DataFrame, path: str) -> DataFrame:
    """Add `predicted_seconds` using the model saved at `path`."""
    schema = "level struct<first: bigint, second: bigint>, trips bigint, mean double, effect string"
    means = trips.sparkSession.read.schema(schema).parquet(path)
    weighted_mean = (
        f"coalesce(sum(trips * mean) / sum(trips), ln({_DEFAULT_DURATION_SECONDS}))"
    )
    global_mean = f"{means.selectExpr(weighted_mean).first()[0]}D"

    scored = trips.selectExpr(
        "*", *[f"{_effect_level_sql(effect)} AS {effect}_level" for effect in _EFFECTS]
    )
    for effect in _EFFECTS:
        effect_means = means.filter(f"effect = '{effect}'").selectExpr(
            f"level AS {effect}_level", f"struct(trips, mean) AS {effect}"
        )
        scored = scored.join(effect_means, f"{effect}_level", "left")

    def shrink_effect(
        effect: str, prior_mean: str, prior_trips: float = _LEVEL_PRIOR_TRIPS
    ) -> str:
        weight = f"{effect}.trips / ({effect}.trips + {prior_trips}D)"
        return f"coalesce({weight} * ({effect}.mean - ({prior_mean})), 0)"

    baseline = f"{global_mean} + {shrink_effect('origin', global_mean)} + {shrink_effect('destination', global_mean)}"
    log_seconds = f"{baseline} + {shrink_effect('pair', baseline, _PAIR_PRIOR_TRIPS)} + {shrink_effect('traffic', global_mean)}"
    return scored.selectExpr(*trips.columns, f"exp({log_seconds}) AS predicted_seconds")


def _effect_level_sql(effect: str) -> str:
    first, second = _EFFECTS[effect]
    return f"struct(bigint({first}) AS first, bigint({second}) AS second)"
