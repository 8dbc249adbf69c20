"""Join location ids to the zone lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_zone_lookup(
    df: DataFrame, zones: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join the zone lookup on `join_key`. The default inner join drops null and unmatched ids.

    No broadcast hint is used: Spark broadcasts the lookup automatically when it is small enough.
    """
    return df.join(zones.withColumnRenamed("locationid", join_key), join_key, how)
