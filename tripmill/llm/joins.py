"""A salted equi-join that mitigates skew by spreading hot keys over many tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tripmill.frames import create_literal_df
from tripmill.llm.documents import unique_column_name

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 4096
_ROWS_PER_SALT = 10_000
_SAMPLES_PER_SALT = 100
# Sample counts this low are too noisy to estimate a key's row count.
_MIN_SAMPLE_COUNT = 4


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = _ROWS_PER_SALT,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute `df.join(lookup, keys, how)` with hot keys salted, for an inner or any left join.

    Row counts per key are estimated first, from `df` or from a cheaper DataFrame `sized_by` with
    the same keys. A key is hot if it has more rows than one task's even share, or than
    `rows_per_salt`. Its rows are salted by their `salt_by` columns and source partition id, which
    splits even identical rows and is stable across task retries. The `lookup` rows for that key
    are replicated for each salt. The estimate never changes the result.
    """
    hot_key_col, n_salts_col, salt_col = (
        unique_column_name(name, df, lookup) for name in ("hot_key", "salts", "salt")
    )
    if not (
        hot_keys := find_hot_keys(
            df if sized_by is None else sized_by, keys, rows_per_salt
        )
    ):
        return df.join(lookup, list(keys), how)

    salt_counts = broadcast(
        create_literal_df(
            df.sparkSession, hot_keys, {hot_key_col: "bigint", n_salts_col: "int"}
        )
    )
    left, right = (
        side.join(salt_counts, xxhash64(*keys) == col(hot_key_col), "left")
        for side in (df, lookup)
    )
    n_salts = coalesce(n_salts_col, lit(1))
    salt = pmod(F.hash(*salt_by, spark_partition_id()), n_salts)
    left = left.withColumn(salt_col, salt).drop(hot_key_col, n_salts_col)
    right = right.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1))).drop(
        hot_key_col, n_salts_col
    )
    return left.join(right, [*keys, salt_col], how).drop(salt_col)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int = _ROWS_PER_SALT
) -> list[tuple[int, int]]:
    """Return the `xxhash64` of each hot key and the number of salts to split it across."""
    fraction = min(_SAMPLES_PER_SALT / rows_per_salt, 1.0)
    sampled = df.sample(fraction=fraction, seed=0).select(xxhash64(*keys).alias("key"))
    counts = sampled.rollup("key").count().filter(col("count") > _MIN_SAMPLE_COUNT)
    if not (ranked := counts.orderBy(desc("count"), "key").take(_MAX_HOT_KEYS + 1)):
        return []
    (_, total), *top_keys = ranked
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples_per_salt = min(
        max(total / n_partitions, _MIN_SAMPLE_COUNT), fraction * rows_per_salt
    )
    salt_counts = (
        (key, math.ceil(count / samples_per_salt)) for key, count in top_keys
    )
    return [
        (key, min(n_salts, _MAX_SALTS)) for key, n_salts in salt_counts if n_salts > 1
    ]
