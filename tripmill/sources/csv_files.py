"""Read and write UTF-8 CSV files with headers, in a dialect that round-trips text unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.frames import SchemaMismatchError, to_ddl

# Quotes are doubled and backslashes are literal. Nulls and empty strings become empty fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}

ZONE_TYPES = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}


def write_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write `rows` as CSV to a path that must not exist yet."""
    rows.write.partitionBy(*partition_by).csv(
        path, compression=compression, **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read CSV files with the columns in `types`, in that order. Any mismatch fails the job."""
    return spark.read.csv(
        path,
        schema=to_ddl(types),
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup, matching columns by header name regardless of order and case.

    `Zone` is accepted as an alias for `zone_name`.
    """
    header = spark.read.csv(path, **_CSV_OPTIONS).columns
    names = ["zone_name" if name == "zone" else name for name in map(str.lower, header)]
    if missing := {"locationid", "zone_name"}.difference(names):
        raise SchemaMismatchError(
            f"{path} has no column {' or '.join(sorted(missing))}"
        )
    types = [ZONE_TYPES.get(name, "string") for name in names]
    zones_df = read_csv(spark, path, dict(zip(header, types, strict=True))).toDF(*names)
    return zones_df.selectExpr(
        *[name if name in names else f"string(NULL) AS {name}" for name in ZONE_TYPES]
    )
