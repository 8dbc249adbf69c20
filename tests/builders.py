"""Builders for test rows and files. Tests override only the relevant fields of a default trip."""

from __future__ import annotations

import gzip
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmill.frames import create_literal_df
from tripmill.services import Service
from tripmill.sources.feed import plain_name

NAN = float("nan")

DEFAULT_TRIP = {
    "file_year": 2019,
    "file_month": 1,
    "pickup_datetime": "2019-01-07 08:00:00",
    "dropoff_datetime": "2019-01-07 08:10:00",
    "pulocationid": 1,
    "dolocationid": 2,
    "vendorid": 1.0,
    "passenger_count": 1.0,
    "trip_distance": 2.0,
    "ratecodeid": 1.0,
    "store_and_fwd_flag": "N",
    "payment_type": 1.0,
    "fare_amount": 10.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 12.8,
    "congestion_surcharge": 0.0,
    "trip_type": 1.0,
    "ehail_fee": None,
    "dispatching_base_num": "K1",
    "sr_flag": None,
    "affiliated_base_number": "K1",
}

FHV_HEADER = (
    "dispatching_base_num,pickup_datetime,dropOff_datetime,"
    "PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"
)


def make_raw_df(spark: SparkSession, service: Service, *overrides: dict) -> DataFrame:
    """Build a raw DataFrame with one row per dict of overrides to `DEFAULT_TRIP`."""
    assert all(override.keys() <= DEFAULT_TRIP.keys() for override in overrides)
    names = [plain_name(name) for name in service.lake_types]
    rows = [
        [(DEFAULT_TRIP | override)[name] for name in names] for override in overrides
    ]
    return create_literal_df(spark, rows, service.lake_types)


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, keyed by tuple, or by scalar value for a single column."""
    rows = df.selectExpr(*columns or ["*"]).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def publish(
    feed_dir: Path, name: str, lines: Iterable[str], line_end: str = "\n"
) -> None:
    """Write a feed file in the publisher's format: gzipped ISO-8859-1 text."""
    (feed_dir / name).parent.mkdir(parents=True, exist_ok=True)
    text = "".join(line + line_end for line in lines)
    (feed_dir / name).write_bytes(gzip.compress(text.encode("iso-8859-1")))


def parquet_file_mtimes(root_dir: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each Parquet file under `root_dir`."""
    return {file: file.stat().st_mtime_ns for file in root_dir.rglob("*.parquet")}
