"""Export loaded trips as monthly gzip CSV files for consumers outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.functions.times import format_timestamp
from tripmill.services import FILE_KEY
from tripmill.sources.csv_files import read_csv, write_csv


def export_trips(trips_df: DataFrame, folder: str) -> DataFrame:
    """Write trips to a new folder, partitioned by file year and month, and read them back.

    Timestamps are formatted as yyyy-MM-dd HH:mm:ss. A large month is split into several part files.
    """
    formatted_df = trips_df.selectExpr(
        *[
            f"{format_timestamp(name)} AS {name}" if dtype == "timestamp_ntz" else name
            for name, dtype in trips_df.dtypes
        ]
    )
    write_csv(
        formatted_df.hint("rebalance", *FILE_KEY), folder, FILE_KEY, compression="gzip"
    )
    return read_csv(trips_df.sparkSession, folder, dict(formatted_df.dtypes))
