"""Read a lake that other tools wrote as one Parquet file per month, each with its own schema.

The layout is `{service}/{year}/{service}_tripdata_{year}-{MM}.parquet`. Inferring types month by
month causes schema drift: a column may be an integer in one file, a double in the next and missing
from a third. Neither `mergeSchema` nor a single explicit schema can read that mix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tripmill.frames import create_literal_df, union_all
from tripmill.functions.file_names import PARQUET_SUFFIX, parse_file_name
from tripmill.functions.numbers import is_not_integer
from tripmill.months import Month
from tripmill.runtime import run_concurrently
from tripmill.services import FILE_KEY, FILE_KEY_TYPES, Field, Service
from tripmill.sources.files import HadoopFileSystem


class MonthlyFile(NamedTuple):
    path: str
    month: Month
    schema: StructType


def find_monthly_files(
    spark: SparkSession, root: str, service: Service
) -> list[MonthlyFile]:
    """List the files for all years in this service's folder only, with their footer schemas."""
    fs = HadoopFileSystem(spark)
    month_by_path = {}
    for year_folder in fs.children(f"{root}/{service.name}"):
        for entry in fs.children(year_folder.path):
            key = parse_file_name(entry.name, PARQUET_SUFFIX)
            if key and key[0] == service:
                month_by_path[entry.path] = key[1]

    def read_metadata(path: str) -> MonthlyFile:
        return MonthlyFile(path, month_by_path[path], spark.read.parquet(path).schema)

    return run_concurrently(
        spark, [partial(read_metadata, path) for path in month_by_path]
    )


def read_monthly_files(
    spark: SparkSession, files: Sequence[MonthlyFile], service: Service
) -> DataFrame:
    """Read `files` and conform them to the service's lake schema, one scan per distinct schema.

    Columns are matched case-insensitively by name, and missing columns are null. A fractional value
    in a bigint column fails the job instead of being truncated by the cast.
    """
    paths_by_schema = defaultdict(list)
    for file in files:
        paths_by_schema[file.schema].append(file.path)
    scans = [
        _scan_parquet_files(spark, paths, schema, service)
        for schema, paths in paths_by_schema.items()
    ]
    return (
        union_all(scans) if scans else create_literal_df(spark, [], service.lake_types)
    )


def read_with_schema_drift(
    spark: SparkSession, root: str, service: Service
) -> DataFrame:
    """Read a service's rows, annotated with the schema drift of their source file.

    `integer_columns` lists the columns declared as double that the file stores as bigint.
    """
    files = find_monthly_files(spark, root, service)
    double_columns = {
        field.feed_name for field in service.fields if field.feed_type == "double"
    }

    def find_drifted_columns(schema: StructType) -> str:
        long_columns = {
            field.name.lower()
            for field in schema
            if field.dataType.typeName() == "long"
        }
        return ",".join(sorted(long_columns & double_columns))

    drift = {file.month: find_drifted_columns(file.schema) for file in files}
    types = FILE_KEY_TYPES | {"integer_columns": "string"}
    drift_df = create_literal_df(
        spark, [(*month, names) for month, names in drift.items()], types
    )
    return read_monthly_files(spark, files, service).join(drift_df, list(FILE_KEY))


def _scan_parquet_files(
    spark: SparkSession, paths: list[str], schema: StructType, service: Service
) -> DataFrame:
    source_fields = {column.name.lower(): column for column in schema}
    date_suffix = "substring_index(_metadata.file_path, '_tripdata_', -1)"
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .selectExpr(
            *[
                _conform_column_sql(source_fields.get(field.feed_name), field)
                for field in service.fields
            ],
            f"int(substr({date_suffix}, 1, 4)) AS file_year",
            f"int(substr({date_suffix}, 6, 2)) AS file_month",
        )
    )


def _conform_column_sql(source: StructField | None, field: Field) -> str:
    value = f"`{source.name}`" if source else "NULL"
    if (
        source
        and source.dataType.typeName() in ("double", "float")
        and field.feed_type != "double"
    ):
        value = f"nanvl({value}, NULL)"
        if field.feed_type == "bigint":
            error_sql = (
                f"raise_error('{field.feed_name} is not an integer: ' || {value})"
            )
            value = f"IF({is_not_integer(value)}, {error_sql}, {value})"
    return f"CAST({value} AS {field.feed_type}) AS {field.feed_name}"
