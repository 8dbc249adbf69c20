"""Helpers for creating, validating, unioning and aggregating DataFrames by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the target schema."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def validate_schema(
    rows: DataFrame, expected_types: Mapping[str, str], context: str
) -> None:
    """Raise `SchemaMismatchError` unless `rows` matches `expected_types`, ignoring column order."""
    actual_types = dict(rows.dtypes)
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ]
    for name, dtype in actual_types.items():
        if name not in expected_types:
            errors.append(f"{name} is not expected")
        elif rows.columns.count(name) > 1:
            errors.append(f"{name} is repeated")
        elif dtype != expected_types[name]:
            errors.append(f"{name} is {dtype}, not {expected_types[name]}")
    if errors:
        raise SchemaMismatchError(f"{context}: {'; '.join(errors)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def aggregate(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by `keys` and compute the named `aggregations`. Both are SQL expressions."""
    agg_columns = [F.expr(f"{expr} AS `{name}`") for name, expr in aggregations.items()]
    return rows.groupBy(*map(F.expr, keys)).agg(*agg_columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from local rows, such as settings or file metadata.

    Spark knows its size and can evaluate it without Python workers.
    """
    schema = StructType.fromDDL(to_ddl(column_types))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
