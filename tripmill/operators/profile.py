"""Compute exact column statistics per group in a single table scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.frames import aggregate

# Use a separate struct field per data type to avoid lossy casts to a common type.
_VALUE_FIELD_BY_TYPE = {"double": "real", "bigint": "whole", "string": "text"}


def profile_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null counts, distinct counts and ranges of double, bigint and string columns by group.

    Values are counted before the shuffle and then partitioned by value, so no single task has to
    process all the distinct values of a large group.
    """

    def build_struct_sql(name: str, dtype: str) -> str:
        fields = (
            f"CAST({name if dtype == field_type else 'NULL'} AS {field_type}) AS {field_name}"
            for field_type, field_name in _VALUE_FIELD_BY_TYPE.items()
        )
        return f"struct('{name}' AS column_name, {', '.join(fields)})"

    structs = [
        build_struct_sql(name, dtype)
        for name, dtype in df.dtypes
        if name not in keys and dtype in _VALUE_FIELD_BY_TYPE
    ]
    unpivoted_df = df.selectExpr(*keys, f"inline(array({', '.join(structs)}))")
    not_null_sql = "(real IS NOT NULL OR whole IS NOT NULL OR text IS NOT NULL)"
    return aggregate(
        aggregate(unpivoted_df, unpivoted_df.columns, copies="count(*)"),
        [*keys, "column_name"],
        row_count="sum(copies)",
        null_count=f"sum(IF({not_null_sql}, 0, copies))",
        distinct_count=f"count_if({not_null_sql})",
        min_value="min(coalesce(real, double(whole)))",
        max_value="max(coalesce(real, double(whole)))",
        max_length="max(length(text))",
    )
