"""Apply a user-defined Python function to a column."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_rule(
    df: DataFrame,
    input_col: str,
    rule: Callable[[Any], Any],
    result_type: DataType | str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` by applying `rule` to each value of the scalar column `input_col`.

    The rule receives plain Python values (None for null) and must be deterministic, because it is
    called once per distinct value in each Arrow batch. Only `input_col` is serialized to Python.
    """
    if isinstance(result_type, str):
        result_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply_to_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode(null_encoding="encode")
        results = [rule(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, arrow_type).take(encoded.indices)

    return df.withColumn(output_col, apply_to_batch(input_col))
