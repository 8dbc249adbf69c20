"""Define document keys and pass document texts to Python in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import wraps
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.llm.arrays import sizes_to_offsets
from tripmill.runtime import default_settings, materialize

Columns = Mapping[str, Any]
T = TypeVar("T")

# Composite key that identifies and orders documents. Neither column is ever null.
DOC_KEY = ("doc_rank", "text_hash")

CHUNK_BYTES = 1 << 19
MAX_BROADCAST_BYTES = 32 << 20

_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 * CHUNK_BYTES)}


def doc_rank() -> Column:
    """Return `doc_id` as a sort key that puts nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc_rank")


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to `name` until it does not collide with any column of `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_doc_key(
    docs: DataFrame, metadata: DataFrame, how: str, once: bool = False
) -> DataFrame:
    """Join `docs` to materialized `metadata` about some of them on `DOC_KEY`.

    `metadata` holds the key plus numeric and numeric array columns. It is a thousand times smaller
    than the texts, so it is broadcast if its estimated size is at most `MAX_BROADCAST_BYTES`.
    Otherwise the texts are shuffled. Columns of `metadata` replace those of the same name. With
    `once`, the result is deduplicated by id and text.
    """
    join_keys = [unique_column_name(name, docs) for name in DOC_KEY]
    replaced_cols = [name for name in metadata.columns if name not in DOC_KEY]
    keyed = docs.drop(*replaced_cols).withColumns(
        dict(zip(join_keys, (doc_rank(), text_hash())))
    )
    metadata = metadata.withColumnsRenamed(dict(zip(DOC_KEY, join_keys)))
    can_broadcast = _estimate_size_bytes(metadata) <= MAX_BROADCAST_BYTES
    joined = keyed.join(
        broadcast(metadata) if can_broadcast else metadata, join_keys, how
    )
    return (joined.dropDuplicates(join_keys) if once else joined).drop(*join_keys)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` against `rejected` on `doc_id` and `text_hash`."""
    return join_on_doc_key(
        docs, materialize(rejected.select(doc_rank(), "text_hash")), "left_anti"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size as 8 bytes per number plus 32 bytes of hash table overhead per row."""
    array_sizes = (
        F.size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    )
    return df.agg(F.sum(8 * sum(array_sizes, lit(len(df.columns) + 4)))).first()[0] or 0


def in_small_batches(func: Callable[..., T]) -> Callable[..., T]:
    """Limit Arrow batches to a few chunks in the Spark jobs that `func(docs, ...)` runs.

    Each batch is copied several times off-heap, and executors retain that memory. A batch size
    already configured on the session is not overridden.
    """

    @wraps(func)
    def wrapper(docs: DataFrame, *args: Any, **kwargs: Any) -> T:
        with default_settings(docs.sparkSession, _ARROW_BATCH_CONF):
            return func(docs, *args, **kwargs)

    return wrapper


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `size` bytes of `column`, not counting each slice's last row."""
    for batch in batches:
        offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(np.diff(offsets // size, prepend=-1)),
            batch.num_rows,
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition. It yields mappings from column name to array or list."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return rows.mapInArrow(to_batches, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Columns],
    schema: str,
    *passthrough_cols: Column | str,
) -> DataFrame:
    """Return each row's `passthrough_cols` plus the columns that `func` computes from its text.

    A task's memory is bounded by a multiple of `CHUNK_BYTES` or of its longest text.
    """
    passthrough_schema = docs.select(*passthrough_cols).schema
    names = passthrough_schema.names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, "text"):
            derived_cols = func(chunk["text"].to_pylist())
            yield {**{name: chunk[name] for name in names}, **derived_cols}

    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    return map_batches(
        docs.select(*passthrough_cols, text_bytes()), process_partition, output_schema
    )
