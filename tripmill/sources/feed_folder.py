"""Read the exact text of a folder of gzip files, tolerating arbitrary names and corrupt files.

Spark's built-in readers choose a codec by file extension, lose line order, and either fail or
silently drop data on a corrupt file. Here each task instead takes one compressed file or part, of
at most 2 GB, and decompresses it a few megabytes at a time.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tripmill.frames import aggregate, create_literal_df
from tripmill.runtime import materialize
from tripmill.sources.feed import ENCODING
from tripmill.sources.files import HadoopFileSystem

_CHUNK_BYTES = 1 << 22
_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
_CORRUPT_MARKER = -1

# The fingerprint is the text's bytes, read as one integer, modulo a prime (Karp and Rabin, 1987).
# Any large prime works. This one is the order of the P-256 curve.
_FINGERPRINT_MODULUS = (
    0xFFFFFFFF00000000FFFFFFFFFFFFFFFFBCE6FAADA7179E84F3B9CAC2FC632551
)


class DecompressedFolder(NamedTuple):
    """The headers and data lines of a folder of gzip files.

    `headers` has each `file_name` and its `header_line`, which is null for unreadable files.
    `lines` has the `file_name`, `line_text` and sort key `line_id` of each data line.
    """

    headers: DataFrame
    lines: DataFrame


def decompress_folder(spark: SparkSession, folder: str) -> DecompressedFolder:
    """Decompress each file in `folder` once, materializing it in the session's shared folder."""

    def decompress_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_batch(part: dict, start: int, lines: list[str]) -> pa.RecordBatch:
            columns = {
                name: pa.repeat(part[name], len(lines))
                for name in ("file_name", "part_no")
            }
            line_numbers = pa.array(range(start, start + len(lines)))
            return pa.record_batch(
                {**columns, "line_no": line_numbers, "line_text": lines}
            )

        for part in (part for batch in batches for part in batch.to_pylist()):
            reader = gzip.open(io.BytesIO(part["content"]), "rt", encoding=ENCODING)
            line_no = 1
            try:
                yield build_batch(part, 0, [reader.readline().removesuffix("\n")])
                while lines := reader.readlines(_CHUNK_BYTES):
                    yield build_batch(
                        part, line_no, [line.removesuffix("\n") for line in lines]
                    )
                    line_no += len(lines)
            except _GZIP_ERRORS:
                yield build_batch(part, _CORRUPT_MARKER, [""])

    listing_df, parts_df = _read_compressed_parts(spark, folder)
    schema = "file_name string, part_no bigint, line_no bigint, line_text string"
    decompressed_df = materialize(parts_df.mapInArrow(decompress_parts, schema))
    headers_df = aggregate(
        decompressed_df.filter("line_no <= 0"),
        ["file_name"],
        header_line=f"IF(min(line_no) = {_CORRUPT_MARKER}, NULL, min_by(line_text, part_no))",
    )
    lines_df = decompressed_df.filter("line_no > 0").selectExpr(
        "shiftleft(part_no, 40) + line_no AS line_id", "file_name", "line_text"
    )
    file_names_df = listing_df.select("file_name").distinct()
    return DecompressedFolder(
        file_names_df.join(headers_df, "file_name", "left"), lines_df
    )


def fingerprint_folder(spark: SparkSession, folder: str) -> dict[str, str]:
    """Compute a fingerprint of each readable file's header and ordered lines.

    It is independent of line endings, compression, and how the file is split into parts.
    """

    def combine_hashes(
        left: tuple[int, int], right: tuple[int, int]
    ) -> tuple[int, int]:
        """Combine two texts' (remainder, length) pairs into the pair for their concatenation."""
        return (
            left[0] * pow(256, right[1], _FINGERPRINT_MODULUS) + right[0]
        ) % _FINGERPRINT_MODULUS, left[1] + right[1]

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            reader = gzip.open(io.BytesIO(part.pop("content")), "rt", encoding=ENCODING)
            part_hash = (0, 0)
            try:
                if part["part_no"]:
                    reader.readline()
                while lines := reader.readlines(_CHUNK_BYTES):
                    data = "".join(lines).removesuffix("\n").encode(ENCODING) + b"\n"
                    part_hash = combine_hashes(
                        part_hash, (int.from_bytes(data), len(data))
                    )
            except _GZIP_ERRORS:
                part_hash = (0, _CORRUPT_MARKER)
            remainder, size = part_hash
            yield pa.RecordBatch.from_pylist(
                [{**part, "rest": str(remainder), "size": size}]
            )

    _, parts_df = _read_compressed_parts(spark, folder)
    schema = "file_name string, part_no bigint, rest string, size bigint"
    part_hashes = sorted(parts_df.mapInArrow(hash_parts, schema).collect())
    corrupt_files = {
        part.file_name for part in part_hashes if part.size == _CORRUPT_MARKER
    }
    file_hashes: dict[str, tuple[int, int]] = {}
    for name, _, remainder, size in part_hashes:
        if name not in corrupt_files:
            file_hashes[name] = combine_hashes(
                file_hashes.get(name, (0, 0)), (int(remainder), size)
            )
    return {
        name: f"{size}-{remainder:x}" for name, (remainder, size) in file_hashes.items()
    }


def _read_compressed_parts(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the listing of `folder`, and the `file_name`, `part_no` and `content` of each part."""
    fs = HadoopFileSystem(spark)
    rows = [
        (part.path, entry.name, part_no)
        for entry in fs.children(folder)
        for part_no, part in enumerate(fs.parts(entry))
    ]
    types = {"path": "string", "file_name": "string", "part_no": "bigint"}
    listing_df = create_literal_df(spark, rows, types)
    compressed_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    parts_df = compressed_df.join(broadcast(listing_df), "path")
    return listing_df, parts_df.select("file_name", "part_no", "content")
