"""Restore the original feed files from archived header and line tables."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame

from tripmill.frames import aggregate, union_all
from tripmill.runtime import materialize, unique_name
from tripmill.sources.feed import ENCODING
from tripmill.sources.files import HadoopFileSystem

# Excludes names that could allow path traversal or that Spark treats as hidden.
_SAFE_FILE_NAME_PATTERN = r"^(?![._])[^/:\\\x00-\x1F]{1,200}\z"


def restore_feed_files(
    headers: DataFrame, lines: DataFrame, folder: str, lines_per_part: int = 200_000
) -> None:
    """Write each safely named file in `headers` to `folder`: its header, then its `lines`.

    Large files are split by `line_id` range into a folder of part files, so no single task writes
    or later reads the whole file. Line order is preserved, and a file appears only once complete.
    """
    headers = headers.filter(f"file_name RLIKE r'{_SAFE_FILE_NAME_PATTERN}'")
    file_stats_df = aggregate(
        lines,
        ["file_name"],
        parts=f"ceil(count(*) / {lines_per_part:d})",
        lowest="double(min(line_id))",
        width="double(max(line_id)) - min(line_id) + 1",
    )
    files_df = materialize(
        headers.join(file_stats_df, "file_name", "left").fillna({"parts": 1})
    )
    part_headers_df = files_df.selectExpr(
        "file_name",
        "explode(sequence(0, parts - 1)) AS part",
        "header_line AS line_text",
    )
    part_lines_df = lines.join(files_df, "file_name").selectExpr(
        "file_name",
        "least(floor((line_id - lowest) / width * parts), parts - 1) AS part",
        "line_id",
        "line_text",
    )
    staging_path = f"{folder}/_{unique_name()}"
    (
        union_all([part_headers_df, part_lines_df])
        .selectExpr("* EXCEPT (part)", "lpad(string(part), 8, '0') AS part")
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_id")
        .selectExpr(
            "file_name", "part", f"string(encode(line_text, '{ENCODING}')) AS line"
        )
        .write.partitionBy("file_name", "part")
        .text(staging_path, compression="gzip")
    )

    fs = HadoopFileSystem(headers.sparkSession)
    for staged in fs.children(staging_path):
        parts = fs.parts(staged)
        source = parts[0] if len(parts) == 1 else staged
        fs.move(
            source.path, f"{folder}/{unquote(staged.name.removeprefix('file_name='))}"
        )
