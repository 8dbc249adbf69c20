"""Read the source feed: monthly gzip ISO-8859-1 CSV files, each parsed using its own header.

A feed file is one gzip file, or a folder of that name whose gzip parts all repeat the header.
"""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tripmill.frames import create_literal_df, union_all
from tripmill.functions.file_names import (
    FEED_SUFFIX,
    extract_feed_name,
    feed_name_parts,
    parse_file_name,
)
from tripmill.functions.text import (
    split_csv_line,
    null_if_missing,
    is_blank,
    is_number,
    literal,
    parse_integer,
)
from tripmill.months import Month
from tripmill.services import ADDED_COLUMNS, FILE_KEY, SERVICES, Service
from tripmill.sources.files import FileEntry, HadoopFileSystem, InvalidGzipError

ENCODING = "ISO-8859-1"

# Using a separator and quote outside ISO-8859-1 makes the CSV reader return whole lines.
_WHOLE_LINE_CSV_OPTIONS = {"sep": "␟", "quote": "␞", "escape": "␞", "multiLine": True}

# Header matching ignores case and these timestamp column prefixes.
_METER_PREFIX = "^[lt]pep_"

# Gzip is not splittable, so lines are repartitioned into one parsing task per this many bytes.
_GZIP_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class FeedFile:
    """A published feed file. `readable` is False if it is not valid gzip."""

    name: str
    path: str
    service: Service
    month: Month
    header_line: str
    parts: Sequence[FileEntry]
    readable: bool = True

    @property
    def unbound_columns(self) -> list[str]:
        """Columns present in either the header or the service's schema, but not both."""
        header = {
            plain_name(name.lower()) for name in next(csv.reader([self.header_line]))
        }
        return sorted(
            header.symmetric_difference(map(plain_name, self.service.feed_columns))
        )


def find_feed_files(
    spark: SparkSession, folder: str, predicate: Callable[[Service, Month], bool]
) -> list[FeedFile]:
    """List the validly named feed files in `folder` that match `predicate`, ignoring the rest."""
    fs = HadoopFileSystem(spark)
    feed_files = []
    for entry in fs.children(folder):
        key = parse_file_name(entry.name, FEED_SUFFIX)
        if key and predicate(*key) and (parts := fs.parts(entry)):
            try:
                header_line, readable = fs.first_line(parts[0].path, ENCODING), True
            except InvalidGzipError:
                header_line, readable = "", False
            feed_files.append(
                FeedFile(entry.name, entry.path, *key, header_line, parts, readable)
            )
    return feed_files


def read_feed(spark: SparkSession, files: Sequence[FeedFile]) -> DataFrame:
    """Load readable files returned by `find_feed_files` and parse them with `parse_lines`.

    Each file gets its own partitions in proportion to its size, so each task handles one month.
    """
    paths_by_header = defaultdict(list)
    for file in files:
        paths_by_header[file.header_line].append(file.path)
    lines_df = union_all(
        _read_lines(spark, *layout) for layout in paths_by_header.items()
    )

    sizes = (sum(part.size for part in file.parts) for file in files)
    task_counts = [math.ceil(size / _GZIP_BYTES_PER_TASK) for size in sizes]
    rows = [
        (file.name, file.header_line, task_count, offset)
        for file, task_count, offset in zip(
            files, task_counts, accumulate(task_counts, initial=0)
        )
    ]
    types = {
        "file_name": "string",
        "header_line": "string",
        "tasks": "int",
        "first_task": "int",
    }
    headers_df = create_literal_df(spark, rows, types)
    assigned_df = lines_df.join(broadcast(headers_df), "file_name").selectExpr(
        *lines_df.columns,
        "first_task + int(monotonically_increasing_id() % tasks) AS task",
    )
    repartitioned_df = assigned_df.repartitionById(sum(task_counts), "task").drop(
        "task"
    )
    return parse_lines(
        repartitioned_df,
        headers_df,
        list(dict.fromkeys(file.service for file in files)),
    )


def parse_lines(
    lines: DataFrame, headers: DataFrame, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Parse and validate the non-blank `lines` of the given services' validly named files.

    `lines` has `file_name` and `line_text`, and `headers` has one `header_line` per `file_name`.
    Adds the file's service and month, a typed column for each feed column under its unprefixed
    name, the map of undeclared columns, and for invalid lines a `reason` and leftmost `bad_column`.
    """
    types = {
        plain_name(field.feed_name): field.feed_type
        for service in services
        for field in service.fields
    }
    # Valid names allow one file per service and month, which bounds the broadcast size.
    joined_df = lines.filter(f"NOT {is_blank('line_text')}").join(
        broadcast(_parse_header_layouts(headers, services, list(types))), "file_name"
    )
    added_sql = f"transform_values(added, (name, place) -> {null_if_missing('get(fields, place)')})"
    cells_df = _with_column_evaluated_once(
        joined_df, split_csv_line("line_text"), "fields"
    ).selectExpr(
        "*",
        *(
            f"{null_if_missing(f'get(fields, places.{name})')} AS {name}"
            for name in types
        ),
        f"{added_sql} AS {ADDED_COLUMNS}",
    )
    type_checks = [
        _cell_error_sql(name, dtype)
        for name, dtype in types.items()
        if dtype != "string"
    ]
    count_check = "IF(size(fields) > size(header), (-1 AS place, 'too_many_fields' AS reason), NULL)"
    checked_df = cells_df.selectExpr(
        "*", f"least({count_check}, {', '.join(type_checks)}) AS fault"
    )
    return checked_df.selectExpr(
        *lines.columns,
        "service",
        *FILE_KEY,
        *(f"{_cast_cell_sql(name, dtype)} AS {name}" for name, dtype in types.items()),
        ADDED_COLUMNS,
        "inline(array((fault.reason AS reason, get(header, fault.place) AS bad_column)))",
    )


def landed_rows(parsed_df: DataFrame, service: Service) -> DataFrame:
    """Return the valid rows of `service` in its lake schema, plus the map of undeclared columns."""
    columns = [f"{plain_name(name)} AS {name}" for name in service.feed_columns]
    valid_df = parsed_df.filter(f"service = '{service.name}' AND reason IS NULL")
    return valid_df.selectExpr(*columns, ADDED_COLUMNS, *FILE_KEY)


def plain_name(column: str) -> str:
    """Strip the green (`lpep_`) or yellow (`tpep_`) timestamp prefix from a feed column name."""
    return re.sub(_METER_PREFIX, "", column)


def _read_lines(spark: SparkSession, header: str, paths: list[str]) -> DataFrame:
    """Read the lines after the header. A part file with a different header fails the job."""
    raw_df = spark.read.csv(
        paths,
        schema=StructType().add(header, "string"),
        header=True,
        enforceSchema=False,
        encoding=ENCODING,
        recursiveFileLookup=True,
        **_WHOLE_LINE_CSV_OPTIONS,
    )
    return raw_df.selectExpr(extract_feed_name("_metadata.file_path"), "*").toDF(
        "file_name", "line_text"
    )


def _parse_header_layouts(
    headers: DataFrame, services: Sequence[Service], columns: list[str]
) -> DataFrame:
    """Return each file's parsed `header` and its column positions.

    `places` holds the positions of `columns`, and `added` those of undeclared columns.
    """
    cases = (
        f"WHEN '{service.name}' THEN array({', '.join(map(literal, service.feed_columns))})"
        for service in services
    )

    def normalize_names(names: str) -> str:
        return f"transform({names}, name -> regexp_replace(lower(name), '{_METER_PREFIX}', ''))"

    matched_sql = f"transform({normalize_names('header')}, name -> IF(array_contains(wanted, name), name, NULL))"
    positions = (
        f"int(array_position(bound, '{name}')) - 1 AS {name}" for name in columns
    )
    undeclared_sql = "array_except(lowered, declared)"
    added_sql = f"transform({undeclared_sql}, name -> (name, int(array_position(lowered, name)) - 1))"
    return (
        headers.selectExpr(
            "file_name",
            *feed_name_parts("file_name"),
            f"{split_csv_line('header_line')} AS header",
        )
        .selectExpr(
            "*",
            f"CASE service {' '.join(cases)} END AS declared",
            "transform(header, name -> lower(name)) AS lowered",
        )
        .filter("declared IS NOT NULL")
        .selectExpr("*", f"{normalize_names('declared')} AS wanted")
        .selectExpr("*", f"{matched_sql} AS bound")
        .selectExpr(
            "file_name",
            "service",
            *FILE_KEY,
            "header",
            f"struct({', '.join(positions)}) AS places",
            f"map_from_entries({added_sql}) AS added",
        )
    )


def _cell_error_sql(column: str, kind: str) -> str:
    """Build SQL giving a numeric column's position and error reason, or null for a valid value."""
    error_conditions = {"not_a_number": f"NOT {is_number(column)}"}
    if kind == "bigint":
        error_conditions["not_an_integer"] = (
            f"{column} IS NOT NULL AND {parse_integer(column)} IS NULL"
        )
    cases = (
        f"WHEN {condition} THEN (places.{column} AS place, '{reason}' AS reason)"
        for reason, condition in error_conditions.items()
    )
    return f"CASE {' '.join(cases)} END"


def _cast_cell_sql(column: str, kind: str) -> str:
    return (
        parse_integer(column) if kind == "bigint" else f"try_cast({column} AS {kind})"
    )


def _with_column_evaluated_once(
    rows: DataFrame, expression: str, name: str
) -> DataFrame:
    """Add a column via a generator so downstream filters do not re-evaluate it per reference."""
    return rows.selectExpr("*", f"explode_outer(array({expression})) AS {name}")
