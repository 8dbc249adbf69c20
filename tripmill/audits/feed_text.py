"""Audit archived or extracted CSV text. `headers` has one row per file, `lines` one per line."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

from tripmill.frames import aggregate, create_literal_df
from tripmill.functions.file_names import FEED_SUFFIX, feed_name_parts
from tripmill.functions.text import (
    split_csv_line,
    parse_csv_values,
    is_blank,
    is_digits,
    is_number,
)
from tripmill.months import Month
from tripmill.services import SERVICES, Service
from tripmill.sources.feed import parse_lines


def preview_rows(headers: DataFrame, lines: DataFrame, rows: int = 5) -> DataFrame:
    """Return the cells of each file's first `rows` non-blank lines with their column names.

    Spark applies the row number limit within each task before the shuffle.
    """
    first_lines_df = (
        _drop_blank_lines(lines)
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS row_no"
        )
        .filter(f"row_no <= {rows:d}")
    )
    return first_lines_df.join(
        _explode_header_columns(headers), "file_name"
    ).selectExpr(
        "file_name",
        "row_no",
        "column_no",
        "column_name",
        f"nullif(get({split_csv_line('line_text')}, column_no - 1), '') AS cell",
    )


def infer_column_types(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all its lines and count missing values per column.

    A column is 'bigint' only if it has no missing values, so this exposes the schema drift caused
    by per-file inference. Lines with more fields than their header are excluded.
    """
    widths_df = headers.selectExpr(
        "file_name", f"size({split_csv_line('header_line')}) AS width"
    )
    cells_df = (
        _drop_blank_lines(lines)
        .selectExpr("file_name", f"{parse_csv_values('line_text')} AS cells")
        .join(widths_df, "file_name")
        .selectExpr(
            "*", "posexplode(IF(size(cells) <= width, cells, NULL)) AS (place, cell)"
        )
    )
    column_stats_df = aggregate(
        cells_df,
        ["file_name", "place + 1 AS column_no"],
        lines="count(*)",
        values="count(cell)",
        integers=f"count(IF({is_digits('cell')}, try_cast(cell AS BIGINT), NULL))",
        numbers=f"count(IF({is_number('cell')}, 1, NULL))",
    )
    return (
        _explode_header_columns(headers)
        .join(column_stats_df, ["file_name", "column_no"], "left")
        .fillna(0)
        # Every line has at least one field, so the maximum count is the total number of lines.
        .withColumn("lines", expr("max(lines) OVER (PARTITION BY file_name)"))
        .selectExpr(
            "file_name",
            "column_no",
            "column_name",
            """CASE
                WHEN lines = 0 THEN 'string'
                WHEN integers = lines THEN 'bigint'
                WHEN numbers = values THEN 'double'
                ELSE 'string'
            END AS inferred_type""",
            "lines - values AS missing_values",
        )
    )


def find_rejected_lines(
    headers: DataFrame, lines: DataFrame, years: Collection[int]
) -> DataFrame:
    """Return the lines that ingestion would quarantine for `years`, with their IDs and reasons."""
    parsed_df = parse_lines(lines, headers)
    rejected_df = parsed_df.filter(parsed_df.file_year.isin(*years)).filter(
        "reason IS NOT NULL"
    )
    return rejected_df.select(
        "line_id", "file_name", "line_text", "reason", "bad_column"
    )


def inspect_files(
    headers: DataFrame,
    lines: DataFrame,
    services: Collection[Service],
    years: Collection[int],
) -> DataFrame:
    """Summarize each file that was delivered or is `expected` for the given services and years.

    `status` is 'missing', 'unreadable' (no header), 'empty' or 'present'. The last two also report
    the count of non-blank `data_lines`, the `first_line` of data and the inferred `column_types`.
    """
    months = [Month(year, month) for year in years for month in range(1, 13)]
    file_names = {
        f"{service.table}_{month}{FEED_SUFFIX}"
        for service in services
        for month in months
    }
    expected_df = create_literal_df(
        headers.sparkSession, zip(file_names), {"file_name": "string"}
    )
    line_stats_df = aggregate(
        _drop_blank_lines(lines),
        ["file_name"],
        data_lines="count(*)",
        first_line="min_by(line_text, line_id)",
    )
    types_expr = "listagg(column_name || ':' || inferred_type, ',') WITHIN GROUP (ORDER BY column_no)"
    types_df = aggregate(
        infer_column_types(headers, lines), ["file_name"], column_types=types_expr
    )
    return (
        headers.withColumn("delivered", lit(True))
        .join(expected_df.withColumn("expected", lit(True)), "file_name", "full")
        .join(
            types_df.join(line_stats_df, "file_name", "left").fillna(0),
            "file_name",
            "left",
        )
        .selectExpr(
            "file_name",
            "expected IS NOT NULL AS expected",
            """CASE
                WHEN delivered IS NULL THEN 'missing'
                WHEN header_line IS NULL THEN 'unreadable'
                WHEN data_lines = 0 THEN 'empty'
                ELSE 'present'
            END AS status""",
            "data_lines",
            "first_line",
            "column_types",
        )
    )


def header_drift(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Report 'lacking', 'added' and 'moved' header columns for each file with a valid name.

    A column is 'moved' if its position differs among the columns common to the header and the
    service schema, so one missing or added column does not mark all later ones as moved.
    """
    map_args = [
        lit(item)
        for service in SERVICES
        for item in (service.name, service.header_columns)
    ]
    names_expr = (
        f"transform({split_csv_line('header_line')}, name -> lower(name)) AS names"
    )
    files_df = headers.selectExpr(
        "file_name", feed_name_parts("file_name")[0], names_expr
    )
    columns_df = files_df.withColumn(
        "declared", create_map(*map_args)[col("service")]
    ).selectExpr("*", "explode(array_union(declared, names)) AS column_name")

    def position_sql(array_expr: str) -> str:
        return f"nullif(int(array_position({array_expr}, column_name)), 0)"

    drift_df = columns_df.selectExpr(
        "file_name",
        "column_name",
        f"""CASE
            WHEN {position_sql("names")} IS NULL THEN 'lacking'
            WHEN {position_sql("declared")} IS NULL THEN 'added'
            WHEN {position_sql("array_intersect(names, declared)")}
                != {position_sql("array_intersect(declared, names)")} THEN 'moved'
        END AS drift""",
        f"{position_sql('declared')} AS declared_no",
        f"{position_sql('names')} AS header_no",
    )
    counts_df = aggregate(
        _drop_blank_lines(lines), ["file_name"], lines_affected="count(*)"
    )
    affected_df = drift_df.filter("drift IS NOT NULL").join(
        counts_df, "file_name", "left"
    )
    return affected_df.fillna({"lines_affected": 0})


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(f"NOT {is_blank('line_text')}")


def _explode_header_columns(headers: DataFrame) -> DataFrame:
    exploded_df = headers.selectExpr(
        "file_name", f"posexplode({split_csv_line('header_line')})"
    )
    return exploded_df.selectExpr(
        "file_name", "pos + 1 AS column_no", "col AS column_name"
    )
