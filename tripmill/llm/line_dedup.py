"""Deduplicate runs of lines across a corpus by winnowing, using only Spark SQL.

A *window* is `min_lines` consecutive lines, or fewer that total at least `min_bytes`. The smallest
line hash of each window is a fingerprint (Schleimer, Wilkerson and Aiken, 2003), so all copies of a
run that meets either threshold are guaranteed to share one. Positions whose fingerprint occurs only
once are filtered out. The rest are expanded to their surrounding windows, and each window is
compared only with its earliest occurrence, so a passage in a third of all documents costs linear
work. Overlapping windows together cover the whole repeated run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmill.frames import aggregate
from tripmill.llm.documents import (
    DOC_KEY,
    doc_rank,
    join_on_doc_key,
    unique_column_name,
    text_hash,
)
from tripmill.llm.joins import salted_join
from tripmill.runtime import Scratch, materialize

_SPLIT_LINES_SQL = r"split(text, '\n')"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, and add `n_lines` and `removed_lines` columns.

    A line is removed if it lies in a run of `min_lines`, or of `min_bytes`, that also starts
    earlier in the same document or in one with a smaller id. The first occurrence of every line is
    therefore kept. `n_lines` is the original line count, and `removed_lines` holds the zero-based
    indices of the removed lines. Lines are compared by 64-bit hash and size after trimming spaces.
    Blank lines are ignored when comparing, and are removed only from inside a removed window.

    A null text stays null and has no lines; a text that loses all its lines becomes empty. Null
    ids sort last, and texts that share an id are ordered by hash. Rows with the same id and text
    count as one document, so all keep the same text. Other columns pass through, except that the
    two new ones overwrite any of the same name. Empty input gives empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    with Scratch(docs.sparkSession) as scratch:
        positions = scratch.hold(_winnow_fingerprints(docs, min_lines, min_bytes))
        duplicate_fingerprints = (
            positions.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .select("fingerprint")
        )
        hits = salted_join(
            positions,
            duplicate_fingerprints,
            ["fingerprint"],
            [*DOC_KEY, "place"],
            "left_semi",
        )
        matches = scratch.hold(_expand_hits(hits, min_lines, min_bytes))
        duplicate_lines = materialize(_find_duplicate_lines(matches))

    lines_col = unique_column_name("lines", docs)
    joined = join_on_doc_key(docs, duplicate_lines, "left").withColumn(
        lines_col, expr(_SPLIT_LINES_SQL)
    )
    retained_indices = (
        f"array_except(sequence(0, size({lines_col}) - 1), removed_lines)"
    )
    deduplicated_text = (
        rf"array_join(transform({retained_indices}, line -> {lines_col}[line]), '\n')"
    )
    output_exprs = {
        "text": f"if(removed_lines IS NULL, text, {deduplicated_text})",
        "removed_lines": "coalesce(removed_lines, array())",
        "n_lines": f"coalesce(array_size({lines_col}), 0L)",
    }
    return joined.withColumns(
        {name: expr(sql) for name, sql in output_exprs.items()}
    ).drop(lines_col)


def _line_slice_sql(first: str, last: str) -> str:
    """Build SQL for `lines[first..last]`. Within a lambda, `slice` would copy the whole array."""
    return f"transform(sequence({first}, {last}), at -> lines[at])"


def _windows_sql(min_lines: int, min_bytes: int) -> str:
    """Build SQL for all windows of the `lines` array."""
    ends = f"sequence(opening, least(opening + {min_lines}, size(lines)) - 1)"
    runs = f"transform({ends}, closing -> {_line_slice_sql('opening', 'closing')})"
    run_bytes = "aggregate(run, 0L, (total, line) -> total + line.bytes)"
    return (
        f"filter(flatten(transform(lines, (head, opening) -> {runs})),"
        f" run -> size(run) = {min_lines} OR {run_bytes} >= {min_bytes})"
    )


def _winnow_fingerprints(docs: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Return each window minimum, its non-blank line index (`place`) and surrounding `lines`."""
    hashed_lines = (
        f"transform(transform({_SPLIT_LINES_SQL}, line -> trim(line)), (line, number) -> struct("
        r"xxhash64(line) AS hash, number, if(line = '\r', 0, octet_length(line)) AS bytes))"
    )
    non_blank_lines = (
        f"transform(filter({hashed_lines}, line -> line.bytes > 0),"
        " (line, place) -> struct(line.hash AS hash, place, line.number AS number,"
        " line.bytes AS bytes))"
    )
    minima = (
        f"transform({_windows_sql(min_lines, min_bytes)}, run -> array_min(run).place)"
    )
    radius = min_lines - 1
    context_lines = _line_slice_sql(
        f"greatest(place - {radius}, 0)", f"least(place + {radius}, size(lines) - 1)"
    )
    position = (
        f"struct(lines[place].hash AS fingerprint, place, {context_lines} AS lines)"
    )
    return docs.select(
        doc_rank(), text_hash(), expr(non_blank_lines).alias("lines")
    ).selectExpr(
        *DOC_KEY, f"inline(transform(array_distinct({minima}), place -> {position}))"
    )


def _expand_hits(hits: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Expand each hit to the surrounding windows that have it as their minimum."""
    hit_windows = f"filter({_windows_sql(min_lines, min_bytes)}, run -> array_min(run).place = place)"
    return hits.selectExpr(
        *DOC_KEY, "fingerprint", f"explode({hit_windows}) AS run"
    ).selectExpr(
        *DOC_KEY,
        "fingerprint",
        "xxhash64(run.hash, run.bytes) AS content",
        "run[0].number AS first_line",
        "element_at(run, -1).number AS last_line",
    )


def _find_duplicate_lines(matches: DataFrame) -> DataFrame:
    """Return `removed_lines` for each document with windows that duplicate an earlier one."""
    window_keys = ["fingerprint", "content"]
    position = f"struct({', '.join(DOC_KEY)}, first_line)"
    first_occurrences = aggregate(
        matches, window_keys, earliest=f"min({position})", copies="count(*)"
    )
    joined = salted_join(
        matches,
        first_occurrences.filter("copies > 1"),
        window_keys,
        [*DOC_KEY, "first_line"],
    )
    line_numbers = "sort_array(array_distinct(flatten(collect_set(sequence(first_line, last_line)))))"
    return aggregate(
        joined.filter(f"{position} > earliest"), DOC_KEY, removed_lines=line_numbers
    )
