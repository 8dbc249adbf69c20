import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows, open_tables
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripmill.llm import expected, queries
from tripmill.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(texts, min_lines, min_bytes):
    """Deduplicate by brute force, comparing line runs of every length against all earlier runs."""
    seen = set()
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (i, line.strip()) for i, line in enumerate(lines) if line.strip()
        ]
        for first in range(len(non_blank_lines)):
            for last in range(first, len(non_blank_lines)):
                indices, run = zip(*non_blank_lines[first : last + 1])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_bytes
                ):
                    removed_indices |= set(range(indices[0], indices[-1] + 1))
                seen.add(run)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(3, 200), (5, 12)])
def test_removes_duplicate_runs_after_first_occurrence(spark, min_lines, min_bytes):
    rng = random.Random(min_lines)
    lines = [
        "a",
        " a ",
        "b",
        "c",
        "",
        "dd",
        "eeeee",
        "fffffffff",
        *"ghij"[: 10 - 2 * min_lines],
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(50)]
    result = remove_repeated_lines(
        make_documents_df(spark, enumerate(texts)), min_lines, min_bytes
    )
    expected_texts = list(reference_line_dedup(texts, min_lines, min_bytes))
    assert [row.text for row in sorted(result.collect())] == expected_texts


def test_handles_edge_case_rows(spark):
    paragraph = generate_text(1, 60)
    many_lines = "\n".join(map(str, range(30_000)))
    cases = [
        ((None, f"last\n{paragraph}"), "last"),
        ((1, f"{paragraph}\nfirst"), f"{paragraph}\nfirst"),
        ((2, paragraph), ""),
        ((3, "again\n" * 50), "again\n"),
        ((4, many_lines), many_lines),
        ((5, f"own\n{many_lines}\n"), "own\n"),
        *((row, row[1]) for row in edge_case_rows()),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, [row for row, _ in cases]))
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines", "n_lines"]
    result = result.collect()
    assert Counter(row[:2] for row in result) == Counter(
        (row[0], text) for row, text in cases
    )
    assert {row[name] for row in result for name in CONFLICTING_COLUMNS} == {"extra"}
    assert [(row.n_lines, row.removed_lines) for row in result if row.text is None] == [
        (0, [])
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.repeated_lines(spark, medium_data).toArrow()
    assert_same_rows(open_tables(medium_data), result, expected.REPEATED_LINES_SQL)
