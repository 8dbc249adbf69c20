import random
from collections import Counter

import pytest

from tests.compare import assert_same_rows, open_tables
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tripmill.frames import create_literal_df
from tripmill.llm import expected, queries
from tripmill.llm.decontamination import find_contamination

ITEM_TYPES = {"item_id": "bigint", "text": "string"}


def reference_overlap(text, items, window):
    ngram_index = {}
    for item_id, item_text in items:
        words = split_words(item_text)
        for start in range(max(len(words) - window, 0) + bool(words)):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    words, matched_positions, matched_ids = split_words(text), set(), set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                matched_positions |= set(range(start, start + size))
                matched_ids |= item_ids - {None}
    span_bounds = [
        i
        for i in range(len(words) + 1)
        if (i in matched_positions) != (i - 1 in matched_positions)
    ]
    contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(words)
    return (
        len(words),
        tuple(span_bounds),
        tuple(sorted(matched_ids)),
        len(matched_positions),
        contaminated,
    )


def assert_matches_reference(spark, rows, items, window=13, gram=8):
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = find_contamination(
        docs, create_literal_df(spark, items, ITEM_TYPES), window, gram
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, sum(row.spans, ()), tuple(row.item_ids), *row[-2:])
        for row in result
    ) == Counter((row[0], *reference_overlap(row[1], items, window)) for row in rows)


@pytest.mark.parametrize(("window", "gram"), [(13, 8), (9, 2)])
def test_finds_all_matching_windows_among_near_matches(spark, window, gram):
    rng = random.Random(window)

    def generate_random_text(min_words, max_words):
        return " ".join(rng.choices(["la", "Di,"], k=rng.randint(min_words, max_words)))

    items = [(n, generate_random_text(window - 2, window + 9)) for n in range(12)]
    assert_matches_reference(
        spark,
        [(n, generate_random_text(0, 150)) for n in range(150)],
        items,
        window,
        gram,
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = generate_text(1, 13)
    rows = [
        (1, f"{generate_text(2, 247)} {passage.encode().upper().decode()}"),
        (2, f"{generate_text(3, 248)} {passage}"),
        (3, passage.rpartition(" ")[0]),
        (4, "so " * 5000),
        *edge_case_rows(),
    ]
    long_doc_suffix = " ".join(generate_text(9004, 100_000).split()[-20:])
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "so " * 13),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "çode"), (6, generate_text(9006, 30)), (7, long_doc_suffix)]
    assert_matches_reference(spark, rows, items)


def test_handles_shared_item_prefix_repeated_across_documents(spark):
    prefix = generate_text(1, 60)
    items = [(n, f"{prefix} {generate_text(100 + n, 15)}") for n in range(400)]
    rows = [(n, f"{prefix} {generate_text(100 + n, 15)} " * 50) for n in range(40)]
    assert_matches_reference(spark, rows, items)


def test_handles_empty_tables(spark):
    assert_matches_reference(spark, [(1, generate_text(1, 30))], [])
    assert_matches_reference(spark, [], [(1, generate_text(1, 30))])


def test_query_matches_reference_sql(spark, medium_data):
    result = queries.benchmark_overlap(spark, medium_data).toArrow()
    assert_same_rows(open_tables(medium_data), result, expected.BENCHMARK_OVERLAP_SQL)
    assert any(result["contaminated"].to_pylist())
