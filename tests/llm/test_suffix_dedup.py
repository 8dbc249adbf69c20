import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    make_documents_df,
    edge_case_rows,
    generate_text,
    count_rows_per_partition,
    with_conflicting_columns,
)
from tripmill.llm import queries, suffix_dedup
from tripmill.llm.documents import map_batches
from tripmill.llm.suffix_dedup import remove_repeated_bytes
from tripmill.llm.suffix_sort import multikey_quicksort
from tripmill.runtime import default_settings


def reference_substring_dedup(rows, size):
    texts = [(row[1] or "").encode() for row in rows]
    seen = Counter(
        text[at : at + size] for text in texts for at in range(len(text) - size + 1)
    )
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - size + 1):
            if seen[text[at : at + size]] > 1:
                gone[at : at + size] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        yield row[0], len(text), gone.sum(), tuple(edges), kept


def assert_matches_reference(spark, rows, size=200, **parameters):
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        found = remove_repeated_bytes(docs, size, **parameters).collect()
    assert Counter(
        (row.doc_id, row.n_bytes, row.n_removed, sum(row.spans, ()), row.kept)
        for row in found
    ) == Counter(reference_substring_dedup(rows, size))


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2)] * 4), max_size=60))
def test_multikey_quicksort_sorts(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 4))
    assert [rows[at] for at in order] == sorted(rows)


@pytest.mark.parametrize("bucket_suffixes", [25, 65_536])
def test_chance_repeats_in_a_tiny_alphabet(spark, bucket_suffixes):
    pick = random.Random(bucket_suffixes)
    rows = [
        (n, "".join(pick.choices("a\0", k=pick.randint(0, 300)))) for n in range(60)
    ]
    assert_matches_reference(spark, rows, 19, lead=8, bucket_suffixes=bucket_suffixes)


@pytest.mark.parametrize("bucket_suffixes", [10, 65_536])
def test_a_hot_passage_is_compared_across_boundaries(spark, bucket_suffixes):
    pick = random.Random(0)
    too_short = generate_text(1, 60).encode("ascii", "ignore").decode()[:190]

    def noise():
        return "".join(pick.choices("ab", k=14))

    rows = [(n, noise() + too_short + noise()) for n in range(120)]
    assert_matches_reference(spark, rows, bucket_suffixes=bucket_suffixes)


def test_odd_rows_and_the_exact_length(spark):
    long = generate_text(9004, 100_000)
    shared = generate_text(1, 90).encode("ascii", "ignore").decode()
    texts = [
        *(shared[:199] for _ in range(2)),
        *(f"{mark}{shared[210:410]}{mark}" for mark in "éè"),
        *("ab" * 100, "cd" * 101, "z" * 201),
        *(long[start : start + 400] for start in (0, 60_000, 61_500, len(long) - 400)),
        *[generate_text(2, 100)] * 7,
    ]
    assert_matches_reference(spark, [*enumerate(texts), *edge_case_rows()])


@pytest.fixture
def task_inputs(monkeypatch):
    """What each kind of task is given, by the name of its function."""
    inputs = {}

    def note_input(rows, work, schema):
        inputs[work.__name__] = rows
        return map_batches(rows, work, schema)

    monkeypatch.setattr(suffix_dedup, "map_batches", note_input)
    return inputs


def test_the_copies_of_one_text_spread_over_all_ranges(spark, task_inputs):
    with default_settings(spark, FORCE_SHUFFLE_CONF):
        remove_repeated_bytes(
            make_documents_df(spark, enumerate([generate_text(1, 50)] * 2000))
        )
        loads = count_rows_per_partition(task_inputs["compare"])
    assert max(loads.values()) < loads.total() / 4


def test_a_repeated_row_does_not_gather_the_spans_of_all_its_copies(spark, task_inputs):
    found = remove_repeated_bytes(
        make_documents_df(spark, [(None, generate_text(1, 50))] * 2000)
    )
    assert found.filter("n_removed = n_bytes").count() == 2000
    assert task_inputs["_cut_out"].selectExpr("max(size(found))").first()[0] < 200


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_compare(spark, rows):
    assert_matches_reference(spark, rows)


def test_query_counts_what_plain_search_removes(spark, small_data):
    docs = queries.read_table(spark, small_data, "documents").collect()
    plain = [
        (*row[:3], len(row[3]) // 2) for row in reference_substring_dedup(docs, 200)
    ]
    assert (
        sorted(row[:4] for row in queries.repeated_bytes(spark, small_data).collect())
        == plain
    )
