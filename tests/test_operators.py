"""Check block-wise operators against brute force, using tiny blocks to cover boundary cases."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import row_counts
from tripmill.frames import aggregate, create_literal_df
from tripmill.operators import timeline
from tripmill.operators.commonest import compute_mode
from tripmill.operators.copies import diff_row_counts, deduplicate_across_batches
from tripmill.operators.profile import profile_columns
from tripmill.operators.ranking import top_n
from tripmill.operators.rules import apply_rule
from tripmill.operators.running import lower_median_sql, quantile_sql, running_totals

EVENT_TYPES = {"key": "string", "second": "bigint"}


@pytest.fixture
def events() -> list[tuple]:
    """Return events with hot, null and single-row keys, and tied, negative and outlier times."""
    rng = random.Random(7)
    keys = ["hot"] * 6 + ["cold", None]
    dense_events = [(rng.choice(keys), rng.randrange(-150, 150)) for _ in range(240)]
    return [*dense_events, ("alone", 3), ("hot", 10**10)]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest[0] if len(rest) == 1 else tuple(rest))
    return groups


@pytest.mark.parametrize("block_width", [1, 17])
def test_quantiles_are_exact(spark, events, block_width):
    df = create_literal_df(
        spark, [*events, ("hot", None), ("empty", None)], EVENT_TYPES
    )
    counts_df = aggregate(df, ["key", "second"], n="count(second)")
    result_df = aggregate(
        running_totals(counts_df, ["key"], "second", ["n"], block_width),
        ["key"],
        quantiles=f"array({', '.join(quantile_sql('second', 'n', q) for q in (0, 0.25, 0.9, 1))})",
        median=lower_median_sql("second", "n"),
    )
    results = {row.key: row for row in result_df.collect()}
    assert results.pop("empty")[1:] == ([None] * 4, None)
    assert results.keys() == group_by_key(events).keys()
    for key, values in group_by_key(events).items():
        assert results[key].quantiles == pytest.approx(
            np.quantile(values, [0, 0.25, 0.9, 1])
        )
        assert results[key].median == sorted(values)[(len(values) - 1) // 2]


@pytest.mark.parametrize("block_seconds", [1, 16])
def test_time_to_next_target_spans_any_number_of_blocks(spark, events, block_seconds):
    flagged = [(key, second, i % 3 == 1) for i, (key, second) in enumerate(events)]
    df = create_literal_df(spark, flagged, EVENT_TYPES | {"is_target": "boolean"})
    targets = group_by_key(
        (key, second) for key, second, is_target in flagged if is_target
    )
    non_targets = Counter(
        (key, second) for key, second, is_target in flagged if not is_target
    )
    expected = [
        (
            key,
            second,
            count,
            min((t - second for t in targets[key] if t > second), default=None),
        )
        for (key, second), count in non_targets.items()
    ]
    assert row_counts(
        timeline.compute_time_to_next_target(df, ["key"], block_seconds)
    ) == Counter(expected)


@pytest.mark.parametrize("block_seconds", [3, 40])
def test_neighbours_are_counted_across_blocks(spark, events, block_seconds):
    df = create_literal_df(spark, events, EVENT_TYPES)
    groups = group_by_key(events)
    expected = [
        (
            key,
            second,
            count,
            sum(abs(other - second) <= 10 for other in groups[key]) - 1,
        )
        for (key, second), count in Counter(events).items()
    ]
    assert row_counts(
        timeline.count_neighbours(df, ["key"], 10, block_seconds)
    ) == Counter(expected)


def test_peak_concurrency_includes_intervals_from_earlier_periods(spark, events):
    rng = random.Random(3)
    intervals = [(key, start, start + rng.choice([1, 5, 200])) for key, start in events]
    df = create_literal_df(
        spark, intervals, {"key": "string", "start": "bigint", "end": "bigint"}
    )
    concurrency = group_by_key(
        ((key, ts // 25), -sum(start <= ts < end for start, end in key_intervals), ts)
        for key, key_intervals in group_by_key(intervals).items()
        for ts, _ in key_intervals
    )
    expected = [
        (key, -min(levels)[0], min(levels)[1])
        for (key, _), levels in concurrency.items()
    ]
    assert row_counts(timeline.compute_peak_concurrency(df, ["key"], 25)) == Counter(
        expected
    )


def test_merged_batch_sessions_match_full_sessionization(spark, events):
    expected = []
    for key, seconds in group_by_key(events).items():
        seconds.sort()
        for session in np.split(seconds, np.flatnonzero(np.diff(seconds) > 4) + 1):
            expected.append((key, session[0], session[-1], len(session)))
    batched = [(*event, i % 3) for i, event in enumerate(events)]
    intervals_df = create_literal_df(
        spark, batched, EVENT_TYPES | {"batch": "int"}
    ).selectExpr("key", "batch", "second AS start", "second AS end", "1 AS events")
    per_batch_df = timeline.merge_sessions(intervals_df, ["key", "batch"], 4)
    assert row_counts(timeline.merge_sessions(intervals_df, ["key"], 4)) == Counter(
        expected
    )
    assert row_counts(timeline.merge_sessions(per_batch_df, ["key"], 4)) == Counter(
        expected
    )


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    values = [("a", 2), ("a", 1), ("a", None), ("a", None), ("b", None)]
    result_df = compute_mode(
        create_literal_df(spark, values, EVENT_TYPES), ["key"], "second"
    )
    assert row_counts(result_df) == Counter([("a", 1, 1, 2, 2), ("b", None, 0, 0, 1)])


def test_deduplication_and_diff_treat_nulls_as_equal(spark):
    old_df = create_literal_df(
        spark, [(None, 2), (None, 2), (None, 1), ("a", 5)], EVENT_TYPES
    )
    new_df = create_literal_df(spark, [(None, 2), (None, 1), ("A", 5)], EVENT_TYPES)
    assert row_counts(deduplicate_across_batches(old_df, "second")) == Counter(
        [(None, 1, 3, 2), ("a", 5, 1, 1)]
    )
    changes = [(None, 2, 2, 1), ("a", 5, 1, 0), ("A", 5, 0, 1)]
    assert row_counts(diff_row_counts(old_df, new_df)) == Counter(changes)


def test_deduplication_counts_batches_across_multiple_bitmask_words(spark):
    df = create_literal_df(
        spark, [("a", batch % 130) for batch in range(200)], EVENT_TYPES
    )
    assert row_counts(deduplicate_across_batches(df, "second")) == {
        ("a", 0, 200, 130): 1
    }
    assert deduplicate_across_batches(df.filter("false"), "second").isEmpty()


def test_profiling_distinguishes_large_integers_but_not_signed_zeros(spark):
    schema = {"key": "int", "id": "bigint", "amount": "double", "name": "string"}
    df = create_literal_df(
        spark, [(1, 2**60, 0.0, "é😀"), (1, 2**60 + 1, -0.0, None)], schema
    )
    result_df = profile_columns(df, ["key"])
    assert row_counts(
        result_df, "column_name", "null_count", "distinct_count", "max_length"
    ) == Counter([("id", 0, 2, None), ("amount", 0, 1, None), ("name", 1, 1, 2)])


def test_top_n_breaks_ties_by_smallest_label_and_sorts_nulls_last(spark):
    df = create_literal_df(
        spark, [(None, 5), ("a", 5), ("B", 5), ("A", None), ("c", -1)], EVENT_TYPES
    )
    ranked = top_n(df, "second", "key", 5).collect()
    assert [row.key for row in ranked] == ["B", "a", None, "c", "A"]


def test_rule_receives_nulls_and_exact_integers(spark):
    df = create_literal_df(
        spark, [("a", 2**60 + 1), ("b", None), ("c", 2**60 + 1)], EVENT_TYPES
    )
    result_df = apply_rule(
        df, "second", lambda n: -1 if n is None else n % 2, "int", "odd"
    )
    assert row_counts(result_df, "key", "odd") == Counter(
        [("a", 1), ("b", -1), ("c", 1)]
    )
