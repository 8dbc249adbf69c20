import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    FORCE_SHUFFLE_CONF,
    make_documents_df,
    count_rows_per_partition,
    split_words,
)
from tripmill.frames import create_literal_df
from tripmill.llm import documents as keyed
from tripmill.llm.arrays import merge_spans, split_normalized_words, sliding_argmin
from tripmill.llm.components import connected_components
from tripmill.llm.joins import salted_join
from tripmill.llm.training import sample_labelled_documents
from tripmill.runtime import Scratch, default_settings


@settings(deadline=None)
@given(st.lists(st.text("aB é.\n\x00", max_size=40), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_normalized_words([text.encode() for text in texts])
    expected = [word for text in texts for word in split_words(text)]
    assert words.take(np.arange(len(expected))).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    windows = [range(start, start + width) for start in range(len(values) - width + 1)]
    result = sliding_argmin(np.array(values, np.uint64) << 32, width)
    assert result.tolist() == [
        min(window, key=values.__getitem__) for window in windows
    ]


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_splits_hot_key_and_matches_unsalted_join(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "id AS salt", "if(id % 3 = 0, 1, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(60).selectExpr("id % 40 AS key", "id AS value")
    with default_settings(spark, FORCE_SHUFFLE_CONF):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], ["salt"], how, rows_per_salt=20
        )
        result = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = skewed_df.join(lookup_df, "key", how).collect()
    assert Counter(row[:-1] for row in result) == Counter(map(tuple, expected))
    assert len({row.task for row in result if row.key == 1}) > 3


def test_salted_join_splits_key_below_row_limit_that_skews_a_partition(spark):
    skewed_df = spark.range(24_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with default_settings(
        spark, FORCE_SHUFFLE_CONF, {"spark.sql.shuffle.partitions": "32"}
    ):
        partition_sizes = count_rows_per_partition(
            salted_join(skewed_df, spark.range(24_000).toDF("key"), ["key"], ["id"])
        )
    assert partition_sizes.total() == 24_000
    assert max(partition_sizes.values()) < 24_000 / 6


def test_salted_join_splits_hot_key_with_identical_rows(spark):
    skewed_df = spark.range(2400, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with default_settings(
        spark, FORCE_SHUFFLE_CONF, {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_join(
            skewed_df, skewed_df.distinct(), ["key"], ["key"], rows_per_salt=20
        )
        partition_sizes = count_rows_per_partition(joined_df)
    assert partition_sizes.total() == 2400
    assert max(partition_sizes.values()) < 2400 / 6


@pytest.mark.parametrize(
    ("bound", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_exclude_documents_broadcasts_only_within_size_limit(
    spark, monkeypatch, bound, join
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", bound)
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (None, "a"), (None, None), (2, "a")]
    )
    rejected_df = docs.filter("text <=> 'b' OR text IS NULL").select(
        "doc_id", keyed.text_hash()
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = keyed.exclude_documents(docs, rejected_df)
        assert {row[:2] for row in filtered_df.collect()} == {
            (1, "a"),
            (None, "a"),
            (2, "a"),
        }
    assert join in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_in_small_batches_limits_batch_size_and_restores_session_config(spark):
    @keyed.in_small_batches
    def get_batch_sizes(docs):
        sizes_df = keyed.map_batches(
            docs, lambda batches: ({"n": [len(batch)]} for batch in batches), "n long"
        )
        return [row.n for row in sizes_df.collect()]

    text_expr = f"repeat(string(id), {keyed.CHUNK_BYTES // 2}) AS text"
    sizes = get_batch_sizes(spark.range(10, 30, numPartitions=1).selectExpr(text_expr))
    assert sum(sizes) == 20 and max(sizes) <= 4
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 130))]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400)]
    with Scratch(spark) as scratch:
        edges_df = create_literal_df(spark, edges, {"one": "bigint", "other": "bigint"})
        roots = dict(connected_components(edges_df, scratch).collect())
    star_and_cycle_roots = {
        **dict.fromkeys([*range(101, 130), 199], 100),
        301: 300,
        302: 300,
    }
    assert roots == dict.fromkeys(range(1, 40), 0) | star_and_cycle_roots


def test_connected_components_with_hub_skew_on_both_edge_endpoints(spark):
    with Scratch(spark) as scratch:
        roots = connected_components(
            spark.range(6000).selectExpr("id", "3000L"), scratch
        ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 6000)]


def test_training_sample_respects_limit_and_skips_invalid_or_ambiguous_labels(spark):
    docs = make_documents_df(
        spark, [*((n, f"text {n}") for n in range(8)), (0, "again"), (None, "none")]
    )
    label_rows = [
        (0, 1),
        (1, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (4, 1),
        (4, 1),
        (5, 0),
        (6, 0),
        (None, 1),
    ]
    labels_df = create_literal_df(
        spark, label_rows, {"doc_id": "bigint", "good": "int"}
    )
    expected = {("text 4", 1), ("text 5", 0), ("text 6", 0)}
    assert (
        set(
            map(tuple, sample_labelled_documents(docs, labels_df, "good", 10).collect())
        )
        == expected
    )
    assert sample_labelled_documents(docs, labels_df, "good", 2).count() == 2
