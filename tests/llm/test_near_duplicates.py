import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tripmill.llm import near_duplicates, queries
from tripmill.llm.arrays import mix64
from tripmill.llm.bag_minhash import Bags, compute_signatures
from tripmill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates


def make_bags(*counters):
    elements = np.array([element for bag in counters for element in bag], np.uint64)
    weights = np.array(
        [weight for bag in counters for weight in bag.values()], np.int64
    )
    return Bags(mix64(elements), weights, np.array([len(bag) for bag in counters]))


def weighted_jaccard(bag_a, bag_b):
    return (bag_a & bag_b).total() / (bag_a | bag_b).total()


def brute_force_clusters(texts, size=5):
    words_by_doc = [split_words(text) for text in texts]
    bags = [
        Counter(
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        )
        for words in words_by_doc
    ]
    cluster_ids = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        has_overlap = not bags[i].keys().isdisjoint(bags[j])
        if has_overlap and weighted_jaccard(bags[i], bags[j]) >= 0.8:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 3}, {1: 4}),
        ({1: 700_000, 2: 5}, {1: 1_000_000, 3: 100_000}),
        ({n: 1 + n % 7 for n in range(300)}, {n: 1 + n % 4 for n in range(100, 350)}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    signature_a, signature_b = compute_signatures(make_bags(one, other), 8000)
    exact_similarity = weighted_jaccard(Counter(one), Counter(other))
    assert np.mean(signature_a == signature_b) == pytest.approx(
        exact_similarity, abs=0.02
    )


def test_union_signature_is_elementwise_minimum_regardless_of_batching():
    rng = random.Random(0)
    bags = [
        Counter({rng.randrange(500): rng.randint(1, 9) for _ in range(size)})
        for size in range(200)
    ]
    union = Counter(
        {element: max(bag[element] for bag in bags) for element in set().union(*bags)}
    )
    batch_signatures = compute_signatures(make_bags(*bags), 125)
    assert (
        batch_signatures.min(axis=0) == compute_signatures(make_bags(union), 125)[0]
    ).all()
    assert (
        batch_signatures[150] == compute_signatures(make_bags(bags[150]), 125)[0]
    ).all()


def test_clustering_handles_transitive_matches_shared_passages_and_weights(spark):
    words = generate_text(1, 400).split()
    passage = generate_text(2, 80)
    texts = [" ".join(words[start : start + 150]) for start in range(0, 120, 12)]
    texts += [f"{passage} {generate_text(100 + n, 4 + n)}" for n in range(40)]
    texts += ["tick tock " * repeats for repeats in (10, 11, 30)] + [
        "Hi, you!",
        "hi you",
        "hi",
    ]
    random.Random(0).shuffle(texts)
    result = sorted(
        group_near_duplicates(make_documents_df(spark, enumerate(texts))).collect()
    )
    cluster_ids = brute_force_clusters(texts)
    assert [row.class_id for row in result] == cluster_ids
    assert [row.class_size for row in result] == [
        cluster_ids.count(cluster_id) for cluster_id in cluster_ids
    ]
    assert [row.doc_id for row in result if row.kept] == sorted(set(cluster_ids))


def test_finds_all_matches_when_texts_share_one_lsh_bucket(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "band_keys", lambda signatures, _: signatures[:, :1] * 0
    )
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("abcdefgh", k=rng.randint(8, 13))) for _ in range(150)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    result = sorted(group_near_duplicates(docs, words_per_shingle=1, bands=1).collect())
    cluster_ids = brute_force_clusters(texts, size=1)
    assert 20 < len(set(cluster_ids)) < 140
    assert [row.class_id for row in result] == cluster_ids


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (None, generate_text(9007, 70) + " more"),
        (1, generate_text(9004, 99_000)),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_ids = [1, 9000, 9002, 9003, 9005, 9006, 9007, 9007, None, None]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_clusters(spark, small_data):
    docs = sorted(queries.read_table(spark, small_data, "documents").collect())
    cluster_ids = [
        docs[i].doc_id for i in brute_force_clusters([doc.text for doc in docs])
    ]
    result = sorted(queries.near_duplicate_clusters(spark, small_data).collect())
    assert [row.class_id for row in result] == cluster_ids
