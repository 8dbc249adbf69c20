"""Test graph operators and zone reports against dense linear algebra and brute-force references."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import row_counts
from tests.compare import open_tables
from tripmill.frames import create_literal_df
from tripmill.operators import graph
from tripmill.queries import reports
from tripmill.queries.expected import prepend_view_ctes
from tripmill.runtime import Scratch

LINK_TYPES = {"source": "bigint", "target": "bigint"}

_KNOWN_ROUTES = """
    FROM trips
    WHERE pickup_location_id IN (SELECT locationid FROM zone_lookup)
      AND dropoff_location_id IN (SELECT locationid FROM zone_lookup)
"""


def reference_pagerank(nodes: list, edges: list, damping: float = 0.85) -> dict:
    node_index = {node: index for index, node in enumerate(nodes)}
    size = len(nodes)
    weights = np.zeros((size, size))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(size) - damping * transitions.T, np.full(size, (1 - damping) / size)
    )
    return dict(zip(nodes, scores, strict=True))


def floyd_warshall(edges: list) -> dict:
    nodes = sorted({node for *endpoints, _ in edges for node in endpoints})
    dist = np.full((len(nodes), len(nodes)), np.inf)
    for source, target, length in edges:
        dist[nodes.index(source), nodes.index(target)] = length
    for k in range(len(nodes)):
        dist = np.minimum(dist, dist[:, [k]] + dist[[k], :])
    return {
        (nodes[i], nodes[j]): dist[i, j]
        for i, j in np.argwhere(dist < np.inf)
        if i != j
    }


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(1, 2, 3), (1, 1, 1), (2, 3, 1), (4, 2, 5)],
        [(1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 4, 1)],
    ],
    ids=["no links", "dead ends", "closed loops"],
)
def test_pagerank_converges(spark, links):
    nodes = [1, 2, 3, 4, 5]
    scores_df = graph.pagerank(
        create_literal_df(spark, [[node] for node in nodes], {"node": "bigint"}),
        create_literal_df(spark, links, LINK_TYPES | {"weight": "bigint"}),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_pagerank(nodes, links), abs=1e-9
    )


def test_pagerank_iterations_stay_in_jvm(spark, monkeypatch):
    plans, original_hold = [], Scratch.hold

    def capture_plan(scratch, df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_hold(scratch, df)

    monkeypatch.setattr(Scratch, "hold", capture_plan)
    rng, nodes = random.Random(5), list(range(30))
    edges = [
        (src, dst, rng.randint(1, 9))
        for src in nodes[3:]
        for dst in rng.sample(nodes, 4)
    ]
    scores_df = graph.pagerank(
        create_literal_df(spark, [[node] for node in nodes], {"node": "bigint"}),
        create_literal_df(spark, edges, LINK_TYPES | {"weight": "bigint"}),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_pagerank(nodes, edges), abs=1e-9
    )
    assert len(plans) > 3
    assert not re.search("Python|Pandas|Arrow", "".join(plans))


def test_find_component_roots_handles_long_chains_and_cycles(spark):
    ids = random.Random(1).sample(range(-500, 500), 200)
    chain = ids[:120]
    cycle = ids[120:199]
    isolated = ids[199]
    pointers = [
        *zip(chain, [*chain[1:], chain[-2]], strict=True),
        *zip(cycle, [*cycle[1:], cycle[0]], strict=True),
        (isolated, isolated),
    ]
    components = defaultdict(set)
    for node, root in graph.find_component_roots(
        create_literal_df(spark, pointers, LINK_TYPES)
    ).collect():
        components[root].add(node)
    assert components == {
        min(chain[-2:]): set(chain),
        min(cycle): set(cycle),
        isolated: {isolated},
    }


def test_shortest_paths_prefers_shorter_multi_hop_path_to_direct_edge(spark):
    edges = [(node, node + 1, 1) for node in range(12)] + [
        (0, 12, 13),
        (12, 3, 2),
        (20, 21, 5),
    ]
    paths_df = graph.shortest_paths(
        create_literal_df(spark, edges, LINK_TYPES | {"length": "bigint"})
    )
    assert {
        (src, dst): length for src, dst, length in paths_df.collect()
    } == floyd_warshall(edges)


def test_zone_pagerank(spark, either_data):
    conn = open_tables(either_data)
    zones = [
        zone for (zone,) in conn.sql("SELECT locationid FROM zone_lookup").fetchall()
    ]
    counts_sql = f"""
        SELECT pickup_location_id, dropoff_location_id, count(*) {_KNOWN_ROUTES} GROUP BY ALL
    """
    expected = reference_pagerank(
        zones, conn.sql(prepend_view_ctes(counts_sql)).fetchall()
    )
    actual = dict(reports.zone_pagerank(spark, either_data).collect())
    assert actual == pytest.approx(expected, abs=1e-9)


def test_zone_travel_times(spark, either_data):
    medians_sql = f"""
        SELECT pickup_location_id, dropoff_location_id,
               list_sort(list(date_diff('second', pickup_time, dropoff_time)))[(count(*) + 1) // 2]
        {_KNOWN_ROUTES} AND pickup_location_id <> dropoff_location_id AND dropoff_time > pickup_time
        GROUP BY ALL
    """
    edges = open_tables(either_data).sql(prepend_view_ctes(medians_sql)).fetchall()
    direct_times = {(source, target): length for source, target, length in edges}
    expected = [
        (*pair, shortest, direct_times.get(pair))
        for pair, shortest in floyd_warshall(edges).items()
    ]
    assert row_counts(reports.zone_travel_times(spark, either_data)) == Counter(
        expected
    )
