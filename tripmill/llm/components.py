"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmill.frames import aggregate
from tripmill.llm.joins import salted_join
from tripmill.runtime import Scratch


def connected_components(pairs_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `pairs_df` has two columns of node ids. A node's parent is its smallest lower-id neighbour. Each
    iteration redirects parent edges to the grandparent, and all other edges to the parents of both
    endpoints (Liu and Tarjan, 2019). Trees halve in height as they merge, until all are stars.
    The hub of a large component can be either endpoint, so both joins are salted to handle skew.
    """
    edges_df = _orient_edges(pairs_df)
    while not _is_star_forest(edges_df):
        parents_df = aggregate(edges_df, ["high"], parent="min(low)")
        with_low_parent_df = salted_join(
            edges_df, parents_df.toDF("low", "low_parent"), ["low"], ["high"], "left"
        )
        redirected_df = salted_join(
            with_low_parent_df, parents_df, ["high"], ["low"], sized_by=edges_df
        ).selectExpr("if(low = parent, high, parent)", "coalesce(low_parent, low)")
        edges_df = scratch.hold(_orient_edges(redirected_df).distinct())
    return edges_df.toDF("node", "root")


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.toDF("one", "other").filter("one != other")
    return edges_df.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a lower-id neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    violation_flags_df = aggregate(
        endpoints_df, ["node"], unruly="bool_or(is_high) AND count(*) > 1"
    )
    return violation_flags_df.filter("unruly").count() == 0
