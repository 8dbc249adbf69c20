"""Iterative graph algorithms over edge DataFrames with `source`, `target` and a value per edge.

The graph stays distributed. Each pass checkpoints its state to shared storage to truncate lineage,
and collects only the few aggregates needed to control the next iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tripmill.frames import aggregate, union_all
from tripmill.runtime import Scratch, materialize

_HOPS_PER_PASS = 4
_ACCELERATION_HISTORY_SIZE = 5
# Keeps the Anderson acceleration system nonsingular when residuals are collinear.
_RIDGE = 1e-12


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    steps_per_pass: int = 5,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, given `edges` with a `weight` column.

    Uniformly distributed rank (from teleportation and dangling nodes) only scales the result, so
    each step sets score = 1 + incoming contributions, using a join and a sum. Each pass of several
    steps starts from the combination of recent passes that minimizes the residual (Anderson
    acceleration, 1965), which removes the slowest-decaying error components. Iteration stops when
    the L1 change in scores, relative to their total, is below `tolerance`.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    with Scratch(nodes.sparkSession) as scratch:
        out_weights = aggregate(edges, ["source AS node"], outgoing="sum(weight)")
        weighted_edges = edges.withColumnRenamed("source", "node").join(
            out_weights, "node"
        )
        share_sql = f"{damping}D * weight / outgoing AS share"
        transitions = scratch.hold(
            weighted_edges.selectExpr("node", "target", share_sql)
        )
        empty_history_sql = (
            "CAST(array() AS array<struct<score: double, move: double>>) AS passes"
        )
        state = scratch.hold(nodes.selectExpr("node", "1D AS start", empty_history_sql))
        prepend_pass_sql = "array_prepend(passes, struct(score, score - start AS move))"
        history_size = 0
        while True:
            scores = state.selectExpr("node", "start AS score")
            for _ in range(steps_per_pass):
                incoming = transitions.join(scores, "node").selectExpr(
                    "target", "score * share"
                )
                contributions = state.selectExpr("node", "1D AS score").union(incoming)
                scores = aggregate(contributions, ["node"], score="sum(score)")
            history_size = min(history_size + 1, _ACCELERATION_HISTORY_SIZE)
            history_sql = f"slice({prepend_pass_sql}, 1, {history_size}) AS passes"
            state = scratch.hold(
                state.join(scores, "node").selectExpr("node", history_sql)
            )
            total_score, l1_change, gram_matrix = _compute_convergence_stats(
                state, history_size
            )
            if l1_change < tolerance * total_score:
                normalized_score_sql = f"passes[0].score / {total_score!r}D AS score"
                return materialize(state.selectExpr("node", normalized_score_sql))
            state = state.withColumn("start", _extrapolate_scores(gram_matrix))


def _compute_convergence_stats(
    state: DataFrame, history_size: int
) -> tuple[float, float, np.ndarray]:
    """Return the latest total score and L1 change, and the Gram matrix of the stored residuals."""
    index_pairs = np.ndindex(history_size, history_size)
    total_score, l1_change, *inner_products = state.selectExpr(
        "coalesce(sum(passes[0].score), 1D)",
        "coalesce(sum(abs(passes[0].move)), 0D)",
        *(f"sum(passes[{i}].move * passes[{j}].move)" for i, j in index_pairs),
    ).first()
    return (
        total_score,
        l1_change,
        np.reshape(inner_products, (history_size, history_size)),
    )


def _extrapolate_scores(gram_matrix: np.ndarray) -> Column:
    """Average recent scores with the weights that minimize the norm of the combined residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + _RIDGE * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    coefficients = enumerate((weights / weights.sum()).tolist())
    return sum((coef * col("passes")[i]["score"] for i, coef in coefficients), lit(0.0))


def find_component_roots(pointers: DataFrame) -> DataFrame:
    """Label each `source` with the `root` of its connected component.

    Each node must have one row pointing to one `target`, which may be itself. Every component then
    has exactly one cycle, and its root is the smallest id in that cycle. Pointer jumping multiplies
    the distance covered on each pass, so a chain of n nodes takes O(log n) passes.
    """
    num_nodes = pointers.count()
    jumps = pointers.selectExpr("source", "target", "target AS lowest")
    distance = 1
    while distance < num_nodes:
        next_jumps = jumps.toDF("target", "next_target", "next_lowest")
        for _ in range(_HOPS_PER_PASS - 1):
            jumps = jumps.join(next_jumps, "target").selectExpr(
                "source",
                "next_target AS target",
                "least(lowest, next_lowest) AS lowest",
            )
        jumps = materialize(jumps)
        distance *= _HOPS_PER_PASS
    # Each target is now on a cycle that its own jump fully covers, so its `lowest` is the root.
    roots = jumps.selectExpr("source AS target", "lowest AS root")
    return jumps.join(roots, "target").select("source", "root")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path `length` for every reachable pair of distinct nodes.

    Edge lengths must be positive. Each pass extends only the paths improved by the previous pass,
    using only edges with no known shorter path. Iteration stops when no path improves.
    """
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    paths = edges.selectExpr(
        "source", "target", "length", "true AS improved", "true AS direct"
    )
    while not paths.filter("improved").isEmpty():
        next_edges = paths.filter("direct").selectExpr(
            "source AS target", "target AS next", "length AS leg"
        )
        # This join has a high fan-out, so repartition first even if the input is small.
        extended_paths = (
            paths.filter("improved")
            .repartition(num_partitions, "source")
            .join(next_edges, "target")
            .filter("source != next")
            .selectExpr("source", "next AS target", "length + leg AS length")
        )
        known_paths = paths.selectExpr(
            "source", "target", "length", "length AS known_length", "direct"
        )
        unchanged_sql = "min(length) <=> min(known_length)"
        paths = materialize(
            aggregate(
                union_all([known_paths, extended_paths]),
                ["source", "target"],
                length="min(length)",
                improved=f"NOT ({unchanged_sql})",
                direct=f"{unchanged_sql} AND bool_or(direct)",
            )
        )
    return paths.select("source", "target", "length")
