"""Graph algorithms on an edge table with ``source`` and ``target`` columns."""

from collections.abc import Sequence
from functools import cached_property
from itertools import chain, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import total
from footfall.operators.lookup import Lookup
from footfall.sources.workspace import materialize_with_count, pin, work_table

# Adjacency lists are split into bundles of about this size to spread high-degree nodes over tasks.
BUNDLE_SIZE = 20_000

_STEPS_PER_ITERATION = 8
_EXTRAPOLATION_WINDOW = 5
_LEVELS_PER_CHECKPOINT = 16


class Graph:
    """A directed graph without self-loops or duplicate edges, materialized for repeated traversal.

    Attributes:
        nodes: One row per edge endpoint ``node``, with its ``in_links`` and ``out_links`` counts.
    """

    def __init__(self, edges: DataFrame, bundle_size: int = BUNDLE_SIZE):
        self._edges = pin(
            edges.select("source", "target").filter("source <> target").distinct()
        )
        self._bundle_size = bundle_size
        self.nodes = pin(
            self._edges.unpivot([], self._edges.columns, "end", "node")
            .groupBy("node")
            .agg(
                F.count_if(F.col("end") == "target").alias("in_links"),
                F.count_if(F.col("end") == "source").alias("out_links"),
            )
        )

    def numbered(self) -> tuple["Graph", DataFrame]:
        """Return this graph with integer node ids, and the mapping from ``node`` to ``name``."""
        node_id = F.monotonically_increasing_id().alias("node")
        id_lookup = Lookup(
            self.nodes.select(F.col("node").alias("name"), node_id), "name"
        )
        edges = self._edges
        for endpoint in edges.columns:
            edges = (
                id_lookup.join(edges, name=endpoint)
                .drop(endpoint)
                .withColumnRenamed("node", endpoint)
            )
        return Graph(edges, self._bundle_size), id_lookup.rows

    @cached_property
    def _hubs(self) -> Lookup:
        bundle_counts = self.nodes.withColumn(
            "bundles", F.ceil(F.col("out_links") / self._bundle_size)
        )
        return Lookup(bundle_counts.filter(F.col("bundles") > 1), "node")

    @cached_property
    def _bundles(self) -> DataFrame:
        transitions = self._edges.union(self.nodes.select("node", "node")).toDF(
            "node", "target"
        )
        bundle = F.coalesce(F.pmod(F.xxhash64("target"), "bundles"), F.lit(0)).alias(
            "bundle"
        )
        bundles = (
            self._hubs.join(transitions)
            .groupBy("node", bundle)
            .agg(
                F.coalesce(F.max("out_links"), F.count("*") - 1).alias("out_links"),
                F.collect_list("target").alias("targets"),
            )
        )
        return Lookup(bundles).rows

    def step(self, nodes: DataFrame) -> DataFrame:
        """Expand each node to one row per ``target``: each of its successors, and the node itself.

        ``nodes`` must have one row per node. The result also includes the node's ``out_links``.
        """
        keyed, join_keys = nodes, ["node"]
        if self._hubs.count:
            bundles = F.explode(
                F.sequence(F.lit(0), F.coalesce("bundles", F.lit(1)) - 1)
            )
            keyed = nodes.join(
                self._hubs.rows.select("node", "bundles"), "node", "left"
            )
            keyed = keyed.withColumn("bundle", bundles)
            join_keys = ["node", "bundle"]
        targets = F.explode_outer("targets").alias("target")
        return keyed.join(self._bundles, join_keys, "left").select(
            *nodes.columns, "out_links", targets
        )


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the nodes with their PageRank as ``score``. Dangling nodes distribute theirs evenly.

    The scores solve ``x = 1 + damping * (sum of predecessor contributions)``, normalised to sum to
    1. Each iteration applies that equation for several steps, until the L1 change in the scores is
    within ``tolerance``. Recent results are combined into a better starting point for the next
    iteration (Anderson acceleration), which roughly halves the number of iterations.

    Each step shuffles up to one row per edge, so the steps use integer ids instead of node names.
    """
    graph, node_names = graph.numbered()
    x = F.col("x")
    is_self_loop = F.col("target") == F.col("node")
    new_rank = F.sum(
        F.when(is_self_loop, 1.0).otherwise(damping * x / F.col("out_links"))
    ).alias("x")
    ranks = graph.nodes.withColumn("x", F.lit(1.0))
    history = []
    for iteration in count():
        step_ranks = ranks.select("node", x)
        for _ in range(_STEPS_PER_ITERATION):
            step_ranks = (
                graph.step(step_ranks).groupBy("target").agg(new_rank).toDF("node", "x")
            )
        result_col = f"result_{iteration}"
        residual_col = f"move_{iteration}"
        ranks = work_table(ranks.join(step_ranks.toDF("node", result_col), "node"))
        ranks = ranks.withColumn(residual_col, F.col(result_col) - x)

        history = [*history[1 - _EXTRAPOLATION_WINDOW :], (result_col, residual_col)]
        estimate, residual_norm, rank_sum = _extrapolate_ranks(ranks, *zip(*history))
        if residual_norm <= tolerance * rank_sum:
            named_ranks = ranks.join(node_names, "node").withColumn(
                "node", F.col("name")
            )
            return named_ranks.select(
                *graph.nodes.columns, (estimate / rank_sum).alias("score")
            )
        ranks = ranks.select(
            *graph.nodes.columns, *chain(*history), estimate.alias("x")
        )


def breadth_first_search(graph: Graph, root: str) -> DataFrame:
    """Return each ``node`` with its ``depth`` from ``root`` and its parent, ``via``.

    The parent is the smallest predecessor on the previous level. Both columns are null for
    unreachable nodes.
    """
    frontier = graph.nodes.filter(F.col("node") == root).select(
        "node", F.lit(0).alias("depth"), F.lit(None).cast("string").alias("via")
    )
    visited = frontier
    for depth in count(1):
        frontier = pin(
            graph.step(frontier)
            .groupBy("target")
            .agg((F.min("depth") + 1).alias("depth"), F.min("node").alias("via"))
            .withColumnRenamed("target", "node")
            .join(visited, "node", "left_anti")
        )
        if frontier.isEmpty():
            return graph.nodes.select("node").join(visited, "node", "left")
        visited = visited.unionByName(frontier)
        if depth % _LEVELS_PER_CHECKPOINT == 0:
            visited = pin(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each round maps every node to the
    lowest-hashed node among itself and its neighbours, and merges nodes with the same result. The
    graph shrinks by a constant factor per round, so even a long chain takes O(log n) rounds.
    """
    edges, num_edges = materialize_with_count(
        edges.select("source", "target").distinct()
    )
    labels = edges.toDF("node", "component")
    for seed in count():
        if not num_edges:
            return labels
        contraction = _find_min_neighbours(edges, seed)
        if seed:
            labels = contraction.join(labels, node="component", component="merged")
            labels = labels.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
            labels = labels if contraction.is_small else pin(labels)
        else:
            labels = contraction.rows
        edges = contraction.join(edges, node="source", component="a")
        edges = contraction.join(edges, node="target", component="b").filter(
            F.col("a") != F.col("b")
        )
        edges = edges.select(F.least("a", "b"), F.greatest("a", "b")).toDF(
            "source", "target"
        )
        edges, num_edges = materialize_with_count(edges.distinct())


def _find_min_neighbours(edges: DataFrame, seed: int) -> Lookup:
    endpoints = [F.col("source"), F.col("target")]
    hashed = (
        F.struct(F.xxhash64(F.lit(seed), node), node.alias("node"))
        for node in endpoints
    )
    candidates = edges.select(
        F.explode(F.array(*endpoints)).alias("node"), F.least(*hashed).alias("seen")
    )
    return Lookup(
        candidates.groupBy("node").agg(F.min("seen")["node"].alias("component")), "node"
    )


def _extrapolate_ranks(
    ranks: DataFrame, result_cols: Sequence[str], residual_cols: Sequence[str]
) -> tuple[Column, float, float]:
    """Combine recent iteration results with the weights that minimise the residual.

    Returns the rank estimate, the L1 norm of its residual, and the sum of its ranks.
    """
    pairs = [
        (F.col(left), F.col(right)) for left in residual_cols for right in residual_cols
    ]
    gram_matrix = np.reshape(
        ranks.agg(*(total(a * b) for a, b in pairs)).first(), (len(residual_cols), -1)
    )
    ridge = np.diag(1e-12 * gram_matrix.diagonal() + 1e-100)
    weights = np.linalg.solve(gram_matrix + ridge, np.ones(len(residual_cols)))
    weights = (weights / weights.sum()).tolist()

    def weighted_sum(col_names: Sequence[str]) -> Column:
        return sum(F.col(name) * weight for name, weight in zip(col_names, weights))

    extrapolated, latest = ranks.agg(
        F.struct(
            total(F.abs(weighted_sum(residual_cols))), total(weighted_sum(result_cols))
        ),
        F.struct(total(F.abs(residual_cols[-1])), total(result_cols[-1])),
    ).first()
    # Falling back to the latest result preserves the convergence guarantee of plain iteration.
    return (
        (weighted_sum(result_cols), *extrapolated)
        if extrapolated < latest
        else (F.col(result_cols[-1]), *latest)
    )
