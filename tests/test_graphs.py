"""Tests comparing graph algorithms and the set-similarity join with brute-force results."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from footfall.operators import graph, similarity
from footfall.plans.example import SITE
from footfall.reports import links
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    make_df,
    hit_log,
    settings,
    collect_tuples,
)

EDGE_SCHEMA = "source string, target string"


def solve_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes.index(target), nodes.index(source)] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_page_rank_handles_hub_dangling_nodes_and_rank_sink(spark):
    rng = random.Random(2)
    edges = {("hub", f"n{i}") for i in range(30)} | {
        ("n0", "a"),
        ("a", "b"),
        ("b", "a"),
    }
    edges |= {tuple(f"n{i}" for i in rng.sample(range(30), 2)) for _ in range(25)}
    with settings(spark, CLUSTER_LIKE_CONF):
        ranks_df = graph.page_rank(
            graph.Graph(make_df(spark, edges, EDGE_SCHEMA), bundle_size=4)
        )
        scores = dict(collect_tuples(ranks_df, "node", "score"))
    assert scores == pytest.approx(solve_page_rank(edges), rel=1e-8)


def test_pages_are_ranked_by_distinct_human_clicks(spark):
    def make_click(source, target, **overrides):
        return {"referrer": SITE.origin + source, "path": target, **overrides}

    valid_clicks = [
        make_click("/?from=x", "/a?to=y"),
        make_click("/", "/a"),
        make_click("/a", ""),
        make_click("/", "/b"),
    ]
    ignored_clicks = [
        make_click("/a", "/a?again"),
        make_click("/", "/gone", status=404),
        make_click("/", "/bot", robot="Kit"),
        make_click(".evil.example/", "/c"),
        {"referrer": None},
    ]
    ranks_df = links.page_rank(hit_log(spark, valid_clicks + ignored_clicks), SITE)
    degrees = [("/", 0, 2), ("/a", 1, 1), ("/b", 1, 0), ("", 1, 0)]
    assert_same_rows(collect_tuples(ranks_df, "page", "in_links", "out_links"), degrees)
    expected = solve_page_rank({("/", "/a"), ("/", "/b"), ("/a", "")})
    assert dict(collect_tuples(ranks_df, "page", "score")) == pytest.approx(
        expected, rel=1e-8
    )


def test_page_rank_iterations_use_only_numeric_columns(spark, monkeypatch):
    edges = {("a" * 999, "b"), ("b", "c"), ("a" * 999, "c")}
    original_step = graph.Graph.step
    seen_types = set()

    def spy_step(self, nodes):
        result_df = original_step(self, nodes)
        seen_types.update(data_type for _, data_type in result_df.dtypes)
        return result_df

    monkeypatch.setattr(graph.Graph, "step", spy_step)
    ranks_df = graph.page_rank(graph.Graph(make_df(spark, edges, EDGE_SCHEMA)))
    assert seen_types == {"bigint", "double"}
    assert dict(collect_tuples(ranks_df, "node", "score")) == pytest.approx(
        solve_page_rank(edges), rel=1e-8
    )


def test_breadth_first_search_has_no_depth_limit(spark):
    chain = [f"n{i:02}" for i in range(19)]
    edges = [
        *pairwise(chain),
        ("n00", "a"),
        ("a", "n02"),
        ("n18", "n00"),
        ("island", "n05"),
    ]
    expected = [
        (node, depth, chain[depth - 1]) for depth, node in enumerate(chain) if depth > 2
    ]
    expected += [("n00", 0, None), ("n01", 1, "n00"), ("a", 1, "n00"), ("n02", 2, "a")]
    depths_df = graph.breadth_first_search(
        graph.Graph(make_df(spark, edges, EDGE_SCHEMA)), "n00"
    )
    assert_same_rows(collect_tuples(depths_df), [*expected, ("island", None, None)])


def test_connected_components_of_long_chain_star_and_pair(spark):
    groups = [[f"c{i}" for i in range(1500)], [f"s{i}" for i in range(300)], ["x", "y"]]
    edges = [
        *pairwise(groups[0]),
        *(("s0", node) for node in groups[1]),
        ("x", "y"),
        ("y", "x"),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        graph.connected_components(make_df(spark, edges, EDGE_SCHEMA))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups)
    )


@pytest.mark.parametrize(
    ("threshold", "paired_size"), [(Fraction(3, 5), 48), (Fraction(1, 3), 7)]
)
def test_similarity_join_finds_all_similar_pairs(
    spark, monkeypatch, threshold, paired_size
):
    monkeypatch.setattr(similarity, "PAIRED_SIZE", paired_size)
    monkeypatch.setattr(similarity, "TILE_ROWS", 7)
    rng = random.Random(4)
    zipf_weights = [1 / rank for rank in range(1, 41)]
    sets = [
        set(rng.choices(range(40), zipf_weights, k=rng.randrange(1, 16)))
        for _ in range(200)
    ]
    sets += [set(range(5))] * 30 + [set(range(100, 3100)), set(range(800, 3500))]
    members = [(f"{i:03}", str(item)) for i, items in enumerate(sets) for item in items]

    expected = [
        (f"{i:03}", f"{j:03}", len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    members_df = make_df(spark, members + members[:99], "owner string, item string")
    assert_same_rows(
        collect_tuples(similarity.find_similar_sets(members_df, threshold, min_size=3)),
        expected,
    )
