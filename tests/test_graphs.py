"""Tests for connected components against a pure-Python reference implementation."""

import random

from airledger.operators import graphs


def reference_connected_components(edges):
    labels = {vertex: vertex for a, b in edges if a != b for vertex in (a, b)}
    while unmerged_edges := [
        (a, b) for a, b in edges if a != b and labels[a] != labels[b]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def run_connected_components(spark, edges):
    return dict(
        graphs.connected_components(
            spark.createDataFrame(edges, "x long, y long")
        ).collect()
    )


def test_random_graph_with_hub_self_loops_and_duplicate_edges_matches_reference(
    spark, as_if_large
):
    rng = random.Random(1)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(180)]
    edges += [(1000, spoke) for spoke in range(500, 600)] + [(2000, 2000)] + edges[:20]
    assert run_connected_components(spark, edges) == reference_connected_components(
        edges
    )


def test_empty_graph_has_no_components(spark):
    assert run_connected_components(spark, []) == {}


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_gather = graphs._gather_parents
    monkeypatch.setattr(
        graphs,
        "_gather_parents",
        lambda edges: iterations.append(1) or original_gather(edges),
    )
    assert set(
        run_connected_components(
            spark, [(vertex, vertex + 1) for vertex in range(250)]
        ).values()
    ) == {0}
    assert len(iterations) <= 8
