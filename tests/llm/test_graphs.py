"""Connected components against a walk over the graph, on made-up edges."""

from __future__ import annotations

import random

import pytest

from tillstar.llm import graphs


def walked(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        ahead = [start]
        while ahead:
            node = ahead.pop()
            if node not in found:
                found[node] = start
                ahead += near[node]
    return found


def shapes():
    rng = random.Random(5)
    names = rng.sample(range(-10_000, 10_000), 1200)
    path = list(zip(names[:300], names[1:301], strict=True))
    hub = [(names[400], x) for x in names[401:700]]
    sparse = [(rng.choice(names[700:]), rng.choice(names[700:])) for _ in range(260)]
    return [e for e in [*path, *hub, *sparse, *path[:20]] if e[0] != e[1]]


@pytest.mark.parametrize("held", [1, graphs.HELD])
def test_components_match_a_walk(spark, monkeypatch, held):
    monkeypatch.setattr(graphs, "HELD", held)
    edges = shapes()
    random.Random(1).shuffle(edges)
    found = graphs.components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == walked(edges)


def test_no_edges_have_no_components(spark):
    assert graphs.components(spark.createDataFrame([], "a long, b long")).count() == 0
