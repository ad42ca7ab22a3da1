"""Connected components against a union-find in plain Python, and the number of rounds on a chain."""

import random

from viewlens.operators import components


def plain(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_random_graphs_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    edges = [(a, b) for a, b in edges if a != b] * 2 + [(5, b) for b in range(400, 480)]
    odd = [(None, 3), (900, 900), (4, None)]
    found = components.component_labels(spark.createDataFrame(edges + odd, "src long, dst long")).collect()
    assert {r.node: r.label for r in found} == plain(edges) and len(found) == len(plain(edges))


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    removed = []
    monkeypatch.setattr(components, "remove_path", lambda _, path: removed.append(path))
    names = [f"{i * 7919 % 1009:04d}" for i in range(1001)]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    assert {r.label for r in components.component_labels(edges).collect()} == {min(names)}
    assert len(removed) <= 14


def test_no_edges(spark):
    assert components.component_labels(spark.createDataFrame([], "src long, dst long")).collect() == []
