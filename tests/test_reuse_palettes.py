import pytest
from viewlens.operators import components
from viewlens.operators.components import component_labels, connected_components


def test_components_of_a_chain_and_a_star(spark):
    # A chain a-x-b-y-c needs several rounds; the star around hub h joins d, e and f.
    edges = spark.createDataFrame(
        [("a", "x"), ("x", "b"), ("b", "y"), ("y", "c"), ("d", "h"), ("e", "h"), ("f", "h"), ("g", "g")],
        "src string, dst string",
    )
    members = spark.createDataFrame([(n, n) for n in "abcdefg"], "node string, label string")
    got = {r.node: r.label for r in connected_components(edges, members).collect()}
    assert {n: got[n] for n in "abcxy"} == dict.fromkeys("abcxy", "a")
    assert {n: got[n] for n in "defh"} == dict.fromkeys("defh", "d")
    assert got["g"] == "g"


def test_rounds_carry_numbers_instead_of_names(spark, monkeypatch):
    passed = []
    monkeypatch.setattr(components, "component_labels", lambda edges: passed.append(edges) or component_labels(edges))
    edges = spark.createDataFrame([("a" * 500, "b" * 500), ("b" * 500, "c"), (None, "d"), ("e", "e")], "src string, dst string")
    members = spark.createDataFrame([("c", "c"), ("a" * 500, "x"), ("e", "e"), ("alone", "z"), (None, "n")], "node string, label string")
    got = {r.node: r.label for r in connected_components(edges, members).collect()}
    assert got == {"a" * 500: "c", "b" * 500: "c", "c": "c", "e": "e", "alone": "z"}
    assert [kind for _, kind in passed[0].dtypes] == ["bigint", "bigint"]
