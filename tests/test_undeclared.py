from collections import defaultdict

import pytest

from viewlens.plans import undeclared as un
from viewlens.sources.tables import read_api_pages, read_doc_files

BODIES = {
    "a": '{"x": {"y": 1, "Y": "t", "e": {}}, "x": {"y": null, "z": [1, {"k": 2}]}, "": true}',
    "b": '[{"x": {"y": 2.5}, "x.y": "\\ud83d\\ude00 \\"q\\""}, 7, {"x": "flat", "X": false}]',
    "c": '{"x": 1} trailing', "d": '{"x": NaN}', "e": None, "f": "[]", "g": "[" * 100000,
}


def test_every_path_gets_a_column(spark, tmp_path):
    bodies = spark.createDataFrame(list(BODIES.items()), "origin string, body string")
    found = {tuple(r.path): (r.n_documents, r.n_nulls, r.types) for r in un.flatten_unknown(un.document_leaves(bodies, False), str(tmp_path)).collect()}
    assert found == {
        ("x", "y"): (2, 1, ["number"]), ("x", "z"): (1, 0, ["list"]), ("",): (1, 0, ["boolean"]), ("x.y",): (1, 0, ["string"]),
        ("x",): (1, 0, ["string"]), ("X",): (1, 0, ["boolean"]),
    }
    flat = spark.read.parquet(f"{tmp_path}/flat")
    rows = {(r["origin"], r["position"]): [v for v in r.asDict().values() if v is not None][2:] for r in flat.collect()}
    assert len(flat.columns) == 8
    assert rows[("a", 0)] == [True, '[1, {"k": 2}]'] and sorted(map(str, rows[("b", 0)])) == ["2.5", '😀 "q"'] and set(rows[("b", 1)]) == {"flat", False}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_against_plain_counting(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = defaultdict(lambda: [0, 0])

    def walk(value, path):
        if isinstance(value, dict):
            for key, inner in value.items():
                walk(inner, (*path, key))
        else:
            expected[path][0] += 1
            expected[path][1] += value is None

    for rows, items in ((read_api_pages(spark, tables), True), (read_doc_files(spark, tables), False)):
        for r in rows.select("body").collect():
            for document in un.documents_in(r.body, items):
                walk(document, ())
    got = {tuple(r.path): [r.n_documents, r.n_nulls] for r in un.flatten_undeclared(spark, tables).collect()}
    assert got == dict(expected) and len(got) > 20
