"""Repeated passages planted in texts of random words, and chaining against a search of all chains."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from viewlens.llm.passages import GAP_COST, GRAM, chain, cut_passages, repeated_passages

SCHEMA = "doc_id long, text string, start int, cuts string"


def planted(seed):
    """Invented documents; some hold a passage of another, exactly or with every 15th word changed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghé", k=6))
    draw = lambda n: [word() for _ in range(n)]
    docs, expected = {}, {}
    for i in range(0, 60, 2):
        passage = draw(rng.randrange(55, 200))
        docs[i] = [*draw(rng.randrange(0, 90)), *passage, *draw(rng.randrange(0, 90))]
        copy = [w if k % 15 or i % 4 else word() for k, w in enumerate(passage, 1)]
        before = draw(rng.randrange(0, 90))
        docs[i + 1] = [*before, *copy, *draw(rng.randrange(0, 90))]
        expected[i + 1] = (len(before), len(before) + len(copy), i)
    for i in range(100, 120):
        docs[i] = draw(150)
    return docs, expected


def frame(spark, docs):
    return spark.createDataFrame([(i, t if t is None else " ".join(t), 1, "x") for i, t in docs.items()], SCHEMA)


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    docs, expected = planted(2)
    docs |= {200: None, 201: [], 202: ["one"]}
    found = {r.doc_id: (r.start, r.end, r.sources) for r in repeated_passages(frame(spark, docs)).collect()}
    assert found.keys() == expected.keys()
    for i, (start, end, source) in expected.items():  # the last words may be left off behind a changed one
        assert abs(found[i][0] - start) <= 4 and abs(found[i][1] - end) <= 4 and found[i][2] == [source]


def test_many_copies_give_one_row_each(spark):
    rng = random.Random(1)
    text = ["".join(rng.choices("abcdef", k=5)) for _ in range(120)]
    docs = {i: text for i in range(300)}
    rows = repeated_passages(frame(spark, docs)).collect()
    assert sorted((r.doc_id, r.start, r.end, tuple(r.sources)) for r in rows) == [(i, 0, 120, (0,)) for i in range(1, 300)]


def test_passage_put_together_from_two_documents(spark):
    rng = random.Random(8)
    draw = lambda n: ["".join(rng.choices("abcdef", k=6)) for _ in range(n)]
    one, two = draw(40), draw(40)
    docs = {1: draw(30) + one + draw(30), 2: draw(30) + two, 3: draw(9) + one + two + draw(9)}
    (row,) = repeated_passages(frame(spark, docs)).collect()
    assert (row.doc_id, row.start, row.end, row.sources) == (3, 9, 89, [1, 2])


def test_two_shared_passages_around_different_text(spark):
    rng = random.Random(4)
    draw = lambda n: ["".join(rng.choices("abcdef", k=6)) for _ in range(n)]
    header, footer = draw(60), draw(60)
    docs = {i: header + draw(150) + footer for i in (1, 2)}
    rows = repeated_passages(frame(spark, docs)).collect()
    assert sorted((r.doc_id, r.start, r.end, r.sources) for r in rows) == [(2, 0, 60, [1]), (2, 210, 270, [1])]


@pytest.mark.parametrize("size", [10, 15, 25])
def test_passage_whose_lines_occur_earlier_in_different_documents(spark, size):
    rng = random.Random(size)
    draw = lambda n: ["".join(rng.choices("abcdefghijkl", k=9)) for _ in range(n)]
    docs, expected = {}, set()
    for i in range(0, 10000, 100):
        passage = draw(55)
        for k in range(0, 55, size):
            docs[i + k] = draw(20) + passage[k : k + size] + draw(20)
        docs[i + 60], docs[i + 61] = (draw(30) + passage + draw(30) for _ in range(2))
        expected.add((i + 61, 30, 85, i + 60))
    found = {(r.doc_id, r.start, r.end, s) for r in repeated_passages(frame(spark, docs)).collect() for s in r.sources}
    assert expected <= found


def test_cutting_keeps_everything_else(spark):
    docs = {1: ["a", "b", "c", "d"], 2: ["e", "f"], 3: None, 4: ["g"], 5: []}
    cuts = spark.createDataFrame([(1, 1, 2), (1, 3, 4), (2, 0, 2)], "doc_id long, start int, end int")
    rows = cut_passages(frame(spark, docs), cuts).collect()
    assert sorted((r.doc_id, r.text, r.start, r.cuts) for r in rows) == [(1, "a c ", 1, "x"), (3, None, 1, "x"), (4, "g", 1, "x"), (5, "", 1, "x")]


def test_no_documents(spark):
    assert repeated_passages(frame(spark, {})).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.sets(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=7))
def test_best_chain_has_the_best_score(matches):
    """Matches 20 words apart or more, so that each is an anchor of its own."""
    points = sorted((20 * x, 23 * y) for x, y in matches)
    best = {}
    for x, y in points:
        best[x, y] = GRAM + max([0, *(s - GAP_COST * (x - p - GRAM + y - q - GRAM) for (p, q), s in best.items() if p + GRAM <= x and q + GRAM <= y)])
    found = chain(*np.array(points).T)
    score = lambda c: sum(c[:, 2]) - GAP_COST * sum(c[1:, 0] - c[:-1, 0] - GRAM + c[1:, 1] - c[:-1, 1] - GRAM)
    assert abs(score(found[0]) - max(best.values())) < 1e-9
    assert sum(map(len, found)) == len(points)
