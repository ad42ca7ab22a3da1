"""Winnowed passage search against a search of every window."""

import hashlib
import random
import re

from viewlens.llm.contamination import benchmark_overlap, find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        other = words(item_text)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    ids = ",".join(sorted(found))
    return len(own), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


def check(spark, tmp_path, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string, n_words string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in benchmark_overlap(spark, str(tmp_path)).collect()}
    assert got == {d: expected(t, items) for d, t, _ in docs}


def test_every_shared_window_is_found(spark, tmp_path):
    """Invented words over a small vocabulary, so that partial and repeated matches abound."""
    rng = random.Random(5)
    vocabulary = ["aa", "Bb", "cç", "d1", "é", "日本"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(draw(rng.choice([1, 4, 5, 9, 10, 11, 30])))) for i in range(8, 20)]
    items += [(20, items[3][1]), (21, None), (22, ""), (23, " ... ")]
    docs = []
    for i in range(120):
        own = draw(rng.randrange(0, 60))
        if i % 3 == 0:
            own[5:5] = rng.choice(items[:12])[1].upper().replace("Ç", "ç").replace("É", "é").split()
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(own), "clash"))
    docs += [(500, None, None), (501, "", None), (502, "-- !", None), (503, " ".join(draw(30000)), None)]
    check(spark, tmp_path, docs, items)


def test_no_items_and_no_documents(spark, tmp_path):
    check(spark, tmp_path / "a", [(1, "one two", None)], [])
    check(spark, tmp_path / "b", [], [(1, "one two")])


def test_spans_are_maximal(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(1, f"x y {passage} z")], "doc_id long, text string")
    items = spark.createDataFrame([("q", f"start {passage} end")], "item_id string, text string")
    row = find_passages(docs, items).first()
    assert row.items == ["q"] and min(s.start for s in row.spans) == 2 and max(s.end for s in row.spans) == 27
