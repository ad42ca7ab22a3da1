"""The shingle join against a comparison of all pairs."""

import random
import re

from viewlens.llm.similar import least_shared, link_documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(docs):
    sets = {d: shingles(t) for d, t in docs}
    label = {d: d for d in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {d: (len(sets[d]), label[d]) for d in ids}


def found(spark, docs, **options):
    rows = link_documents(spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, n int"), **options).collect()
    assert len(rows) == len(docs)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def near_copies(seed):
    """Invented texts in families of copies with some words changed, around a passage that all share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    common = [word() for _ in range(25)]
    docs = []
    for size in [1, 3, 5, 6, 7, 8, 9, 10, 11, 12, 13, 15, 20, 40, 80, 200, 400]:
        base = [word() for _ in range(size)]
        for _ in range(9):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, size // 40 + 1])):
                at = rng.randrange(len(own) + 1)
                own[at : at + 1] = rng.choice([[], [word()], ["Ab", word()]])
            if size > 20 and rng.random() < 0.6:
                own[3:3] = common
            docs.append((len(docs) * 3 + 1, rng.choice([" ", "\n", "  "]).join(own)))
    rng.shuffle(docs)
    return docs


def test_matches_all_pairs(spark):
    docs = near_copies(1) + [(9000, None), (9001, ""), (9002, " \n "), (9003, "a b"), (9004, "A  b")]
    assert found(spark, docs) == expected(docs)


def test_order_of_heavy_shingles_changes_nothing(spark):
    docs = near_copies(2)
    assert found(spark, docs, heavy_in_task=1) == expected(docs)


def test_no_documents(spark):
    assert found(spark, []) == {}


def test_least_shared_is_exact():
    for n in range(1, 60):
        for m in range(1, 60):
            assert least_shared(n, m) == next(i for i in range(200) if 100 * i >= 75 * (n + m - i))
