"""Removal of repeated byte strings against a count of every window."""

import random
from collections import Counter

import pytest

from viewlens.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, runs int"


def expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    count = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if count[r[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), sum(gone), spans, bytes(b for b, g in zip(r, gone) if not g)))
    return out


@pytest.mark.parametrize("length,inner", [(30, 12), (400, 200)])
def test_matches_a_count_of_all_windows(spark, length, inner):
    """Invented texts with passages of lengths around the limit, copies, changed letters and long runs."""
    rng = random.Random(length)
    draw = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [draw(rng.randrange(length - 5, 3 * length)) for _ in range(12)]
    texts = []
    for _ in range(60):
        text = draw(rng.randrange(0, 2 * length))
        for _ in range(rng.randrange(0, 4)):
            own = rng.choice(passages)
            if rng.random() < 0.5:
                at = rng.randrange(len(own))
                own = own[:at] + rng.choice(["", "x", own[at:]]) + own[at + 1 :]
            text += own + draw(rng.choice([0, 0, 3, length]))
        texts.append(text)
    texts += [texts[3], texts[3], None, "", "a" * (2 * length + 7), "ab" * length, "b" * (length - 1), "b" * (length - 1), "q" * length]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length, inner).collect()}
    assert got == dict(enumerate(expected(texts, length)))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
