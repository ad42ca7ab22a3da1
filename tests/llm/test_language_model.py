"""Word-frequency scores against plain counting, gradients against differences, and held-out likelihood."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from viewlens.llm import language_model, recurrent
from viewlens.llm.language_model import score_documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("known_words", [1 << 19, 3])
def test_scores(spark, monkeypatch, known_words):
    """Invented texts in two languages, each word of which is often followed by the same other word."""
    monkeypatch.setattr(language_model, "KNOWN_WORDS", known_words)
    rng = random.Random(2)
    languages = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("sch", "tion")]
    docs = []
    for i in range(400):
        words, own = languages[i % 2], []
        for _ in range(rng.randrange(1, 120)):
            own.append(words[(words.index(own[-1]) + 1) % 25] if own and rng.random() < 0.7 else rng.choice(words))
        docs.append((i, " ".join(own).replace("ba", "BA"), "x"))
    docs += [(1000, None, None), (1001, "", None), (1002, "new " * 3000, None)]
    rows = {r.doc_id: r for r in score_documents(spark.createDataFrame(docs, "doc_id long, text string, row string")).collect()}
    assert len(rows) == len(docs)
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    count = Counter(t for i, text, _ in docs if not held(i) for t in tokens(text))
    total = sum(count.values())
    for i, text, _ in docs:
        own, row = tokens(text), rows[i]
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held(i), len(own), sum(count[t] > 0 for t in own), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    if known_words > 3:
        score, base = (sum(rows[i][c] for i in range(400) if held(i)) for c in ("score", "base_score"))
        assert score > 0.9 * base


def test_no_documents(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = {k: v.astype(np.float64) for k, v in recurrent.start_model(rng.integers(1, 99, recurrent.FREQUENT + recurrent.RARE)).items()}
    model["classes"] += rng.normal(0, 0.3, model["classes"].shape)
    inputs = rng.choice([0, 3, 70, 1030, 1040], (6, 5))
    targets = rng.choice([0, 3, 70, 1030, 1040], (6, 5))
    fresh = inputs == 0
    start = np.zeros((5, recurrent.WIDTH))

    def loss():
        states, _ = recurrent._forward(model, start, inputs, fresh)
        return -recurrent._outputs(model, states.reshape(-1, recurrent.WIDTH), targets.ravel(), None)[0].sum()

    states, kept = recurrent._forward(model, start, inputs, fresh)
    grads = {}
    _, back = recurrent._outputs(model, states.reshape(-1, recurrent.WIDTH), targets.ravel(), grads)
    recurrent._backward(model, grads, inputs, fresh, kept, back.reshape(states.shape))
    for name, at in [("inputs", (3, 5)), ("inputs", (1030, 70)), ("state", (4, 40)), ("state", (4, 80)), ("classes", (2, 17)), ("members", (1, 3, 6)), ("member_bias", (0, 3))]:
        model[name][at] += 0.01
        up = loss()
        model[name][at] -= 0.02
        down = loss()
        model[name][at] += 0.01
        assert (up - down) / 0.02 == pytest.approx(grads[name][at], rel=0.05, abs=0.02)


def test_whole_texts_equal_one_long_window():
    rng = np.random.default_rng(1)
    model = recurrent.start_model(rng.integers(1, 99, recurrent.FREQUENT + recurrent.RARE))
    texts = [np.append(rng.integers(1, 1088, n), 0) for n in (0, 50, 3, 17, 16, 15)]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    got = recurrent.log_likelihoods(model, np.concatenate(texts), offsets)
    for text, value in zip(texts, got):
        inputs = np.concatenate(([0], text[:-1]))[:, None]
        states, _ = recurrent._forward(model, np.zeros((1, recurrent.WIDTH), np.float32), inputs, None)
        assert value == pytest.approx(recurrent._outputs(model, states[:, 0], text, None)[0].sum(), rel=1e-4)
