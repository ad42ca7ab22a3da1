"""The epsilon grid join against a comparison of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlens.llm import vectors
from viewlens.llm.vectors import link_vectors


def expected(rows, width):
    sound = {i: np.array(v, float) for i, v in rows if v and len(v) == width and None not in v and np.isfinite(v).all() and any(v)}
    ids = list(sound)
    units = np.stack([sound[i] / np.linalg.norm(sound[i]) for i in ids])
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.array(ids)
    while True:
        low = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (low == label).all():
            break
        label = low
    found = {i: (int(n), int(c), i == c) for i, n, c in zip(ids, linked.sum(axis=1), label)}
    return {i: found.get(i, (0, i, True)) for i, _ in rows}


@pytest.mark.parametrize("width", [3, 24])
def test_matches_all_pairs(spark, monkeypatch, width):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(60, width))
    many = [centres[i % 60] + rng.normal(size=width) * rng.choice([0.02, 0.1, 0.3]) for i in range(3000)]
    many += [many[5]] * 400 + [many[6] * 3]
    rows = [(7 * i % 5003, np.float32(v).tolist()) for i, v in enumerate(many)]
    rows += [(6000, None), (6001, []), (6002, [0.0] * width), (6003, [math.nan] * width), (6004, [None] * width), (6005, [math.inf] * width), (6006, [1.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()}
    assert got == expected(rows, width)


def test_each_length_is_joined_by_itself(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.0, 0.0]), (6, [3.0])]
    got = {tuple(r) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert got == {(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), (4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True)}


def test_distant_blocks_are_skipped(spark, tmp_path):
    """Two far groups of blocks: no pair of blocks across them is compared."""
    boxes = [(i, [float(i >= 20)] * vectors.AXES, [i % 20 / 1000 + (i >= 20)] * vectors.AXES) for i in range(40)]
    blocks = spark.createDataFrame(boxes, "number long, low array<double>, high array<double>")
    pairs = {(r.a, r.b) for r in vectors._near_blocks(blocks, 40, 0.3).collect()}
    assert pairs == {(a, b) for a in range(40) for b in range(a, 40) if (a >= 20) == (b >= 20)}


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_a_block_is_sent_once_to_each_stretch(spark):
    """All pairs of 400 blocks: what is sent grows with the number of stretches, not with that of pairs."""
    pairs = spark.range(400).toDF("a").join(spark.range(400).toDF("b"), F.col("a") <= F.col("b"))
    dealt = vectors._dealt_out(pairs, 400)
    sent = dealt.select("one", "two", F.explode(F.array("a", "b")).alias("number")).distinct()
    assert dealt.count() == 400 * 401 // 2
    assert sent.count() == 400 * vectors.STRETCHES
    assert sent.groupBy("one", "two").count().agg(F.max("count")).first()[0] <= 2 * vectors.STRETCH
