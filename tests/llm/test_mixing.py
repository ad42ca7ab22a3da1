"""Mixing sources, compared with sharing out the budget source by source."""

import random
import re

import pytest
from pyspark.sql import functions as F

from viewlens.llm.mixing import document_shares, mix_documents, mixed_texts
from viewlens.operators.ordering import running_sums, sort_in_parts


def shared_out(sizes: dict, weights=(5, 2, 1), share=1.5, epochs=2) -> dict:
    """Targets by handing out the budget again and again until no source has too much."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, open_ones, target = share * sum(sizes.values()), set(names), {}
    while open_ones:
        level = budget / sum(weight[s] for s in open_ones)
        full = {s for s in open_ones if weight[s] * level > epochs * sizes[s]}
        for s in full or open_ones:
            target[s] = epochs * sizes[s] if full else weight[s] * level
            budget -= target[s] if full else 0
        open_ones -= full or open_ones
    return target


def invented(seed: int, n: int = 400):
    """Made-up documents: one source holds half of them, some have no text, no words or no source."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        source = rng.choice(["b", "b", "b", "b", "a", "c", "é", None, "Z"])
        text = rng.choice([None, "", " \n", *[" ".join(rng.choices(["x", "yy ", "\tzé"], k=rng.randrange(1, 60))) for _ in range(9)]])
        rows.append((i, text, source, 3))
    return [*rows, rows[5], (None, "no id at all", "a", 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_cuts(spark, tmp_path, seed):
    rows = invented(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_shares(spark, str(tmp_path)).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r["size"]) for r in got) == sorted((-1 if r[0] is None else r[0], count(r[1])) for r in rows)
    sizes = {}
    for r in rows:
        sizes[r[2]] = sizes.get(r[2], 0) + count(r[1])
    target = shared_out(sizes)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert all(r.source_size == sizes[source] and r.target == pytest.approx(target[source]) for r in own)
        assert sum(r.taken for r in own) == round(own[0].target)
        assert all(0 <= r.taken <= 2 * r["size"] for r in own)
        assert sum(r.taken % r["size"] > 0 for r in own if r["size"]) <= 1
    again = mix_documents(spark, docs.repartition(3)).collect()
    assert sorted((str(r.doc_id), r.taken) for r in again) == sorted((str(r.doc_id), r.taken) for r in got)


def test_texts_of_the_mix(spark):
    rows = [(1, "a b  c d", "s"), (2, "e f", "s"), (3, None, "s"), (4, "g", "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mix_documents(spark, docs)
    texts = mixed_texts(docs, taken).collect()
    words = {r.doc_id: r.taken for r in taken.collect()}
    for doc_id, text, _ in rows:
        copies = sorted((r.copy, r.text) for r in texts if r.doc_id == doc_id)
        assert sum(len(t.split()) for _, t in copies) == words[doc_id]
        assert all(t == text for _, t in copies[:-1])


def test_no_documents_and_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_documents(spark, none).collect() == []
    blank = spark.createDataFrame([(1, " ", "a"), (2, None, None)], "doc_id long, text string, source string")
    assert [r.taken for r in mix_documents(spark, blank).collect()] == [0, 0]


def test_running_sums_of_one_large_group(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("kind"), F.hash("id").alias("key"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ordered = sort_in_parts(spark, rows, ["kind", "key"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ordered.select(F.shiftright("place", 33)).distinct().count() > 1
    summed = running_sums(ordered, "kind", {"total": F.col("id")}).orderBy("kind", "key").collect()
    total = {"a": 0, "b": 0}
    for r in summed:
        total[r.kind] += r.id
        assert r.total == total[r.kind]
