"""Held-out accuracy of language identification, and the rows without a language."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from viewlens.llm import language
from viewlens.llm.language import document_languages, identify, train
from viewlens.llm.text import slices

SYLLABLES = {"x1": ["ka", "to", "mi", "ru"], "x2": ["stra", "gen", "ßu", "ich"], "x3": ["eau", "où", "pré", "lle"]}


def invented(rng, lang, words):
    """Made-up words from a few syllables, which differ from language to language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_and_unreadable_rows(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, invented(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(3, 60)), lang) for i in range(600)]
    rows += [(1000, None, "x1"), (1001, "", "x2"), (1002, "12 + 3 = ?", None), (1003, invented(rng, "x3", 50000), None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_languages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    held = [(got[i].lang_pred, lang) for i, _, lang in rows[:600] if got[i].held_out]
    assert len(held) > 100 and sum(a == b for a, b in held) / len(held) > 0.98
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == ("und", 0.0, False) for i in (1000, 1001, 1002))
    assert got[1003].lang_pred == "x3" and 0 <= got[1003].score <= 1


def test_rare_language_is_learned(spark):
    rng = random.Random(6)
    rows = [(i, invented(rng, lang := "x3" if i % 200 == 7 else rng.choice(["x1", "x2"]), 40), lang) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify(docs, train(docs, max_rows=100)).where("row.lang = 'x3'").collect()
    assert len(found) == 20 and all(r.lang_pred == "x3" for r in found)


def test_without_labels_everything_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None, 7), (1, "some words", None, 7)], "doc_id long, text string, lang string, score int")
    model = train(docs)
    rows = identify(docs, model).collect()
    assert model is None and [(r.row.score, r.lang_pred, r.accepted) for r in rows] == [(7, "und", False)] * 2


def test_reading_many_texts_takes_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 100] * 3000})
    scores = np.zeros((language.BUCKETS, 8), np.float32)
    tracemalloc.start()
    for part in slices([batch], limit=language.SLICE_BYTES):
        language.logits(part.data, part.offsets, scores)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 << 20
