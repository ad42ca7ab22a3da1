"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of all its byte 2-, 3- and 4-grams, each
hashed to one of ``BUCKETS`` rows; a linear layer with softmax names the language.
Both are trained together by stochastic gradient descent.  A part of the training
rows is kept aside to set the softmax temperature, so that a score of 0.9 means about
nine right answers out of ten; texts below ``least_score`` are rejected.

Because the model is linear after averaging, each row's embedding is multiplied with
the output layer once, and reading a text costs one table lookup for each n-gram.

The model is fitted on a bounded sample of labelled rows (``max_rows``), in one task; rare
languages have ``LEAST_ROWS`` rows in it, or all they have.
A text that is null or has no letter is ``und`` with score 0 and is rejected.  Repeated
rows each get their own prediction.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlens.llm import text as tx
from viewlens.sources.tables import read_table

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
WIDTH = 16
UNKNOWN = "und"
#: About so many rows of each language are trained on, however rare it is.
LEAST_ROWS = 50
#: Texts are read in slices of this size: every byte takes three n-grams with a number per language each.
SLICE_BYTES = 1 << 18

#: ASCII letters in lower case, all other ASCII as blanks, further bytes as they are.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:0x80] = 0x20
_FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # for each bucket, what it adds to each language
    temperature: float


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size: buckets along all texts, and each text's first and last position (exclusive).

    Texts are set apart by blanks, so words at their ends have boundaries too.
    """
    texts = np.arange(len(offsets) - 1)
    spaced = np.full(len(data) + len(offsets), 0x20, np.uint32)
    spaced[np.arange(len(data)) + np.repeat(texts, np.diff(offsets)) + 1] = _FOLDED[data]
    begins, ends = offsets[:-1] + texts, offsets[1:] + texts + 2
    gram = spaced
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) + spaced[size - 1 :] if len(gram) > 1 else gram[:0]
        if size in SIZES:
            buckets = (gram * np.uint32(0x9E3779B1)) >> np.uint32(16)
            yield buckets, begins, np.maximum(ends - size + 1, begins)


def _totals(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of rows ``begins`` to ``ends`` for each text."""
    padded = np.concatenate((values, np.zeros((1, values.shape[1]), values.dtype)))
    sums = np.add.reduceat(padded, np.stack((begins, ends), 1).ravel(), axis=0)[::2]
    sums[begins == ends] = 0
    return sums


def logits(data: np.ndarray, offsets: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The average of the rows of ``scores`` over each text's n-grams."""
    total = np.zeros((len(offsets) - 1, scores.shape[1]))
    count = np.zeros(len(offsets) - 1)
    for buckets, begins, ends in subwords(data, offsets):
        total += _totals(scores[buckets], begins, ends)
        count += ends - begins
    return total / np.maximum(count, 1)[:, None]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 30.0, batch: int = 16) -> Model:
    """Trains on nine tenths of the texts and calibrates on the rest."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(0)
    rows, weights = [], []
    for text in texts:
        raw = np.frombuffer(text.encode(), np.uint8)
        found = np.concatenate([b[s[0] : e[0]] for b, s, e in subwords(raw, np.array([0, len(raw)]))])
        buckets, counts = np.unique(found, return_counts=True)
        rows.append(buckets)
        weights.append((counts / max(1, counts.sum())).astype(np.float32))
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    output = rng.normal(0, 0.1, (WIDTH, len(languages))).astype(np.float32)
    held = np.arange(len(texts)) % 10 == 9
    held[np.unique(target, return_index=True)[1]] = False  # every language is trained on
    train = np.flatnonzero(~held)
    steps, step = epochs * -(-len(train) // batch), 0
    for _ in range(epochs):
        rng.shuffle(train)
        for i in range(0, len(train), batch):
            some = train[i : i + batch]
            sizes = [len(rows[j]) for j in some]
            at, w = np.concatenate([rows[j] for j in some]), np.concatenate([weights[j] for j in some])[:, None]
            hidden = np.add.reduceat(embedding[at] * w, np.cumsum([0, *sizes[:-1]]), axis=0)
            error = softmax(hidden @ output)
            error[np.arange(len(some)), target[some]] -= 1
            now = rate * (1 - step / steps) / len(some)
            back = np.repeat(error @ output.T, sizes, axis=0) * w
            output -= 0.1 * now * (hidden.T @ error)
            np.subtract.at(embedding, at, now * back)
            step += 1
    scores = embedding @ output
    check = np.flatnonzero(held) if held.any() else train
    raw = np.stack([(scores[rows[j]] * weights[j][:, None]).sum(axis=0) for j in check])
    loss = lambda t: -np.log(softmax(raw / t)[np.arange(len(check)), target[check]] + 1e-12).mean()
    return Model(languages, scores, float(min(np.geomspace(0.2, 5, 30), key=loss)))


def train(rows: DataFrame, max_rows: int = 1500) -> Model | None:
    """Fits a model on about ``max_rows`` rows of ``doc_id``, ``text`` and ``lang``; None without usable rows.

    Rows are chosen by a hash of their id, more of them where a language would have less than ``LEAST_ROWS``.  They are read in one task, whose memory
    ``max_rows`` bounds; only the finished model reaches the driver.
    """
    usable = rows.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    share = max_rows / max(1, rows.where(F.col("lang").isNotNull()).count())
    shares = usable.groupBy("lang").agg(F.greatest(F.lit(share), LEAST_ROWS / F.count("*")).alias("share"))
    chosen = usable.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.floor(F.least("share", F.lit(1.0)) * (1 << 20))
    )

    def fit_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [(k, t, g) for b in batches for k, t, g in zip(*(b.column(c).to_pylist() for c in ("key", "text", "lang")))]
        read.sort()
        if read:
            model = fit([t for _, t, _ in read], [g for _, _, g in read])
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    found = (
        chosen.select(F.xxhash64("doc_id").alias("key"), "text", "lang")
        .repartition(1)
        .mapInArrow(fit_all, "model binary")
        .collect()
    )
    return pickle.loads(found[0].model) if found else None


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model | None, keep: list[str] | None = None, least_score: float = 0.5) -> DataFrame:
    """Per row of ``docs``: its columns ``keep`` (all by default) in a struct ``row``, with ``lang_pred``, ``score`` and ``accepted``.

    Only ``text`` is read for the prediction.
    """
    keep = docs.columns if keep is None else keep
    kept = docs.select(*[F.col(f"`{c}`") for c in keep]).schema
    table = docs.select(has_letter(F.col("text")).alias("text has a letter"), *[F.col(f"`{c}`") for c in dict.fromkeys([*keep, "text"])])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, limit=SLICE_BYTES):
            readable = part.rows.column(0).to_numpy(zero_copy_only=False)
            if model is None:
                names, best = np.full(len(readable), UNKNOWN, object), np.zeros(len(readable))
            else:
                chance = softmax(logits(part.data, part.offsets, model.scores) / model.temperature)
                names = np.where(readable, np.array(model.languages, object)[chance.argmax(axis=1)], UNKNOWN)
                best = np.where(readable, chance.max(axis=1), 0.0)
            row = pa.StructArray.from_arrays([part.rows.column(i + 1) for i in range(len(keep))], names=keep)
            accepted = readable & (best >= least_score)
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(names, pa.string()), pa.array(best), pa.array(accepted)],
                ["row", "lang_pred", "score", "accepted"],
            )

    out = StructType().add("row", kept).add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return table.mapInArrow(predict, out)


def fold(doc_id: Column) -> Column:
    """Which quarter of the documents an id belongs to."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(fold(F.col("doc_id")) != 2))
    return identify(docs, model, keep=["doc_id"]).select(
        "row.doc_id",
        F.coalesce(fold(F.col("row.doc_id")) == 2, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
        "accepted",
    )
