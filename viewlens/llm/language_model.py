"""Scores whole documents with a gated recurrent language model and with word frequencies.

Both learn from the documents that are not held out.  Word counts cover all of them.
The network (``recurrent``) first learns from a small bounded sample, so that all tasks
start alike; then every task goes on with its own share of all training documents, and
the tasks' weights are averaged.

Single words of the network are the most frequent ones.  A rarer word is predicted by
its spelling class (its last two bytes), and within the class by its frequency.  One
unseen word for each class is counted in, so probabilities sum to one.

Counts of the most frequent words, ``KNOWN_WORDS`` at most, go to all tasks; occurrences
of other words are joined with the table of all counts.

A null text is an empty one: it has only its end.  A null ``doc_id`` is not held out.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import recurrent as net
from viewlens.llm import text as tx
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path

KNOWN_WORDS = 1 << 19
SAMPLE_DOCS = 400
#: Scoring takes larger slices than usual: the more texts run side by side, the fewer steps.
SCORE_BYTES = 6 << 20
#: Stands for the end of a text among word hashes.
END_HASH = np.uint64(0)


class Counts(NamedTuple):
    hashes: np.ndarray  # of frequent words, sorted
    counts: np.ndarray
    symbols: np.ndarray  # the network's symbol for each, or -1
    total: int  # training tokens
    different: int
    rare_total: np.ndarray  # tokens and different words of each spelling class, without the network's own words
    rare_different: np.ndarray


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with each text's end, their spelling classes, and where texts begin."""
    words = tx.find_words(data, offsets, ~tx.SPACE_BYTES)
    texts = len(offsets) - 1
    bounds = words.offsets + np.arange(texts + 1)
    own = np.arange(len(words.starts)) + words.text_of()
    hashes = np.full(bounds[-1], END_HASH)
    hashes[own] = tx.span_hashes(data, words.starts, words.ends, fold_case=True)
    last, before = data[words.ends - 1], data[np.maximum(words.ends - 2, words.starts)]
    lower = lambda b: np.where((b >= 0x41) & (b <= 0x5A), b + 0x20, b).astype(np.uint64)
    spelling = np.zeros(bounds[-1], np.int64)
    spelling[own] = (tx.mix(lower(last) << np.uint64(8) | lower(before)) % np.uint64(net.RARE)).astype(np.int64)
    return hashes, spelling, bounds


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the words of a few slices at a time."""

    def rows(parts: list[np.ndarray]) -> pa.RecordBatch:
        whole = np.concatenate(parts, axis=1)
        order = np.argsort(whole[0], kind="stable")
        first = np.flatnonzero(np.concatenate(([True], np.diff(whole[0][order]) != 0)))
        n = np.add.reduceat(whole[2][order], first)
        return np.stack((whole[0][order][first], whole[1][order][first], n))

    held: list[np.ndarray] = []
    for part in tx.slices(batches):
        hashes, spelling, _ = tokens(part.data, part.offsets)
        held.append(rows([np.stack((hashes.view(np.int64), spelling, np.ones(len(hashes), np.int64)))]))
        if sum(h.shape[1] for h in held) > 2_000_000:
            held = [rows(held)]
            if held[0].shape[1] > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in held.pop()], ["word", "spelling", "n"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows(held)], ["word", "spelling", "n"])


def _most_frequent(counts: DataFrame, most: int) -> pa.Table:
    """Words above the lowest count that at most ``most`` words reach."""
    least, words = 1, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        words += row.words
        if words > most:
            least = row.n + 1
            break
    return counts.where(F.col("n") >= least).select("word", "spelling", "n").toArrow()


def gather_counts(counts: DataFrame) -> Counts:
    """What tasks need to know of a table of ``word``, ``spelling`` and ``n``."""
    found = _most_frequent(counts, KNOWN_WORDS)
    word, spelling, n = (found[c].to_numpy() for c in ("word", "spelling", "n"))
    order = np.lexsort((word, -n, word != END_HASH.view(np.int64)))
    symbols = np.full(len(word), -1)
    own = order[: net.FREQUENT]
    if len(own) and word[own[0]] == 0:
        symbols[own] = np.arange(len(own))
    classes = counts.groupBy("spelling").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    total, different = np.zeros(net.RARE, np.int64), np.zeros(net.RARE, np.int64)
    for row in classes:
        total[row.spelling], different[row.spelling] = row.n, row.words
    single = symbols >= 0
    rare_total = total - np.bincount(spelling[single], n[single], net.RARE).astype(np.int64)
    rare_different = different - np.bincount(spelling[single], minlength=net.RARE)
    by_hash = np.argsort(word.view(np.uint64))
    return Counts(
        word.view(np.uint64)[by_hash], n[by_hash], symbols[by_hash], int(total.sum()), int(different.sum()), rare_total, rare_different
    )


def _look_up(counts: Counts, hashes: np.ndarray, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's count (-1: not among the frequent words) and its symbol."""
    if not len(counts.hashes):
        return np.full(len(hashes), -1), np.where(hashes == END_HASH, net.END, net.FREQUENT + spelling)
    at = np.minimum(np.searchsorted(counts.hashes, hashes), len(counts.hashes) - 1)
    hit = counts.hashes[at] == hashes
    symbols = np.where(hit, counts.symbols[at], -1)
    symbols = np.where(symbols >= 0, symbols, net.FREQUENT + spelling)
    return np.where(hit, counts.counts[at], -1), np.where(hashes == END_HASH, net.END, symbols)


def _learn(counts: Counts, model: dict, rate: float):
    """Trains a copy of the model on all texts of a task; returns it with its number of tokens."""

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = model, 0
        for part in tx.slices(batches):
            hashes, spelling, _ = tokens(part.data, part.offsets)
            own = net.train(own, _look_up(counts, hashes, spelling)[1], rate)
            seen += len(hashes)
        if seen:
            yield pa.RecordBatch.from_pydict({"tokens": [float(seen)], "model": [pickle.dumps(own)]})

    return learn


def _average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One model from many, weighted by the tokens that each has learned from."""
    seen, total = 0.0, None
    for batch in batches:
        for n, model in zip(batch.column("tokens").to_pylist(), batch.column("model").to_pylist()):
            weighted = {k: n * v.astype(np.float64) for k, v in pickle.loads(model).items()}
            total = weighted if total is None else {k: total[k] + v for k, v in weighted.items()}
            seen += n
    if total is not None:
        mean = {k: (v / seen).astype(np.float32) for k, v in total.items()}
        yield pa.RecordBatch.from_pydict({"tokens": [seen], "model": [pickle.dumps(mean)]})


def train_model(texts: DataFrame, counts: Counts) -> dict[str, np.ndarray]:
    """Trains on all rows of ``doc_id`` and ``text``."""
    start = np.zeros(net.FREQUENT + net.RARE)
    single = counts.symbols >= 0
    start[counts.symbols[single]] = counts.counts[single]
    start[net.FREQUENT :] = counts.rare_total
    model = net.start_model(start)
    shape = "tokens double, model binary"
    docs = int(counts.counts[counts.hashes == END_HASH].sum()) if len(counts.hashes) else 0
    some = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_DOCS / max(docs, 1)) * (1 << 30)))
    first = some.select("text").repartition(1).mapInArrow(_learn(counts, model, 0.01), shape).collect()
    model = pickle.loads(first[0].model) if first else model
    learned = texts.select("text").mapInArrow(_learn(counts, model, 0.002), shape)
    averaged = learned.repartition(16).mapInArrow(_average, shape).collect()
    final = list(_average([pa.RecordBatch.from_pydict({"tokens": [r.tokens for r in averaged], "model": [r.model for r in averaged]})])) if averaged else []
    return pickle.loads(final[0].column("model")[0].as_py()) if final else model


def _score(counts: Counts, model: dict):
    """Per text: tokens, what is known of their counts so far, the network's part of the score, and other words."""
    floor = np.log10(counts.rare_total + 0.1 * (counts.rare_different + 1))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, limit=SCORE_BYTES):
            hashes, spelling, bounds = tokens(part.data, part.offsets)
            count, symbols = _look_up(counts, hashes, spelling)
            sums = lambda v: np.add.reduceat(v, bounds[:-1])
            rare = symbols >= net.FREQUENT
            logs = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.1), 0.0)
            network = net.log_likelihoods(model, symbols, bounds) / np.log(10)
            network += sums(np.where(rare, logs - floor[spelling], 0.0))
            others = np.flatnonzero(count < 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(others, bounds), pa.int32()), pa.array(hashes[others].view(np.int64))
            )
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("row"), part.rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums((count > 0).astype(np.int64))),
                 pa.array(sums(logs)), pa.array(network), lists],
                ["row", "doc_id", "n_tokens", "n_known", "logs", "network", "others"],
            )

    return score


def held_out(doc_id: Column) -> Column:
    """One document in ten, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(10)) == 0, F.lit(False))


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: tokens, known tokens, and log10 probabilities by word frequency and by the network.

    Reads ``doc_id`` and ``text``; learns from the documents that are not held out.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "language-model")
    texts = docs.select("doc_id", "text")
    training = texts.where(~held_out(F.col("doc_id")))
    counted = training.select("text").mapInArrow(_count, "word bigint, spelling bigint, n bigint")
    counted.groupBy("word").agg(F.first("spelling").alias("spelling"), F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    words = spark.read.parquet(f"{folder}/counts")
    counts = gather_counts(words)
    model = train_model(training, counts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    numbered.mapInArrow(
        _score(counts, model),
        f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, logs double, network double, others array<bigint>",
    ).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    n = F.coalesce("n", F.lit(0))
    rest = (
        scored.select("row", F.explode("others").alias("word"))
        .join(words.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(n + 0.1)).alias("more_logs"), F.sum((n > 0).cast("bigint")).alias("more_known"))
    )
    more = F.coalesce("more_logs", F.lit(0.0))
    by_frequency = float(np.log10(counts.total + 0.1 * (counts.different + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * by_frequency).alias("base_score"),
        (F.col("network") + more).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is."""
    return score_documents(read_table(spark, tables_dir, "documents"))
