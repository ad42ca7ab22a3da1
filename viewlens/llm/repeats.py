"""Removing byte strings of a fixed length that occur more than once in a corpus.

Every window of ``length`` bytes is judged, at every position of every text.  Comparing all
of them would take a suffix array over the whole corpus.  As in a difference-cover suffix
sort, a sparse sample of positions stands in for the rest, chosen so that equal windows
always meet in a sampled position; windows are then named by that position.  The sample
is taken by content: the smallest hash among the window's inner strings of ``INNER`` bytes.

1. Neighbouring windows with one sampled position form a run.  Runs whose sampled string
   occurs nowhere else cannot repeat, and most text is done with.
2. Runs that are equal as a whole repeat as a whole.
3. What is left are runs around the ends of repeated passages.  Their windows are named
   one by one, and compared with those of runs that share the sampled string.

Texts shorter than ``length``, empty or null keep all their bytes.  Repeated rows repeat
each other's text.  Names are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import text as tx
from viewlens.llm.filters import bit_table, may_contain
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path

LENGTH = 400
INNER = 200
SLICE_BYTES = 2 << 20


def _least_within(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbours, from minima towards both ends of blocks of that size."""
    n = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:n], before[size - 1 : size - 1 + n])


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int, inner: int) -> tuple[np.ndarray, ...]:
    """Runs of windows: text, first window, number of windows, hash of the sampled string, hash of the whole run."""
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    if len(data) < length:
        return none
    places = np.arange(len(data) - inner + 1)
    grams = tx.span_hashes(data, places, places + inner)
    bits = np.uint64(max(1, int(len(data)).bit_length()))
    least = _least_within((grams >> bits << bits) | places.astype(np.uint64), length - inner + 1)
    sampled = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text[: len(sampled)] == text[length - 1 :])
    if not len(starts):
        return none
    at = sampled[starts]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 0) | (np.diff(starts) != 1))))
    count = np.diff(np.append(first, len(starts)))
    begin, at = starts[first], at[first]
    whole = tx.span_hashes(data, begin, begin + count - 1 + length)
    whole = tx.mix(whole + (at - begin).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + count.astype(np.uint64))
    return text[begin], begin - offsets[text[begin]], count, grams[at], whole


def _runs(length: int, inner: int):
    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, limit=SLICE_BYTES):
            text, start, count, gram, whole = find_runs(part.data, part.offsets, length, inner)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("row").take(pa.array(text)), pa.array(start), pa.array(count.astype(np.int32)),
                 pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64))],
                ["row", "start", "n", "gram", "run"],
            )

    return runs


def _names(length: int, inner: int, wanted: bytes):
    """Names every window of the wanted runs."""

    def names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, limit=SLICE_BYTES):
            text, start, count, _, whole = find_runs(part.data, part.offsets, length, inner)
            keep = np.flatnonzero(may_contain(wanted, whole)) if len(whole) else whole
            begin, count = part.offsets[text[keep]] + start[keep], count[keep]
            bounds = np.concatenate(([0], np.cumsum(count)))
            windows = np.repeat(begin - bounds[:-1], count) + np.arange(bounds[-1])
            found = tx.span_hashes(part.data, windows, windows + length)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(whole[keep].view(np.int64)), lists], ["run", "names"])

    return names


def _cut(length: int):
    """Splits each text into what stays and what goes."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches, limit=SLICE_BYTES):
            change = np.zeros(len(part.data) + 1, np.int64)
            found = part.rows.column("runs")
            items = found.flatten()
            text = np.repeat(np.arange(len(found)), [len(x) if x.is_valid else 0 for x in found])
            start, n = (items.field(name).to_numpy() for name in ("start", "n"))
            np.add.at(change, part.offsets[text] + start, 1)
            np.add.at(change, part.offsets[text] + start + n - 1 + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            first = np.concatenate(([True], ~gone[:-1]))[: len(gone)]
            first[part.offsets[:-1][part.offsets[:-1] < len(gone)]] = True
            sums = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[part.offsets])
            kept = np.concatenate(([0], np.cumsum(~gone)))[part.offsets]
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.array(np.diff(part.offsets)), pa.array(sums(gone)), pa.array(sums(gone & first)),
                 tx.binary_array(part.data[~gone], kept)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH, inner: int = INNER) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
    else, in the same text or another.  Reads ``doc_id`` and ``text``.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "repeats")
    # The texts are read several times, so rows are told apart by what they hold; equal rows share their spans.
    numbered = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    texts = numbered.select("row", "text")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    runs = texts.mapInArrow(_runs(length, inner), "row bigint, start bigint, n int, gram bigint, run bigint")
    several = runs.groupBy("gram").agg(F.count("*").alias("times"), (F.min("run") != F.max("run")).alias("mixed")).where("times > 1")
    shared = stored(runs.join(several.select("gram", "mixed"), "gram").drop("gram"), "shared")
    kinds = stored(shared.groupBy("run").agg(F.count("*").alias("times"), F.first("mixed").alias("mixed")), "runs")
    whole = shared.join(kinds.where("times > 1").select("run"), "run", "left_semi").select("row", "start", "n")

    named = texts.mapInArrow(_names(length, inner, bit_table(kinds.where("mixed"), "run")), "run bigint, names array<bigint>")
    named = named.groupBy("run").agg(F.first("names").alias("names")).join(kinds.where("mixed").select("run", "times"), "run")
    windows = stored(named.select("run", "times", F.posexplode("names").alias("place", "name")), "windows")
    twice = windows.groupBy("name").count().where("count > 1").select("name")
    single = windows.where("times = 1").join(twice, "name", "left_semi").select("run", "place")
    parts = shared.join(single, "run").select("row", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("n"))

    gone = whole.unionByName(parts).groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return numbered.join(gone, "row", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut(length), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the strings of 400 bytes that occur more than once."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        (F.col("n_removed") > 0).alias("repeated"))
