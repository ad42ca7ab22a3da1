"""Finding passages of benchmark items in documents by winnowing.

Both sides are cut into runs of ``GRAM`` words.  In every window of neighbouring runs
the one with the smallest hash is kept, so any ``WINDOW`` consecutive words that a
document shares with an item leave the same kept run on both sides.  The kept runs
are joined, and each hit is extended word by word to the left and right; a match
counts when it reaches ``WINDOW`` words.  Items shorter than that must occur whole,
so for their lengths every run of the documents is looked up.

Documents can outnumber benchmark items by far.  A bit table of fixed size, set from
the items' runs, is sent to the tasks that read documents and drops nearly all runs
before the join; it only ever lets extra runs through.

Texts that are null or have no word match nothing and get a row with zero words.
Repeated documents and items are each treated on their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import text as tx
from viewlens.llm.filters import bit_table, may_contain
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path

WINDOW = 10
GRAM = 5

_MARKS = "array<struct<hash: bigint, position: bigint, size: int, context: binary>>"
_MARK_TYPE = pa.struct(
    [("hash", pa.int64()), ("position", pa.int64()), ("size", pa.int32()), ("context", pa.binary())]
)


def _context(hashes: np.ndarray, words: tx.Words, positions: np.ndarray, reach: int, outside: int) -> np.ndarray:
    """Word hashes from ``reach`` before to ``reach`` after each run; ``outside`` beyond the text's ends."""
    around = positions[:, None] + np.arange(-reach, GRAM + reach)
    text = np.searchsorted(words.offsets, positions, "right") - 1
    within = (around >= words.offsets[text][:, None]) & (around < words.offsets[text + 1][:, None])
    return np.where(within, hashes[np.clip(around, 0, len(hashes) - 1)], np.uint64(outside))


def _marks(
    data: np.ndarray, offsets: np.ndarray, window: int, short: list[int] | None, bits: bytes | None
) -> tuple[np.ndarray, pa.ListArray]:
    """The number of words of each text, and the runs kept from it.

    ``short`` lists item lengths below the window; None means that the texts are
    items, each of which knows its own length.
    """
    words = tx.find_words(data, offsets, tx.ALNUM_BYTES)
    counts = np.diff(words.offsets)
    hashes = tx.span_hashes(data, words.starts, words.ends, fold_case=True)
    owner = words.text_of()
    found = []
    for size in sorted({GRAM, *(range(1, window) if short is None else short)}):
        starts = tx.gram_starts(words, size)
        grams = tx.gram_hashes(hashes, size)[starts]
        for whole in (True, False):
            if whole and size < window:
                keep = np.arange(len(starts)) if short is not None and size in short else (
                    np.flatnonzero(counts[owner[starts]] == size) if short is None else np.zeros(0, np.int64)
                )
            elif not whole and size == GRAM:
                keep = tx.winnow(grams, owner[starts], window - GRAM + 1)
            else:
                continue
            key = grams[keep] ^ tx.mix(np.array([2 * size + whole], np.uint64))
            at = starts[keep]
            if bits is not None:
                known = may_contain(bits, key)
                key, at = key[known], at[known]
            width = 0 if whole else 8 * (2 * window - GRAM)
            context = b"" if whole else _context(hashes, words, at, window - GRAM, int(short is None)).tobytes()
            found.append((at, key, np.full(len(at), size, np.int32), np.full(len(at), width), context))
    at, key, size, width = (np.concatenate([f[i] for f in found]) for i in range(4))
    contexts = pa.Array.from_buffers(
        pa.binary(),
        len(at),
        [None, pa.py_buffer(np.concatenate(([0], np.cumsum(width))).astype(np.int32)), pa.py_buffer(b"".join(f[4] for f in found))],
    )
    text = owner[at] if len(at) else at
    order = np.argsort(text, kind="stable")
    position = at - words.offsets[text]
    flat = pa.StructArray.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(position, pa.int64()), pa.array(size), contexts], fields=list(_MARK_TYPE)
    ).take(pa.array(order))
    bounds = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(counts))))).astype(np.int32)
    return counts, pa.ListArray.from_arrays(pa.array(bounds), flat)


def _scan(rows: DataFrame, key: str, window: int, short: list[int] | None, bits: bytes | None) -> DataFrame:
    """Columns ``key``, ``n_words`` and ``marks`` for a table of ``key`` and ``text``."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            counts, marks = _marks(part.data, part.offsets, window, short, bits)
            keys = [part.rows.column(c) for c in part.rows.schema.names if c != "text"]
            names = [c for c in part.rows.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(counts, pa.int64()), marks], [*names, "n_words", "marks"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(scan, f"{kept}, n_words bigint, marks {_MARKS}")


def _extend(window: int):
    """Turns joined runs into matched spans of document words, dropping those below the window."""
    reach = window - GRAM

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, at = (batch.column(c).to_numpy() for c in ("size", "position"))
            start, end = at.copy(), at + size
            keep = np.ones(len(at), bool)
            partial = np.flatnonzero([len(x) > 0 for x in batch.column("context").to_pylist()])
            if len(partial):
                sides = [
                    np.frombuffer(b"".join(batch.column(c).take(pa.array(partial)).to_pylist()), np.uint64)
                    for c in ("context", "item_context")
                ]
                equal = (sides[0] == sides[1]).reshape(len(partial), -1)
                left = np.cumprod(equal[:, :reach][:, ::-1], axis=1).sum(axis=1)
                right = np.cumprod(equal[:, reach + GRAM :], axis=1).sum(axis=1)
                keep[partial] = equal[:, reach : reach + GRAM].all(axis=1) & (left + GRAM + right >= window)
                start[partial] -= left
                end[partial] += right
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("item_id"), pa.array(start), pa.array(end)],
                ["row", "item_id", "start", "end"],
            ).filter(pa.array(keep))

    return extend


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document row, which of its words lie in passages of ``items``.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``items``;
    other columns are ignored.  Returns ``doc_id``, ``n_words``, ``spans`` (distinct
    matched word ranges, ``end`` exclusive) and ``items`` (distinct ids), both empty
    where nothing matches.
    """
    spark = docs.sparkSession
    item_path, doc_path = (fresh_path(spark, "passages", side) for side in ("items", "docs"))
    _scan(items.select("item_id", "text"), "item_id", window, None, None).write.parquet(item_path)
    item_rows = spark.read.parquet(item_path)
    item_marks = item_rows.select("item_id", F.explode("marks").alias("m")).select(
        "item_id", "m.hash", F.col("m.context").alias("item_context")
    )
    short = [
        r.n_words
        for r in item_rows.where(F.col("n_words").between(1, window - 1)).select("n_words").distinct().collect()
    ]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    _scan(numbered, "row", window, short, bit_table(item_marks, "hash")).write.parquet(doc_path)
    scanned = spark.read.parquet(doc_path)
    hits = (
        scanned.select("row", F.explode("marks").alias("m"))
        .select("row", "m.*")
        .join(item_marks, "hash")
        .select("row", "item_id", "position", "size", "context", "item_context")
        .mapInArrow(
            _extend(window), f"row bigint, item_id {items.schema['item_id'].dataType.simpleString()}, start bigint, end bigint"
        )
    )
    found = hits.groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("item_id").alias("items")
    )
    return scanned.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"),
        F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items"),
    )


def covered_words(spans: Column) -> Column:
    """The number of different words in ranges that may overlap."""
    return F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s.start, s.end - 1))))).cast("bigint")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words are benchmark text and from which items."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        covered_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
