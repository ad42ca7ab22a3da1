"""Passages that documents repeat from each other, exactly or with small changes.

1. **Seeds.** Every document keeps the smallest hash in each window of neighbouring
   runs of five words, so two documents that share 16 words in a row share a seed.  The
   longer runs from one seed to a later one are seeds too.
2. **Join.** Seeds found in several documents are joined with the first document that
   has them.  That gives one match for each seed, however many documents share it, and
   no pairs within a group of copies.  Where each line of a passage occurs earlier in
   another document, the runs across line ends lead to the one that has them together.
3. **Chain.** The matches between two documents are joined into chains that run forward
   in both.  A chain earns a point for every word of its seeds and pays for the words it
   skips; a Fenwick tree over the places in the first document finds the best chain to
   extend.
4. **Align.** Each chain is aligned word by word: it grows at its ends while words
   agree, and counts the words that agree in its gaps.  Stretches with at least 75 % of
   words in common are kept; where other text lies between two passages, each is a
   stretch of its own.

A document can repeat one passage from several others, so neighbouring stretches are
put together before those below ``least_words`` are dropped.

Texts that are null or short have no passages.  Rows with the same ``doc_id`` count as
one document that has the text of all of them.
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

GRAM = 5
SHARED_RUN = 16
LEAST_WORDS = 50
LEAST_SIMILARITY = 0.75
#: Runs of words from a seed to the next one, and to the third after it, are seeds as well.
RUNS = (1, 3)
GAP_COST = 0.1
#: An end stops growing once it has lost this many points; a word that differs costs three, one that agrees earns one.
DROP = 12


def _seeds(wanted: bytes | None = None):
    """Writes the seeds of each text and the runs between them, on request only those that may be in a bit table."""

    def seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            words = tx.find_words(part.data, part.offsets, ~tx.SPACE_BYTES)
            hashes = tx.span_hashes(part.data, words.starts, words.ends, fold_case=True)
            at = tx.gram_starts(words, GRAM)
            grams = tx.gram_hashes(hashes, GRAM)[at]
            owner = words.text_of()[at]
            keep = tx.winnow(grams, owner, SHARED_RUN - GRAM + 1)
            found = [(grams[keep], owner[keep], at[keep], np.full(len(keep), GRAM))]
            for step in RUNS:
                first, last = keep[:-step], keep[step:]
                same = owner[first] == owner[last]
                first, last = first[same], last[same]
                ends = at[last] + GRAM
                found.append((tx.run_hashes(hashes, at[first], ends), owner[first], at[first], ends - at[first]))
            seed, text, place, size = (np.concatenate(c) for c in zip(*found))
            if wanted is not None:
                some = may_contain(wanted, seed)
                seed, text, place, size = seed[some], text[some], place[some], size[some]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(seed.view(np.int64)),
                    part.rows.column("doc_id").take(pa.array(text)),
                    pa.array((place - words.offsets[text]).astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                ],
                ["seed", "doc_id", "place", "size"],
            )

    return seeds


class FenwickMax:
    """The best (score, item) among places up to a given one."""

    def __init__(self, size: int):
        self._best = [(0.0, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self._best):
            if self._best[place] < value:
                self._best[place] = value
            place += place & -place

    def upto(self, place: int) -> tuple[float, int]:
        place += 1
        found = (0.0, -1)
        while place > 0:
            if self._best[place] > found:
                found = self._best[place]
            place -= place & -place
        return found


def chain(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Chains of matching places, best first; each is an array of (start a, start b, length) in order.

    ``a`` and ``b`` are places of matching seeds.  Seeds that continue one another with
    the same shift are one anchor from the start.
    """
    order = np.lexsort((a, b - a))
    a, b = a[order].astype(np.int64), b[order].astype(np.int64)
    new = np.concatenate(([True], (np.diff(b - a) != 0) | (np.diff(a) > SHARED_RUN)))
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(a)) - 1
    anchors = np.stack((a[first], b[first], a[last] - a[first] + GRAM), 1)
    anchors = anchors[np.lexsort((anchors[:, 1], anchors[:, 0]))]
    n = len(anchors)
    if n == 1:
        return [anchors]
    places = np.unique(np.concatenate((anchors[:, 1], anchors[:, 1] + anchors[:, 2])))
    start_rank = np.searchsorted(places, anchors[:, 1]).tolist()
    end_rank = np.searchsorted(places, anchors[:, 1] + anchors[:, 2]).tolist()
    rows = anchors.tolist()
    by_end = sorted(range(n), key=lambda i: rows[i][0] + rows[i][2])
    tree, score, before, done = FenwickMax(len(places)), [0.0] * n, [-1] * n, 0
    for i, (x, y, size) in enumerate(rows):
        while done < n and rows[by_end[done]][0] + rows[by_end[done]][2] <= x:
            j = by_end[done]
            reach = rows[j][0] + rows[j][1] + 2 * rows[j][2]
            tree.put(end_rank[j], (score[j] + GAP_COST * reach, j))
            done += 1
        best, j = tree.upto(start_rank[i])
        gained = best - GAP_COST * (x + y)
        score[i] = size + max(0.0, gained if j >= 0 else 0.0)
        before[i] = j if j >= 0 and gained > 0 else -1
    used, chains = [False] * n, []
    for i in sorted(range(n), key=lambda i: -score[i]):
        own = []
        while i >= 0 and not used[i]:
            used[i] = True
            own.append(i)
            i = before[i]
        if own:
            chains.append(anchors[own[::-1]])
    return chains


def _grow(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two word sequences go on alike from their first words, and how many of those words agree."""
    n, seen = min(len(a), len(b)), 64
    while True:
        equal = a[: min(n, seen)] == b[: min(n, seen)]
        points = np.cumsum(np.where(equal, 1, -3))
        lost = np.flatnonzero(np.maximum.accumulate(np.maximum(points, 0)) - points > DROP)
        if len(lost) or seen >= n:
            break
        seen *= 4
    points = points[: lost[0]] if len(lost) else points
    if not len(points) or points.max() <= 0:
        return 0, 0
    length = int(points.argmax()) + 1
    return length, int(equal[:length].sum())


def _gap_agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words agree between two anchors, counted from both ends up to the best place to change over."""
    n = min(len(a), len(b))
    forward = np.concatenate(([0], np.cumsum(a[:n] == b[:n])))
    backward = np.concatenate(([0], np.cumsum(a[::-1][:n] == b[::-1][:n])))
    return int((forward + backward[::-1]).max())


def align(a: np.ndarray, b: np.ndarray, anchors: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Stretches of ``a`` and of ``b`` along a chain, with the share of words that agree.

    Each is as long as ``LEAST_SIMILARITY`` allows, so passages with other text between
    them are judged one by one.  Stretches may overlap.  None goes across a gap in which
    ``LEAST_WORDS`` words differ: that is text of its own.
    """
    n = len(anchors)
    starts = anchors[:, :2].astype(np.int64)
    ends = starts + anchors[:, 2:]
    agree, gaps, apart = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
    left, right = np.zeros((n, 2), np.int64), np.zeros((n, 2), np.int64)
    for i in range(n):
        (x, y), (end_x, end_y) = starts[i], ends[i]
        agree[i] = (a[x:end_x] == b[y:end_y]).sum()
        before_x, before_y = ends[i - 1] if i else (0, 0)
        gap_a, gap_b = a[before_x:x], b[before_y:y]
        left[i] = _grow(gap_a[::-1], gap_b[::-1])
        if i:
            right[i - 1] = _grow(gap_a, gap_b)
            gaps[i] = _gap_agreement(gap_a, gap_b)
            apart[i] = max(len(gap_a), len(gap_b)) - gaps[i] >= LEAST_WORDS
    right[-1] = _grow(a[ends[-1, 0] :], b[ends[-1, 1] :])
    total = np.cumsum(agree + gaps)
    # From anchor i to anchor j, enough words agree if no value of after[j] is below that of before[i].
    before = (total - agree - left[:, 1])[:, None] - LEAST_SIMILARITY * (starts - left[:, :1])
    after = (total + right[:, 1])[:, None] - LEAST_SIMILARITY * (ends + right[:, :1])
    found = []
    for first, stop in zip(np.flatnonzero(apart | (np.arange(n) == 0)), [*np.flatnonzero(apart), n]):
        done = first  # anchors before this one are in a stretch already
        for i in range(first, stop):
            at = max(i, done)
            enough = np.flatnonzero((after[at:stop] >= before[i]).all(axis=1))
            if not len(enough):
                continue
            j = at + int(enough[-1])
            (x, y), (end_x, end_y) = starts[i] - left[i, 0], ends[j] + right[j, 0]
            same = total[j] + right[j, 1] - (total[i] - agree[i] - left[i, 1])
            found.append((int(x), int(end_x), int(y), int(end_y), float(same / max(end_x - x, end_y - y))))
            done = j + 1
            if done == stop:
                break
    return found


def _chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each pair of documents that span more than a seed or two."""
    for batch in batches:
        rows, flat = [], []
        for i, (a, b) in enumerate(zip(batch.column("a"), batch.column("b"))):
            for own in chain(a.values.to_numpy(), b.values.to_numpy()):
                if own[-1, 0] + own[-1, 2] - own[0, 0] > GRAM:
                    rows.append(i)
                    flat.append(own.astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows, pa.int64())), batch.column("source").take(pa.array(rows, pa.int64())), pa.array(flat, pa.binary())],
            ["doc_id", "source", "anchors"],
        )


def _fetch(wanted: bytes):
    """Writes the word hashes of documents that chains ask for."""

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            asked = batch.filter(pa.array(may_contain(wanted, ids)))
            for part in tx.slices([asked]):
                words = tx.find_words(part.data, part.offsets, ~tx.SPACE_BYTES)
                hashes = tx.span_hashes(part.data, words.starts, words.ends, fold_case=True).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([part.rows.column("doc_id"), tx.binary_array(hashes, words.offsets)], ["doc_id", "words"])

    return fetch


def _align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for doc_id, source, chains, a, b in zip(*(batch.column(c) for c in ("doc_id", "source", "chains", "words", "source_words"))):
            a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
            for anchors in chains.values:
                anchors = np.frombuffer(anchors.as_buffer(), np.int32).reshape(-1, 3)
                if anchors[-1, 0] + anchors[-1, 2] > len(a) or anchors[-1, 1] + anchors[-1, 2] > len(b):
                    continue  # seeds of another row with this doc_id
                found += [(doc_id.as_py(), source.as_py(), *s) for s in align(a, b, anchors) if s[1] - s[0] >= SHARED_RUN]
        names = ["doc_id", "source", "start", "end", "source_start", "source_end", "similarity"]
        columns = list(zip(*found)) or [[]] * len(names)
        kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def matching_stretches(docs: DataFrame) -> DataFrame:
    """Aligned stretches of words: ``start`` to ``end`` of ``doc_id`` repeat those of ``source``, an earlier document.

    Reads ``doc_id`` and ``text``; documents are ordered by ``doc_id``.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "stretches")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    kind = "seed bigint, doc_id bigint, place int, size int"
    texts.mapInArrow(_seeds(), kind).groupBy("seed").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last")
    ).where("first.doc_id < last").select(
        "seed", F.col("first.doc_id").alias("source"), F.col("first.place").alias("source_place")
    ).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    # A run counts as a match at both of its ends.
    ends = lambda place: F.flatten(F.collect_list(F.when(F.col("size") > GRAM, F.array(place, F.col(place) + F.col("size") - GRAM)).otherwise(F.array(place))))
    matches = (
        texts.mapInArrow(_seeds(bit_table(first, "seed")), kind)
        .join(first, "seed")
        .where("doc_id <> source")
        .groupBy("doc_id", "source")
        .agg(ends("place").alias("a"), ends("source_place").alias("b"))
    )
    matches.mapInArrow(_chains, "doc_id bigint, source bigint, anchors binary").write.parquet(f"{folder}/chains")
    chains = spark.read.parquet(f"{folder}/chains").groupBy("doc_id", "source").agg(F.collect_list("anchors").alias("chains"))
    asked = bit_table(chains.select(F.explode(F.array("doc_id", "source")).alias("doc_id")), "doc_id")
    words = texts.mapInArrow(_fetch(asked), "doc_id bigint, words binary")
    return (
        chains.join(words, "doc_id")
        .join(words.toDF("source", "source_words"), "source")
        .select("doc_id", "source", "chains", "words", "source_words")
        .mapInArrow(
            _align, "doc_id bigint, source bigint, start int, end int, source_start int, source_end int, similarity double"
        )
    )


def _put_together(least_words: int):
    """Joins neighbouring stretches of each document and keeps the long ones."""

    def put_together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, stretches in zip(batch.column("doc_id").to_pylist(), batch.column("stretches").to_pylist()):
                runs = []
                for s in sorted(stretches, key=lambda s: (s["start"], s["end"], s["source"])):
                    if runs and s["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], s["end"])
                        runs[-1][2].add(s["source"])
                    else:
                        runs.append([s["start"], s["end"], {s["source"]}])
                found += [(doc_id, a, b, sorted(sources)) for a, b, sources in runs if b - a >= least_words]
            columns = list(zip(*found)) or [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "end", "sources"])

    return put_together


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words that a document repeats from earlier ones.

    Returns ``doc_id``, the range of its words (``start``, and ``end`` exclusive; words
    are separated by white space) and ``sources``, the documents that have the words.
    """
    found = matching_stretches(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end", "source")).alias("stretches"))
    return found.mapInArrow(_put_together(least_words), "doc_id bigint, start int, end int, sources array<bigint>")


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the words in ``passages``; a document that has no word left is dropped.

    Texts without a passage stay as they are, empty ones included.
    """
    own = "cuts"
    while own in docs.columns:
        own += "_"
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(own))
    joined = docs.join(spans, "doc_id", "left").select(*docs.columns, own)
    width, place = len(docs.columns), docs.columns.index("text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            cuts = part.rows.column(width).to_pylist()
            kept = part.rows.select(range(width))
            touched = [i for i, c in enumerate(cuts) if c]
            if touched:
                words = tx.find_words(part.data, part.offsets, ~tx.SPACE_BYTES)
                texts, keep = kept.column(place).to_pylist(), np.ones(len(cuts), bool)
                for i in touched:
                    first, after = words.offsets[i], words.offsets[i + 1]
                    bounds = np.append(words.starts[first:after], part.offsets[i + 1])
                    pieces, done = [], part.offsets[i]
                    for c in cuts[i]:
                        pieces.append(part.data[done : bounds[c["start"]]].tobytes())
                        done = bounds[c["end"]]
                    texts[i] = b"".join([*pieces, part.data[done : part.offsets[i + 1]].tobytes()]).decode()
                    keep[i] = not texts[i].isspace() and texts[i] != ""
                kept = kept.set_column(place, "text", pa.array(texts, kept.schema.field(place).type)).filter(pa.array(keep))
            yield kept

    return joined.mapInArrow(cut, docs.schema)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents repeat from earlier documents."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
