"""Aligning the tokens of two tokenizers over the same texts.

Tokenizer A is byte-level BPE, tokenizer B pieces with byte fallback.  Both cut the same
bytes, a blank and the text, so their tokens meet wherever both end one.

1. ``align_texts`` encodes a slice of texts with both and intersects their lists of token
   ends.  The shorter list drives: each of its ends gallops through the longer one, in
   doubling steps and then by halving.  Common ends cut the tokens into groups, and the
   ranks of all other ends say which tokens overlap.  Slices are written out.
2. ``pair_counts`` adds up how often each pair of ids is linked, from one row for each pair
   in a slice, so that a pair in every text costs a row for each slice only.
3. ``align_documents`` brings the counts back to the slices and sums them up per document.

A text that is null or empty has no tokens, nor has one that B changes, such as a text
with the character U+2581.  Rows that repeat a ``doc_id`` are aligned one by one.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import text as tx
from viewlens.llm.token_store import VOCABULARY, library_encoder
from viewlens.llm.vocabulary import read_vocabulary
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path

PIECES = "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
#: Above the ids of both vocabularies; groups are written from a table of ids with what follows them.
ID_LIMIT = 1 << 16
SEPARATORS = ",|;"
#: Neighbouring ends that start their search from one place.
BLOCK = 16

ALIGNED = pa.schema([
    ("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("n_groups", pa.list_(pa.int64())), ("n_links", pa.list_(pa.int64())), ("groups_sha256", pa.list_(pa.string())),
    ("links", pa.binary()), ("pair_a", pa.list_(pa.int32())), ("pair_b", pa.list_(pa.int32())), ("pair_n", pa.list_(pa.int64())),
])


# ---------------------------------------------------------------- vocabularies

class TokenBytes:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the tokens in a row."""
        size = self.sizes[ids]
        before = np.cumsum(size) - size
        return self._bytes[np.repeat(self._starts[ids] - before, size) + np.arange(int(size.sum()))]


def byte_level_tokens(vocabulary: bytes) -> list[bytes]:
    """Token bytes of a byte-level BPE file, which writes each byte as a visible character.

    Bytes that are visible characters stand for themselves, the others in turn for those from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    value = {chr(b): b for b in visible}
    value |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    entries = json.loads(vocabulary)["model"]["vocab"]
    tokens = [b""] * (max(entries.values()) + 1)
    for token, number in entries.items():
        tokens[number] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    return tokens


@cache
def _piece_processor(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, TokenBytes]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = []
    for number in range(processor.vocab_size()):
        piece = processor.id_to_piece(number)
        is_byte = processor.is_byte(number)
        tokens.append(bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode())
    return processor, TokenBytes(tokens)


@cache
def _byte_level(vocabulary: bytes) -> TokenBytes:
    return TokenBytes(byte_level_tokens(vocabulary))


@cache
def _written_ids() -> np.ndarray:
    """Every id as text with each separator behind it: ``id + ID_LIMIT * separator``."""
    return np.array([f"{i}{s}" for s in SEPARATORS for i in range(ID_LIMIT)], object)


# ---------------------------------------------------------------- intersection

def gallop(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """For each end in ``shorter`` the first place in ``longer`` that is not before it.

    Both lists rise and have the same last value.  An end starts from where the end at the
    head of its block was found, goes on in doubling steps until it is passed, and then
    halves the last step.  The ends of all blocks search at once; the heads were found the same way.
    """
    if len(shorter) > BLOCK:
        heads = gallop(longer, np.append(shorter[::BLOCK], longer[-1]))[:-1]
        low = np.repeat(heads, BLOCK)[: len(shorter)]
    else:
        low = np.zeros(len(shorter), np.int64)
    high = low.copy()
    searching = np.flatnonzero(longer[high] < shorter)
    step = 1
    while len(searching):
        low[searching] = high[searching] + 1
        high[searching] = np.minimum(high[searching] + step, len(longer) - 1)
        searching = searching[longer[high[searching]] < shorter[searching]]
        step *= 2
    searching = np.flatnonzero(low < high)
    while len(searching):
        middle = (low[searching] + high[searching]) // 2
        before = longer[middle] < shorter[searching]
        low[searching[before]] = middle[before] + 1
        high[searching[~before]] = middle[~before]
        searching = searching[low[searching] < high[searching]]
    return low


class Alignment(NamedTuple):
    """Where two lists of ends meet and which of their tokens overlap.

    ``last_a`` and ``last_b`` are the tokens that end each group; ``link_a`` and ``link_b``
    are the pairs of overlapping tokens.
    """

    last_a: np.ndarray
    last_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Intersects two rising lists of ends that cover the same bytes."""
    swap = len(ends_a) > len(ends_b)
    shorter, longer = (ends_b, ends_a) if swap else (ends_a, ends_b)
    rank = gallop(longer, shorter)
    common = longer[rank] == shorter if len(rank) else np.zeros(0, bool)
    # Two overlapping tokens share one stretch, which closes where the first of them ends.
    passed = np.cumsum(np.bincount(rank + common, minlength=len(longer) + 1))[: len(longer)]
    alone = np.flatnonzero(~common)
    short_links = np.concatenate((passed, alone))
    long_links = np.concatenate((np.arange(len(longer)), rank[alone]))
    last_short, last_long = np.flatnonzero(common), rank[common]
    if swap:
        return Alignment(last_long, last_short, long_links, short_links)
    return Alignment(last_short, last_long, short_links, long_links)


def write_groups(ids_a: np.ndarray, ids_b: np.ndarray, found: Alignment) -> np.ndarray:
    """The ids as ``a1,a2|b1;a3|b2,b3;`` in parts of one id each."""
    coded_a, coded_b = ids_a.astype(np.int64), ids_b.astype(np.int64)
    coded_a[found.last_a] += ID_LIMIT
    coded_b[found.last_b] += 2 * ID_LIMIT
    sizes_a, sizes_b = np.diff(found.last_a, prepend=-1), np.diff(found.last_b, prepend=-1)
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    order[np.arange(len(ids_a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)] = coded_a
    order[np.arange(len(ids_b)) + np.repeat(np.cumsum(sizes_a), sizes_b)] = coded_b
    return _written_ids()[order]


# ---------------------------------------------------------------- tasks

def _sliced(values: np.ndarray, bounds: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """The values of the texts that are kept."""
    return values[np.repeat(keep, np.diff(bounds))]


def align_slice(part: tx.Slice, number: int, vocabulary: bytes, model: bytes) -> dict:
    """One row of ``ALIGNED`` for a slice of texts."""
    size = np.diff(part.offsets)
    filled = size > 0
    data = np.insert(part.data, part.offsets[:-1][filled], 0x20)
    offsets = part.offsets + np.concatenate(([0], np.cumsum(filled)))
    ids_a, bounds_a = library_encoder(vocabulary)[0](data, offsets)
    processor, bytes_b = _piece_processor(model)
    bytes_a = _byte_level(vocabulary)
    raw = part.data.tobytes()
    texts = [raw[a:b].decode() for a, b in itertools.pairwise(part.offsets.tolist())]
    lists = processor.encode(texts, num_threads=1)
    bounds_b = np.concatenate(([0], np.cumsum([len(ids) for ids in lists]))).astype(np.int64)
    ids_b = np.fromiter(itertools.chain.from_iterable(lists), np.int64, bounds_b[-1])

    # Texts that come back changed from either tokenizer are left out.
    whole = data.tobytes()
    keep = filled.copy()
    for ids, bounds, table in ((ids_a, bounds_a, bytes_a), (ids_b, bounds_b, bytes_b)):
        joined = table.join(ids).tobytes()
        ends = np.concatenate(([0], np.cumsum(table.sizes[ids])))[bounds].tolist()
        keep &= [joined[a:b] == whole[c:d] for (a, b), (c, d) in zip(itertools.pairwise(ends), itertools.pairwise(offsets.tolist()))]
    ids_a, ids_b = _sliced(ids_a, bounds_a, keep), _sliced(ids_b, bounds_b, keep)
    n_a, n_b = np.diff(bounds_a) * keep, np.diff(bounds_b) * keep

    found = align_ends(np.cumsum(bytes_a.sizes[ids_a]), np.cumsum(bytes_b.sizes[ids_b]))
    doc_of_a = np.repeat(np.arange(len(size)), n_a)
    count = lambda tokens: np.bincount(doc_of_a[tokens], minlength=len(size))
    written = write_groups(ids_a, ids_b, found)
    ends = np.concatenate(([0], np.cumsum(n_a + n_b))).tolist()
    digests = [hashlib.sha256("".join(written[a:b].tolist())[:-1].encode()).hexdigest() if b > a else ""
               for a, b in itertools.pairwise(ends)]
    pairs, which, times = np.unique(ids_a[found.link_a].astype(np.int64) << 32 | ids_b[found.link_b],
                                    return_inverse=True, return_counts=True)
    by_doc = np.argsort(doc_of_a[found.link_a], kind="stable")
    return {
        "slice": number, "doc_ids": part.rows.column("doc_id").cast(pa.int64()), "n_a": n_a, "n_b": n_b,
        "n_groups": count(found.last_a), "n_links": count(found.link_a), "groups_sha256": digests,
        "links": which[by_doc].astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32).tobytes(),
        "pair_a": pairs >> 32, "pair_b": pairs & 0xFFFFFFFF, "pair_n": times,
    }


def align_texts(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Aligns all texts, a row for each slice of them; see ``ALIGNED`` for the columns.

    ``links`` holds, document by document, which of the slice's pairs each link is.
    """

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for number, part in enumerate(tx.slices(batches, limit=SLICE_BYTES), first):
            row = align_slice(part, number, vocabulary, model)
            yield pa.RecordBatch.from_arrays([_cell(row[f.name], f.type) for f in ALIGNED], schema=ALIGNED)

    columns = ", ".join(f"{f.name} {_SPARK_TYPES[f.type]}" for f in ALIGNED)
    return docs.select("doc_id", "text").mapInArrow(aligned, columns)


_SPARK_TYPES = {
    pa.int64(): "bigint", pa.binary(): "binary", pa.list_(pa.int64()): "array<bigint>",
    pa.list_(pa.int32()): "array<int>", pa.list_(pa.string()): "array<string>",
}


def _cell(value, kind: pa.DataType) -> pa.Array:
    """A column of one value."""
    if not pa.types.is_list(kind):
        return pa.array([value], kind)
    items = value if isinstance(value, pa.Array) else pa.array(value).cast(kind.value_type)
    return pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items).cast(kind)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per slice and pair in it: ``at``, the pair's place there, its ``total`` links in all texts, and
    whether no other pair with the same B id has more (``best``).
    """
    pairs = aligned.select("slice", F.posexplode(F.arrays_zip("pair_a", "pair_b", "pair_n")).alias("at", "pair")).select(
        "slice", "at", F.col("pair.pair_a").alias("a"), F.col("pair.pair_b").alias("b"), F.col("pair.pair_n").alias("n"))
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    return pairs.join(totals, ["a", "b"]).join(highest, "b").select(
        "slice", "at", "total", (F.col("total") == F.col("highest")).alias("best"))


def _sum_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents from slices with the counts of their pairs."""
    for batch in batches:
        for i in range(len(batch)):
            cell = lambda name: batch.column(name)[i].values
            n_links = cell("n_links").to_numpy()
            links = batch.column("links")[i].as_py()
            links = np.frombuffer(links, f"u{len(links) // max(1, int(n_links.sum()))}") if links else np.zeros(0, np.uint16)
            sums = {"n_best": np.zeros(len(n_links), np.int64), "count_sum": np.zeros(len(n_links), np.int64)}
            if len(links):
                counts = cell("counts")
                total, best = np.zeros((2, len(counts)), np.int64)
                at = counts.field("at").to_numpy()
                total[at] = counts.field("total").to_numpy()
                best[at] = counts.field("best").to_numpy(zero_copy_only=False)
                ends = np.concatenate(([0], np.cumsum(n_links)))
                for name, values in (("n_best", best), ("count_sum", total)):
                    sums[name] = np.diff(np.concatenate(([0], np.cumsum(values[links])))[ends])
            names = ["n_a", "n_b", "n_groups", "n_links"]
            yield pa.RecordBatch.from_arrays(
                [cell("doc_ids"), *map(cell, names), *map(pa.array, sums.values()), cell("groups_sha256")],
                ["doc_id", *names, *sums, "groups_sha256"])


def align_documents(spark: SparkSession, docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, and how common its links are in all texts."""
    path = fresh_path(spark, "aligned")
    align_texts(docs, vocabulary, model).write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = pair_counts(aligned).groupBy("slice").agg(F.collect_list(F.struct("at", "total", "best")).alias("counts"))
    rows = aligned.drop("pair_a", "pair_b", "pair_n").join(counts, "slice", "left")
    return rows.mapInArrow(_sum_links, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                       "n_best bigint, count_sum bigint, groups_sha256 string")


def document_alignments(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Aligns the tokens of both tokenizers in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return align_documents(spark, docs, read_vocabulary(VOCABULARY, folder), read_vocabulary(PIECES, folder))
