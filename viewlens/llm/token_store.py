"""A token file for training: ids of all documents in order, grammar-compressed in shards.

Documents are encoded, closed with an end id, and laid end to end in ascending
``doc_id`` order.  The file is a Parquet folder with one row for each shard of some
megabytes of text.  A shard holds a Re-Pair grammar (``grammar``) with its rules and
their lengths, its documents, and its place among all ids, so a reader can take any
range of ids and expand only what lies in it.  Spark commits the rows of a task as a
whole, so a lost executor leaves no half-written shard.

A null text is an empty one and still gets its end id.  Rows that repeat a ``doc_id``
are all kept, ordered by text; a null ``doc_id`` comes first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewlens.llm import text as tx
from viewlens.llm.grammar import Grammar, compress, expand, ids_between
from viewlens.llm.pieces import PieceEncoder
from viewlens.llm.vocabulary import read_vocabulary
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: What a task holds at a time: bytes of text in a shard, pieces given to the tokenizer at once, pieces remembered.
SHARD_BYTES, PIECES, REMEMBERED = 1 << 20, 2_000, 300_000

#: ``part`` and ``start``: the task that wrote the shard, and the ids that it wrote before it.
#: ``doc_ends`` and ``symbol_ends``: where each document ends among the shard's ids and symbols.
SHARD = (
    "part int, start bigint, n_tokens bigint, first_rule int, doc_ids array<bigint>, doc_ends binary, "
    "symbol_ends binary, rule_left binary, rule_right binary, rule_lengths binary, symbols binary"
)


@cache
def library_encoder(vocabulary: bytes) -> tuple[PieceEncoder, int]:
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already

    def encode(pieces: list[bytes]) -> list[np.ndarray]:
        found = []
        for first in range(0, len(pieces), PIECES):
            some = [p.decode() for p in pieces[first : first + PIECES]]
            found += [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        return found

    return PieceEncoder(encode, REMEMBERED), tokenizer.get_vocab_size(with_added_tokens=True)


def write_tokens(docs: DataFrame, vocabulary: bytes, path: str) -> None:
    """Writes the ids of ``text`` for all rows of ``docs`` to a new folder."""

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first_rule = library_encoder(vocabulary)
        done = 0
        for part in tx.slices(batches, limit=SHARD_BYTES):
            ids, bounds = encoder(part.data, part.offsets)
            ends = bounds[1:] + np.arange(1, len(bounds))
            whole = np.full(len(ids) + len(ends), END_ID, np.uint32)
            inner = np.ones(len(whole), bool)
            inner[ends - 1] = False
            whole[inner] = ids
            grammar, symbol_ends = compress(whole, ends, first_rule)
            doc_ids = part.rows.column("doc_id").cast(pa.int64()).to_pylist()
            arrays = [ends, symbol_ends, grammar.left, grammar.right, grammar.lengths, grammar.symbols]
            row = [TaskContext.get().partitionId(), done, len(whole), first_rule, doc_ids, *(a.tobytes() for a in arrays)]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], schema=schema)
            done += len(whole)

    kinds = {"int": pa.int32(), "bigint": pa.int64(), "array<bigint>": pa.list_(pa.int64()), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in SHARD.split(", ")])
    names = schema.names
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD).write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards, with ``start`` counted from the first id of the whole file."""
    shards = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    # One row for each task that wrote: small enough to send to all, so that the shards stay where they are.
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("base")).drop("base")


def _grammar(shard: dict) -> Grammar:
    whole = lambda name, kind: np.frombuffer(shard[name], kind)
    return Grammar(
        shard["first_rule"], whole("rule_left", np.uint32), whole("rule_right", np.uint32),
        whole("rule_lengths", np.int64), whole("symbols", np.uint32),
    )


def read_range(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` (exclusive) of the file; only the shards they lie in are read."""
    rows = read_shards(spark, path).where((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start))
    found = [
        ids_between(_grammar(r := row.asDict()), max(0, start - r["start"]), min(r["n_tokens"], end - r["start"]))
        for row in rows.orderBy("start").toLocalIterator()
    ]
    return np.concatenate([np.zeros(0, np.uint32), *found])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and the ``crc32`` of its ids."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard = batch.slice(i, 1).to_pylist()[0]
                ids = expand(_grammar(shard)).astype("<u4")
                ends = np.frombuffer(shard["doc_ends"], np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], pa.int64()), pa.array(starts + shard["start"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "crc32"],
                )

    return read_shards(spark, path).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, crc32 bigint")


def document_positions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes all documents to a token file and reads back where each lies and what its ids are."""
    path = fresh_path(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), read_vocabulary(VOCABULARY, folder), path)
    return read_documents(spark, path).withColumnRenamed("crc32", "ids_crc32")
