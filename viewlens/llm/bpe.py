"""Byte-level BPE encoding and decoding as relational queries.

Each task keeps a small DuckDB database with two tables made from the rank file: which
pairs of tokens merge into which, and the bytes of every token.  Encoding starts from a
row for each byte of a piece.  A recursive query joins neighbouring tokens with the merge
table and, in every piece, contracts the leftmost pair of lowest rank, until no piece
has a pair left.  Decoding joins ids with their bytes and puts them together in order.

Only pieces that a task has not met before are encoded (see ``pieces``).  A piece that
is a token as a whole gets its id directly.  A null text has no ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import text as tx
from viewlens.llm.pieces import PieceEncoder
from viewlens.llm.vocabulary import read_vocabulary
from viewlens.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
#: What a task holds at a time: bytes of text, pieces in one query, pieces remembered.
SLICE_BYTES, PIECES, REMEMBERED = 1 << 20, 20_000, 200_000

#: ``start`` has a row for each byte of each piece: its token, and the token to its right (-1: none).
ENCODE_SQL = """
WITH RECURSIVE parts(piece, pos, id, next, round) AS (
    SELECT piece, pos, id, next, 0 FROM start
  UNION ALL
    SELECT * FROM (
      WITH best AS (
          SELECT piece, min((rank << 32) | pos) AS least
          FROM parts JOIN merges ON pair = (id::BIGINT << 32) | next
          GROUP BY piece),
      cut AS (SELECT piece, (least & 4294967295)::INT AS place, (least >> 32)::INT AS merged FROM best)
      SELECT piece,
             CASE WHEN pos > place THEN pos - 1 ELSE pos END,
             CASE WHEN pos = place + 1 THEN merged ELSE id END,
             CASE WHEN pos = place - 1 THEN merged ELSE next END,
             round + 1
      FROM parts JOIN cut USING (piece)
      WHERE pos <> place)
)
SELECT piece, id FROM parts QUALIFY round = max(round) OVER (PARTITION BY piece) ORDER BY piece, pos
"""

#: Token bytes are held as text with one character for each byte.
DECODE_SQL = """
SELECT doc, string_agg(bytes, '' ORDER BY pos) AS bytes
FROM ids JOIN vocabulary USING (id)
GROUP BY doc ORDER BY doc
"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class Codec:
    """Encodes and decodes by the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = [
            (ranks[t[:i]] << 32 | ranks[t[i:]], rank)
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "160MB"})
        merges = pa.table({"pair": pa.array([p for p, _ in pairs], pa.int64()), "rank": pa.array([r for _, r in pairs], pa.int64())})
        vocabulary = pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self._db.register("given", table)
            self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._pieces = PieceEncoder(self.encode_pieces, REMEMBERED)

    def _query(self, sql: str, name: str, table: pa.Table) -> pa.Table:
        self._db.register(name, table)
        found = self._db.sql(sql).to_arrow_table()
        self._db.unregister(name)
        return found

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece."""
        out = [np.array([self.ranks[p]]) if p in self.ranks else None for p in pieces]
        unknown = [i for i, ids in enumerate(out) if ids is None]
        for first_piece in range(0, len(unknown), PIECES):
            open_ones = unknown[first_piece : first_piece + PIECES]
            size = np.array([len(pieces[i]) for i in open_ones])
            ids = self._bytes[np.frombuffer(b"".join(pieces[i] for i in open_ones), np.uint8)]
            first = np.cumsum(size) - size
            after = np.append(ids[1:], -1)
            after[first + size - 1] = -1
            start = pa.table({
                "piece": np.repeat(np.arange(len(size), dtype=np.int32), size),
                "pos": (np.arange(len(ids)) - np.repeat(first, size)).astype(np.int32),
                "id": ids,
                "next": after.astype(np.int32),
            })
            found = self._query(ENCODE_SQL, "start", start)
            cuts = np.searchsorted(found["piece"].to_numpy(), np.arange(1, len(size)))
            for i, own in zip(open_ones, np.split(found["id"].to_numpy(), cuts), strict=True):
                out[i] = own
        return out

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many texts in a row, and where each text's ids begin, with the end."""
        return self._pieces(data, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        table = pa.table({
            "doc": np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
            "pos": np.arange(len(ids)),
            "id": ids.astype(np.int32),
        })
        out = [b""] * (len(offsets) - 1)
        found = self._query(DECODE_SQL, "ids", table)
        for doc, text in zip(found["doc"].to_pylist(), found["bytes"].to_pylist()):
            out[doc] = text.encode("latin-1")
        return out


@cache
def _codec(content: bytes) -> Codec:
    return Codec(read_ranks(content))


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` for every row of ``docs``: little-endian unsigned 32-bit numbers, as binary.

    ``ranks`` is the content of a rank file.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for part in tx.slices(batches, limit=SLICE_BYTES):
            ids, bounds = codec.encode(part.data, part.offsets)
            yield pa.RecordBatch.from_arrays([part.rows.column("doc_id"), tx.binary_array(ids, bounds)], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` stand for, to rows of ``doc_id`` and ``ids``."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for part in tx.slices(batches, "ids", SLICE_BYTES):
            decoded = codec.decode(part.data.view(np.uint32), part.offsets // 4)
            yield part.rows.append_column("decoded", pa.array(decoded, pa.binary()))

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, decoded binary")


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: encodes each text and decodes its ids again in the same task.

    One task then needs one Python worker and one small database, not two.
    """

    def both(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for part in tx.slices(batches, limit=SLICE_BYTES):
            ids, bounds = codec.encode(part.data, part.offsets)
            decoded = codec.decode(ids, bounds)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), tx.binary_array(ids, bounds), pa.array(decoded, pa.binary())],
                ["doc_id", "ids", "decoded"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(both, f"doc_id {kind}, ids binary, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encodes every document and decodes its ids again: how many there are, and digests of ids and bytes."""
    ranks = read_vocabulary(RANKS, folder)
    return round_trip(read_table(spark, tables_dir, "documents"), ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
