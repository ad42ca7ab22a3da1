"""Reading the binary dump of a document database: BSON documents one after another.

A dump has no marks between documents; each begins with its length and its ``_id``.  Spark's
text source cuts the file, whatever its size, at every ``_id``, and several tasks read it.
Where a document begins follows from the lengths: it must end where another begins, or
with the file.  The lengths of all documents must add up to the file's, so a damaged or
cut-off dump is refused as a whole.
"""

from __future__ import annotations

import datetime as dt
import json
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.ordering import running_sums
from viewlens.workspace import write_fresh

#: The key that every dumped document has first, with its end mark.
KEY = "_id\0"
#: What comes before it: four bytes of length and one for the type of the id.
HEAD = 5
EPOCH = dt.datetime(1970, 1, 1)


class DamagedDump(ValueError):
    """The file is no dump, or not all of one."""


# ---------------------------------------------------------------- one document

def _text(data: bytes, at: int) -> tuple[str, int]:
    size = struct.unpack_from("<i", data, at)[0]
    return data[at + 4 : at + 3 + size].decode(), at + 4 + size


def _value(kind: int, data: bytes, at: int) -> tuple[object, int]:
    """A value of the given type, and where the next element begins."""
    match kind:
        case 0x01:
            return struct.unpack_from("<d", data, at)[0], at + 8
        case 0x02 | 0x0D | 0x0E:
            return _text(data, at)
        case 0x03 | 0x04:
            found, end = read_document(data, at)
            return (list(found.values()) if kind == 0x04 else found), end
        case 0x05:
            size = struct.unpack_from("<i", data, at)[0]
            return data[at + 5 : at + 5 + size].hex(), at + 5 + size
        case 0x07:
            return data[at : at + 12].hex(), at + 12
        case 0x08:
            return data[at] == 1, at + 1
        case 0x09:
            moment = EPOCH + dt.timedelta(milliseconds=struct.unpack_from("<q", data, at)[0])
            return moment.isoformat(timespec="milliseconds") + "Z", at + 8
        case 0x06 | 0x0A:
            return None, at
        case 0x10:
            return struct.unpack_from("<i", data, at)[0], at + 4
        case 0x11 | 0x12:
            return struct.unpack_from("<q", data, at)[0], at + 8
    raise DamagedDump(f"value of type 0x{kind:02x}, which is not known here")


def read_document(data: bytes, at: int = 0) -> tuple[dict, int]:
    """A document as plain values, and where it ends: ids and bytes as hex text, times as ISO text in UTC."""
    end = at + struct.unpack_from("<i", data, at)[0]
    at += 4
    found = {}
    while data[at]:
        close = data.index(0, at + 1)
        found[data[at + 1 : close].decode()], at = _value(data[at], data, close + 1)
    if at + 1 != end:
        raise DamagedDump("a document does not end where its length says")
    return found, end


# ---------------------------------------------------------------- the file

def _beginnings(marks: DataFrame) -> DataFrame:
    """``block`` and ``place`` of the pieces that end with a document's head; refuses files that documents don't fill."""
    size = marks.agg(F.sum(F.col("size") + len(KEY))).first()[0] - len(KEY)
    heads = marks.where(F.col("length") > 0).withColumn("begin", F.col("end") - len(KEY) - HEAD)
    ends = heads.select(F.col("begin").alias("next")).unionByName(marks.sparkSession.range(1).select(F.lit(size).alias("next")))
    found = heads.join(ends, F.col("begin") + F.col("length") == F.col("next"), "left_semi").select("block", "place", "length")
    filled = found.agg(F.sum("length")).first()[0] or 0
    if filled != size:
        raise DamagedDump(f"documents account for {filled} of {size} bytes: the dump is damaged or cut off")
    return found.select("block", "place", F.lit(1).alias("begins"))


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a dump file as JSON text: ``number`` (their order, from 1) and ``document``."""
    pieces = write_fresh(spark, spark.read.text(path, lineSep=KEY).select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("value")), "dump", "pieces")
    if pieces.isEmpty():
        return spark.createDataFrame([], "number bigint, document string")
    head = F.hex(F.substring("value", -HEAD, 4))
    length = F.conv(F.concat(*[F.substring(head, at, 2) for at in (7, 5, 3, 1)]), 16, 10).cast("bigint")
    size = F.length("value").cast("bigint")
    marks = pieces.select("block", "place", size.alias("size"), F.when(size >= HEAD, length).otherwise(0).alias("length"), F.lit(path).alias("file"))
    marks = write_fresh(spark, running_sums(marks, "file", {"end": F.col("size") + len(KEY)}, F.col("block")), "dump", "marks")
    marks = marks.join(_beginnings(marks), ["block", "place"], "left").withColumn("begins", F.coalesce("begins", F.lit(0)))
    numbered = running_sums(marks, "file", {"number": F.col("begins")}, F.col("block")).select("block", "place", "begins", "number")

    # A piece with a head belongs to two documents: up to the head, and from there.
    begins = F.col("begins") == 1
    body = F.when(begins, F.expr(f"substring(value, 1, length(value) - {HEAD})")).otherwise(F.col("value"))
    part = lambda number, value: F.struct(number.alias("number"), value.alias("value"))
    parts = F.array(part(F.col("number") - F.col("begins"), body), F.when(begins, part(F.col("number"), F.substring("value", -HEAD, HEAD))))
    parts = pieces.join(numbered, ["block", "place"]).select("block", "place", F.explode(parts).alias("part")).where("part.number > 0")
    whole = parts.groupBy("part.number").agg(F.sort_array(F.collect_list(F.struct("block", "place", "part.value"))).alias("parts"))
    return whole.select("number", F.col("parts.value").alias("parts")).mapInArrow(_documents, "number bigint, document string")


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [json.dumps(read_document(KEY.encode().join(parts))[0]) for parts in batch.column("parts").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("number"), pa.array(texts, pa.string())], ["number", "document"])
