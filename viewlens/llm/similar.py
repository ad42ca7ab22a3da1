"""Near-duplicate documents: a size-aware join of word-shingle sets by Jaccard similarity.

A document is the set of its different runs of five words.  Two sets of sizes n and m
link when 100 * |A and B| >= 75 * |A or B|, that is when they share at least
``least_shared(n, m)`` shingles.

* **Small sets** are joined on whole subsets: every subset of the size that a pair has
  to share becomes a key, so meeting on a key already proves the link.
* **Large sets** are joined through inverted lists.  All sets order their shingles
  alike, and two sets that link must meet among the first few of them, so only those
  are listed.  Heavy shingles, which many documents carry, come last in the order and
  are hardly ever listed.

The boundary between the two lies where writing all subsets costs as much as scanning
the lists they replace (``small_limit``).

Exact copies have one set and are joined as one.  The lists are first used to compare
every set with the most central set of its lists, the one that shares most of its keys;
that ties groups of near copies together without making their pairs.  What remains are sets that share list entries but are not
yet in one component.  Those that meet too few sets of any fitting size, or have too many
shingles that no other component has, are dropped before any pair is listed.  The others get new, shorter lists, rarest shingles first,
and those that still meet are compared in full.  So no link between components is missed,
and no group of copies is ever expanded into all its pairs.

A document without text or words has an empty set, and links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm import text as tx
from viewlens.llm.filters import bit_table, may_contain
from viewlens.operators.components import component_labels
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path

SHINGLE = 5
#: Scanning one more list costs about as much as writing this many more keys.
SCAN_COST = 8
#: Shingles in this many different sets of one task's input may be heavy; this many of them are ordered last.
HEAVY_IN_TASK = 4
HEAVY_SHINGLES = 1 << 16
#: Sets whose sizes differ by less than this factor are counted as one class.
SIZE_STEP = 1.03


def least_shared(n, m):
    """Shingles that sets of these sizes must share: the least i with 100 i >= 75 (n + m - i)."""
    return (3 * (n + m) + 6) // 7


def least_size(n):
    """The smallest set that can link with one of size ``n``."""
    return (3 * n + 3) // 4


def list_length(n):
    """How many of its first shingles a set is listed under."""
    return n - least_size(n) + 1


def subset_sizes(n: int, limit: int) -> list[tuple[int, int]]:
    """For each size up to ``limit`` that can link with ``n``: that size and the shingles to share."""
    return [(m, least_shared(n, m)) for m in range(least_size(n), min(limit, 4 * n // 3) + 1)]


def small_limit() -> int:
    """The largest size up to which subset keys cost less than the lists they replace."""
    n = 1
    while sum(comb(n + 1, s) for _, s in subset_sizes(n + 1, 4 * (n + 1) // 3)) <= SCAN_COST * list_length(n + 1):
        n += 1
    return n


SMALL = small_limit()


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted different shingle hashes of each text; a text of fewer words is one shingle."""
    words = tx.find_words(data, offsets, ~tx.SPACE_BYTES)
    hashes = tx.span_hashes(data, words.starts, words.ends, fold_case=True)
    grams = tx.gram_hashes(hashes, SHINGLE)
    sets = []
    for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if last - first >= SHINGLE:
            own = np.sort(grams[first : last - SHINGLE + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(tx.gram_hashes(hashes[first:last], last - first) if last > first else hashes[:0])
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    return tx.mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)


def _measure(heavy_in_task: int):
    """Writes a row for each document, and one for each shingle that many of the task's sets carry."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, met = set(), []
        for part in tx.slices(batches):
            sets = shingle_sets(part.data, part.offsets)
            ids = set_ids(sets)
            for own, i in zip(sets, ids.tolist()):
                if i not in seen:
                    seen.add(i)
                    met.append(own)
            size = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([part.rows.column("doc_id"), size, pa.array(ids)], ["doc_id", "n", "id"])
        if met:
            met = np.sort(np.concatenate(met))
            first = np.flatnonzero(np.concatenate(([True], met[1:] != met[:-1]))) if len(met) else met
            count = np.diff(np.append(first, len(met)))
            heavy = count >= heavy_in_task
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(heavy.sum(), pa.int64()), pa.array(-count[heavy]), pa.array(met[first[heavy]].view(np.int64))],
                ["doc_id", "n", "id"],
            )

    return measure


def _keys(heavy: np.ndarray):
    """Writes the keys that each set is joined on; ``heavy`` lists shingles to order last, the heaviest at its end."""
    by_hash = np.argsort(heavy)
    sorted_heavy = heavy[by_hash]

    def order(own: np.ndarray) -> np.ndarray:
        rank = own >> np.uint64(1)
        if len(heavy):
            at = np.minimum(np.searchsorted(sorted_heavy, own), len(heavy) - 1)
            hit = sorted_heavy[at] == own
            rank[hit] = (1 << 63) + by_hash[at[hit]].astype(np.uint64)
        return own[np.argsort(rank)]

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            sets = shingle_sets(part.data, part.offsets)
            found = []
            for own in sets:
                n = len(own)
                out = [own[:0]]
                if n and 4 * n // 3 > SMALL:
                    out.append(order(own)[: list_length(n)])
                if n <= SMALL:
                    for m, shared in subset_sizes(n, SMALL) if n else ():
                        pair = np.uint64(min(n, m) << 8 | max(n, m))
                        out.append(tx.mix(np.array([np.array(c).sum(dtype=np.uint64) for c in combinations(own, shared)], np.uint64) + pair))
                found.append(np.concatenate(out))
            ids = np.repeat(set_ids(sets), [len(f) for f in found])
            key = np.concatenate(found).view(np.int64).astype(np.int32) if found else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids)], ["key", "id"])

    return keys


def _fetch(bits: bytes):
    """Writes the shingles of the sets whose bit is set."""

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.slices(batches):
            sets = shingle_sets(part.data, part.offsets)
            ids = set_ids(sets)
            wanted = np.flatnonzero(may_contain(bits, ids))
            flat = np.concatenate([sets[i] for i in wanted] or [np.zeros(0, np.uint64)]).view(np.int64)
            bounds = np.concatenate(([0], np.cumsum([len(sets[i]) for i in wanted]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[wanted]), pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))], ["id", "shingles"]
            )

    return fetch


def _wanted_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the sets in ``ids``, and of some others.

    The sets are read from the texts again; a bit table of fixed size keeps back most
    that no pair asks for.
    """
    bits = bit_table(ids, "id")
    return texts.mapInArrow(_fetch(bits), "id bigint, shingles array<bigint>").groupBy("id").agg(F.first("shingles").alias("shingles"))


def _compare(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets, found in ``sets``, are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * shared >= 75 * (F.size("left") + F.size("right") - shared)
    ).select("a", "b")


def _between_labels(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that occur under more than one label."""
    return rows.groupBy(column).agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select(column)


def _unsure(placed: DataFrame) -> DataFrame:
    """``id`` and ``label`` of the sets that may share enough keys with some set of another label.

    ``placed`` has a row for each key of a set.  For each set and each class of similar sizes
    this counts the keys that it shares with other labels.  No pair is made: a key has at most
    ``1 + log(16 / 9) / log(SIZE_STEP)`` classes that fit a set.
    """
    size_class = F.floor(F.log("n") / np.log(SIZE_STEP))
    classes = placed.groupBy("key", size_class.alias("class")).agg(
        F.min("label").alias("first"), F.max("label").alias("last"), F.min("n").alias("low"), F.max("n").alias("high")
    )
    met = (
        placed.join(classes, "key")
        .where("(first <> label OR last <> label) AND 4 * high >= 3 * n AND 4 * n >= 3 * low")
        .groupBy("id", "label", "n", "class")
        .agg(F.count("*").alias("met"), F.min("low").alias("low"), F.max("high").alias("high"))
    )
    enough = F.col("met") + 2 >= F.least(_least_met(F.col("n"), F.col("low")), _least_met(F.col("n"), F.col("high")))
    return met.where((F.least("n", "low") <= SMALL) | enough).select("id", "label").distinct()


def _hopeful(sets: DataFrame) -> DataFrame:
    """The ``sets`` that can link with one of another label.

    At least three quarters of their shingles must occur under other labels.  This is
    counted for each set, not for each pair, and rules out most copies that were changed too
    much: what was changed in them is found nowhere else.  Shingles are cut to 32 bits here,
    which can only make sets look more alike.
    """
    items = sets.select("id", "label", F.explode(F.transform("shingles", lambda x: F.shiftright(x, 32).cast("int"))).alias("item"))
    known = items.join(_between_labels(items, "item"), "item", "left_semi").groupBy("id").agg(F.count("*").alias("known"))
    return sets.join(known, "id").where("4 * known >= 3 * size(shingles)").drop("known")


def _short_lists(sets: DataFrame) -> DataFrame:
    """The shingles that each set is listed under to meet sets of other labels, the rarest first.

    Only shingles that occur under several labels (``known`` of the ``n`` in a set) can be
    shared.  A pair that shares ``s`` of them meets among the first ``known - s + 1`` of both.
    """
    items = sets.select("id", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("item"))
    often = items.groupBy("item").agg(F.count("*").alias("often"), F.min("label").alias("low"), F.max("label").alias("high"))
    own = Window.partitionBy("id")
    placed = items.join(often.where("low < high"), "item").select(
        "id", "label", "n", "item",
        F.row_number().over(own.orderBy("often", "item")).alias("place"),
        F.count("*").over(own).alias("known"),
    )
    listed = placed.where("4 * (known - place + 1) >= 3 * n")
    return listed.join(_between_labels(listed, "item"), "item", "left_semi")


def _meeting(listed: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of different labels that meet on lists, and on how many (``met``).

    Sets of one label and size are first taken together, so that only groups whose sizes
    and known shingles allow a link are spread into their members.
    """
    groups = listed.groupBy("item", "label", "n").agg(F.max("known").alias("known"))
    one, other = groups.toDF("item", "one", "n", "known"), groups.toDF("item", "other", "m", "known_b")
    alike = "4 * least(n, m) >= 3 * greatest(n, m) AND 7 * least(known, known_b) >= 3 * (n + m)"
    mixed = one.join(other, "item").where(f"one < other AND {alike}").select("item", "one", "n", "other", "m")
    left = listed.selectExpr("item", "label AS one", "n", "id AS a", "known", "place")
    right = listed.selectExpr("item", "label AS other", "n AS m", "id AS b", "known AS known_b", "place AS place_b")
    in_reach = "7 * (least(place, place_b) + least(known - place, known_b - place_b)) >= 3 * (n + m)"
    return (
        mixed.join(left, ["item", "one", "n"])
        .join(right, ["item", "other", "m"])
        .where(f"{alike} AND {in_reach}")
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
    )


def _least_met(n: Column, m: Column) -> Column:
    """On how many keys linked sets of sizes ``n`` and ``m`` meet: what else they share lies behind the keys of one."""
    return F.floor((3 * (n + m) + 6) / 7) - F.floor((3 * F.greatest(n, m) + 3) / 4) + 1


def _may_link(n: Column, m: Column, met: Column) -> Column:
    """Whether sets of sizes ``n`` and ``m`` that meet on ``met`` keys can link.

    Two are allowed for keys that fall together, since keys have only 32 bits.
    """
    return (4 * F.least(n, m) >= 3 * F.greatest(n, m)) & ((F.least(n, m) <= SMALL) | (met + 2 >= _least_met(n, m)))


def link_documents(docs: DataFrame, heavy_in_task: int = HEAVY_IN_TASK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included.
    Reads ``doc_id`` and ``text`` only.
    """
    spark = docs.sparkSession
    folder = fresh_path(spark, "similar")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    measured = stored(texts.mapInArrow(_measure(heavy_in_task), "doc_id bigint, n bigint, id bigint"), "measured")
    rows = measured.where("n >= 0")
    heavy = (
        measured.where("n < 0").groupBy("id").agg(F.sum("n").alias("n")).orderBy("n", "id").limit(HEAVY_SHINGLES).collect()
    )
    heavy = np.array([r.id for r in reversed(heavy)], np.int64).view(np.uint64)

    keys = texts.select("text").mapInArrow(_keys(heavy), "key int, id bigint")
    common = keys.groupBy("key").count().where("count > 1")
    shared = stored(keys.join(common, "key", "left_semi").distinct(), "shared")
    sets = stored(rows.where("n > 0").groupBy("id").agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id")), "distinct")
    sizes = sets.select("id", "n")

    def sized(pairs: DataFrame) -> DataFrame:
        return pairs.join(sizes.toDF("a", "n"), "a").join(sizes.toDF("b", "m"), "b").where(
            _may_link(F.col("n"), F.col("m"), F.col("met"))
        ).select("a", "b")

    # The set most of whose keys are shared is the one that the others were copied from, or is close to it.
    central = shared.groupBy("id").count().join(sizes, "id").select("id", (F.col("count") / F.col("n")).alias("known"))
    hubs = shared.join(central, "id").groupBy("key").agg(F.max(F.struct("known", "id")).alias("hub")).select("key", F.col("hub.id").alias("a"))
    to_hubs = shared.withColumnRenamed("id", "b").join(hubs, "key").where("a <> b").groupBy("a", "b").agg(F.count("*").alias("met"))
    near = stored(sized(to_hubs), "near")
    tied = stored(_compare(_wanted_sets(texts, near.select(F.explode(F.array("a", "b")).alias("id"))), near), "tied")
    label = stored(component_labels(tied.toDF("src", "dst")), "labels")

    placed = shared.join(label.toDF("id", "label"), "id", "left").select("key", "id", F.coalesce("label", "id").alias("label"))
    placed = stored(placed.join(_between_labels(placed, "key"), "key", "left_semi").join(sizes, "id"), "placed")
    unsure = stored(_unsure(placed), "unsure")
    whole = stored(_wanted_sets(texts, unsure).join(unsure, "id"), "whole")
    hopeful = stored(_hopeful(whole), "hopeful")
    listed = stored(_short_lists(hopeful), "listed")
    late = stored(_compare(hopeful, stored(sized(_meeting(listed)), "open")), "late")

    if not late.isEmpty():
        label = component_labels(label.toDF("src", "dst").unionByName(late.toDF("src", "dst")))
    grouped = sets.join(label.toDF("id", "label"), "id", "left").select("id", "doc_id", F.coalesce("label", "id").alias("label"))
    first = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    least = grouped.join(first, "label").select("id", "component_id")
    return rows.join(least, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_documents(read_table(spark, tables_dir, "documents"))
