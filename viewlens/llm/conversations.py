"""A trie of conversations: which openings they share, and what sharing them saves.

A node of depth d stands for the first d turns of one or more conversations.  Nodes are
told apart by 128 bits of running sums of turn hashes, so texts are read once and
conversations of any length are numbered over all tasks.

Totals of whole subtrees are passed up by time-forward processing.  Nodes lie in reverse
level order; each one takes the totals that its children left for it in a priority queue
and leaves its own for its parent.  Nodes that many conversations pass are few; cutting
them off the trie leaves subtrees, each in one shard, and shards are processed side by
side.  The totals of the shards' roots then go through the nodes that were cut off.

Turns are taken in the order of ``turn``, null first, then of role and text; a null role or
text is empty.  Repeated rows are turns like any other.  Rows without a ``conv_id`` are
left out.  Without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.ordering import running_sums, sort_in_parts
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path

#: Messages that a priority queue holds in memory before it writes them out.
QUEUE_ITEMS = 200_000
#: Conversations in a row of ids that share an opening, and the largest number of its turns.
FAMILY, LONGEST_HEAD = 5, 8


# ---------------------------------------------------------------- turns

def number_turns(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (1 for the first turn), the text's ``size`` in bytes and two hashes of the turn."""
    filled = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    hashes = [F.xxhash64(F.lit(i), "role", "text").alias(f"hash_{i}") for i in range(2)]
    ordered = sort_in_parts(spark, filled, ["conv_id", "turn", "role", F.substring("text", 1, 20)], ["text"],
                            ["conv_id", F.octet_length("text").cast("bigint").alias("size"), *hashes])
    return running_sums(ordered, "conv_id", {"depth": F.lit(1)}).drop("place")


def head_length(conv_id: Column) -> Column:
    """How many turns a conversation takes over from the first of its family."""
    return F.crc32(conv_id.cast("string").cast("binary")) % (LONGEST_HEAD + 1)


def share_heads(turns: DataFrame) -> DataFrame:
    """Numbered turns in which each conversation opens like the first of its family of five.

    Its own turns follow from where the head would end.  Without that first conversation
    there is no head.
    """
    lengths = turns.groupBy("conv_id").agg(F.max("depth").alias("length"))
    first_of = lambda c: c - F.pmod(c, F.lit(FAMILY))
    heads = turns.where((F.pmod("conv_id", F.lit(FAMILY)) == 0) & (F.col("depth") <= LONGEST_HEAD))
    members = F.explode(F.transform(F.sequence(F.lit(0), F.lit(FAMILY - 1)), lambda i: F.col("conv_id") + i))
    heads = heads.withColumn("conv_id", members).where(F.col("depth") <= head_length(F.col("conv_id")))
    heads = heads.join(lengths.select("conv_id"), "conv_id", "left_semi")
    taken = head_length(F.col("conv_id"))
    own = turns.where(F.col("depth") > taken).withColumn("first", first_of(F.col("conv_id")))
    own = own.join(lengths.select(F.col("conv_id").alias("first"), "length"), "first", "left")
    depth = F.col("depth") - taken + F.least(taken, F.coalesce("length", F.lit(0)))
    return heads.unionByName(own.withColumn("depth", depth).select(*heads.columns))


# ---------------------------------------------------------------- nodes

def trie_steps(spark: SparkSession, turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every node that every conversation passes, the root included: ``conv_id``, ``depth``, ``node``, ``parent``, ``size``."""
    halves = lambda h: [F.shiftrightunsigned(h, 32), h.bitwiseAND(0xFFFFFFFF)]
    own = {f"own_{i}": h for i, h in enumerate(
        [*halves(F.xxhash64("depth", "hash_0")), *halves(F.xxhash64("depth", "hash_1"))])}
    ordered = sort_in_parts(spark, turns, ["conv_id", "depth"]).withColumns(own)
    summed = running_sums(ordered, "conv_id", {f"sum_{i}": F.col(f"own_{i}") for i in range(4)})
    name = lambda depth, sums: F.unhex(F.md5(F.concat_ws(",", depth.cast("string"), *[s.cast("string") for s in sums])))
    steps = summed.select(
        "conv_id", "depth", name(F.col("depth"), [F.col(f"sum_{i}") for i in range(4)]).alias("node"),
        name(F.col("depth") - 1, [F.col(f"sum_{i}") - F.col(f"own_{i}") for i in range(4)]).alias("parent"), "size")
    root = ids.select("conv_id", F.lit(0).cast("bigint").alias("depth"), name(F.lit(0), [F.lit(0)] * 4).alias("node"),
                      F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("size"))
    return steps.unionByName(root)


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(spark, "trie", name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- totals of subtrees

class SpillingQueue:
    """A priority queue that keeps ``limit`` items in memory and the others in sorted files of the task."""

    def __init__(self, limit: int = QUEUE_ITEMS):
        self._limit = limit
        self._items: list = []
        self._runs: list = []  # (next item, number, file) of every file with items left
        self._numbers = itertools.count()

    def push(self, item: tuple) -> None:
        heapq.heappush(self._items, item)
        if len(self._items) > self._limit:
            file = tempfile.TemporaryFile()
            for each in sorted(self._items):
                pickle.dump(each, file)
            file.seek(0)
            self._items = []
            self._advance(file)

    def _advance(self, file) -> None:
        try:
            heapq.heappush(self._runs, (pickle.load(file), next(self._numbers), file))
        except EOFError:
            file.close()

    def take(self, key: tuple) -> Iterator[tuple]:
        """Removes and yields the items that begin with ``key``, which none may precede."""
        while True:
            if self._items and self._items[0][: len(key)] == key:
                yield heapq.heappop(self._items)
            elif self._runs and self._runs[0][0][: len(key)] == key:
                item, _, file = heapq.heappop(self._runs)
                self._advance(file)
                yield item
            else:
                return


TOTALS = "node binary, parent binary, shard binary, n_children bigint, n_leaves bigint, saved bigint"


def pass_totals(batches: Iterable[pa.RecordBatch], limit: int = QUEUE_ITEMS) -> Iterator[pa.RecordBatch]:
    """Totals of the subtree of every node, for nodes sorted by shard, falling ``depth`` and ``node``.

    The columns ``n_children``, ``n_leaves`` and ``saved`` hold what each node has of itself
    and from subtrees elsewhere.
    """
    names = ["shard", "depth", "node", "parent", "n_children", "n_leaves", "saved"]
    queue = SpillingQueue(limit)
    for batch in batches:
        rows = []
        for shard, depth, node, parent, children, leaves, saved in zip(*[batch.column(n).to_pylist() for n in names]):
            for *_, their_leaves, their_saved in queue.take((shard, -depth, node)):
                children += 1
                leaves += their_leaves
                saved += their_saved
            leaves = leaves or 1
            rows.append((node, parent, shard, children, leaves, saved))
            if node != shard and parent is not None:
                queue.push((shard, 1 - depth, parent, leaves, saved))
        kinds = [pa.binary()] * 3 + [pa.int64()] * 3
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["node", "parent", "shard", "n_children", "n_leaves", "saved"])


def subtree_totals(spark: SparkSession, steps: DataFrame, nodes: DataFrame, members: int) -> DataFrame:
    """``node``, ``n_children``, ``n_leaves`` and ``saved`` of every node.

    A shard is a largest subtree that at most ``members`` conversations enter.  The other
    nodes are few, since conversations pass each of them more than ``members`` times.
    """
    upper = (F.col("n_convs") > members) | (F.col("depth") == 0)
    own = [F.lit(0).cast("bigint").alias("n_children"), F.lit(0).cast("bigint").alias("n_leaves"),
           ((F.col("n_convs") - 1) * F.col("size")).alias("saved")]
    shards = steps.join(nodes.where(upper).select("node"), "node", "left_anti").groupBy("conv_id").agg(
        F.min(F.struct("depth", "node")).alias("first")).select("conv_id", F.col("first.node").alias("shard"))
    inner = nodes.where(~upper).join(shards, "conv_id").select("shard", "depth", "node", "parent", *own)
    inner = inner.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
    inner = _written(spark, inner.mapInArrow(pass_totals, TOTALS), "shards")

    roots = inner.where("node = shard").groupBy("parent").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("below"))
    top = nodes.where(upper).join(roots.withColumnRenamed("parent", "node"), "node", "left")
    top = top.select(F.lit(b"").alias("shard"), "depth", "node", "parent",
                     *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_children", "n_leaves")],
                     ((F.col("n_convs") - 1) * F.col("size") + F.coalesce("below", F.lit(0))).alias("saved"))
    top = top.repartition(1).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(pass_totals, TOTALS)
    return inner.unionByName(top).drop("parent", "shard")


# ---------------------------------------------------------------- results

def digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversation ids, joined by commas, for rows sorted by node and id.

    Ids are hashed as they come, so a node may have any number of them.
    """
    names = ["node", "ends_sha256"]
    current, digest = None, None
    for batch in batches:
        done = []
        rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist())
        for node, group in itertools.groupby(rows, key=lambda r: r[0]):
            text = ",".join(str(conv_id) for _, conv_id in group)
            if node == current:
                digest.update(b"," + text.encode())
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], k) for i, k in enumerate((pa.binary(), pa.string()))], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], names)


def build_trie(spark: SparkSession, turns: DataFrame, ids: DataFrame) -> DataFrame:
    """A row per node of the trie of numbered turns (see ``number_turns``).

    ``ids`` has each ``conv_id`` once, also of conversations without turns.  A node is named
    by its smallest ``conv_id`` and its ``depth``.  ``n_convs`` conversations pass it and
    ``ends_sha256`` is the digest of those that end there.  ``n_leaves`` and ``saved_tokens`` are
    totals of its subtree: ends of branches, and text bytes that sharing turns saves.
    """
    steps = _written(spark, trie_steps(spark, turns, ids), "steps")
    nodes = _written(spark, steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.max("size").alias("size"), F.count("*").alias("n_convs")), "nodes")
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    totals = subtree_totals(spark, steps, nodes, -(-ids.count() // shards))

    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.node")
    ends = last.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest_ids, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each opening like the first of its family."""
    turns = _written(spark, number_turns(spark, read_table(spark, tables_dir, "conversations")), "turns")
    return build_trie(spark, share_heads(turns), turns.select("conv_id").distinct())
