"""The conversation trie, compared with a dictionary of all openings."""

import hashlib
import random
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest

from viewlens.llm.conversations import SpillingQueue, build_trie, conversation_trie, number_turns, pass_totals


def openings(conversations: dict) -> dict:
    """Rows of the trie by plain loops, from conversations as lists of (role, text)."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        own = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += own
            leaves[node[:d]] += node not in children
    digest = lambda node, convs: hashlib.sha256(",".join(str(c) for c in convs if len(conversations[c]) == len(node)).encode()).hexdigest()
    return {(convs[0], len(node)): (members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node], digest(node, convs))
            for node, convs in members.items()}


def invented(seed: int) -> list:
    """Made-up turns: common openings, long conversations, nulls, repeated rows, and ids that are missing."""
    rng = random.Random(seed)
    words = ["hi", "é", "", None, "no"]
    rows = []
    for c in rng.sample(range(120), 80):
        n = 150 if c % 40 == 1 else rng.randrange(1, 12)
        rows += [(c, rng.choice([t, t, t, None]) if t == 1 else t, rng.choice(["user", None]) if t == 3 else "user",
                  "Hello" if t < 4 and rng.random() < 0.8 else rng.choice(words), 1) for t in range(n)]
    return [*rows, *rows[:40], (None, 0, "user", "nobody's", 1)]


def in_order(rows: list) -> dict:
    found = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            found[c].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in found.items()}


SCHEMA = "conv_id long, turn long, role string, text string, node int"


def as_dict(frame) -> dict:
    rows = frame.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("seed", [3, 4])
def test_trie_of_shared_heads(spark, tmp_path, seed):
    rows = invented(seed)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/conversations.parquet")
    original = in_order(rows)
    rebuilt = {}
    for c, turns in original.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = original.get(c - c % 5, [])[:h] + turns[h:]
    assert [] in rebuilt.values()
    assert as_dict(conversation_trie(spark, str(tmp_path))) == openings(rebuilt)


def test_copies_in_one_large_group(spark):
    rows = [(c, t, "user", f"turn {t}", 0) for c in range(300) for t in range(3)] + [(999, 0, "user", "turn 0", 0)]
    turns = number_turns(spark, spark.createDataFrame(rows, SCHEMA))
    assert as_dict(build_trie(spark, turns, turns.select("conv_id").distinct())) == openings(in_order(rows))


def test_no_conversations(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    assert conversation_trie(spark, str(tmp_path)).collect() == []


def test_queue_spills_and_loses_nothing():
    rng = random.Random(1)
    queue, items = SpillingQueue(limit=7), [(rng.randrange(20), i) for i in range(500)]
    for item in items:
        queue.push(item)
    assert [i for key in range(20) for i in sorted(queue.take((key,)))] == sorted(items)


def test_totals_with_a_small_queue():
    # A root with 50 children, each with two of its own, all in one shard.
    name = lambda *path: bytes(path)
    rows = [(2, name(0, i, j), name(0, i)) for i in range(50) for j in range(2)] + [(1, name(0, i), name(0)) for i in range(50)] + [(0, name(0), None)]
    rows.sort(key=lambda r: (-r[0], r[1]))
    columns = {"shard": [b""] * len(rows), "depth": [r[0] for r in rows], "node": [r[1] for r in rows], "parent": [r[2] for r in rows],
               "n_children": [0] * len(rows), "n_leaves": [0] * len(rows), "saved": [1] * len(rows)}
    out = pa.Table.from_batches(pass_totals(pa.table(columns).to_batches(max_chunksize=9), limit=5)).to_pylist()
    assert (out[-1]["n_children"], out[-1]["n_leaves"], out[-1]["saved"]) == (50, 100, 151)
