"""Deterministic hash buckets used for splits, folds and samples.

A bucket is the first eight hex digits of ``md5(prefix + key)`` (UTF-8 text,
lower-case hex) read as an unsigned integer, modulo a number of buckets.  It
depends only on the key, so it does not change with partitioning, and all
documents of one video land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, prefix: str, buckets: int) -> Column:
    """``int(md5(prefix + key)[:8], 16) % buckets`` as INT."""
    head = F.substring(F.md5(F.concat(F.lit(prefix), key)), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def split_key(video_id: Column, doc_id: Column) -> Column:
    """The video id, or the document id for documents without one."""
    return F.coalesce(video_id, doc_id)


def test_bucket(key: Column, seed: int = 42) -> Column:
    """Bucket 0-99 of the train/test split; buckets 80 and up are test rows."""
    return md5_bucket(key, f"{seed}:", 100)


def is_test_row(key: Column, seed: int = 42, test_percent: int = 20) -> Column:
    return test_bucket(key, seed) >= F.lit(100 - test_percent)


def fold_of(key: Column, folds: int = 3, seed: int = 42) -> Column:
    """Cross-validation fold 0..folds-1, salted apart from the split."""
    return md5_bucket(key, f"fold:{seed}:", folds)
