"""Choosing the newest row per key.

``latest_per_key`` keeps, for each key, the row with the greatest ordering
tuple.  It is an aggregation of ``max(struct(order..., payload...))`` rather
than a window over the key: Spark computes partial maxima before the shuffle,
so a key that holds a large share of all rows is reduced to one row per map
task instead of being sorted in one task.  In a struct comparison a NULL field
is the smallest value, so rows with a NULL ordering value lose.
"""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = Union[str, Column]

_PACKED = "__latest"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    payload: Sequence[ColumnLike] = (),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key holding the ``order`` and ``payload`` fields of its greatest row."""
    packed = F.struct(*order, *payload)
    grouped = df.groupBy(*keys).agg(F.max(packed).alias(_PACKED), *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in keys and c != _PACKED]
    return grouped.select(*keys, f"{_PACKED}.*", *extra_names)


def current_documents(docs: DataFrame, *payload: ColumnLike, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """The current document of each video.

    A video's current document is its row with the latest ``fetched_at``, then
    the latest ``loaded_at``, then the greatest ``_id``.  Rows without a video
    id are ignored.  The result has ``id``, ``fetched_at``, ``loaded_at``,
    ``_id`` and the requested payload columns.
    """
    return latest_per_key(
        docs.where(F.col("id").isNotNull()),
        keys=["id"],
        order=["fetched_at", "loaded_at", "_id"],
        payload=payload,
        extra_aggs=extra_aggs,
    )
