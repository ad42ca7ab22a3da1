"""Running sums over rows in a given order, spread over all tasks.

A window over a whole group would take the group through one task, however large it is.
Here the rows of a group lie in several parts, such as ranges of a sorted table or
blocks of a file; each part's rows are summed up on their own and the sums of the parts
before are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.workspace import write_fresh

#: ``monotonically_increasing_id`` counts the rows of a part in its lower bits.
ROW_BITS = 33


def sort_in_parts(spark: SparkSession, rows: DataFrame, order: Sequence[str | Column],
                  ties: Sequence[str | Column] = (), keep: Sequence[str | Column] = ("*",)) -> DataFrame:
    """The columns ``keep`` of all rows with their ``place``, which rises in the given order.

    Parts are cut by ``order`` alone, of which a few rows reach the driver, so it should hold
    short values; ``ties`` settles the order within parts.  The result is a written table,
    since the places would change if the parts were cut anew.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order, *ties)
    return write_fresh(spark, dealt.select(*keep, F.monotonically_increasing_id().alias("place")), "sorted")


def running_sums(rows: DataFrame, group: str, sums: dict[str, Column], part: Column | None = None) -> DataFrame:
    """Adds the sum of each column over the rows of the same ``group`` up to each row's ``place``.

    Rows without a group form one together.  ``part`` says which part of its group a row is in;
    parts follow one another by number and ``place`` orders the rows within one.  By default
    parts are those of ``sort_in_parts``.
    """
    part = F.shiftright("place", ROW_BITS) if part is None else part
    rows = rows.withColumns({"part_": part, **{f"{n}_": c for n, c in sums.items()}})
    earlier = Window.partitionBy("group_").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(F.col(group).alias("group_"), F.col("part_").alias("of_part")).agg(
        *[F.sum(f"{n}_").alias(f"{n}_part") for n in sums])
    parts = parts.select("group_", "of_part", *[F.coalesce(F.sum(f"{n}_part").over(earlier), F.lit(0)).alias(f"{n}_before") for n in sums])
    so_far = Window.partitionBy(group, "part_").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    inner = rows.withColumns({f"{n}_": F.coalesce(F.sum(f"{n}_").over(so_far), F.lit(0)) for n in sums})
    joined = inner.join(parts, F.col(group).eqNullSafe(F.col("group_")) & (F.col("part_") == F.col("of_part")))
    kept = [c for c in rows.columns if c != "part_" and c not in {f"{n}_" for n in sums}]
    return joined.select(*kept, *[(F.col(f"{n}_") + F.col(f"{n}_before")).alias(n) for n in sums])
