"""Connected components by alternating large-star and small-star steps.

Each step replaces a node's links by links to its smallest neighbour: first for the
neighbours above the node, then for those below.  Chains fold up as they go, so the
number of rounds grows with the logarithm of a component's size, not with its
diameter, and it is not capped: rounds go on until all components are stars.  Every
step is a grouped minimum (partially aggregated before the shuffle) and a join, so
no node's neighbours ever have to fit into one task.

Each round's links are written to the workspace, which keeps the plan short and
survives lost executors.  The files of a round are removed once the next is written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.workspace import fresh_path, remove_path, write_fresh

log = logging.getLogger(__name__)


def _least(links: DataFrame, node: str, other: str) -> DataFrame:
    """Links with ``least``: the smallest neighbour of ``node``, or the node itself if smaller."""
    least = links.groupBy(node).agg(F.min(other).alias("least")).withColumn("least", F.least("least", node))
    return links.join(least, node)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link down, to a node that has none."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("down"))
    )
    down, up = F.sum("down"), F.sum(1 - F.col("down"))
    return ends.groupBy("node").agg(down.alias("down"), up.alias("up")).where("down > 1 or (down = 1 and up > 0)").isEmpty()


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, its component's smallest node, for every node that an edge touches.

    ``edges`` has columns ``src`` and ``dst`` of one type; direction and repeats do
    not matter, and edges with a null end or equal ends are ignored.
    """
    spark = edges.sparkSession
    folder = fresh_path(spark, "components")

    def stored(links: DataFrame, step: int) -> DataFrame:
        links.where(F.col("high") != F.col("low")).distinct().write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    links = stored(edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
                   .where(F.col("src").isNotNull() & F.col("dst").isNotNull()), 0)
    step = 0
    while not _all_stars(links):
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        large = (
            _least(both, "node", "other")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        small = _least(large, "high", "low").select(
            F.explode(F.array(F.struct(F.col("low").alias("high"), F.col("least").alias("low")), F.struct("high", F.col("least").alias("low")))).alias("e")
        ).select("e.*")
        step += 1
        links = stored(small, step)
        remove_path(spark, f"{folder}/{step - 1}")
    log.info("connected components: %d rounds", step)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("label")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("label")).unionByName(roots)


def connected_components(edges: DataFrame, members: DataFrame) -> DataFrame:
    """The smallest member label in reach of every node.

    ``members`` has ``node`` and ``label``; only some nodes need to be members, so
    that a shared thing can be a node of its own instead of all pairs of its users.
    Returns ``node`` and ``label`` for nodes that have a member in reach.

    Nodes are numbered first: each round passes over all links, and numbers are far
    shorter than the URLs or digests that name nodes.
    """
    spark = edges.sparkSession
    linked = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct()
    names = linked.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    numbers = write_fresh(spark, names.select("node", F.monotonically_increasing_id().alias("number")), "components", "numbers")
    end = lambda name: numbers.select(F.col("node").alias(name), F.col("number").alias(f"{name}_number"))
    numbered = linked.join(end("src"), "src").join(end("dst"), "dst")
    rooted = component_labels(numbered.select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst")))
    rooted = rooted.select(F.col("node").alias("number"), F.col("label").alias("root"))
    known = numbers.join(members, "node", "full").join(rooted, "number", "left")
    # A member without links is a component of its own.
    alone = known.where(F.col("root").isNull() & F.col("node").isNotNull() & F.col("label").isNotNull())
    together = known.where(F.col("root").isNotNull())
    least = together.groupBy("root").agg(F.min("label").alias("label")).where(F.col("label").isNotNull())
    return together.select("node", "root").join(least, "root").select("node", "label").unionByName(
        alone.groupBy("node").agg(F.min("label").alias("label")))
