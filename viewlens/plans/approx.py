"""Cheap approximate statistics for very large channels and label vocabularies.

These use mergeable sketches (HyperLogLog for distinct counts, Greenwald-Khanna
summaries for quantiles): each map task builds a small sketch, and the sketches are
merged after the shuffle.  A distinct-count sketch starts as a short list and grows to
a fixed size, so the long tail of small channels costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.counts import parse_count
from viewlens.functions.labels import normalized_labels
from viewlens.operators.latest import current_documents
from viewlens.sources.tables import read_video_docs


def approx_distinct_videos_per_channel(
    spark: SparkSession, tables_dir: str, log2_buckets: int = 14
) -> DataFrame:
    """Per channel, an estimate of its distinct videos and the exact number of its documents."""
    docs = read_video_docs(spark, tables_dir).where(F.col("id").isNotNull())
    return docs.groupBy(F.col("snippet.channelId").alias("channel_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", log2_buckets)).alias("approx_videos"),
        F.count("*").alias("n_documents"),
    )


def approx_view_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per channel, approximate median and 90th percentile of current view counts.

    Returned values are always view counts that occur in the channel; their
    rank is within ``1 / accuracy`` of the channel's video count of the exact
    rank.
    """
    cur = current_documents(
        read_video_docs(spark, tables_dir),
        F.col("snippet.channelId").alias("channel_id"),
        parse_count(F.col("statistics.viewCount")).alias("views"),
    ).where(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return cur.groupBy("channel_id").agg(F.count("*").alias("n_videos"), q.alias("q")).select(
        "channel_id", "n_videos", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_top_labels(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """About the k most frequent thumbnail labels over every stored document.

    Label counts are aggregated per map task before the shuffle, so the shuffle
    carries at most one row per label and task; the vocabulary of an image
    annotator is small, which makes the counts exact at the cost of a sketch.
    """
    labels = read_video_docs(spark, tables_dir).select(
        F.explode(normalized_labels(F.col("analysis.labels"))).alias("label")
    )
    counts = labels.groupBy("label").agg(F.count("*").alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), F.asc("label")).limit(k)
