"""How fast videos gained views while their thumbnail stayed or changed: evidence for A/B tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.functions.counts import parse_count
from viewlens.plans.sql_parts import count_sql
from viewlens.sources.tables import read_table, read_video_docs
from viewlens.workspace import fresh_path

DAY_MICROS = 86_400_000_000


def view_snapshots(docs: DataFrame) -> DataFrame:
    """``video_id``, ``at`` and ``views`` of every snapshot with a readable count; of copies the one with the smallest ``_id``."""
    views = parse_count(F.col("statistics.viewCount"))
    rows = docs.where(F.col("id").isNotNull() & F.col("fetched_at").isNotNull()).select(
        F.col("id").alias("video_id"), F.col("fetched_at").alias("at"), "_id", views.alias("views")).where("views IS NOT NULL")
    return rows.groupBy("video_id", "at").agg(F.min_by("views", "_id").alias("views"))


def gains_between_snapshots(snapshots: DataFrame, uses: DataFrame) -> DataFrame:
    """One row per two successive snapshots of a video, with its thumbnails and their changes in between.

    Snapshots and sightings of thumbnails are put in one order of time per video, so
    both are sorted once and never joined.  A sighting at the moment of a snapshot comes before it.
    """
    sightings = uses.where("video_id IS NOT NULL AND url IS NOT NULL").select(
        "video_id", F.col("seen_at").alias("at"), F.lit(0).alias("kind"), "use_id", "url")
    events = sightings.unionByName(snapshots.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    order = Window.partitionBy("video_id").orderBy("at", "kind", "use_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    known = F.last("url", ignorenulls=True)
    changed = F.coalesce(F.col("url") != known.over(earlier), F.lit(False))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("changed", changed.cast("int")).withColumns(
        {"shown": known.over(so_far), "changes": F.sum("changed").over(so_far)}).where("kind = 1")
    before = lambda column: F.lag(column).over(order)
    gains = events.select(
        "video_id", before("at").alias("from_at"), F.col("at").alias("to_at"), before("shown").alias("url_from"),
        F.col("shown").alias("url_to"), (F.col("changes") - before("changes")).alias("n_changes"),
        (F.col("views") - before("views")).alias("gained")).where("from_at IS NOT NULL")
    days = (F.unix_micros("to_at") - F.unix_micros("from_at")) / DAY_MICROS
    return gains.select("video_id", "from_at", "to_at", "url_from", "url_to", "n_changes", (F.col("gained") / days).alias("views_per_day"))


def change_summary(gains: DataFrame) -> DataFrame:
    """Views per day with and without a change of the thumbnail: intervals, videos, mean and median."""
    return gains.groupBy((F.col("n_changes") > 0).alias("changed")).agg(
        F.count("*").alias("n_intervals"), F.approx_count_distinct("video_id").alias("n_videos"),
        F.avg("views_per_day").alias("mean_views_per_day"), F.percentile_approx("views_per_day", 0.5).alias("median_views_per_day"))


def thumbnail_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write views gained between snapshots, and a summary with and without a new thumbnail; returns the former."""
    target = fresh_path(spark, "thumbnail_changes")
    uses = read_table(spark, tables_dir, "thumbnail_uses")
    gains_between_snapshots(view_snapshots(read_video_docs(spark, tables_dir)), uses).write.parquet(f"{target}/gains")
    gains = spark.read.parquet(f"{target}/gains")
    change_summary(gains).write.parquet(f"{target}/summary")
    return gains


THUMBNAIL_CHANGE_EFFECT_SQL = f"""
WITH s AS (
  SELECT id AS video_id, fetched_at AS taken, {count_sql('statistics.viewCount')} AS views FROM video_docs
  WHERE id IS NOT NULL AND fetched_at IS NOT NULL AND {count_sql('statistics.viewCount')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY _id) = 1),
p AS (SELECT video_id, lag(taken) OVER w AS from_at, taken AS to_at, views - lag(views) OVER w AS gained
      FROM s WINDOW w AS (PARTITION BY video_id ORDER BY taken)),
u AS (SELECT video_id, seen_at, use_id, url,
             coalesce(url <> lag(url) OVER (PARTITION BY video_id ORDER BY seen_at, use_id), false) AS changed
      FROM thumbnail_uses WHERE video_id IS NOT NULL AND url IS NOT NULL),
latest AS (SELECT video_id, seen_at, url FROM u
           QUALIFY row_number() OVER (PARTITION BY video_id, seen_at ORDER BY use_id DESC) = 1),
c AS (SELECT p.video_id, p.to_at, count(*) AS n FROM p JOIN u ON u.video_id = p.video_id AND u.changed
      AND u.seen_at > p.from_at AND u.seen_at <= p.to_at GROUP BY 1, 2)
SELECT p.video_id, p.from_at, p.to_at, a.url AS url_from, b.url AS url_to, coalesce(c.n, 0) AS n_changes,
       p.gained / ((epoch_us(p.to_at) - epoch_us(p.from_at)) / 86400000000.0) AS views_per_day
FROM p ASOF LEFT JOIN latest a ON a.video_id = p.video_id AND a.seen_at <= p.from_at
       ASOF LEFT JOIN latest b ON b.video_id = p.video_id AND b.seen_at <= p.to_at
       LEFT JOIN c ON c.video_id = p.video_id AND c.to_at = p.to_at
WHERE p.from_at IS NOT NULL
"""
