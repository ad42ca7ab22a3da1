"""Reports over the current document of each video.

A video has one document per statistics snapshot.  These reports look at its
current one (see ``viewlens.operators.latest.current_documents``) and relate
what its thumbnail shows to its views.  Each report is one aggregation over
the collection plus, where it groups by something other than the video, one
more aggregation; per-group top-k lists use ``row_number() <= k`` windows,
which Spark plans with a partial group limit before the shuffle, so even a
channel holding a large share of all videos sends only k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.functions.counts import parse_count
from viewlens.functions.hashing import md5_bucket
from viewlens.functions.labels import distinct_normalized_labels, sentiment_score
from viewlens.functions.time import iso_weekday_utc, parse_utc_instant
from viewlens.operators.latest import current_documents
from viewlens.plans.sql_parts import (
    COMMENTS,
    CURRENT_DOCS_SQL,
    LIKES,
    VIEWS,
    norm_label_sql,
    sentiment_sql,
)
from viewlens.sources.tables import read_video_docs

NO_TEXT_MARKER = "No text detected"


def _views() -> Column:
    return parse_count(F.col("statistics.viewCount")).alias("views")


def _likes() -> Column:
    return parse_count(F.col("statistics.likeCount")).alias("likes")


def _current(spark: SparkSession, tables_dir: str, *payload) -> DataFrame:
    return current_documents(read_video_docs(spark, tables_dir), *payload)


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order``."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


# ---------------------------------------------------------------- label reports

def views_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average current views of videos whose thumbnail carries each label."""
    cur = _current(spark, tables_dir, F.col("analysis.labels").alias("labels"), _views())
    per_label = cur.where(F.col("labels").isNotNull()).select(
        F.explode(distinct_normalized_labels(F.col("labels"))).alias("label"), "views"
    )
    return per_label.groupBy("label").agg(
        F.count("*").alias("n_videos"),
        F.avg("views").alias("avg_views"),
        F.count("views").alias("n_with_views"),
    )


VIEWS_BY_LABEL_SQL = f"""
WITH cur AS ({CURRENT_DOCS_SQL}),
lab AS (
  SELECT DISTINCT _id, {norm_label_sql('l')} AS label, {VIEWS} AS views
  FROM (SELECT *, unnest(analysis.labels) AS l FROM cur WHERE analysis.labels IS NOT NULL)
  WHERE l IS NOT NULL
)
SELECT label, count(*) AS n_videos, avg(views) AS avg_views, count(views) AS n_with_views
FROM lab GROUP BY label
"""


def label_pairs(labels: Column) -> Column:
    """Every unordered pair of distinct normalised labels, as (label_a < label_b) structs."""
    return F.flatten(
        F.transform(
            labels,
            lambda a, i: F.transform(
                F.slice(labels, i + 2, F.size(labels)),
                lambda b: F.named_struct(F.lit("label_a"), a, F.lit("label_b"), b),
            ),
        )
    )


def label_pair_counts(spark: SparkSession, tables_dir: str, min_videos: int = 2) -> DataFrame:
    """Pairs of labels found together on current videos' thumbnails, with how many videos."""
    cur = _current(spark, tables_dir, F.col("analysis.labels").alias("labels"))
    labs = cur.where(F.col("labels").isNotNull()).select(
        F.array_sort(distinct_normalized_labels(F.col("labels"))).alias("labs")
    )
    pairs = labs.select(F.explode(label_pairs(F.col("labs"))).alias("p")).select("p.*")
    counted = pairs.groupBy("label_a", "label_b").agg(F.count("*").alias("n_videos"))
    return counted.where(F.col("n_videos") >= min_videos)


LABEL_PAIR_COUNTS_SQL = f"""
WITH cur AS ({CURRENT_DOCS_SQL}),
lab AS (
  SELECT DISTINCT _id, {norm_label_sql('l')} AS label
  FROM (SELECT *, unnest(analysis.labels) AS l FROM cur WHERE analysis.labels IS NOT NULL)
  WHERE l IS NOT NULL
)
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_videos
FROM lab a JOIN lab b ON a._id = b._id AND a.label < b.label
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def channel_label_profile(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per channel, the k labels found on most of its current videos' thumbnails."""
    cur = _current(
        spark, tables_dir,
        F.col("snippet.channelId").alias("channel_id"),
        F.col("analysis.labels").alias("labels"),
    )
    per_label = cur.where(F.col("labels").isNotNull() & F.col("channel_id").isNotNull()).select(
        "channel_id", F.explode(distinct_normalized_labels(F.col("labels"))).alias("label")
    )
    counted = per_label.groupBy("channel_id", "label").agg(F.count("*").alias("n_videos"))
    ranked = top_k_per_group(counted, "channel_id", [F.desc("n_videos"), F.asc("label")], k)
    return ranked.select("channel_id", "rank", "label", "n_videos")


CHANNEL_LABEL_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_DOCS_SQL}),
lab AS (
  SELECT DISTINCT _id, snippet.channelId AS channel_id, {norm_label_sql('l')} AS label
  FROM (SELECT *, unnest(analysis.labels) AS l FROM cur
        WHERE analysis.labels IS NOT NULL AND snippet.channelId IS NOT NULL)
  WHERE l IS NOT NULL
),
cnt AS (SELECT channel_id, label, count(*) AS n_videos FROM lab GROUP BY 1, 2)
SELECT channel_id, CAST(rank AS INTEGER) AS rank, label, n_videos FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY n_videos DESC, label) AS rank FROM cnt
) WHERE rank <= 3
"""


# ---------------------------------------------------------------- sentiment reports

def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current videos at each thumbnail sentiment value."""
    cur = _current(spark, tables_dir, sentiment_score(F.col("analysis.labels")).alias("sentiment_score"))
    return cur.groupBy("sentiment_score").agg(F.count("*").alias("n_videos"))


SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT {sentiment_sql('analysis.labels')} AS sentiment_score, count(*) AS n_videos
FROM ({CURRENT_DOCS_SQL}) GROUP BY 1
"""


def sentiment_group_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of current videos with positive, neutral and negative thumbnail sentiment."""
    cur = _current(spark, tables_dir, sentiment_score(F.col("analysis.labels")).alias("s"), _views())
    group = (
        F.when(F.col("s") > 0, F.lit("positive"))
        .when(F.col("s") < 0, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
    return cur.groupBy(group.alias("group")).agg(
        F.count("*").alias("n_videos"),
        F.count("views").alias("n_with_views"),
        F.avg("views").alias("mean_views"),
        F.stddev_samp("views").alias("stddev_views"),
    )


SENTIMENT_GROUP_COMPARISON_SQL = f"""
WITH s AS (SELECT {sentiment_sql('analysis.labels')} AS s, {VIEWS} AS views FROM ({CURRENT_DOCS_SQL}))
SELECT CASE WHEN s > 0 THEN 'positive' WHEN s < 0 THEN 'negative' ELSE 'neutral' END AS "group",
       count(*) AS n_videos, count(views) AS n_with_views,
       avg(views) AS mean_views, stddev_samp(views) AS stddev_views
FROM s GROUP BY 1
"""


# ---------------------------------------------------------------- channel and category reports

def channel_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: current videos, total views, likes and comments, and engagement ratios."""
    cur = _current(
        spark, tables_dir,
        F.col("snippet.channelId").alias("channel_id"),
        _views(), _likes(),
        parse_count(F.col("statistics.commentCount")).alias("comments"),
    )
    totals = cur.groupBy("channel_id").agg(
        F.count("*").alias("n_videos"),
        F.coalesce(F.sum("views"), F.lit(0.0)).alias("total_views"),
        F.coalesce(F.sum("likes"), F.lit(0.0)).alias("total_likes"),
        F.coalesce(F.sum("comments"), F.lit(0.0)).alias("total_comments"),
    )
    positive = F.col("total_views") > 0
    return totals.select(
        "*",
        F.when(positive, F.col("total_likes") / F.col("total_views")).alias("like_view_ratio"),
        F.when(positive, F.col("total_comments") / F.col("total_views")).alias("comment_view_ratio"),
    )


CHANNEL_ENGAGEMENT_SQL = f"""
WITH t AS (
  SELECT snippet.channelId AS channel_id, count(*) AS n_videos,
         coalesce(sum({VIEWS}), 0.0) AS total_views,
         coalesce(sum({LIKES}), 0.0) AS total_likes,
         coalesce(sum({COMMENTS}), 0.0) AS total_comments
  FROM ({CURRENT_DOCS_SQL}) GROUP BY 1
)
SELECT *, CASE WHEN total_views > 0 THEN total_likes / total_views END AS like_view_ratio,
          CASE WHEN total_views > 0 THEN total_comments / total_views END AS comment_view_ratio
FROM t
"""


def top_videos_per_channel(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most-viewed current videos of each channel."""
    cur = _current(
        spark, tables_dir,
        F.col("snippet.channelId").alias("channel_id"),
        F.col("snippet.title").alias("title"),
        _views(),
    )
    known = cur.where(F.col("views").isNotNull() & F.col("channel_id").isNotNull())
    ranked = top_k_per_group(known, "channel_id", [F.desc("views"), F.asc("id")], k)
    return ranked.select("channel_id", "rank", F.col("id").alias("video_id"), "views", "title")


TOP_VIDEOS_PER_CHANNEL_SQL = f"""
WITH c AS (SELECT id, snippet.channelId AS channel_id, snippet.title AS title, {VIEWS} AS views
           FROM ({CURRENT_DOCS_SQL}))
SELECT channel_id, CAST(rank AS INTEGER) AS rank, id AS video_id, views, title FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY views DESC, id) AS rank
  FROM c WHERE views IS NOT NULL AND channel_id IS NOT NULL
) WHERE rank <= 3
"""


def views_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current view and engagement totals per video category."""
    cur = _current(spark, tables_dir, F.col("snippet.categoryId").alias("category_id"), _views(), _likes())
    both = F.col("views").isNotNull() & F.col("likes").isNotNull()
    agg = cur.groupBy("category_id").agg(
        F.count("*").alias("n_videos"),
        F.coalesce(F.sum("views"), F.lit(0.0)).alias("total_views"),
        F.avg("views").alias("avg_views"),
        F.sum(F.when(both, F.col("likes"))).alias("_likes"),
        F.sum(F.when(both, F.col("views"))).alias("_views"),
    )
    return agg.select(
        "category_id", "n_videos", "total_views", "avg_views",
        F.when(F.col("_views") > 0, F.col("_likes") / F.col("_views")).alias("like_view_ratio"),
    )


VIEWS_BY_CATEGORY_SQL = f"""
WITH c AS (SELECT snippet.categoryId AS category_id, {VIEWS} AS views, {LIKES} AS likes
           FROM ({CURRENT_DOCS_SQL}))
SELECT category_id, count(*) AS n_videos, coalesce(sum(views), 0.0) AS total_views,
       avg(views) AS avg_views,
       CASE WHEN sum(CASE WHEN likes IS NOT NULL THEN views END) > 0
            THEN sum(CASE WHEN views IS NOT NULL THEN likes END)
                 / sum(CASE WHEN likes IS NOT NULL THEN views END) END AS like_view_ratio
FROM c GROUP BY 1
"""


# ---------------------------------------------------------------- thumbnail-content reports

def faces_vs_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average current views and like ratio by number of faces on the thumbnail."""
    cur = _current(spark, tables_dir, F.col("analysis.num_faces").alias("num_faces"), _views(), _likes())
    ratio = F.when((F.col("views") > 0) & F.col("likes").isNotNull(), F.col("likes") / F.col("views"))
    return cur.where(F.col("num_faces").isNotNull()).groupBy("num_faces").agg(
        F.count("*").alias("n_videos"),
        F.avg("views").alias("avg_views"),
        F.avg(ratio).alias("avg_like_view_ratio"),
    )


FACES_VS_VIEWS_SQL = f"""
WITH c AS (SELECT analysis.num_faces AS num_faces, {VIEWS} AS views, {LIKES} AS likes
           FROM ({CURRENT_DOCS_SQL}))
SELECT num_faces, count(*) AS n_videos, avg(views) AS avg_views,
       avg(CASE WHEN views > 0 AND likes IS NOT NULL THEN likes / views END) AS avg_like_view_ratio
FROM c WHERE num_faces IS NOT NULL GROUP BY 1
"""


def text_presence_vs_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average current views of videos with and without text on the thumbnail."""
    cur = _current(
        spark, tables_dir,
        F.col("analysis").isNotNull().alias("has_analysis"),
        F.col("analysis.text").alias("text"),
        _views(),
    )
    has_text = F.col("text").isNotNull() & (F.col("text") != F.lit(NO_TEXT_MARKER))
    return cur.where("has_analysis").groupBy(has_text.alias("has_text")).agg(
        F.count("*").alias("n_videos"), F.avg("views").alias("avg_views")
    )


TEXT_PRESENCE_VS_VIEWS_SQL = f"""
SELECT (analysis.text IS NOT NULL AND analysis.text <> '{NO_TEXT_MARKER}') AS has_text,
       count(*) AS n_videos, avg({VIEWS}) AS avg_views
FROM ({CURRENT_DOCS_SQL}) WHERE analysis IS NOT NULL GROUP BY 1
"""


def first_color_brightness(colors: Column) -> Column:
    """Mean of red, green and blue of the first colour; a NULL channel counts as 0."""
    first = F.get(colors, 0)
    channels = [F.coalesce(first[c], F.lit(0.0)) for c in ("red", "green", "blue")]
    return (channels[0] + channels[1] + channels[2]) / F.lit(3.0)


def color_brightness_vs_views(spark: SparkSession, tables_dir: str, band_width: float = 32.0) -> DataFrame:
    """Average current views by brightness band of the thumbnail's first dominant colour."""
    cur = _current(spark, tables_dir, F.col("analysis.dominant_colors").alias("colors"), _views())
    banded = cur.where(F.size("colors") >= 1).select(
        F.floor(first_color_brightness(F.col("colors")) / F.lit(band_width)).cast("int").alias("band"),
        "views",
    )
    return banded.groupBy("band").agg(F.count("*").alias("n_videos"), F.avg("views").alias("avg_views"))


COLOR_BRIGHTNESS_VS_VIEWS_SQL = f"""
WITH c AS (SELECT analysis.dominant_colors[1] AS f, {VIEWS} AS views FROM ({CURRENT_DOCS_SQL})
           WHERE len(analysis.dominant_colors) >= 1)
SELECT CAST(floor((coalesce(f.red, 0) + coalesce(f.green, 0) + coalesce(f.blue, 0)) / 3.0 / 32) AS INTEGER) AS band,
       count(*) AS n_videos, avg(views) AS avg_views
FROM c GROUP BY 1
"""


def publish_weekday_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average current views by ISO weekday (UTC) of publication."""
    cur = _current(spark, tables_dir, parse_utc_instant(F.col("snippet.publishedAt")).alias("published"), _views())
    return (
        cur.where(F.col("published").isNotNull())
        .groupBy(iso_weekday_utc(F.col("published")).alias("weekday"))
        .agg(F.count("*").alias("n_videos"), F.avg("views").alias("avg_views"))
    )


PUBLISH_WEEKDAY_VIEWS_SQL = f"""
WITH c AS (SELECT TRY_CAST(snippet.publishedAt AS TIMESTAMPTZ) AS published, {VIEWS} AS views
           FROM ({CURRENT_DOCS_SQL}))
SELECT CAST(isodow(published) AS INTEGER) AS weekday, count(*) AS n_videos, avg(views) AS avg_views
FROM c WHERE published IS NOT NULL GROUP BY 1
"""


# ---------------------------------------------------------------- sampling

def sample_videos_for_review(
    spark: SparkSession, tables_dir: str, salt: str = "review:7:", per_10000: int = 100
) -> DataFrame:
    """A repeatable sample (1% by default) of current videos for manual thumbnail review.

    A video is sampled by a hash of its id, so the same videos come back on
    every run and on any partitioning, and the sample grows with the data.
    """
    docs = read_video_docs(spark, tables_dir)
    picked = docs.where(F.col("id").isNotNull() & (md5_bucket(F.col("id"), salt, 10000) < per_10000))
    cur = current_documents(
        picked,
        F.col("snippet.thumbnails.high.url").alias("thumbnail_url"),
        F.col("analysis.labels").alias("labels"),
    )
    return cur.select(F.col("id").alias("video_id"), F.col("_id").alias("doc_id"), "thumbnail_url", "labels")


SAMPLE_VIDEOS_FOR_REVIEW_SQL = f"""
SELECT id AS video_id, _id AS doc_id, snippet.thumbnails.high.url AS thumbnail_url,
       analysis.labels AS labels
FROM ({CURRENT_DOCS_SQL})
WHERE ('0x' || substr(md5('review:7:' || id), 1, 8))::BIGINT % 10000 < 100
"""
