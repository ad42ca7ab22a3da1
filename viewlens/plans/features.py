"""The model's feature table and the per-document steps that lead to it.

Every stored document gives one feature row: its three counts read from text,
the lexicon sentiment of its thumbnail labels, and likes and comments per
view.  Everything is one projection over the collection, with no join and no
Python evaluation, so Spark runs it as a single scan inside whole-stage code
generation and only reads the ``statistics`` and ``analysis.labels`` leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.counts import parse_count, per_view
from viewlens.functions.hashing import is_test_row, split_key, test_bucket
from viewlens.functions.labels import (
    NEGATIVE_TERMS,
    POSITIVE_TERMS,
    has_null_label,
    lexicon_count,
    sentiment_score as sentiment_expr,
)
from viewlens.plans.sql_parts import (
    COMMENTS,
    FEATURE_ROWS_SQL,
    LIKES,
    VIEWS,
    bucket_sql,
    has_null_label_sql,
    lexicon_count_sql,
    ratio_sql,
    sentiment_sql,
)
from viewlens.sources.tables import read_video_docs

COUNT_FIELDS = ("viewCount", "likeCount", "commentCount")
# Model inputs in their fixed order; the label is viewCount.
FEATURES = ("sentiment_score", "likeCount", "commentCount", "like_view_ratio", "comment_view_ratio")
LABEL = "viewCount"
FEATURE_TABLE_COLUMNS = ("_id", "viewCount", "likeCount", "commentCount", "sentiment_score",
                         "like_view_ratio", "comment_view_ratio")


# ---------------------------------------------------------------- DataFrame steps

def parsed_counts(docs: DataFrame) -> DataFrame:
    """``_id`` and the three counts read from text as DOUBLE, unreadable as NULL."""
    return docs.select("_id", *[parse_count(F.col(f"statistics.{f}")).alias(f) for f in COUNT_FIELDS])


def feature_rows(docs: DataFrame, fill: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows of ``docs``.

    With ``fill`` unreadable counts become 0.0 before the ratios are taken.
    ``keep`` names extra top-level columns of ``docs`` to carry along.
    """
    counts = {f: parse_count(F.col(f"statistics.{f}")) for f in COUNT_FIELDS}
    if fill:
        counts = {f: F.coalesce(c, F.lit(0.0)) for f, c in counts.items()}
    base = docs.select(
        "_id",
        *keep,
        *[c.alias(f) for f, c in counts.items()],
        sentiment_expr(F.col("analysis.labels")).alias("sentiment_score"),
    )
    return base.select(
        "_id",
        *keep,
        "viewCount",
        "likeCount",
        "commentCount",
        "sentiment_score",
        per_view(F.col("likeCount"), F.col("viewCount")).alias("like_view_ratio"),
        per_view(F.col("commentCount"), F.col("viewCount")).alias("comment_view_ratio"),
    )


def with_split(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Feature rows with ``split_key`` and ``is_test`` (hash split, about 80/20)."""
    rows = feature_rows(docs, keep=("id",))
    key = split_key(F.col("id"), F.col("_id"))
    return rows.withColumn("split_key", key).withColumn("is_test", is_test_row(key, seed)).drop("id")


# ---------------------------------------------------------------- jobs

def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document: parsed counts, label sentiment and engagement ratios, missing as 0.0."""
    return feature_rows(read_video_docs(spark, tables_dir))


BUILD_FEATURE_TABLE_SQL = f"""
SELECT _id, viewCount, likeCount, commentCount, sentiment_score,
       {ratio_sql('likeCount', 'viewCount')} AS like_view_ratio,
       {ratio_sql('commentCount', 'viewCount')} AS comment_view_ratio
FROM ({FEATURE_ROWS_SQL})
"""


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of documents with a readable view count; unreadable targets are dropped, not filled."""
    docs = read_video_docs(spark, tables_dir)
    readable = docs.where(parse_count(F.col("statistics.viewCount")).isNotNull())
    return feature_rows(readable)


DROP_MISSING_SQL = f"""
SELECT * FROM ({BUILD_FEATURE_TABLE_SQL}) f
WHERE f._id IN (SELECT _id FROM video_docs WHERE {VIEWS} IS NOT NULL)
"""


def cast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document, the three counts parsed to DOUBLE with nothing filled."""
    return parsed_counts(read_video_docs(spark, tables_dir))


CAST_COUNTS_SQL = f"""
SELECT _id, {VIEWS} AS viewCount, {LIKES} AS likeCount, {COMMENTS} AS commentCount FROM video_docs
"""


def select_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document, its id and its three raw count texts as stored."""
    docs = read_video_docs(spark, tables_dir)
    return docs.select("_id", *[F.col(f"statistics.{f}").alias(f) for f in COUNT_FIELDS])


SELECT_STATISTICS_SQL = """
SELECT _id, statistics.viewCount AS viewCount, statistics.likeCount AS likeCount,
       statistics.commentCount AS commentCount
FROM video_docs
"""


def select_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document, its id and its label list exactly as stored."""
    return read_video_docs(spark, tables_dir).select("_id", F.col("analysis.labels").alias("labels"))


SELECT_LABELS_SQL = "SELECT _id, analysis.labels AS labels FROM video_docs"


def join_statistics_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw counts joined with labels on the document id.

    Both sides are projections of the same table, so the join is written as a
    single projection: an equi-join of a table with itself on its unique key
    returns exactly its rows, and this form needs no shuffle at all.
    """
    docs = read_video_docs(spark, tables_dir)
    return docs.select(
        "_id",
        *[F.col(f"statistics.{f}").alias(f) for f in COUNT_FIELDS],
        F.col("analysis.labels").alias("labels"),
    )


JOIN_STATISTICS_LABELS_SQL = f"""
SELECT s._id, s.viewCount, s.likeCount, s.commentCount, l.labels
FROM ({SELECT_STATISTICS_SQL}) s JOIN ({SELECT_LABELS_SQL}) l ON s._id = l._id
"""


def sentiment_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document, the lexicon sentiment of its thumbnail labels."""
    docs = read_video_docs(spark, tables_dir)
    return docs.select("_id", sentiment_expr(F.col("analysis.labels")).alias("sentiment_score"))


SENTIMENT_SCORE_SQL = f"SELECT _id, {sentiment_sql('analysis.labels')} AS sentiment_score FROM video_docs"


def lexicon_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document with a complete label list, positive and negative lexicon hits."""
    docs = read_video_docs(spark, tables_dir)
    labels = F.col("analysis.labels")
    return docs.where(labels.isNotNull() & ~has_null_label(labels)).select(
        "_id",
        lexicon_count(labels, POSITIVE_TERMS).alias("pos"),
        lexicon_count(labels, NEGATIVE_TERMS).alias("neg"),
        F.size(labels).cast("int").alias("n_labels"),
    )


LEXICON_HITS_SQL = f"""
SELECT _id, {lexicon_count_sql('analysis.labels', POSITIVE_TERMS)} AS pos,
       {lexicon_count_sql('analysis.labels', NEGATIVE_TERMS)} AS neg,
       CAST(len(analysis.labels) AS INTEGER) AS n_labels
FROM video_docs
WHERE analysis.labels IS NOT NULL AND NOT {has_null_label_sql('analysis.labels')}
"""


def engagement_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document, likes and comments per view; 0.0 unless views are positive."""
    return build_feature_table(spark, tables_dir).select("_id", "like_view_ratio", "comment_view_ratio")


ENGAGEMENT_RATIOS_SQL = f"""
SELECT _id, {ratio_sql(LIKES, VIEWS)} AS like_view_ratio,
       {ratio_sql(COMMENTS, VIEWS)} AS comment_view_ratio
FROM video_docs
"""


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Per stored document, its hash bucket and side of the 80/20 split."""
    docs = read_video_docs(spark, tables_dir)
    key = split_key(F.col("id"), F.col("_id"))
    return docs.select(
        "_id",
        key.alias("split_key"),
        test_bucket(key, seed).alias("bucket"),
    ).withColumn("is_test", F.col("bucket") >= 80)


TRAIN_TEST_SPLIT_SQL = f"""
SELECT _id, coalesce(id, _id) AS split_key,
       {bucket_sql('coalesce(id, _id)', '42:', 100)} AS bucket,
       {bucket_sql('coalesce(id, _id)', '42:', 100)} >= 80 AS is_test
FROM video_docs
"""
