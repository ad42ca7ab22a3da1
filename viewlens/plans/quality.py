"""Data-quality checks on the collection before features are built.

Missing values are counted before any filling, malformed count texts are
classified, and documents that break the feature job's input rules are
quarantined with their reasons.  All checks are single passes: several
counters are computed in one aggregation rather than one job each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.counts import count_kind, parse_count, per_view_or_null, strip_ws
from viewlens.functions.labels import has_null_label, normalize_label, sentiment_score
from viewlens.functions.time import hours_between, parse_utc_instant
from viewlens.plans.features import BUILD_FEATURE_TABLE_SQL, COUNT_FIELDS, feature_rows, parsed_counts
from viewlens.plans.sql_parts import COMMENTS, LIKES, VIEWS, count_sql, sentiment_sql, strip_sql
from viewlens.sources.tables import read_video_docs
from viewlens.workspace import fresh_path


def null_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored document, which parsed counts are missing before filling."""
    counts = parsed_counts(read_video_docs(spark, tables_dir))
    return counts.select("_id", *[F.col(f).isNull().alias(f) for f in COUNT_FIELDS])


NULL_MASK_SQL = f"""
SELECT _id, {VIEWS} IS NULL AS viewCount, {LIKES} IS NULL AS likeCount, {COMMENTS} IS NULL AS commentCount
FROM video_docs
"""

MODEL_INPUTS = ("viewCount", "likeCount", "commentCount", "sentiment_score", "like_view_ratio", "comment_view_ratio")


def unfilled_model_inputs(docs: DataFrame) -> DataFrame:
    """Model inputs before filling: unreadable counts NULL, ratios NULL when likes are unknown."""
    counts = {f: parse_count(F.col(f"statistics.{f}")) for f in COUNT_FIELDS}
    return docs.select(
        *[c.alias(f) for f, c in counts.items()],
        sentiment_score(F.col("analysis.labels")).alias("sentiment_score"),
        per_view_or_null(counts["likeCount"], counts["viewCount"]).alias("like_view_ratio"),
        per_view_or_null(counts["commentCount"], counts["viewCount"]).alias("comment_view_ratio"),
    )


def missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model input, how many documents lack a value (NULL or NaN) before filling."""
    values = unfilled_model_inputs(read_video_docs(spark, tables_dir))
    totals = values.agg(
        *[F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in MODEL_INPUTS]
    )
    return totals.unpivot([], list(MODEL_INPUTS), "column", "n_missing")


def _ratio_or_null_sql(num: str, views: str) -> str:
    return f"(CASE WHEN {views} > 0 THEN {num} / {views} ELSE 0.0 END)"


MISSING_COUNTS_SQL = f"""
WITH v AS (
  SELECT {VIEWS} AS viewCount, {LIKES} AS likeCount, {COMMENTS} AS commentCount,
         {sentiment_sql('analysis.labels')} AS sentiment_score,
         {_ratio_or_null_sql(LIKES, VIEWS)} AS like_view_ratio,
         {_ratio_or_null_sql(COMMENTS, VIEWS)} AS comment_view_ratio
  FROM video_docs
)
UNPIVOT (
  SELECT count_if(viewCount IS NULL OR isnan(viewCount)) AS viewCount,
         count_if(likeCount IS NULL OR isnan(likeCount)) AS likeCount,
         count_if(commentCount IS NULL OR isnan(commentCount)) AS commentCount,
         count_if(sentiment_score IS NULL OR isnan(sentiment_score)) AS sentiment_score,
         count_if(like_view_ratio IS NULL OR isnan(like_view_ratio)) AS like_view_ratio,
         count_if(comment_view_ratio IS NULL OR isnan(comment_view_ratio)) AS comment_view_ratio
  FROM v
) ON COLUMNS(*) INTO NAME "column" VALUE n_missing
"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows reaching the feature table, with the emptiness flag that gates training."""
    n = feature_rows(read_video_docs(spark, tables_dir)).agg(F.count("*").alias("n_rows"))
    return n.select("n_rows", (F.col("n_rows") == 0).alias("is_empty"))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows, count(*) = 0 AS is_empty FROM video_docs"


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows in document id order (a top-n, not a sort of the table)."""
    rows = feature_rows(read_video_docs(spark, tables_dir))
    return rows.orderBy("_id").limit(n)


PREVIEW_ROWS_SQL = f"SELECT * FROM ({BUILD_FEATURE_TABLE_SQL}) ORDER BY _id LIMIT 5"


def count_text_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census of count-text kinds per statistics field, to size the cleaning rules."""
    docs = read_video_docs(spark, tables_dir)
    kinds = docs.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(f).alias("field"), count_kind(F.col(f"statistics.{f}")).alias("kind"))
                for f in COUNT_FIELDS
            ])
        ).alias("k")
    ).select("k.*")
    return kinds.groupBy("field", "kind").agg(F.count("*").alias("n_rows"))


def _kind_sql(expr: str) -> str:
    t = strip_sql(expr)
    parsed = count_sql(expr)
    return f"""(CASE WHEN {expr} IS NULL THEN 'null'
      WHEN {t} = '' THEN 'empty'
      WHEN regexp_full_match({t}, '[0-9]+') AND {t} = {expr} THEN 'integer'
      WHEN regexp_full_match({t}, '[0-9]+') THEN 'padded_integer'
      WHEN regexp_full_match({t}, '-[0-9]+') THEN 'negative'
      WHEN {parsed} IS NOT NULL THEN 'decimal'
      ELSE 'other' END)"""


COUNT_TEXT_ANOMALIES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, {_kind_sql('statistics.' + f)} AS kind, count(*) AS n_rows "
    f"FROM video_docs GROUP BY 2"
    for f in COUNT_FIELDS
)


def engagement_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose likes or comments exceed their positive views, a sign of bad counts."""
    docs = read_video_docs(spark, tables_dir)
    c = docs.select(
        "_id", "id",
        parse_count(F.col("statistics.viewCount")).alias("views"),
        parse_count(F.col("statistics.likeCount")).alias("likes"),
        parse_count(F.col("statistics.commentCount")).alias("comments"),
    )
    likes_over = F.coalesce(F.col("likes") > F.col("views"), F.lit(False))
    comments_over = F.coalesce(F.col("comments") > F.col("views"), F.lit(False))
    kind = (
        F.when(likes_over & comments_over, F.lit("both"))
        .when(likes_over, F.lit("likes"))
        .when(comments_over, F.lit("comments"))
    )
    return c.where(F.col("views") > 0).select("*", kind.alias("kind")).where(F.col("kind").isNotNull())


ENGAGEMENT_OUTLIERS_SQL = f"""
WITH c AS (SELECT _id, id, {VIEWS} AS views, {LIKES} AS likes, {COMMENTS} AS comments FROM video_docs),
k AS (SELECT *, coalesce(likes > views, false) AS lo, coalesce(comments > views, false) AS co FROM c
      WHERE views > 0)
SELECT _id, id, views, likes, comments,
       CASE WHEN lo AND co THEN 'both' WHEN lo THEN 'likes' ELSE 'comments' END AS kind
FROM k WHERE lo OR co
"""


def late_loaded_documents(spark: SparkSession, tables_dir: str, limit_days: float = 7.0) -> DataFrame:
    """Documents appended more than ``limit_days`` after their statistics were read."""
    docs = read_video_docs(spark, tables_dir)
    delay = hours_between(F.col("fetched_at"), F.col("loaded_at"))
    return docs.where(F.col("fetched_at").isNotNull()).select(
        "_id", "id", "fetched_at", "loaded_at", delay.alias("delay_hours")
    ).where(F.col("delay_hours") > limit_days * 24.0)


LATE_LOADED_DOCUMENTS_SQL = """
SELECT _id, id, fetched_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(fetched_at)) / 3600000000.0 AS delay_hours
FROM video_docs
WHERE fetched_at IS NOT NULL AND loaded_at > fetched_at + INTERVAL 7 DAY
"""


def label_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels stored under several spellings that differ only in case or padding.

    Spellings are first counted per (norm, spelling) with partial aggregation,
    so the per-norm lists are built from distinct spellings only.
    """
    docs = read_video_docs(spark, tables_dir)
    raw = docs.select(F.explode("analysis.labels").alias("raw")).where(F.col("raw").isNotNull())
    spelled = raw.groupBy(normalize_label(F.col("raw")).alias("norm"), "raw").agg(F.count("*").alias("n"))
    per_norm = spelled.groupBy("norm").agg(
        F.sort_array(F.collect_list("raw")).alias("variants"),
        F.count("*").alias("n_variants"),
        F.sum("n").alias("n_occurrences"),
    )
    return per_norm.where(F.col("n_variants") >= 2)


LABEL_CASE_VARIANTS_SQL = f"""
WITH r AS (SELECT unnest(analysis.labels) AS raw FROM video_docs),
s AS (SELECT lower({strip_sql('raw')}) AS norm, raw, count(*) AS n FROM r WHERE raw IS NOT NULL GROUP BY 1, 2)
SELECT norm, list_sort(list(raw)) AS variants, count(*) AS n_variants, sum(n)::BIGINT AS n_occurrences
FROM s GROUP BY norm HAVING count(*) >= 2
"""


# Validation rule codes, in the order they are checked.
RULES = (
    "bad_comment_count", "bad_labels", "bad_like_count", "bad_published", "bad_view_count",
    "missing_analysis", "missing_id", "missing_thumbnail", "negative_count",
)


def rule_violations(docs: DataFrame) -> DataFrame:
    """``docs`` with ``reasons``: the sorted codes of the input rules each document breaks."""
    stats = {f: parse_count(F.col(f"statistics.{f}")) for f in COUNT_FIELDS}
    raw = {f: F.col(f"statistics.{f}") for f in COUNT_FIELDS}
    labels = F.col("analysis.labels")
    published = F.col("snippet.publishedAt")
    checks = {
        "missing_id": F.col("id").isNull() | (strip_ws(F.col("id")) == ""),
        "missing_thumbnail": F.col("snippet.thumbnails.high.url").isNull(),
        "bad_view_count": stats["viewCount"].isNull(),
        "bad_like_count": raw["likeCount"].isNotNull() & stats["likeCount"].isNull(),
        "bad_comment_count": raw["commentCount"].isNotNull() & stats["commentCount"].isNull(),
        "negative_count": F.greatest(*[F.coalesce(v < 0, F.lit(False)) for v in stats.values()]),
        "missing_analysis": F.col("analysis").isNull(),
        "bad_labels": F.col("analysis").isNotNull() & (labels.isNull() | F.coalesce(has_null_label(labels), F.lit(False))),
        "bad_published": published.isNull() | parse_utc_instant(published).isNull(),
    }
    codes = [F.when(checks[r], F.lit(r)) for r in RULES]
    reasons = F.filter(F.array(*codes), lambda x: x.isNotNull())
    return docs.withColumn("reasons", reasons)


def split_valid_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid documents unchanged, failing documents whole with their ``reasons``)."""
    checked = rule_violations(docs)
    return checked.where(F.size("reasons") == 0).drop("reasons"), checked.where(F.size("reasons") > 0)


def validate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine documents that break the feature job's input rules; returns their ids and reasons."""
    _, bad = split_valid_documents(read_video_docs(spark, tables_dir))
    target = fresh_path(spark, "quarantine", "documents")
    bad.write.parquet(target)
    return spark.read.parquet(target).select("_id", "reasons", F.size("reasons").cast("int").alias("n_reasons"))


def _bad_sql(raw: str) -> str:
    return f"({raw} IS NOT NULL AND {count_sql(raw)} IS NULL)"


VALIDATE_DOCUMENTS_SQL = f"""
WITH c AS (
  SELECT _id, list_filter([
    CASE WHEN {_bad_sql('statistics.commentCount')} THEN 'bad_comment_count' END,
    CASE WHEN analysis IS NOT NULL AND (analysis.labels IS NULL
              OR len(list_filter(analysis.labels, lambda x: x IS NULL)) > 0) THEN 'bad_labels' END,
    CASE WHEN {_bad_sql('statistics.likeCount')} THEN 'bad_like_count' END,
    CASE WHEN snippet.publishedAt IS NULL OR TRY_CAST(snippet.publishedAt AS TIMESTAMPTZ) IS NULL
         THEN 'bad_published' END,
    CASE WHEN {VIEWS} IS NULL THEN 'bad_view_count' END,
    CASE WHEN analysis IS NULL THEN 'missing_analysis' END,
    CASE WHEN id IS NULL OR trim(id) = '' THEN 'missing_id' END,
    CASE WHEN snippet.thumbnails.high.url IS NULL THEN 'missing_thumbnail' END,
    CASE WHEN coalesce({VIEWS} < 0, false) OR coalesce({LIKES} < 0, false)
              OR coalesce({COMMENTS} < 0, false) THEN 'negative_count' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM video_docs
)
SELECT _id, reasons, CAST(len(reasons) AS INTEGER) AS n_reasons FROM c WHERE len(reasons) > 0
"""
