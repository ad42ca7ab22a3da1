"""Thumbnail fetches and annotator responses: per-URL results, summaries and
the per-response analysis fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.labels import normalize_label
from viewlens.functions.time import utc_date
from viewlens.operators.annotations import (
    NO_TEXT_MARKER,
    face_count,
    first_text,
    has_text,
    label_descriptions,
    latest_successful_response,
    successful,
    top_colors as top_colors_expr,
)
from viewlens.operators.downloads import Fetcher, FetchSettings, fetch_missing, fetch_report, fetch_url
from viewlens.operators.fetches import content_digest, latest_fetch_per_url
from viewlens.plans.sql_parts import norm_label_sql
from viewlens.sources.pages import page_item_rows
from viewlens.sources.tables import read_annotations, read_thumbnails
from viewlens.workspace import workspace_path


def latest_image_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thumbnail URL, the newest successful fetch, or else the last failure."""
    return latest_fetch_per_url(read_thumbnails(spark, tables_dir))


LATEST_IMAGE_FETCH_SQL = """
SELECT url, ok, fetch_id, fetched_at, http_status, CASE WHEN ok THEN n_bytes END AS n_bytes,
       CASE WHEN ok THEN NULL ELSE error END AS error, attempts
FROM (
  SELECT *, bool_or(content IS NOT NULL) OVER (PARTITION BY url) AS ok,
         CAST(octet_length(content) AS INTEGER) AS n_bytes,
         count(*) OVER (PARTITION BY url) AS attempts,
         row_number() OVER (PARTITION BY url ORDER BY content IS NOT NULL DESC, fetched_at DESC, fetch_id DESC) AS rn
  FROM thumbnails
) WHERE rn = 1
"""


def wanted_images(pages: DataFrame) -> DataFrame:
    """Each high-resolution thumbnail URL of the harvested pages once, as ``url``."""
    return page_item_rows(pages).select(F.col("item.snippet.thumbnails.high.url").alias("url")).where("url IS NOT NULL").distinct()


def fetch_images(spark: SparkSession, wanted: DataFrame, settings: FetchSettings = FetchSettings(),
                 fetcher: Fetcher = fetch_url, store: str | None = None) -> DataFrame:
    """Download wanted images, keep every attempt in a standing store, and report on each URL.

    ``wanted`` has ``url`` and, where the bytes lie elsewhere, ``address``.  URLs with a stored
    image are not fetched again.
    """
    if "address" not in wanted.columns:
        wanted = wanted.withColumn("address", F.col("url"))
    return fetch_report(wanted, fetch_missing(wanted, store or workspace_path(spark, "fetches"), fetcher, settings))


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch attempts per UTC day and outcome (ok, http_<status> or network)."""
    t = read_thumbnails(spark, tables_dir)
    outcome = (
        F.when(F.col("content").isNotNull(), F.lit("ok"))
        .when(F.col("http_status").isNotNull(), F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .otherwise(F.lit("network"))
    )
    per_url = t.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"), outcome.alias("outcome"), "url").agg(
        F.count("*").alias("n")
    )
    return per_url.groupBy("fetch_date", "outcome").agg(
        F.sum("n").alias("n_attempts"), F.count("url").alias("n_urls")
    )


FETCH_FAILURE_SUMMARY_SQL = """
SELECT CAST(fetched_at AS DATE) AS fetch_date,
       CASE WHEN content IS NOT NULL THEN 'ok' WHEN http_status IS NOT NULL THEN 'http_' || http_status
            ELSE 'network' END AS outcome,
       count(*) AS n_attempts, count(DISTINCT url) AS n_urls
FROM thumbnails GROUP BY 1, 2
"""


def annotation_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotator calls per error text ('ok' for none), with URLs that never succeeded."""
    a = read_annotations(spark, tables_dir)
    per_url = a.groupBy(F.coalesce(F.col("error"), F.lit("ok")).alias("error"), "url").agg(F.count("*").alias("n"))
    resolved = successful(a).select("url").distinct().withColumn("resolved", F.lit(True))
    marked = per_url.join(resolved, on="url", how="left")
    return marked.groupBy("error").agg(
        F.sum("n").alias("n_responses"),
        F.count("url").alias("n_urls"),
        F.count_if(F.col("resolved").isNull() & F.col("url").isNotNull()).alias("n_urls_unresolved"),
    )


ANNOTATION_ERROR_SUMMARY_SQL = """
SELECT coalesce(error, 'ok') AS error, count(*) AS n_responses, count(DISTINCT url) AS n_urls,
       count(DISTINCT CASE WHEN url NOT IN (SELECT url FROM annotations WHERE error IS NULL) THEN url END)
         AS n_urls_unresolved
FROM annotations GROUP BY 1
"""


def identical_image_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of different URLs whose successful fetches have byte-identical content."""
    t = read_thumbnails(spark, tables_dir).where(F.col("content").isNotNull())
    pairs = t.select(
        content_digest(F.col("content")).alias("digest"), "url", F.length("content").cast("int").alias("n_bytes")
    ).distinct()
    grouped = pairs.groupBy("digest").agg(
        F.sort_array(F.collect_list("url")).alias("urls"),
        F.count("*").alias("n_urls"),
        F.first("n_bytes").alias("n_bytes"),
    )
    return grouped.where(F.col("n_urls") >= 2).select(F.get("urls", 0).alias("first_url"), "urls", "n_urls", "n_bytes")


IDENTICAL_IMAGE_GROUPS_SQL = """
SELECT min(url) AS first_url, list_sort(list(url)) AS urls, count(*) AS n_urls, any_value(n_bytes) AS n_bytes
FROM (SELECT DISTINCT content, url, CAST(octet_length(content) AS INTEGER) AS n_bytes
      FROM thumbnails WHERE content IS NOT NULL)
GROUP BY content HAVING count(*) >= 2
"""


def label_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts and mean confidence over the newest successful response per URL."""
    chosen = latest_successful_response(read_annotations(spark, tables_dir), payload=["label_annotations"])
    elems = chosen.select("url", F.explode("label_annotations").alias("a")).select(
        "url", normalize_label(F.col("a.description")).alias("label"), F.col("a.score").alias("score")
    ).where(F.col("label").isNotNull())
    # Rows stay partitioned by url after the first aggregation, so this one needs no new shuffle.
    per_url = elems.groupBy("url", "label").agg(
        F.count("*").alias("n"), F.sum("score").alias("s"), F.count("score").alias("k")
    )
    per_label = per_url.groupBy("label").agg(
        F.count("*").alias("n_urls"), F.sum("n").alias("n_occurrences"), F.sum("s").alias("s"), F.sum("k").alias("k")
    )
    return per_label.select("label", "n_urls", "n_occurrences", (F.col("s") / F.col("k")).alias("avg_score"))


LABEL_FREQUENCY_SQL = f"""
WITH c AS (
  SELECT * FROM annotations WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY annotated_at DESC, response_id DESC) = 1
),
e AS (SELECT url, {norm_label_sql('a.description')} AS label, a.score AS score
      FROM (SELECT url, unnest(label_annotations) AS a FROM c))
SELECT label, count(DISTINCT url) AS n_urls, count(*) AS n_occurrences, avg(score) AS avg_score
FROM e WHERE label IS NOT NULL GROUP BY label
"""


def label_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful response, its label descriptions in response order."""
    a = successful(read_annotations(spark, tables_dir))
    labels = label_descriptions(F.col("label_annotations"))
    return a.select("response_id", "url", labels.alias("labels"), F.size(labels).cast("int").alias("n_labels"))


LABEL_LISTS_SQL = """
SELECT response_id, url, coalesce(list_transform(label_annotations, lambda x: x.description), []::VARCHAR[]) AS labels,
       CAST(coalesce(len(label_annotations), 0) AS INTEGER) AS n_labels
FROM annotations WHERE error IS NULL
"""


def ocr_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful response, the first detected text block or the no-text marker."""
    a = successful(read_annotations(spark, tables_dir))
    return a.select(
        "response_id", "url", first_text(F.col("text_annotations")).alias("text"),
        has_text(F.col("text_annotations")).alias("has_text"),
    )


OCR_TEXT_SQL = f"""
SELECT response_id, url,
       CASE WHEN len(text_annotations) > 0 THEN text_annotations[1].description ELSE '{NO_TEXT_MARKER}' END AS text,
       coalesce(len(text_annotations) > 0, false) AS has_text
FROM annotations WHERE error IS NULL
"""


def face_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful response, the number of detected faces."""
    a = successful(read_annotations(spark, tables_dir))
    return a.select("response_id", "url", face_count(F.col("face_annotations")).alias("num_faces"))


FACE_COUNTS_SQL = """
SELECT response_id, url, CAST(coalesce(len(face_annotations), 0) AS INTEGER) AS num_faces
FROM annotations WHERE error IS NULL
"""


def top_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per successful response, the first three dominant colours in response order."""
    a = successful(read_annotations(spark, tables_dir))
    colors = top_colors_expr(F.col("image_properties_annotation"))
    return a.select("response_id", "url", colors.alias("colors"), F.size(colors).cast("int").alias("n_colors"))


TOP_COLORS_SQL = """
SELECT response_id, url, colors, CAST(len(colors) AS INTEGER) AS n_colors FROM (
  SELECT response_id, url,
         coalesce(list_transform(image_properties_annotation.dominant_colors.colors[1:3],
                  lambda c: {'red': c.color.red, 'green': c.color.green, 'blue': c.color.blue}),
                  []::STRUCT(red DOUBLE, green DOUBLE, blue DOUBLE)[]) AS colors
  FROM annotations WHERE error IS NULL
)
"""
