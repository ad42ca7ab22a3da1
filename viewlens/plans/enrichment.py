"""Turning harvested pages into enriched video documents.

Pages are parsed with the declared page schema; pages that do not parse go to
quarantine; items without a usable thumbnail, fetch or response go to a failed
table with the reason; enriched documents are written as JSON Lines files that
the loader reads.  Resuming lists only the URLs whose fetch or annotation is
unfinished, so a restarted run repeats no finished work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.annotations import analysis_record, latest_successful_response
from viewlens.operators.enrich import (
    ANALYSIS_COLUMNS,
    Annotator,
    annotate_images,
    enrich_items,
    enriched_columns,
    enriched_documents,
    url_outcomes,
)
from viewlens.operators.responses import annotate_once
from viewlens.plans.features import feature_rows
from viewlens.plans.sql_parts import ratio_sql, sentiment_sql, count_sql
from viewlens.plans.ingest import Collection, load_json_folder, quarantine_pages
from viewlens.sources.pages import page_item_rows
from viewlens.sources.tables import read_annotations, read_api_pages, read_thumbnails, read_video_docs
from viewlens.workspace import fresh_path, source_name, workspace_path


def run_enrichment(pages: DataFrame, outcomes: DataFrame, target: str) -> DataFrame:
    """Enrich ``pages`` and write quarantined pages, failed items and enriched documents under ``target``.

    ``outcomes`` has one row per fetched URL (``url_outcomes``).  Items are joined and
    written once; all other output is made from what was written.  Returns the
    enriched item rows.
    """
    spark = pages.sparkSession
    quarantine_pages(pages).write.mode("overwrite").parquet(f"{target}/quarantine")
    enrich_items(page_item_rows(pages), outcomes).write.mode("overwrite").parquet(f"{target}/items")
    items = spark.read.parquet(f"{target}/items")
    items.where(F.col("reason").isNotNull()).select(
        "page_id", "item_index", F.col("item.id").alias("video_id"), "thumbnail_url", "reason"
    ).write.mode("overwrite").parquet(f"{target}/failed")
    enriched = items.where(F.col("reason").isNull())
    enriched_documents(enriched).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{target}/documents")
    return enriched_columns(enriched)


def stored_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every fetched URL, computed once and kept in the workspace for this run."""
    target = fresh_path(spark, "outcomes")
    url_outcomes(read_thumbnails(spark, tables_dir), read_annotations(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def enrich_thumbnails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched page items from stored image fetches and annotator responses."""
    outcomes = url_outcomes(read_thumbnails(spark, tables_dir), read_annotations(spark, tables_dir))
    return run_enrichment(read_api_pages(spark, tables_dir), outcomes, fresh_path(spark, "enrichment"))


def pages_to_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested pages through enrichment, JSON files and loading to the model's feature rows."""
    target = fresh_path(spark, "connected")
    outcomes = url_outcomes(read_thumbnails(spark, tables_dir), read_annotations(spark, tables_dir))
    run_enrichment(read_api_pages(spark, tables_dir), outcomes, target)
    collection = Collection(spark, f"{target}/collection")
    load_json_folder(f"{target}/documents", collection)
    return feature_rows(collection.documents, keep=("id", "fetched_at")).drop("_id").withColumnRenamed("id", "video_id")


_ITEMS_SQL = """
WITH p AS (
  SELECT page_id, body FROM api_pages
  WHERE CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END
),
i AS (
  SELECT page_id, CAST(k AS INTEGER) AS item_index, json_extract(body, '$.items[' || k || ']') AS item
  FROM p, range(CAST(json_array_length(body, '$.items') AS BIGINT)) t(k)
)
"""

ENRICH_THUMBNAILS_SQL = _ITEMS_SQL + """
, r AS (
  SELECT * FROM annotations WHERE error IS NULL
    AND url IN (SELECT url FROM thumbnails WHERE content IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY annotated_at DESC, response_id DESC) = 1
)
SELECT i.page_id, i.item_index, json_extract_string(i.item, '$.id') AS video_id, r.url AS thumbnail_url,
       coalesce(list_transform(r.label_annotations, lambda x: x.description), []::VARCHAR[]) AS labels,
       CASE WHEN len(r.text_annotations) > 0 THEN r.text_annotations[1].description
            ELSE 'No text detected' END AS text,
       CAST(coalesce(len(r.face_annotations), 0) AS INTEGER) AS num_faces,
       coalesce(list_transform(r.image_properties_annotation.dominant_colors.colors[1:3],
                lambda c: {'red': c.color.red, 'green': c.color.green, 'blue': c.color.blue}),
                []::STRUCT(red DOUBLE, green DOUBLE, blue DOUBLE)[]) AS dominant_colors
FROM i JOIN r ON json_extract_string(i.item, '$.snippet.thumbnails.high.url') = r.url
"""


def _page_count_sql(field: str) -> str:
    return f"coalesce({count_sql(f"json_extract_string(i.item, '$.statistics.{field}')")}, 0.0)"


PAGES_TO_FEATURES_SQL = _ITEMS_SQL + f"""
, r AS (
  SELECT * FROM annotations WHERE error IS NULL
    AND url IN (SELECT url FROM thumbnails WHERE content IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY annotated_at DESC, response_id DESC) = 1
),
f AS (
  SELECT json_extract_string(i.item, '$.id') AS video_id, g.fetched_at,
         {_page_count_sql('viewCount')} AS viewCount, {_page_count_sql('likeCount')} AS likeCount,
         {_page_count_sql('commentCount')} AS commentCount,
         coalesce(list_transform(r.label_annotations, lambda x: x.description), []::VARCHAR[]) AS labels
  FROM i JOIN r ON json_extract_string(i.item, '$.snippet.thumbnails.high.url') = r.url
  JOIN api_pages g ON g.page_id = i.page_id
)
SELECT video_id, fetched_at, viewCount, likeCount, commentCount, {sentiment_sql('labels')} AS sentiment_score,
       {ratio_sql('likeCount', 'viewCount')} AS like_view_ratio, {ratio_sql('commentCount', 'viewCount')} AS comment_view_ratio
FROM f
"""


def unfinished_urls(items: DataFrame, fetches: DataFrame, responses: DataFrame) -> DataFrame:
    """Thumbnail URLs of page items that still need a fetch or an annotation."""
    url = F.col("item.snippet.thumbnails.high.url")
    candidates = items.where(url.isNotNull()).groupBy(url.alias("url")).agg(
        F.count_distinct("item.id").alias("n_videos")
    )
    tried = fetches.groupBy("url").agg(
        F.count("*").alias("attempts"), F.max(F.col("content").isNotNull()).alias("fetched")
    )
    answered = responses.where(F.col("error").isNull()).select("url").distinct().withColumn("answered", F.lit(True))
    joined = candidates.join(tried, "url", "left").join(answered, "url", "left")
    need = (
        F.when(~F.coalesce(F.col("fetched"), F.lit(False)), F.lit("fetch"))
        .when(F.col("answered").isNull(), F.lit("annotate"))
    )
    return joined.select(
        "url", need.alias("need"), "n_videos", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")
    ).where(F.col("need").isNotNull())


def resume_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thumbnail URLs whose enrichment is unfinished: still to fetch, or still to annotate.

    ``finish_annotations`` sends those listed as ``annotate`` to an annotator.
    """
    items = page_item_rows(read_api_pages(spark, tables_dir))
    return unfinished_urls(items, read_thumbnails(spark, tables_dir), read_annotations(spark, tables_dir))


def finish_annotations(
    unfinished: DataFrame, fetches: DataFrame, responses_path: str, annotator_factory: Callable[[], Annotator]
) -> DataFrame:
    """Annotate the images of URLs listed as ``annotate`` and append the responses to a table.

    Returns the new responses.  Fetches must be stored already; a second run, listed
    with these responses, repeats none of the successful ones.
    """
    spark = fetches.sparkSession
    wanted = unfinished.where(F.col("need") == "annotate").select("url")
    target = f"{responses_path}/run={uuid.uuid4().hex}"
    annotate_images(images_to_annotate(fetches, wanted), annotator_factory).write.parquet(target)
    return spark.read.parquet(target)


RESUME_ENRICHMENT_SQL = _ITEMS_SQL + """
, c AS (SELECT json_extract_string(item, '$.snippet.thumbnails.high.url') AS url,
               count(DISTINCT json_extract_string(item, '$.id')) AS n_videos
        FROM i WHERE json_extract_string(item, '$.snippet.thumbnails.high.url') IS NOT NULL GROUP BY 1),
t AS (SELECT url, count(*) AS attempts, bool_or(content IS NOT NULL) AS fetched FROM thumbnails GROUP BY 1)
SELECT c.url,
       CASE WHEN NOT coalesce(t.fetched, false) THEN 'fetch' ELSE 'annotate' END AS need,
       c.n_videos, coalesce(t.attempts, 0) AS attempts
FROM c LEFT JOIN t ON c.url = t.url
WHERE NOT coalesce(t.fetched, false) OR c.url NOT IN (SELECT url FROM annotations WHERE error IS NULL)
"""


def images_to_annotate(fetches: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """The newest successful image of each URL, once per URL, on request only for some ``urls``.

    The fetch is chosen without its bytes.  The chosen ids are the hashed side of the
    join, so image bytes are read, shuffled at most once and never sorted.
    """
    ok = fetches.where(F.col("content").isNotNull())
    newest = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest"))
    if urls is not None:
        newest = newest.join(urls, "url", "left_semi")
    chosen = newest.select(F.col("newest.fetch_id").alias("fetch_id")).hint("shuffle_hash")
    return ok.join(chosen, "fetch_id", "left_semi")


def refreshed_documents(docs: DataFrame, responses: DataFrame) -> DataFrame:
    """``docs`` with the analysis of each thumbnail's newest response, and ``change``.

    ``change`` is ``filled`` where there was no analysis, ``replaced`` where it differs
    from the stored one, else ``none``.  Documents without a response stay as they are.
    """
    chosen = latest_successful_response(
        responses,
        payload=["label_annotations", "text_annotations", "face_annotations", "image_properties_annotation"],
    )
    newest = chosen.select(F.col("url").alias("newest_url"), analysis_record(chosen).alias("newest"))
    url = F.col("snippet.thumbnails.high.url")
    joined = docs.where(url.isNotNull()).join(newest, url == F.col("newest_url"), "left").drop("newest_url")
    joined = joined.unionByName(docs.where(url.isNull()), allowMissingColumns=True)
    fields = docs.schema["analysis"].dataType
    fresh = F.col("newest").cast(fields)
    change = (
        F.when(fresh.isNull(), "none")
        .when(F.col("analysis").isNull(), "filled")
        .when(fresh.eqNullSafe(F.col("analysis")), "none")
        .otherwise("replaced")
    )
    return joined.withColumn("change", change).withColumn("analysis", F.coalesce(fresh, "analysis")).drop("newest")


def refresh_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the collection with every document's newest thumbnail analysis; returns what changed."""
    target = fresh_path(spark, "collections", "refreshed")
    refreshed_documents(read_video_docs(spark, tables_dir), read_annotations(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target).select("_id", *[F.col(f"analysis.{c}").alias(c) for c in ANALYSIS_COLUMNS], "change")


def annotate_thumbnails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotate each fetched thumbnail once and keep every response in a standing store.

    Images with equal bytes are sent once, whatever their URLs, and never again after a
    successful response.
    """
    store = workspace_path(spark, "responses", source_name(tables_dir))
    return annotate_once(images_to_annotate(read_thumbnails(spark, tables_dir)), store)


REFRESH_ANALYSIS_SQL = """
WITH r AS (
  SELECT url, {
    'labels': coalesce(list_transform(label_annotations, lambda x: x.description), []::VARCHAR[]),
    'text': CASE WHEN len(text_annotations) > 0 THEN text_annotations[1].description ELSE 'No text detected' END,
    'num_faces': CAST(coalesce(len(face_annotations), 0) AS INTEGER),
    'dominant_colors': coalesce(list_transform(image_properties_annotation.dominant_colors.colors[1:3],
        lambda c: {'red': c.color.red, 'green': c.color.green, 'blue': c.color.blue}),
        []::STRUCT(red DOUBLE, green DOUBLE, blue DOUBLE)[])} AS fresh
  FROM annotations WHERE error IS NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY annotated_at DESC, response_id DESC) = 1
),
d AS (
  SELECT _id, analysis, fresh, CASE WHEN r.url IS NULL THEN analysis ELSE fresh END AS now, r.url
  FROM video_docs LEFT JOIN r ON snippet.thumbnails.high.url = r.url
)
SELECT _id, now.labels AS labels, now.text AS text, now.num_faces AS num_faces, now.dominant_colors AS dominant_colors,
       CASE WHEN url IS NULL THEN 'none' WHEN analysis IS NULL THEN 'filled'
            WHEN analysis.labels IS NOT DISTINCT FROM fresh.labels AND analysis.text IS NOT DISTINCT FROM fresh.text
             AND analysis.num_faces IS NOT DISTINCT FROM fresh.num_faces
             AND analysis.dominant_colors IS NOT DISTINCT FROM fresh.dominant_colors THEN 'none'
            ELSE 'replaced' END AS change
FROM d
"""
