"""Reading harvested pages and export files, loading and exporting the collection.

Loading appends documents without de-duplication: a file loaded twice gives
two copies of each document, which ``viewlens.plans.collection`` can find and
remove.  Files and pages that cannot be read are written to quarantine tables
with their raw text instead of being dropped silently.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from viewlens.sources.exports import (
    LABELS_DDL,
    collection_rows,
    document_count,
    document_fetch_time,
    document_id_text,
    export_documents,
    file_shape,
    read_json_folder,
)
from viewlens.sources.pages import item_problem, page_item_rows, parsed_pages, typed_items
from viewlens.sources.schemas import VIDEO_DOC_DDL
from viewlens.sources.tables import read_api_pages, read_doc_files, read_video_docs
from viewlens.workspace import fresh_path, workspace_path

# JSON text of one stored timestamp keeps microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_INT_TEXT = r"'^[+-]?[0-9]+$'"

# Page items read from the JSON text of each usable page body.
_PAGE_ITEMS_BASE_SQL = """
WITH p AS (
  SELECT page_id, fetched_at, body FROM api_pages
  WHERE CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END
),
i AS (
  SELECT page_id, CAST(k AS INTEGER) AS item_index, json_extract(body, '$.items[' || k || ']') AS item
  FROM p, range(CAST(json_array_length(body, '$.items') AS BIGINT)) t(k)
)
"""


def _int_count_sql(field: str) -> str:
    t = rf"regexp_replace(json_extract_string(item, '$.statistics.{field}'), '^\s+|\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, {_INT_TEXT}) THEN TRY_CAST({t} AS BIGINT) END"


# ---------------------------------------------------------------- pages

def page_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per video item of every usable harvested page."""
    return typed_items(page_item_rows(read_api_pages(spark, tables_dir)))


PAGE_ITEMS_SQL = _PAGE_ITEMS_BASE_SQL + f"""
SELECT page_id, item_index, json_extract_string(item, '$.id') AS video_id,
       json_extract_string(item, '$.snippet.channelId') AS channel_id,
       TRY_CAST(json_extract_string(item, '$.snippet.publishedAt') AS TIMESTAMPTZ) AS published_at,
       json_extract_string(item, '$.snippet.thumbnails.high.url') AS thumbnail_url,
       {_int_count_sql('viewCount')} AS view_count,
       {_int_count_sql('likeCount')} AS like_count,
       {_int_count_sql('commentCount')} AS comment_count
FROM i
"""


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot feed enrichment, with ``reason`` and the raw body."""
    return (
        parsed_pages(pages)
        .where(F.col("problem").isNotNull())
        .select("page_id", "fetched_at", F.col("problem").alias("reason"), "body")
    )


def page_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested pages that cannot feed enrichment, written with their body to a quarantine table."""
    bad = quarantine_pages(read_api_pages(spark, tables_dir))
    target = workspace_path(spark, "quarantine", "api_pages")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(
        "page_id", "fetched_at", "reason", F.char_length("body").cast("int").alias("body_chars")
    )


PAGE_PARSE_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT page_id, fetched_at,
         CASE WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
              WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.items'), '') <> 'ARRAY'
                THEN 'no_items'
              WHEN json_array_length(body, '$.items') = 0 THEN 'empty_items' END AS reason,
         CAST(length(body) AS INTEGER) AS body_chars
  FROM api_pages
) WHERE reason IS NOT NULL
"""


def missing_thumbnail_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page items with no snippet or no high-resolution thumbnail URL (no other size is used)."""
    items = page_item_rows(read_api_pages(spark, tables_dir))
    return items.select(
        "page_id", "item_index", F.col("item.id").alias("video_id"), item_problem(F.col("item")).alias("reason")
    ).where(F.col("reason").isNotNull())


MISSING_THUMBNAIL_ITEMS_SQL = _PAGE_ITEMS_BASE_SQL + """
SELECT page_id, item_index, json_extract_string(item, '$.id') AS video_id,
       CASE WHEN coalesce(json_type(item, '$.snippet'), 'NULL') = 'NULL' THEN 'no_snippet'
            ELSE 'no_high_url' END AS reason
FROM i
WHERE coalesce(json_type(item, '$.snippet'), 'NULL') = 'NULL'
   OR json_extract_string(item, '$.snippet.thumbnails.high.url') IS NULL
"""


def repeated_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested pages fetched more than once with identical body text.

    Pages are grouped by a SHA-256 digest of the body, so the shuffle carries
    32 bytes per page instead of the body.
    """
    pages = read_api_pages(spark, tables_dir)
    grouped = pages.groupBy(F.sha2(F.col("body"), 256).alias("digest")).agg(
        F.sort_array(F.collect_list("page_id")).alias("page_ids"),
        F.count("*").alias("n_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return grouped.where(F.col("n_fetches") >= 2).drop("digest")


REPEATED_PAGES_SQL = """
SELECT list_sort(list(page_id)) AS page_ids, count(*) AS n_fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM api_pages GROUP BY body HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- export files

_EXPORT_DOCS_BASE_SQL = """
WITH f AS (SELECT * FROM (SELECT path, written_at, body,
                  CASE WHEN json_valid(body) THEN json_type(body) END AS t FROM doc_files)
           WHERE t IN ('ARRAY', 'OBJECT')),
d AS (
  SELECT path AS source_file, CAST(k AS INTEGER) AS position, json_extract(body, '$[' || k || ']') AS doc
  FROM f, range(CAST(json_array_length(body) AS BIGINT)) r(k) WHERE t = 'ARRAY'
  UNION ALL
  SELECT path, 0, json(body) FROM f WHERE t = 'OBJECT'
)
"""

_DOC_ID_SQL = """CASE json_type(doc, '$._id')
      WHEN 'OBJECT' THEN json_extract_string(doc, '$._id."$oid"')
      WHEN 'VARCHAR' THEN json_extract_string(doc, '$._id') END"""


def object_id_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document in the export files, its document id as plain text."""
    docs = export_documents(read_doc_files(spark, tables_dir))
    return docs.select("source_file", "position", document_id_text(F.col("doc._id")).alias("doc_id"))


OBJECT_ID_STRINGS_SQL = _EXPORT_DOCS_BASE_SQL + f"SELECT source_file, position, {_DOC_ID_SQL} AS doc_id FROM d"


def labels_validity(labels):
    """(labels_valid, labels) of a parsed label list: valid when a list of strings only."""
    items = F.try_variant_get(labels, "$", "array<variant>")
    valid = F.coalesce(F.forall(items, lambda e: F.schema_of_variant(e) == F.lit("STRING")), F.lit(False))
    return valid, F.when(valid, F.try_variant_get(labels, "$", "array<string>"))


def parse_labels_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document in the export files, whether its label list is a well-formed list of strings."""
    docs = export_documents(read_doc_files(spark, tables_dir), LABELS_DDL)
    valid, labels = labels_validity(F.col("doc.analysis.labels"))
    return docs.select("source_file", "position", valid.alias("labels_valid"), labels.alias("labels"))


PARSE_LABELS_JSON_SQL = _EXPORT_DOCS_BASE_SQL + """
, l AS (SELECT source_file, position, json_extract(doc, '$.analysis.labels') AS lab FROM d)
, v AS (
  SELECT source_file, position, lab,
         coalesce(json_type(lab) = 'ARRAY' AND
                  len(list_filter(json_extract(lab, '$[*]'), lambda e: json_type(e) <> 'VARCHAR')) = 0, false) AS ok
  FROM l
)
SELECT source_file, position, ok AS labels_valid,
       CASE WHEN ok THEN CAST(json_extract_string(lab, '$[*]') AS VARCHAR[]) END AS labels
FROM v
"""


@dataclass(frozen=True)
class Collection:
    """A standing collection of documents: loads add to it, and nothing is de-duplicated.

    Three tables lie under ``path``: ``documents``, ``quarantine`` for text that gave no
    document, and ``files`` with every file that has been dealt with, good or bad.  Each
    load writes a folder of its own in each of them, so a load that is repeated under
    the same ``load_id`` after a stop replaces what it had written.
    """

    spark: SparkSession
    path: str

    def table(self, name: str, schema: str, without: str | None = None) -> DataFrame:
        """One of the tables, on request without one load; empty before the first load."""
        try:
            rows = self.spark.read.schema(f"{schema}, load STRING").parquet(f"{self.path}/{name}")
        except AnalysisException:
            rows = self.spark.createDataFrame([], f"{schema}, load STRING")
        return (rows if without is None else rows.where(F.col("load") != without)).drop("load")

    @property
    def documents(self) -> DataFrame:
        return self.table("documents", VIDEO_DOC_DDL)

    @property
    def files(self) -> DataFrame:
        return self.table("files", "path STRING, n_documents BIGINT")

    def start_with(self, docs: DataFrame) -> None:
        """Adds documents that are already in the collection's layout, as they are."""
        docs.write.parquet(f"{self.path}/documents/load=start-{uuid.uuid4().hex}")

    def append(self, documents: DataFrame, rejected: DataFrame, files: DataFrame, load_id: str | None = None) -> DataFrame:
        """Appends documents (``source_file``, ``position``, ``doc``) and returns them as stored.

        ``rejected`` has ``source_file``, ``reason`` and ``body``; ``files`` has the
        ``path`` of every file of the load.
        """
        load_id = load_id or uuid.uuid4().hex
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        target = f"{self.path}/documents/load={load_id}"
        others = self.table("documents", VIDEO_DOC_DDL, without=load_id)
        collection_rows(documents, stamp, load_id, others).write.mode("overwrite").parquet(target)
        rejected.write.mode("overwrite").parquet(f"{self.path}/quarantine/load={load_id}")
        loaded = self.spark.read.schema(VIDEO_DOC_DDL).parquet(target)
        counts = loaded.groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("n_documents"))
        files.select("path").distinct().join(counts, "path", "left").select(
            "path", F.coalesce("n_documents", F.lit(0)).alias("n_documents")
        ).write.mode("overwrite").parquet(f"{self.path}/files/load={load_id}")
        return loaded


def load_export_files(files: DataFrame, collection: Collection, load_id: str | None = None) -> DataFrame:
    """Appends every document of ``files`` (``path``, ``written_at``, ``body``); returns them as stored."""
    bad = files.where(file_shape(F.col("body")) == "invalid").select(
        F.col("path").alias("source_file"), F.lit("unparseable").alias("reason"), "body"
    )
    return collection.append(export_documents(files), bad, files, load_id)


def load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every export file and append its documents to the standing collection of the workspace.

    Every run appends them again.  Returned: one row per appended document.
    """
    files = read_doc_files(spark, tables_dir)
    load_export_files(files, Collection(spark, workspace_path(spark, "collection")))
    return load_report(files)


def load_report(files: DataFrame) -> DataFrame:
    """Per document of ``files``: where it came from, its ids, raw view count and fetch time."""
    docs = export_documents(files)
    return docs.select(
        "source_file",
        "position",
        F.col("doc.id").alias("video_id"),
        document_id_text(F.col("doc._id")).alias("doc_id"),
        F.col("doc.statistics.viewCount").alias("view_count_text"),
        document_fetch_time(F.col("doc")).alias("fetched_at"),
    )


LOAD_DOCUMENTS_SQL = _EXPORT_DOCS_BASE_SQL + f"""
SELECT source_file, position, json_extract_string(doc, '$.id') AS video_id, {_DOC_ID_SQL} AS doc_id,
       json_extract_string(doc, '$.statistics.viewCount') AS view_count_text,
       TRY_CAST(json_extract_string(doc, '$.fetchedAt') AS TIMESTAMPTZ) AS fetched_at
FROM d
"""


def grow_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the export files to a collection that holds all stored documents; counts per source file.

    The collection stays in the workspace, where further loads can add to it.
    """
    collection = Collection(spark, fresh_path(spark, "collections"))
    collection.start_with(read_video_docs(spark, tables_dir))
    before = collection.documents.groupBy("source_file").agg(F.count("*").alias("n_before"))
    before.write.parquet(f"{collection.path}/before")
    added = load_export_files(read_doc_files(spark, tables_dir), collection).groupBy("source_file").agg(F.count("*").alias("n_added"))
    n_before, n_added = F.coalesce("n_before", F.lit(0)), F.coalesce("n_added", F.lit(0))
    return spark.read.parquet(f"{collection.path}/before").join(added, "source_file", "full").select(
        "source_file", n_before.alias("n_before"), n_added.alias("n_added"), (n_before + n_added).alias("n_documents")
    )


GROW_COLLECTION_SQL = _EXPORT_DOCS_BASE_SQL + """
, b AS (SELECT source_file, count(*) AS n_before FROM video_docs GROUP BY 1),
a AS (SELECT source_file, count(*) AS n_added FROM d GROUP BY 1)
SELECT source_file, coalesce(n_before, 0) AS n_before, coalesce(n_added, 0) AS n_added,
       coalesce(n_before, 0) + coalesce(n_added, 0) AS n_documents
FROM b FULL JOIN a USING (source_file)
"""


def load_json_folder(folder: str, collection: Collection) -> DataFrame:
    """Appends the documents of all JSON files below a folder; returns them as read.

    Files may hold an array of documents, one document, or one document per line.
    """
    documents, rejected = read_json_folder(collection.spark, folder)
    path = F.col("source_file").alias("path")
    collection.append(documents, rejected, documents.select(path).unionByName(rejected.select(path)))
    return documents


def folder_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of JSON files into a new collection; one row per document."""
    documents = load_json_folder(folder, Collection(spark, fresh_path(spark, "collections")))
    labels = F.size("doc.analysis.labels")
    return documents.select(
        F.col("doc.id").alias("video_id"),
        document_id_text(F.col("doc._id")).alias("doc_id"),
        F.col("doc.statistics.viewCount").alias("view_count_text"),
        document_fetch_time(F.col("doc")).alias("fetched_at"),
        F.when(labels >= 0, labels).cast("int").alias("n_labels"),
    )


def pending_export_files(files: DataFrame, docs: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Export files whose path is neither the ``source_file`` of a stored document nor recorded in ``done``.

    Paths compare exactly.  Written as an anti join against the distinct
    paths; adaptive execution broadcasts that side when it is small.
    """
    loaded = docs.select(F.col("source_file").alias("path"))
    if done is not None:
        loaded = loaded.unionByName(done.select("path"))
    return files.join(loaded.distinct(), on="path", how="left_anti")


def resume_load(files: DataFrame, collection: Collection) -> DataFrame:
    """Append what an interrupted load left over and return those files.

    Afterwards no file is pending: bad and empty files are recorded too.
    """
    spark = collection.spark
    step = f"{collection.path}/pending/{uuid.uuid4().hex}"
    pending_export_files(files, collection.documents, collection.files).write.parquet(step)
    pending = spark.read.parquet(step)
    load_export_files(pending, collection)
    return pending


def resume_document_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export files that a stopped load left over, valid or not, and list them."""
    collection = Collection(spark, fresh_path(spark, "collections"))
    collection.start_with(read_video_docs(spark, tables_dir))
    return resume_load(read_doc_files(spark, tables_dir), collection).select(
        "path",
        "written_at",
        (file_shape(F.col("body")) != "invalid").alias("is_valid"),
        document_count(F.col("body")).alias("n_documents"),
    )


RESUME_DOCUMENT_LOAD_SQL = """
SELECT path, written_at, coalesce(t IN ('ARRAY', 'OBJECT'), false) AS is_valid,
       CAST(CASE WHEN t = 'ARRAY' THEN json_array_length(body) WHEN t = 'OBJECT' THEN 1 ELSE 0 END
            AS INTEGER) AS n_documents
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS t FROM doc_files) WHERE path NOT IN (SELECT source_file FROM video_docs WHERE source_file IS NOT NULL)
"""


# ---------------------------------------------------------------- the collection

def scan_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full scan of the collection with its declared schema; nothing filtered or dropped."""
    docs = read_video_docs(spark, tables_dir)
    return docs.select(
        "_id",
        "id",
        F.col("snippet.channelId").alias("channel_id"),
        F.col("statistics.viewCount").alias("view_count_text"),
        F.size("analysis.labels").cast("int").alias("n_labels"),
        "loaded_at",
    ).withColumn("n_labels", F.when(F.col("n_labels") >= 0, F.col("n_labels")))


SCAN_COLLECTION_SQL = """
SELECT _id, id, snippet.channelId AS channel_id, statistics.viewCount AS view_count_text,
       CAST(len(analysis.labels) AS INTEGER) AS n_labels, loaded_at
FROM video_docs
"""


def thumbnail_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document's high-resolution thumbnail URL; no fallback to other sizes."""
    docs = read_video_docs(spark, tables_dir)
    url = F.col("snippet.thumbnails.high.url")
    return docs.select("_id", F.col("id").alias("video_id"), url.alias("url"), url.isNotNull().alias("has_url"))


THUMBNAIL_URLS_SQL = """
SELECT _id, id AS video_id, snippet.thumbnails.high.url AS url,
       snippet.thumbnails.high.url IS NOT NULL AS has_url
FROM video_docs
"""


def write_collection_json(docs: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the documents as JSON Lines, nulls and microseconds kept."""
    (
        docs.write.mode("overwrite")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_collection_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines written by ``write_collection_json`` with the collection's schema."""
    return (
        spark.read.schema(VIDEO_DOC_DDL)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def export_collection_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole collection as JSON Lines and return what reads back."""
    target = workspace_path(spark, "exports", "collection_json")
    write_collection_json(read_video_docs(spark, tables_dir), target)
    back = read_collection_json(spark, target)
    return back.select(
        "_id",
        "id",
        "source_file",
        F.when(F.size("analysis.labels") >= 0, F.size("analysis.labels")).cast("int").alias("n_labels"),
        F.col("statistics.viewCount").alias("view_count_text"),
        "loaded_at",
    )


EXPORT_COLLECTION_JSON_SQL = """
SELECT _id, id, source_file, CAST(len(analysis.labels) AS INTEGER) AS n_labels,
       statistics.viewCount AS view_count_text, loaded_at
FROM video_docs
"""
