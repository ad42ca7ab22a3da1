"""Flat exports of the collection: one column per leaf path, lists as JSON text,
numbers widened to DOUBLE, the rest as text, and the vision/metadata split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators.flatten import encode_lists_as_json, flatten, split_columns, stringify, widen_numbers
from viewlens.sources.tables import read_video_docs

VISION_COLUMNS = ["analysis_text", "analysis_labels", "analysis_num_faces", "analysis_dominant_colors"]
LIST_COLUMNS = ["snippet_tags", "analysis_labels", "analysis_dominant_colors"]
INTEGER_LEAVES = [
    "snippet_thumbnails_default_width", "snippet_thumbnails_default_height",
    "snippet_thumbnails_high_width", "snippet_thumbnails_high_height", "analysis_num_faces",
]


def flat_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten(read_video_docs(spark, tables_dir))


def flatten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document flattened to one column per leaf path; lists kept whole."""
    return flat_documents(spark, tables_dir)


FLATTEN_DOCUMENTS_SQL = """
SELECT _id, id, snippet.publishedAt AS snippet_publishedAt, snippet.channelId AS snippet_channelId,
       snippet.channelTitle AS snippet_channelTitle, snippet.title AS snippet_title,
       snippet.description AS snippet_description, snippet.tags AS snippet_tags,
       snippet.categoryId AS snippet_categoryId, snippet.defaultLanguage AS snippet_defaultLanguage,
       snippet.thumbnails."default".url AS snippet_thumbnails_default_url,
       snippet.thumbnails."default".width AS snippet_thumbnails_default_width,
       snippet.thumbnails."default".height AS snippet_thumbnails_default_height,
       snippet.thumbnails.high.url AS snippet_thumbnails_high_url,
       snippet.thumbnails.high.width AS snippet_thumbnails_high_width,
       snippet.thumbnails.high.height AS snippet_thumbnails_high_height,
       statistics.viewCount AS statistics_viewCount, statistics.likeCount AS statistics_likeCount,
       statistics.commentCount AS statistics_commentCount,
       analysis.labels AS analysis_labels, analysis.text AS analysis_text,
       analysis.num_faces AS analysis_num_faces, analysis.dominant_colors AS analysis_dominant_colors,
       fetched_at, loaded_at, source_file
FROM video_docs
"""


def encode_nested_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened documents with every list cell as JSON text."""
    return encode_lists_as_json(flat_documents(spark, tables_dir)).select("_id", *LIST_COLUMNS)


def widen_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened documents with every integer or floating column as DOUBLE."""
    return widen_numbers(flat_documents(spark, tables_dir)).select("_id", *INTEGER_LEAVES)


WIDEN_NUMERICS_SQL = """
SELECT _id, CAST(snippet.thumbnails."default".width AS DOUBLE) AS snippet_thumbnails_default_width,
       CAST(snippet.thumbnails."default".height AS DOUBLE) AS snippet_thumbnails_default_height,
       CAST(snippet.thumbnails.high.width AS DOUBLE) AS snippet_thumbnails_high_width,
       CAST(snippet.thumbnails.high.height AS DOUBLE) AS snippet_thumbnails_high_height,
       CAST(analysis.num_faces AS DOUBLE) AS analysis_num_faces
FROM video_docs
"""


def stringify_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded and widened flat documents with every other column as text, nulls kept."""
    flat = stringify(widen_numbers(encode_lists_as_json(flat_documents(spark, tables_dir))))
    return flat.select("_id", "statistics_viewCount", "fetched_at", "loaded_at")


def split_vision_tables(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vision table of the analysis columns, metadata table of the rest), both keyed by ``_id``."""
    return split_columns(flat, "_id", VISION_COLUMNS)


def split_vision_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vision table of the flattened documents (see ``split_vision_tables``)."""
    vision, _ = split_vision_tables(flat_documents(spark, tables_dir))
    return vision


SPLIT_VISION_COLUMNS_SQL = """
SELECT _id, analysis.text AS analysis_text, analysis.labels AS analysis_labels,
       analysis.num_faces AS analysis_num_faces, analysis.dominant_colors AS analysis_dominant_colors
FROM video_docs
"""
