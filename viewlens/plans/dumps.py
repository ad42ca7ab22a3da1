"""Loading a document database's dump file as a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.sources.bson_dump import read_dump
from viewlens.sources.schemas import VIDEO_DOC_DDL
from viewlens.workspace import fresh_path


def import_dump(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Writes the documents of a dump to a collection table and returns it.

    The table has the collection's columns and ``document``, the whole document as JSON text,
    which keeps fields that the collection doesn't declare.
    """
    documents = read_dump(spark, path).select(F.from_json("document", VIDEO_DOC_DDL).alias("doc"), "document")
    documents.select("doc.*", "document").write.parquet(target)
    return spark.read.parquet(target)


def import_collection_dump(spark: SparkSession, path: str) -> DataFrame:
    """Import a dump file as a new collection; one row per document, none filtered or merged."""
    return import_dump(spark, path, fresh_path(spark, "collections", "imported")).select(
        "_id", "id", F.col("snippet.title").alias("title"), F.col("statistics.viewCount").alias("view_count_text"),
        *[F.col(f"analysis.{c}").alias(c) for c in ("labels", "num_faces", "dominant_colors")],
        "fetched_at", "loaded_at", "source_file")
