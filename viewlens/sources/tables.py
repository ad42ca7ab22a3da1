"""Reading the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one folder.
Readers return lazy DataFrames, so the column pruning and filters of the job
that uses them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.sources.schemas import VIDEO_DOC_DDL


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_video_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document collection with its declared nested schema."""
    return spark.read.schema(VIDEO_DOC_DDL).parquet(table_path(tables_dir, "video_docs"))


def read_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def read_thumbnails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "thumbnails")


def read_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "annotations")


def read_doc_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "doc_files")
