"""Prepares a corpus for training: five stages, each on what the one before it kept.

1. Language: documents whose language cannot be told go.
2. Near duplicates: one document of each group of near copies stays, the one with the
   smallest id.
3. Repeated passages: words that an earlier document already has are cut out; a document
   that consists of nothing else goes.
4. Benchmark text: documents that contain benchmark passages go.
5. Tokens: the remaining documents as token ids, checked by decoding them again.

Every stage but the last returns the columns of the documents it was given.  ``run``
writes each stage's result as Parquet and reads it again for the next, so a lost executor
costs no more than one stage, and each stage's work can be looked at on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import bpe, contamination, language, passages, similar
from viewlens.llm.vocabulary import read_vocabulary
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised, by a model trained on those that name theirs."""
    return language.identify(docs, language.train(docs)).where("accepted").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that are near copies of one with a smaller id."""
    copies = similar.link_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have."""
    return passages.cut_passages(docs, passages.repeated_passages(docs))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = contamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.where(F.size("spans") > 0).select("doc_id"), "doc_id", "left_anti")


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, their number, and the digest of the bytes that they decode to."""
    ranks = read_vocabulary(bpe.RANKS)
    return bpe.round_trip(docs, ranks).select(
        "doc_id", "ids", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark text", without_benchmark_text),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, starting from the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
