"""Streaming loading of export files and enrichment of harvested pages.

Both jobs handle each micro-batch with ``foreachBatch`` and write the output of batch N
to a folder of its own, so a batch replayed after a restart replaces its own output
instead of adding to it; the checkpoint records which batches are committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.plans.enrichment import run_enrichment
from viewlens.plans.ingest import Collection, load_export_files, load_report
from viewlens.streaming.collection import file_stream

BATCH_COLUMN = "batch_id"
DOC_FILE_DDL = "path string, written_at timestamp, body string"
PAGE_DDL = "page_id bigint, fetched_at timestamp, search_term string, body string"


def load_file_stream(files: DataFrame, target: str, checkpoint: str) -> None:
    """Load each arriving export file once into ``target/collection``.

    Paths already taken are remembered in the checkpointed state, so a file
    sent again is not loaded twice.  Unreadable files go to
    the collection's quarantine; a per-document load report goes to ``target/loaded``.
    """
    once = files.dropDuplicates(["path"])

    collection = Collection(files.sparkSession, f"{target}/collection")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            load_export_files(batch, collection, load_id=f"batch-{batch_id}")
            load_report(batch).write.mode("overwrite").parquet(f"{target}/loaded/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    q = (
        once.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def stream_load(spark: SparkSession, landing: str, target: str, checkpoint: str) -> DataFrame:
    """Run ``load_file_stream`` over files arriving under ``landing`` and return the load report."""
    load_file_stream(file_stream(spark, landing, DOC_FILE_DDL), target, checkpoint)
    return spark.read.parquet(f"{target}/loaded").drop(BATCH_COLUMN)


def enrich_page_stream(pages: DataFrame, outcomes: DataFrame, target: str, checkpoint: str) -> None:
    """Enrich arriving pages, batch by batch, against the stored outcome of every fetched URL.

    ``outcomes`` should be a written table (``stored_outcomes``), because each batch reads it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = f"{target}/{BATCH_COLUMN}={batch_id}"
        run_enrichment(batch, outcomes, part).write.mode("overwrite").parquet(f"{part}/enriched")

    q = (
        pages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def enriched_output(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/*/enriched")
