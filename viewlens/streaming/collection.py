"""Structured Streaming jobs over the document collection.

Sources are folders that receive new Parquet files as documents arrive; Spark's file
source takes each file once and records its progress in the checkpoint.  Results that
are revised as data arrives (first copies, running totals, window counts) go to a
standing table.  Each micro-batch writes the rows it revises to a folder of its own, and
the end of a run merges these folders into the table at once: they replace the rows with
the same key.  A batch that is replayed after a restart writes its folder again, so output
is neither lost nor repeated, and readers only ever read one version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.counts import parse_count
from viewlens.functions.labels import distinct_normalized_labels
from viewlens.operators.latest import latest_per_key
from viewlens.sources.schemas import VIDEO_DOC_DDL
from viewlens.workspace import StandingTable


def file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``path``, oldest first.

    By default a micro-batch takes all files that have arrived.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def document_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, VIDEO_DOC_DDL, max_files_per_trigger)


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in no more partitions than the cluster has cores.

    Each micro-batch opens and saves every partition of the state, however few rows it holds.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_batches(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass each micro-batch of a stream to ``handle``, up to the end of its input."""
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    with state_partitions(rows.sparkSession):
        query = writer.foreachBatch(handle).trigger(availableNow=True).start()
    query.awaitTermination()


def run_merged(rows: DataFrame, keys: list[str], output: str, checkpoint: str) -> None:
    """Run a stream of revised rows to the end of its input and merge them into a standing table."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/revised/version={batch_id}")

    run_batches(rows, keep, checkpoint)
    merge_revised(rows.sparkSession, keys, output)


def merge_revised(spark: SparkSession, keys: list[str], output: str) -> None:
    """Merge the batches that the standing table does not have yet: per key, the row of the newest batch stays."""
    table, revised = StandingTable(spark, f"{output}/merged"), StandingTable(spark, f"{output}/revised")
    merged = max(table.versions(), default=-1)
    batches = [v for v in revised.versions() if v > merged]
    if not batches:
        return
    # Read below their common folder, the rows have the batch as column ``version``.
    rows = spark.read.option("basePath", revised.path).parquet(*[f"{revised.path}/version={v}" for v in batches])
    columns = [c for c in rows.columns if c != "version"]
    known = table.read()
    if known is not None:
        rows = known.withColumn("version", F.lit(merged)).unionByName(rows)
    payload = [c for c in columns if c not in keys]
    table.replace(latest_per_key(rows, keys=keys, order=["version"], payload=payload).select(columns), batches[-1])


def merged_rows(spark: SparkSession, output: str) -> DataFrame:
    """The current rows of a table written by ``run_merged``."""
    rows = StandingTable(spark, f"{output}/merged").read()
    if rows is None:
        raise FileNotFoundError(f"no stream output yet under {output}")
    return rows


# ---------------------------------------------------------------- de-duplication

SNAPSHOT_KEYS = ["id", "fetched_at", "passed"]


def dedupe_document_stream(docs: DataFrame, watermark: str = "90 days") -> DataFrame:
    """Per snapshot (id, fetched_at), its first document by ``loaded_at`` then ``_id``.

    Rows with no id or no fetch time pass through: their own ``_id`` is part of their
    key (``passed``).  A snapshot's state is dropped once the watermark on
    ``fetched_at`` passes it.
    """
    whole = F.col("id").isNotNull() & F.col("fetched_at").isNotNull()
    keyed = docs.withWatermark("fetched_at", watermark).withColumn("passed", F.when(~whole, F.col("_id")))
    first = keyed.groupBy(*SNAPSHOT_KEYS).agg(F.min(F.struct("loaded_at", "_id")).alias("first"))
    return first.select(*SNAPSHOT_KEYS, F.col("first._id").alias("_id"))


# ---------------------------------------------------------------- windowed label counts

def label_counts_by_day(docs: DataFrame, watermark: str = "90 days") -> DataFrame:
    """Documents per normalised label and UTC day of ``fetched_at``, revised as documents arrive."""
    labels = docs.where(F.col("fetched_at").isNotNull() & F.col("analysis.labels").isNotNull()).select(
        "fetched_at", F.explode(distinct_normalized_labels(F.col("analysis.labels"))).alias("label")
    )
    counts = (
        labels.withWatermark("fetched_at", watermark)
        .groupBy(F.window("fetched_at", "1 day").alias("w"), "label")
        .agg(F.count("*").alias("n_documents"))
    )
    return counts.select(F.col("w.start").alias("window_start"), "label", "n_documents")


# ---------------------------------------------------------------- channel totals

def channel_video_updates(docs: DataFrame) -> DataFrame:
    """Per (channel, video): document count, latest fetch time and the current document's views."""
    views = parse_count(F.col("statistics.viewCount"))
    return docs.groupBy(F.col("snippet.channelId").alias("channel_id"), "id").agg(
        F.count("*").alias("n_documents"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.struct("fetched_at", "loaded_at", "_id", views.alias("views"))).alias("current"),
    )


def channel_totals(per_video: DataFrame) -> DataFrame:
    """Per channel totals from the current (channel, video) rows."""
    return per_video.groupBy("channel_id").agg(
        F.sum("n_documents").alias("n_documents"),
        F.count("id").alias("n_videos"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.coalesce(F.sum(F.when(F.col("id").isNotNull(), F.coalesce("current.views", F.lit(0.0)))), F.lit(0.0))
        .alias("total_views"),
    )


# ---------------------------------------------------------------- late rows

def hourly_documents(docs: DataFrame, watermark: str) -> DataFrame:
    """Documents per hour of ``fetched_at``, without those that arrive later than the watermark allows."""
    timed = docs.where(F.col("fetched_at").isNotNull()).withWatermark("fetched_at", watermark)
    return timed.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(F.count("*").alias("n_documents")).select(
        F.col("w.start").alias("window_start"), "n_documents"
    )


def count_arrivals(docs: DataFrame, output: str, checkpoint: str) -> None:
    """Run a stream to the end of its input and write how many documents with a fetch time each batch has."""

    def count(batch: DataFrame, batch_id: int) -> None:
        counted = batch.agg(F.count("fetched_at").alias("n_documents"))
        counted.write.mode("overwrite").parquet(f"{output}/version={batch_id}")

    run_batches(docs, count, checkpoint)


def late_row_report(docs: DataFrame, output: str, checkpoint: str, watermark: str = "1 hour") -> DataFrame:
    """One row: documents that arrived, that were dropped as too late, that were counted, and the windows.

    What was dropped is what arrived without being counted, by the tables of two streams: it
    covers all batches since the first, restarts included.
    """
    spark = docs.sparkSession
    count_arrivals(docs, f"{output}/arrived", f"{checkpoint}/arrived")
    run_merged(hourly_documents(docs, watermark), ["window_start"], f"{output}/counted", f"{checkpoint}/counted")
    total = F.coalesce(F.sum("n_documents"), F.lit(0))
    arrived = spark.read.parquet(f"{output}/arrived").agg(total.alias("n_input"))
    counted = merged_rows(spark, f"{output}/counted").agg(total.alias("n_aggregated"), F.count("*").alias("n_windows"))
    return arrived.join(counted).select(
        "n_input", (F.col("n_input") - F.col("n_aggregated")).alias("n_dropped_late"), "n_aggregated", "n_windows"
    )
