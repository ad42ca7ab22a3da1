"""A standing store of annotator responses, one image after another sent only once.

Responses are kept by the digest of the image's bytes, so an image that lies under many
URLs is sent once.  Images go out in batches; those of a batch that fail are sent
again after a pause, without the others.  Later runs send only images without a
successful response.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.enrich import RESPONSE_STRUCT_DDL, Annotator, image_header_annotator
from viewlens.operators.fetches import content_digest
from viewlens.workspace import is_written

#: Takes images and gives a response, or the exception that stands for one, for each.
BatchAnnotator = Callable[[list[bytes]], list]
STORE_DDL = "digest string, annotated_at timestamp, error string, response string"


@dataclass(frozen=True)
class CallSettings:
    batch: int = 16         # images in one call
    attempts: int = 3
    pause: float = 1.0      # before the second attempt; doubles with each further one


def one_by_one(factory: Callable[[], Annotator]) -> Callable[[], BatchAnnotator]:
    """Lets an annotator of single images take batches."""

    def build() -> BatchAnnotator:
        annotate = factory()

        def each(content: bytes):
            try:
                return annotate("", content)
            except Exception as error:
                return error

        return lambda images: [each(content) for content in images]

    return build


def send_images(images: DataFrame, factory: Callable[[], BatchAnnotator], settings: CallSettings = CallSettings()) -> DataFrame:
    """Sends every row of ``digest`` and ``content``; returns each image's last response (see ``STORE_DDL``)."""

    def send(annotate: BatchAnnotator, contents: list[bytes]) -> list:
        try:
            found = annotate(contents)
        except Exception as error:
            return [error] * len(contents)
        if len(found) != len(contents):
            return [ValueError(f"{len(found)} responses for {len(contents)} images")] * len(contents)
        return found

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        annotate = factory()
        for frame in frames:
            for first in range(0, len(frame), settings.batch):
                some = frame.iloc[first : first + settings.batch]
                contents = [bytes(c) for c in some["content"]]
                found = send(annotate, contents)
                for number in range(1, settings.attempts):
                    failed = [i for i, response in enumerate(found) if isinstance(response, Exception)]
                    if not failed:
                        break
                    time.sleep(settings.pause * 2 ** (number - 1))
                    for i, response in zip(failed, send(annotate, [contents[i] for i in failed])):
                        found[i] = response
                stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                errors = [f"{type(r).__name__}: {r}" if isinstance(r, Exception) else None for r in found]
                bodies = [None if isinstance(r, Exception) else json.dumps(r) for r in found]
                yield pd.DataFrame({"digest": some["digest"].to_numpy(), "annotated_at": stamp, "error": errors, "response": bodies})

    return images.select("digest", "content").mapInPandas(run, STORE_DDL)


def annotate_once(images: DataFrame, store: str, factory: Callable[[], BatchAnnotator] | None = None,
                  settings: CallSettings = CallSettings()) -> DataFrame:
    """Responses for all ``images`` (``url``, each once, and ``content``), like the table ``annotations``.

    Images whose bytes have a successful response in the folder ``store`` are not sent; new
    responses are added there before anything reads them.
    """
    spark = images.sparkSession
    if not is_written(spark, f"{store}/run=start"):
        spark.createDataFrame([], STORE_DDL).write.mode("overwrite").parquet(f"{store}/run=start")
    read = lambda: spark.read.option("basePath", store).parquet(f"{store}/run=*").drop("run")
    digests = images.select("url", content_digest(F.col("content")).alias("digest"))
    answered = read().where("error IS NULL").select("digest")
    # One URL stands for all with the same bytes; the bytes themselves are never grouped.
    senders = digests.join(answered, "digest", "left_anti").groupBy("digest").agg(F.min("url").alias("url"))
    missing = images.select("url", "content").join(senders, "url")
    send_images(missing, factory or one_by_one(image_header_annotator), settings).write.parquet(f"{store}/run={uuid.uuid4().hex}")
    newest = read().groupBy("digest").agg(
        F.max(F.struct(F.col("error").isNull().alias("ok"), "annotated_at", "error", "response")).alias("newest"))
    found = digests.join(newest, "digest").select(
        "url", "newest.annotated_at", "newest.error", F.from_json("newest.response", RESPONSE_STRUCT_DDL).alias("r"))
    return found.select(F.xxhash64("url", "annotated_at").alias("response_id"), "url", "annotated_at", "error", "r.*")
