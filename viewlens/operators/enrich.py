"""Enriching page items with thumbnail fetches and annotator responses.

``url_outcomes`` has one small row for each URL with a successful fetch: its analysis, or
none while no response succeeded.  ``enrich_items`` joins items to it once, which
gives either the analysis or the reason why there is none.

``annotate_images`` sends images to a pluggable annotator.  The annotator is
built once per partition and fed Arrow batches; every call gives one response
row, with the exception text in ``error`` when the call fails.
"""

from __future__ import annotations

import datetime as dt
import json
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.annotations import analysis_record, latest_successful_response
from viewlens.sources.pages import item_problem

ANALYSIS_COLUMNS = ("labels", "text", "num_faces", "dominant_colors")

RESPONSE_STRUCT_DDL = (
    "struct<label_annotations: array<struct<description: string, score: double>>, "
    "text_annotations: array<struct<description: string, locale: string>>, "
    "face_annotations: array<struct<face_id: int, detection_confidence: double>>, "
    "image_properties_annotation: struct<dominant_colors: struct<colors: array<struct<"
    "color: struct<red: double, green: double, blue: double>, score: double, pixel_fraction: double>>>>>"
)


def url_outcomes(fetches: DataFrame, responses: DataFrame) -> DataFrame:
    """``url`` and ``analysis`` for every URL with a successful fetch; the analysis is null without a response."""
    fetched = fetches.where(F.col("content").isNotNull()).select("url").distinct()
    chosen = latest_successful_response(
        responses,
        payload=["label_annotations", "text_annotations", "face_annotations", "image_properties_annotation"],
    )
    return fetched.join(chosen.select("url", analysis_record(chosen).alias("analysis")), "url", "left")


def enrich_items(items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``items`` with ``thumbnail_url``, ``analysis`` and, where there is no analysis, the ``reason``.

    ``items`` has ``page_id``, ``item_index`` and the parsed ``item``.  Reasons:
    ``no_snippet``/``no_high_url`` (no usable URL), ``no_fetch`` (no successful
    fetch), ``no_response`` (fetched but no successful response).  Items without a URL
    stay out of the join, where they would all have one key.
    """
    keyed = items.withColumn("thumbnail_url", F.col("item.snippet.thumbnails.high.url"))
    known = outcomes.select(F.col("url").alias("thumbnail_url"), "analysis", F.lit(True).alias("fetched"))
    joined = keyed.where(F.col("thumbnail_url").isNotNull()).join(known, "thumbnail_url", "left")
    reason = F.when(F.col("fetched").isNull(), "no_fetch").when(F.col("analysis").isNull(), "no_response")
    columns = [*items.columns, "thumbnail_url", "analysis"]
    return joined.select(*columns, reason.alias("reason")).unionByName(
        keyed.where(F.col("thumbnail_url").isNull()).select("*", item_problem(F.col("item")).alias("reason")),
        allowMissingColumns=True,
    )


def enriched_columns(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        "page_id", "item_index", F.col("item.id").alias("video_id"), "thumbnail_url",
        *[F.col(f"analysis.{c}").alias(c) for c in ANALYSIS_COLUMNS],
    )


def enriched_documents(enriched: DataFrame) -> DataFrame:
    """Whole items plus ``analysis`` and ``fetchedAt`` of their page, in the export document layout."""
    item_fields = ["kind", "etag", "id", "snippet", "statistics"]
    return enriched.select(
        *[F.col(f"item.{c}").alias(c) for c in item_fields],
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("fetchedAt"),
        "analysis",
    )


# ---------------------------------------------------------------- annotation

Annotator = Callable[[str, bytes], dict]


def image_header_annotator() -> Annotator:
    """An offline stand-in for a vision service.

    It recognises JPEG, PNG and WebP headers and decodes no pixels, so it reports no
    labels, text, faces or colours.  Other content raises, which the caller records as
    the response error.  Replace it with a client of a real vision service.
    """
    signatures = {b"\xff\xd8\xff": "jpeg", b"\x89PNG": "png", b"RIFF": "webp"}

    def annotate(url: str, content: bytes) -> dict:
        if not any(content.startswith(sig) for sig in signatures):
            raise ValueError("unsupported image format")
        return {"label_annotations": [], "text_annotations": [], "face_annotations": []}

    return annotate


def annotate_images(images: DataFrame, annotator_factory: Callable[[], Annotator] = image_header_annotator) -> DataFrame:
    """Annotate each ``(url, content)`` row once; returns response rows like the annotations table.

    Responses keep the annotator's error text; nothing is dropped.  Callers
    should persist the result before using it twice, since a recomputation
    would call the annotator again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        annotate = annotator_factory()
        for pdf in batches:
            out = []
            for url, content in zip(pdf["url"], pdf["content"]):
                stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    body, error = json.dumps(annotate(url, bytes(content))), None
                except Exception as exc:
                    body, error = None, f"{type(exc).__name__}: {exc}"
                out.append((url, stamp, error, body))
            yield pd.DataFrame(out, columns=["url", "annotated_at", "error", "response"])

    raw = images.select("url", "content").mapInPandas(
        run, "url string, annotated_at timestamp, error string, response string"
    )
    parsed = raw.select("url", "annotated_at", "error", F.from_json("response", RESPONSE_STRUCT_DDL).alias("r"))
    return parsed.select(F.xxhash64("url", "annotated_at").alias("response_id"), "url", "annotated_at", "error", "r.*")
