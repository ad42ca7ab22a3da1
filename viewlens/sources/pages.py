"""Harvested video-list pages.

Each ``api_pages`` row holds one page fetch as JSON text.  A page feeds the
pipeline only when its body is valid JSON whose top level is an object with an
``items`` list; its items are then read with the declared item schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.counts import parse_integer_count
from viewlens.functions.json_text import json_shape
from viewlens.functions.time import parse_utc_instant
from viewlens.sources.schemas import PAGE_DDL


def page_problem(body: Column) -> Column:
    """Why a page cannot feed enrichment, or NULL when it can.

    ``invalid_json`` when the body is not valid JSON (truncated or empty);
    ``no_items`` when the top level is not an object with an items list;
    ``empty_items`` when that list is empty.
    """
    shape = json_shape(body)
    n_items = F.size(F.from_json(body, "items ARRAY<STRING>")["items"])
    return (
        F.when(shape == "invalid", F.lit("invalid_json"))
        .when((shape != "object") | F.coalesce(n_items < 0, F.lit(True)), F.lit("no_items"))
        .when(n_items == 0, F.lit("empty_items"))
    )


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``problem`` and the body read with the declared page schema as ``page``."""
    return pages.select(
        "*",
        page_problem(F.col("body")).alias("problem"),
        F.from_json(F.col("body"), PAGE_DDL).alias("page"),
    )


def page_item_rows(pages: DataFrame) -> DataFrame:
    """One row per item of every usable page: ``page_id``, ``fetched_at``, ``item_index``, ``item``.

    A page that fails to parse, or has no items list, gives no rows; an item
    listed on two pages gives two rows.
    """
    usable = parsed_pages(pages).where(
        (F.col("problem").isNull() | (F.col("problem") == "empty_items"))
    )
    return usable.select(
        "page_id", "fetched_at", F.posexplode(F.col("page.items")).alias("item_index", "item")
    ).withColumn("item_index", F.col("item_index").cast("int"))


def typed_items(items: DataFrame) -> DataFrame:
    """Typed columns of page items (see ``page_item_rows``)."""
    stats = F.col("item.statistics")
    return items.select(
        "page_id",
        "item_index",
        F.col("item.id").alias("video_id"),
        F.col("item.snippet.channelId").alias("channel_id"),
        parse_utc_instant(F.col("item.snippet.publishedAt")).alias("published_at"),
        F.col("item.snippet.thumbnails.high.url").alias("thumbnail_url"),
        parse_integer_count(stats["viewCount"]).alias("view_count"),
        parse_integer_count(stats["likeCount"]).alias("like_count"),
        parse_integer_count(stats["commentCount"]).alias("comment_count"),
    )


def item_problem(item: Column) -> Column:
    """``no_snippet`` or ``no_high_url`` for items that cannot be enriched, else NULL."""
    return (
        F.when(item["snippet"].isNull(), F.lit("no_snippet"))
        .when(item["snippet"]["thumbnails"]["high"]["url"].isNull(), F.lit("no_high_url"))
    )
