"""Colours of thumbnails from their own pixels, without an outside annotator."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.png import UnreadableImage, read_png
from viewlens.sources.tables import read_table
from viewlens.workspace import fresh_path

#: Values of a channel that count as one shade, and colours reported.
SHADE, COLOURS = 32, 3
PALETTE_DDL = "width int, height int, dominant_colors array<struct<red: double, green: double, blue: double>>"


def dominant_colours(pixels: np.ndarray) -> list[dict]:
    """The mean colours of the largest groups of pixels whose channels have equal shades; ties to the darker red, green, blue."""
    flat = pixels.reshape(-1, 3).astype(np.int64)
    steps = -(-256 // SHADE)
    group = (flat // SHADE) @ np.array([steps * steps, steps, 1])
    count = np.bincount(group, minlength=steps**3)
    largest = np.argsort(-count, kind="stable")[:COLOURS]
    means = [np.bincount(group, flat[:, c], steps**3)[largest] / np.maximum(count[largest], 1) for c in range(3)]
    return [dict(zip(("red", "green", "blue"), map(float, mean))) for mean, n in zip(zip(*means), count[largest]) if n]


def read_palettes(images: DataFrame) -> DataFrame:
    """``image_id``, ``url``, size and ``dominant_colors`` of each image, or the ``problem`` that keeps it from being read."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for content in frame["content"]:
                try:
                    if content is None:
                        raise UnreadableImage("no content")
                    pixels = read_png(bytes(content))
                    rows.append((pixels.shape[1], pixels.shape[0], dominant_colours(pixels), None))
                except UnreadableImage as error:
                    rows.append((None, None, None, str(error)))
            found = pd.DataFrame(rows, columns=["width", "height", "dominant_colors", "problem"], dtype=object)
            yield pd.concat([frame[["image_id", "url"]].reset_index(drop=True), found], axis=1)

    return images.select("image_id", "url", "content").mapInPandas(run, f"image_id bigint, url string, {PALETTE_DDL}, problem string")


def image_palettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every stored image's dominant colours; images that can't be read go to quarantine."""
    target = fresh_path(spark, "palettes")
    read_palettes(read_table(spark, tables_dir, "thumbnail_images")).write.parquet(f"{target}/images")
    images = spark.read.parquet(f"{target}/images")
    images.where(F.col("problem").isNotNull()).select("image_id", "url", "problem").write.parquet(f"{target}/quarantine")
    return images.where(F.col("problem").isNull()).drop("problem")
