"""How sure the comparison of predictors is: bootstrap intervals of held-out R-squared.

A resample draws videos with replacement and takes all rows of each.  How often it draws a
video is a Poisson number made from hashes of the video's key and the resample's
number.  So all resamples are summed up in one pass, each task holds a few sums for every
resample only, and a repeated run draws the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.plans.evaluation import STAND_INS, test_rows
from viewlens.plans.features import LABEL

RESAMPLES = 4000
#: Chances that a video is drawn at most 0, 1, 2, ... times when once is expected.
_DRAWN = np.cumsum([np.exp(-1) / np.prod(np.arange(1, k + 1, dtype=float)) for k in range(20)])


def draws(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample (row) draws each of the keys (columns), which are 64-bit hashes."""
    with np.errstate(over="ignore"):
        mixed = keys.view(np.uint64)[None, :] + np.arange(1, resamples + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
    return np.searchsorted(_DRAWN, (mixed >> np.uint64(11)) / 2.0**53, "right")


def resample_sums(per_key: DataFrame, columns: list[str], resamples: int = RESAMPLES) -> DataFrame:
    """``resample`` and the sum of each column over the keys it draws; ``per_key`` has a row per ``key``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((resamples, len(columns)))
        for batch in batches:
            values = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns], axis=1)
            keys = batch.column("key").to_numpy()
            for first in range(0, len(keys), 1000):
                some = slice(first, first + 1000)
                sums += draws(keys[some], resamples) @ values[some]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(resamples)), *map(pa.array, sums.T)], ["resample", *columns])

    parts = per_key.mapInArrow(run, ", ".join(["resample bigint", *[f"{c} double" for c in columns]]))
    return parts.groupBy("resample").agg(*[F.sum(c).alias(c) for c in columns])


def lead_intervals(rows: DataFrame, predictions: dict[str, Column], key: str, label: str = LABEL,
                   resamples: int = RESAMPLES) -> DataFrame:
    """Per predictor: ``r2``, its 95 % interval, and that of the best predictor's lead over it.

    ``rows`` are held-out rows.  The interval of the lead is null for the best predictor, the
    first of those with the highest R-squared.  An interval of a lead that holds 0 says
    that another choice of videos could have turned the order round.  Without rows, or when
    all labels are equal, R-squared has no meaning and there are no rows.
    """
    spark = rows.sparkSession
    names = list(predictions)
    mean = rows.agg(F.avg(label)).first()[0]
    y = F.col(label) - F.lit(mean if mean is not None else 0.0)  # keeps the squares small
    per_key = rows.groupBy(F.xxhash64(key).alias("key")).agg(
        F.count("*").cast("double").alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"),
        *[F.sum((F.col(label) - p) ** 2).alias(f"e{i}") for i, p in enumerate(predictions.values())])
    columns = ["n", "y", "yy", *[f"e{i}" for i in range(len(names))]]
    spread = F.col("yy") - F.col("y") ** 2 / F.col("n")
    varies = (F.col("n") > 0) & (spread > 1e-12 * F.col("yy"))
    r2 = [(1 - F.col(f"e{i}") / spread).alias(f"r{i}") for i in range(len(names))]
    whole = per_key.agg(*[F.sum(c).alias(c) for c in columns]).where(varies).select(*r2).first()
    ddl = "model string, r2 double, r2_low double, r2_high double, lead_low double, lead_high double"
    if whole is None:
        return spark.createDataFrame([], ddl)
    best = max(range(len(names)), key=lambda i: (whole[i], -i))
    drawn = resample_sums(per_key, columns, resamples).where(varies).select(*r2)
    ends = F.array(F.lit(0.025), F.lit(0.975))
    found = drawn.agg(*[F.percentile(F.col(f"r{i}"), ends) for i in range(len(names))],
                      *[F.percentile(F.col(f"r{best}") - F.col(f"r{i}"), ends) for i in range(len(names))]).first()
    own, lead = found[: len(names)], found[len(names):]
    return spark.createDataFrame(
        [(name, whole[i], *(own[i] or (None, None)), *((None, None) if i == best or not lead[i] else lead[i])) for i, name in enumerate(names)], ddl)


def model_lead_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals of the fixed stand-in predictors' R-squared, and of the best one's lead, over test videos."""
    predictions = {name: F.lit(factor) * F.col(column) if column else F.lit(factor) for name, factor, column in STAND_INS}
    return lead_intervals(test_rows(spark, tables_dir), predictions, "split_key")
