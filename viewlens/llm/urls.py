"""Judging URLs by rules, and by gradient-boosted trees where no rule fits.

A rule names a host and the start of a path, such as ``example.org/es/``.  It fits that
host and all hosts below it, and the longest rule that fits decides.  The URLs that
rules decide are also the labelled examples from which the trees learn to judge the
rest, by lexical features only: length, depth, shares of digits and other characters,
entropy, the number of parameters, and how the host's suffix does among labelled URLs.

A URL that is null or has no ``://`` has an empty host and path and fits no rule.
Training uses at most about ``max_rows`` labelled URLs.  Where all of them have one
verdict, or there are none, every other URL gets that verdict, or ``allow``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import text as tx
from viewlens.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_DIGITS = tx.byte_table((0x30, 0x39))
_LETTERS = tx.byte_table((0x41, 0x5A), (0x61, 0x7A))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL, without its query and fragment."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    after, path = F.regexp_extract(url, pattern, 1), F.regexp_extract(url, pattern, 2)
    return F.coalesce(F.translate(after, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def lexical_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each URL: length, depth, shares of digits and of other signs, entropy, parameters, longest number, host parts."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(owner * 256 + data, minlength=n * 256).reshape(n, 256)
    length = np.maximum(counts.sum(axis=1), 1)
    share = counts / length[:, None]
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)
    numbers = tx.find_words(data, offsets, _DIGITS)
    longest = np.zeros(n)
    np.maximum.at(longest, numbers.text_of(), numbers.ends - numbers.starts)
    digits, letters = counts[:, _DIGITS].sum(axis=1), counts[:, _LETTERS].sum(axis=1)
    count = lambda sign: counts[:, ord(sign)]
    return np.stack(
        [length, count("/"), digits / length, 1 - (digits + letters) / length, entropy, count("="), count("&") + count("?"), longest, count("."), count("-")],
        axis=1,
    )


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.slices(batches, "url"):
        values = lexical_features(part.data, part.offsets)
        bounds = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
        lists = pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))
        yield pa.RecordBatch.from_arrays([*part.rows.columns, lists], [*part.rows.schema.names, "lexical"])


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, max_rows: int = 20_000) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``; reads ``page_id`` and ``url``."""
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = ruled.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    ruled = ruled.withColumn("given", verdict).withColumn("suffix", F.substring_index("host", ".", -1))

    known = ruled.where(F.col("given").isNotNull()).groupBy("suffix").agg(
        F.count("*").alias("n"), F.sum((F.col("given") == ALLOW).cast("double")).alias("allowed")
    )
    totals = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("allowed"), F.lit(0.0))).first()
    n_known, n_allowed = int(totals[0]), int(totals[1])
    if n_allowed in (0, n_known):
        other = F.lit(BLOCK if n_known and not n_allowed else ALLOW)
        return ruled.select("page_id", "host", "path", "rule", F.coalesce("given", other).alias("verdict"))

    kind = pages.schema["page_id"].dataType.simpleString()
    lexical = ruled.select("page_id", "url", "host", "path", "rule", "given", "suffix").mapInArrow(
        _features, f"page_id {kind}, url string, host string, path string, rule string, given string, suffix string, lexical array<double>"
    )
    rate = (F.coalesce("allowed", F.lit(0.0)) + n_allowed / n_known) / (F.coalesce("n", F.lit(0)) + 1)
    rows = lexical.join(known, "suffix", "left").withColumn(
        "features", array_to_vector(F.concat("lexical", F.array(rate, F.log1p(F.coalesce("n", F.lit(0)).cast("double")))))
    )
    share = min(1.0, max_rows / n_known)
    labelled = rows.where(F.col("given").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int(share * (1 << 20)))).select(
        "features", (F.col("given") == ALLOW).cast("double").alias("label")
    )
    training = labelled.coalesce(2).cache()
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(training)
    training.unpersist()
    return model.transform(rows).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("given", F.when(F.col("prediction") == 1, ALLOW).otherwise(BLOCK)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
