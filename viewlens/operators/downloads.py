"""Downloading images: from URLs to stored fetch attempts.

URLs are dealt to tasks by host and lane.  A lane's URLs are fetched one after another,
so a host never sees more requests at a time than it has lanes, whatever the number of
tasks; different lanes run side by side.  Each attempt has a time limit.  Failures that may
pass are tried again after growing pauses.  Every attempt becomes a row like those of
the table ``thumbnails``, so nothing that fails stops the rest.
"""

from __future__ import annotations

import datetime as dt
import itertools
import threading
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.operators.fetches import content_digest
from viewlens.workspace import is_written

ATTEMPT_DDL = "url string, fetched_at timestamp, http_status int, content_type string, content binary, error string"
#: Statuses of failures that may pass: too early, too many requests, and what servers blame on themselves.
PASSING_STATUSES = frozenset({408, 425, 429, 500, 502, 503, 504})


class Response(NamedTuple):
    status: int | None
    content_type: str | None
    content: bytes


class FetchError(Exception):
    """A failed fetch: the response's status, if there was one, and whether a retry may help."""

    def __init__(self, reason: str, status: int | None = None, may_pass: bool = False):
        super().__init__(reason)
        self.status, self.may_pass = status, may_pass


@dataclass(frozen=True)
class FetchSettings:
    schemes: tuple[str, ...] = ("https", "http")
    seconds: float = 20.0       # limit of one attempt
    attempts: int = 3
    pause: float = 1.0          # before the second attempt; doubles with each further one
    per_host: int = 4           # simultaneous fetches from one host, in the whole cluster
    largest: int = 32 << 20     # bytes of one image
    step: int = 200_000         # URLs between two writes: what a stopped run can lose


Fetcher = Callable[[str, FetchSettings], Response]


def fetch_url(address: str, settings: FetchSettings) -> Response:
    """Reads an address with the standard library; other fetchers can take its place."""
    try:
        with urllib.request.urlopen(address, timeout=settings.seconds) as found:
            scheme = urlsplit(found.url or address).scheme
            if scheme not in settings.schemes:
                raise FetchError(f"redirected to scheme {scheme!r}, which is not allowed")
            content = found.read(settings.largest + 1)
            if len(content) > settings.largest:
                raise FetchError(f"larger than {settings.largest} bytes", found.status)
            return Response(found.status or 200, found.headers.get_content_type(), content)
    except urllib.error.HTTPError as error:
        raise FetchError(f"HTTP {error.code}: {error.reason}", error.code, error.code in PASSING_STATUSES) from error
    except urllib.error.URLError as error:
        missing = isinstance(error.reason, FileNotFoundError)
        raise FetchError(str(error.reason), may_pass=not missing) from error


def _within(seconds: float, call: Callable[[], Response]) -> Response:
    """The result of a call, or a failure if it takes longer; the call is then left to itself."""
    done: list = []

    def run() -> None:
        try:
            done.append((call(), None))
        except Exception as error:
            done.append((None, error))

    worker = threading.Thread(target=run, daemon=True)
    worker.start()
    worker.join(seconds)
    if not done:
        raise FetchError(f"no answer within {seconds:g} s", may_pass=True)
    result, error = done[0]
    if error is not None:
        raise error
    return result


def attempts_of(url: str, address: str | None, fetcher: Fetcher, settings: FetchSettings) -> list[tuple]:
    """One row of ``ATTEMPT_DDL`` for each attempt at an URL, the last one final."""
    rows = []
    for number in range(settings.attempts):
        if number:
            time.sleep(settings.pause * 2 ** (number - 1))
        stamp = dt.datetime.now(dt.timezone.utc)
        try:
            scheme = urlsplit(address or "").scheme.lower()
            if scheme not in settings.schemes:
                raise FetchError(f"scheme {scheme!r} is not allowed")
            found = _within(settings.seconds, lambda: fetcher(address, settings))
            return [*rows, (url, stamp, found.status, found.content_type, found.content, None)]
        except Exception as error:
            rows.append((url, stamp, getattr(error, "status", None), None, None, f"{type(error).__name__}: {error}"))
            if not getattr(error, "may_pass", isinstance(error, OSError)):
                break
    return rows


def download(wanted: DataFrame, fetcher: Fetcher = fetch_url, settings: FetchSettings = FetchSettings()) -> DataFrame:
    """Fetches every row of ``url`` and ``address``, where its bytes lie; one row per attempt.

    Write the result before using it: each evaluation fetches anew.
    """
    kinds = [pa.string(), pa.timestamp("us", "UTC"), pa.int32(), pa.string(), pa.binary(), pa.string()]
    schema = pa.schema(list(zip([c.split()[0] for c in ATTEMPT_DDL.split(", ")], kinds)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(c).to_pylist() for c in ("lane", "url", "address")]))
        with ThreadPoolExecutor(max_workers=16) as pool:
            # A few images at a time, since an Arrow batch of URLs may stand for gigabytes.
            while some := list(itertools.islice(rows, 64)):
                lanes: dict = {}
                for lane, url, address in some:
                    lanes.setdefault(lane, []).append((url, address))
                fetch_lane = lambda urls: [attempts_of(*pair, fetcher, settings) for pair in urls]
                for per_url in pool.map(fetch_lane, lanes.values()):
                    for found in per_url:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], schema=schema)

    host = F.coalesce(F.regexp_extract("address", "^[^:]*://([^/?#]*)", 1), F.lit(""))
    lane = F.concat_ws("/", F.lower(host), F.pmod(F.xxhash64("url"), F.lit(settings.per_host)))
    found = wanted.select("url", "address", lane.alias("lane")).repartition("lane").mapInArrow(run, ATTEMPT_DDL)
    return found.select(F.xxhash64("url", "fetched_at").alias("fetch_id"), "*")


def fetch_missing(wanted: DataFrame, store: str, fetcher: Fetcher = fetch_url,
                  settings: FetchSettings = FetchSettings()) -> DataFrame:
    """Fetches the wanted URLs that have no image in the store yet, and returns the whole store.

    ``wanted`` has each ``url`` once, with its ``address``.  The store is a folder of Parquet
    tables.  URLs are fetched in steps that are written one by one, so a run that was stopped
    goes on from its last step.
    """
    spark = wanted.sparkSession
    started = f"{store}/step=start"
    if not is_written(spark, started):
        spark.createDataFrame([], f"fetch_id bigint, {ATTEMPT_DDL}").write.mode("overwrite").parquet(started)
    kept = spark.read.option("basePath", store).parquet(f"{store}/step=*").where(F.col("content").isNotNull())
    missing = wanted.join(kept.select("url"), "url", "left_anti")
    steps = -(-missing.count() // settings.step)
    for number in range(steps):
        step = missing.where(F.pmod(F.xxhash64(F.lit("step"), "url"), F.lit(steps)) == number)
        download(step, fetcher, settings).write.parquet(f"{store}/step={uuid.uuid4().hex}")
    return spark.read.option("basePath", store).parquet(f"{store}/step=*").drop("step")


def fetch_report(wanted: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per wanted URL its newest image, or else its last failure: ``url``, ``ok``, ``n_bytes``, ``sha256``, ``error``."""
    ok = F.col("content").isNotNull()
    newest = fetches.select(
        "url", ok.alias("ok"), "fetched_at", "fetch_id", F.length("content").cast("bigint").alias("n_bytes"),
        content_digest(F.col("content")).alias("sha256"), "error",
    ).groupBy("url").agg(F.max(F.struct("ok", "fetched_at", "fetch_id", "n_bytes", "sha256", "error")).alias("newest"))
    return wanted.select("url").join(newest, "url").select("url", *[F.col(f"newest.{c}") for c in ("ok", "n_bytes", "sha256", "error")])
