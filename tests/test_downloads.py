"""Downloads with invented fetchers and local files; nothing is read from a network."""

import time

from pyspark.sql import functions as F

from viewlens.operators.downloads import FetchError, FetchSettings, Response, download, fetch_missing
from viewlens.plans.images import fetch_images

QUICK = FetchSettings(schemes=("file", "made-up"), seconds=0.5, attempts=3, pause=0.01, step=3)


def logged(folder):
    """A fetcher that writes down its calls and fails as the URL's last part says."""

    def fetch(address, settings):
        kind, name = address.split("/")[-2:]
        log = folder / f"{kind}-{name}"
        with log.open("a") as file:
            file.write("x")
        calls = len(log.read_text())
        if kind == "slow":
            time.sleep(30)
        if kind == "gone":
            raise FetchError("HTTP 404", 404)
        if kind == "busy" and calls < 3:
            raise FetchError("HTTP 503", 503, may_pass=True)
        if kind == "broken":
            raise ValueError("no image")
        return Response(200, "image/png", b"" if kind == "empty" else name.encode())

    return fetch


def urls(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "url string").withColumn("address", F.col("url"))


def test_failures_do_not_stop_the_rest(spark, tmp_path):
    names = [f"made-up://host/{k}/1" for k in ("fine", "slow", "gone", "busy", "broken", "empty")] + ["ftp://host/fine/2", "no scheme"]
    store = str(tmp_path / "store")
    (tmp_path / "log").mkdir()
    fetcher = logged(tmp_path / "log")
    found = {r.url: r for r in fetch_images(spark, urls(spark, *names), QUICK, fetcher, store).collect()}
    assert {u.split("/")[3] if "//host" in u else u for u, r in found.items() if r.ok} == {"fine", "busy", "empty"}
    assert found["made-up://host/empty/1"].n_bytes == 0 and found["made-up://host/fine/1"].error is None
    assert "not allowed" in found["ftp://host/fine/2"].error and "not allowed" in found["no scheme"].error
    assert "within" in found["made-up://host/slow/1"].error
    calls = {f.name: len(f.read_text()) for f in (tmp_path / "log").iterdir()}
    assert calls == {"fine-1": 1, "slow-1": 3, "gone-1": 1, "busy-1": 3, "broken-1": 1, "empty-1": 1}
    attempts = spark.read.parquet(store).where("url LIKE '%busy%'").orderBy("fetched_at").collect()
    assert [(r.http_status, r.content is None) for r in attempts] == [(503, True), (503, True), (200, False)]


def test_a_second_run_fetches_only_what_is_missing(spark, tmp_path):
    wanted = urls(spark, *[f"made-up://host/fine/{i}" for i in range(10)], "made-up://host/gone/1")
    (tmp_path / "log").mkdir()
    for _ in range(2):
        fetch_missing(wanted, str(tmp_path / "store"), logged(tmp_path / "log"), QUICK)
    calls = {f.name: len(f.read_text()) for f in (tmp_path / "log").iterdir()}
    assert calls == {"gone-1": 2, **{f"fine-{i}": 1 for i in range(10)}}


def test_a_host_sees_few_requests_at_a_time(spark, tmp_path):
    running = tmp_path / "running"
    running.mkdir()

    def fetch(address, settings):
        own = running / address.rsplit("/", 1)[1]
        own.touch()
        n = len(list(running.iterdir()))
        time.sleep(0.02)
        own.unlink()
        return Response(200, None, str(n).encode())

    settings = FetchSettings(schemes=("made-up",), per_host=2)
    found = download(urls(spark, *[f"made-up://HOST/{i}" for i in range(60)]), fetch, settings).collect()
    assert len(found) == 60 and max(int(r.content) for r in found) <= 2


def test_local_files(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"\x89PNG")
    wanted = urls(spark, f"file://{tmp_path}/a", f"file://{tmp_path}/b")
    found = {r.url[-1]: r for r in fetch_images(spark, wanted, QUICK, store=str(tmp_path / "s")).collect()}
    assert (found["a"].ok, found["a"].n_bytes, found["b"].ok, found["b"].sha256) == (True, 4, False, None)
