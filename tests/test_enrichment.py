import pytest

from tests.oracle import assert_same
from viewlens.operators.enrich import annotate_images, url_outcomes
from viewlens.operators.responses import CallSettings, annotate_once
from viewlens.plans import enrichment as en
from viewlens.sources.tables import read_annotations, read_api_pages, read_thumbnails, read_video_docs

CASES = [
    (en.enrich_thumbnails, en.ENRICH_THUMBNAILS_SQL),
    (en.resume_enrichment, en.RESUME_ENRICHMENT_SQL),
    (en.refresh_analysis, en.REFRESH_ANALYSIS_SQL),
    (en.pages_to_features, en.PAGES_TO_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_annotate_once_per_fetched_url(spark, sf001):
    from tests.oracle import duck_rows
    got = en.annotate_thumbnails(spark, sf001)
    rows = got.collect()
    _, urls = duck_rows(sf001, "SELECT count(DISTINCT url) FROM thumbnails WHERE content IS NOT NULL")
    assert len(rows) == urls[0][0] == len({r.url for r in rows})


def test_annotator_errors_are_kept(spark):
    # Made-up images for the test: one with a JPEG header, one HTML error page.
    images = spark.createDataFrame(
        [("u1", bytearray(b"\xff\xd8\xff\xe0" + bytes(range(30)))), ("u2", bytearray(b"<html>gone</html>"))],
        "url string, content binary",
    )

    def factory():
        def annotate(url, content):
            if url == "u2":
                raise RuntimeError("service refused")
            return {"label_annotations": [{"description": "Smile", "score": 0.9}], "text_annotations": [],
                    "face_annotations": [{"face_id": 1, "detection_confidence": 0.8}],
                    "image_properties_annotation": None}
        return annotate

    got = {r.url: r for r in annotate_images(images, factory).collect()}
    assert got["u1"].error is None and got["u1"].label_annotations[0].description == "Smile"
    assert got["u2"].error.startswith("RuntimeError") and got["u2"].label_annotations is None


def labelling_annotator():
    """Stands in for a vision service: invented labels, an error for one image in seven."""

    def annotate(url, content):
        if len(content) % 7 == 0:
            raise RuntimeError("service refused")
        return {"label_annotations": [{"description": f"Label {len(content)}", "score": 0.9}]}

    return annotate


def test_enrichment_writes_failed_items_with_reasons(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    outcomes = url_outcomes(read_thumbnails(spark, odd), read_annotations(spark, odd))
    enriched = en.run_enrichment(read_api_pages(spark, odd), outcomes, out)
    failed = spark.read.parquet(f"{out}/failed")
    reasons = {r.reason for r in failed.select("reason").distinct().collect()}
    assert reasons <= {"no_snippet", "no_high_url", "no_fetch", "no_response"} and "no_fetch" in reasons
    items = en.page_item_rows(read_api_pages(spark, odd)).count()
    assert enriched.count() + failed.count() == items
    assert spark.read.json(f"{out}/documents").count() == enriched.count()


def test_annotator_output_feeds_enrichment(spark, odd, tmp_path):
    """Responses are made for this test; items get the labels of their own image."""
    images = en.images_to_annotate(read_thumbnails(spark, odd))
    annotate_images(images, labelling_annotator).write.parquet(str(tmp_path / "responses"))
    responses = spark.read.parquet(str(tmp_path / "responses"))
    assert responses.select("response_id").distinct().count() == responses.count()
    outcomes = url_outcomes(read_thumbnails(spark, odd), responses)
    labels = {r.url: r.analysis and r.analysis.labels for r in outcomes.collect()}
    sizes = {r.url: len(r.content) for r in images.collect()}
    assert labels == {u: None if n % 7 == 0 else [f"Label {n}"] for u, n in sizes.items()}


def test_restart_annotates_only_what_is_unfinished(spark, odd, tmp_path):
    items, fetches = en.page_item_rows(read_api_pages(spark, odd)), read_thumbnails(spark, odd)
    responses, path = read_annotations(spark, odd), str(tmp_path / "responses")
    pending = en.unfinished_urls(items, fetches, responses)
    wanted = {r.url for r in pending.where("need = 'annotate'").collect()}
    new = en.finish_annotations(pending, fetches, path, labelling_annotator)
    assert {r.url for r in new.collect()} == wanted and wanted
    again = en.unfinished_urls(items, fetches, responses.unionByName(new, allowMissingColumns=True))
    failed = {r.url for r in new.where("error is not null").collect()}
    assert {r.url for r in again.where("need = 'annotate'").collect()} == failed


def test_second_refresh_changes_nothing(spark, odd):
    once = en.refreshed_documents(read_video_docs(spark, odd), read_annotations(spark, odd)).drop("change")
    assert en.refreshed_documents(once, read_annotations(spark, odd)).where("change <> 'none'").isEmpty()


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_image_bytes_are_never_sorted_or_aggregated(spark, odd):
    plan = plan_of(en.images_to_annotate(read_thumbnails(spark, odd)))
    heavy = [line for line in plan.splitlines() if "Sort " in line or "Aggregate(" in line]
    assert heavy and not any("content#" in line for line in heavy)


def test_enrichment_reads_thumbnails_once(spark, odd):
    outcomes = url_outcomes(read_thumbnails(spark, odd), read_annotations(spark, odd))
    assert plan_of(en.enrich_items(en.page_item_rows(read_api_pages(spark, odd)), outcomes)).count("thumbnails.parquet") == 1


def test_equal_images_are_sent_once_and_failures_again(spark, tmp_path):
    """Invented images; the service refuses one of them twice and another always."""
    log = tmp_path / "log"
    log.mkdir()

    def factory():
        def annotate(images):
            found = []
            for image in images:
                name = image.decode()
                with (log / name).open("a") as file:
                    file.write("x")
                calls = len((log / name).read_text())
                refused = name == "never" or name == "late" and calls < 3
                found.append(RuntimeError("refused") if refused else {"label_annotations": [{"description": name, "score": 1.0}]})
            return found
        return annotate

    images = [("u1", "same"), ("u2", "same"), ("u3", "late"), ("u4", "never"), ("u5", "other")]
    rows = spark.createDataFrame([(u, c.encode()) for u, c in images], "url string, content binary").repartition(2)
    for run in (1, 2):
        got = {r.url: r for r in annotate_once(rows, str(tmp_path / "store"), factory, CallSettings(batch=2, pause=0.01)).collect()}
        assert {u: r.label_annotations and r.label_annotations[0].description for u, r in got.items()} == {**dict(images), "u4": None}
        assert "refused" in got["u4"].error and got["u3"].error is None
        assert {f.name: len(f.read_text()) for f in log.iterdir()} == {"same": 1, "late": 3, "never": 3 * run, "other": 1}
