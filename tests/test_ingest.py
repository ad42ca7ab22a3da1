import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from viewlens.plans import ingest as ig
from viewlens.sources.pages import page_problem
from viewlens.sources.tables import read_doc_files, read_video_docs

CASES = [
    (ig.page_items, ig.PAGE_ITEMS_SQL),
    (ig.page_parse_quarantine, ig.PAGE_PARSE_QUARANTINE_SQL),
    (ig.missing_thumbnail_items, ig.MISSING_THUMBNAIL_ITEMS_SQL),
    (ig.repeated_pages, ig.REPEATED_PAGES_SQL),
    (ig.object_id_strings, ig.OBJECT_ID_STRINGS_SQL),
    (ig.parse_labels_json, ig.PARSE_LABELS_JSON_SQL),
    (ig.load_documents, ig.LOAD_DOCUMENTS_SQL),
    (ig.resume_document_load, ig.RESUME_DOCUMENT_LOAD_SQL),
    (ig.grow_collection, ig.GROW_COLLECTION_SQL),
    (ig.scan_collection, ig.SCAN_COLLECTION_SQL),
    (ig.thumbnail_urls, ig.THUMBNAIL_URLS_SQL),
    (ig.export_collection_json, ig.EXPORT_COLLECTION_JSON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


BODIES = {
    "two values": ('{"id": "a"} {"id": "b"}', "invalid", 0),
    "two lines": ('{"id": "a"}\n{"id": "b"}', "invalid", 0),
    "text behind": ('{"items": []} xyz', "invalid", 0),
    "surplus bracket": ('{"id": "a"}]', "invalid", 0),
    "closed early": ("1],[2", "invalid", 0),
    "truncated": ('[{"id": "a"}, {"id"', "invalid", 0),
    "blank": (" \n", "invalid", 0),
    "number": ("12", "invalid", 0),
    "repeated name": ('{"id": "a", "id": "b"}', "object", 1),
    "padded array": (' \t\n[{"id": "a"}, {"id": "b"}] \n', "array", 2),
    "empty array": ("[]", "array", 0),
    "null": (None, "invalid", 0),
}


def test_page_problems(spark):
    pages = {
        '{"items": []} xyz': "invalid_json", '{"items": [], "etag": 1, "etag": 2}': "empty_items", '{"items": [{"id": "a"}], "etag": 1, "etag": 2}': None,
        '[{"items": [1]}]': "no_items", '{"items": {"a": 1}}': "no_items", '{"items": "[]"}': "no_items", '{"items": null}': "no_items", "{}": "no_items", "": "invalid_json",
    }
    rows = spark.createDataFrame([(b,) for b in pages], "body string").select("body", page_problem(F.col("body")).alias("p"))
    assert {r.body: r.p for r in rows.collect()} == pages


def test_exported_collection_loads_back(spark, odd, tmp_path):
    docs = read_video_docs(spark, odd)
    ig.write_collection_json(docs, str(tmp_path / "json"))
    collection = ig.Collection(spark, str(tmp_path / "collection"))
    ig.load_json_folder(str(tmp_path / "json"), collection)
    columns = ["_id", "id", "snippet", "statistics", "analysis", "fetched_at"]
    loaded = collection.documents.select(columns)
    assert loaded.count() == docs.count() and loaded.exceptAll(docs.select(columns)).isEmpty()


LAYOUTS = {
    "array": '[{"id": "a", "snippet": {"title": "} ] \\\\\\" {"}}, {"id": "b"},\n {"id": "c"} ]\n',
    "packed": '[{"id":"d"},{"id":"e","statistics":{}}]', "empty array": " [ ] ", "one": '[\n{"id": "f"}\n]',
    "lines": '{"id": "g"}\n{"id": "h"}\n', "no end": '[{"id": "x"},{"id": "x"}', "cut off": '[{"id": "x"},{"id": "x', "comma": '[{"id": "x"},]',
    "two": '[{"id": "x"}]\n[{"id": "x"}]', "no comma": '[{"id": "x"} {"id": "x"}]', "lead": '[,{"id": "x"}]', "bracket, lines": '[\n{"id": "i"}\n{"id": "j"}\n',
}


def test_loads_add_up_with_unique_ids(spark, odd, tmp_path):
    files = read_doc_files(spark, odd)
    collection = ig.Collection(spark, str(tmp_path / "c"))
    one = ig.load_export_files(files, collection).count()
    first = {r["_id"] for r in collection.documents.select("_id").collect()}
    ig.load_export_files(files, collection, load_id="again")
    ig.load_export_files(files, collection, load_id="again")  # a load repeated after a stop
    ids = [r["_id"] for r in collection.documents.select("_id").collect()]
    assert len(ids) == len(set(ids)) == 2 * one and first < set(ids)


def test_nothing_is_pending_after_resuming(spark, odd, tmp_path):
    """With an empty array among the files, which gives neither documents nor an error."""
    empty = spark.createDataFrame([("empty", None, "[]")], "path string, written_at timestamp, body string")
    files = read_doc_files(spark, odd).unionByName(empty)
    collection = ig.Collection(spark, str(tmp_path / "c"))
    collection.start_with(read_video_docs(spark, odd))
    assert "empty" in {r.path for r in ig.resume_load(files, collection).collect()}
    before = collection.documents.count()
    assert ig.resume_load(files, collection).count() == 0 and collection.documents.count() == before
