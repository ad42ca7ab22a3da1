import datetime as dt
import json

import pytest

from tests.oracle import assert_same
from viewlens.operators.flatten import flatten, split_columns
from viewlens.plans import tabular as tb
from viewlens.sources.tables import read_video_docs

CASES = [
    (tb.flatten_documents, tb.FLATTEN_DOCUMENTS_SQL),
    (tb.widen_numerics, tb.WIDEN_NUMERICS_SQL),
    (tb.split_vision_columns, tb.SPLIT_VISION_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_flatten_keeps_rows_and_names_26_columns(spark, odd):
    docs = read_video_docs(spark, odd)
    flat = tb.flatten_documents(spark, odd)
    assert len(flat.columns) == 26
    assert flat.count() == docs.count()


def test_encoded_lists_parse_back(spark, odd):
    enc = {r["_id"]: r for r in tb.encode_nested_json(spark, odd).collect()}
    for r in read_video_docs(spark, odd).select("_id", "snippet.tags", "analysis.labels", "analysis.dominant_colors").collect():
        e = enc[r["_id"]]
        assert (json.loads(e.snippet_tags) if e.snippet_tags else None) == r["tags"]
        assert (json.loads(e.analysis_labels) if e.analysis_labels else None) == r["labels"]
        colors = json.loads(e.analysis_dominant_colors) if e.analysis_dominant_colors else None
        want = None if r["dominant_colors"] is None else [
            None if c is None else {k: c[k] for k in ("red", "green", "blue")}
            for c in r["dominant_colors"]
        ]
        assert colors == want


def test_stringified_timestamps_denote_same_instant(spark, odd):
    text = {r["_id"]: r for r in tb.stringify_columns(spark, odd).collect()}
    for r in read_video_docs(spark, odd).select("_id", "fetched_at", "statistics.viewCount").collect():
        t = text[r["_id"]]
        assert t.statistics_viewCount == r["viewCount"]
        if r["fetched_at"] is None:
            assert t.fetched_at is None
        else:
            parsed = dt.datetime.fromisoformat(t.fetched_at).astimezone(dt.timezone.utc).replace(tzinfo=None)
            assert parsed == r["fetched_at"]


def test_split_needs_a_vision_column(spark, odd):
    flat = flatten(read_video_docs(spark, odd).drop("analysis"))
    with pytest.raises(ValueError):
        split_columns(flat, "_id", tb.VISION_COLUMNS)
