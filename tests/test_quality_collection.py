import datetime as dt

import pytest
from viewlens.plans import quality as qa
from viewlens.workspace import fresh_path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_failing_documents_are_quarantined_whole(spark, odd, monkeypatch):
    paths = []
    monkeypatch.setattr(qa, "fresh_path", lambda s, *parts: paths.append(fresh_path(s, *parts)) or paths[-1])
    reported = {r["_id"] for r in qa.validate_documents(spark, odd).collect()}
    stored = spark.read.parquet(paths[0])
    assert {r["_id"] for r in stored.collect()} == reported and {"snippet", "statistics", "reasons"} <= set(stored.columns)
