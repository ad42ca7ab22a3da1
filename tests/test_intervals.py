import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlens.plans.evaluation import regression_metrics, test_rows as held_out_rows
from viewlens.plans.intervals import draws, lead_intervals, model_lead_intervals


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_intervals_against_drawing_keys(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = held_out_rows(spark, tables).select("split_key", "viewCount", "likeCount", "commentCount").toPandas()
    found = {r.model: r for r in model_lead_intervals(spark, tables).collect()}
    r2 = {r.model: r.r2 for r in regression_metrics(spark, tables).collect()}
    assert {m: r.r2 for m, r in found.items()} == pytest.approx(r2)
    best = max(r2, key=r2.get)
    y = rows.viewCount.to_numpy()
    predicted = {"likes_x30": 30 * rows.likeCount, "comments_x7500": 7500 * rows.commentCount, "constant": 730000.0 + 0 * y}
    keys, owner = np.unique(rows.split_key, return_inverse=True)
    rng = np.random.default_rng(1)
    drawn = {m: [] for m in predicted}
    for _ in range(20000):
        w = np.bincount(rng.integers(0, len(keys), len(keys)), minlength=len(keys))[owner]
        spread = (w * y**2).sum() - (w * y).sum() ** 2 / w.sum()
        if spread > 1e-9 * (w * y**2).sum():
            for m, p in predicted.items():
                drawn[m].append(1 - (w * (y - p) ** 2).sum() / spread)
    for m, r in found.items():
        pairs = [(drawn[m], r.r2_low, r.r2_high)]
        if m == best:
            assert r.lead_low is None and r.lead_high is None
        else:
            pairs.append((np.array(drawn[best]) - drawn[m], r.lead_low, r.lead_high))
        for values, low, high in pairs:
            a, b, c, d = np.quantile(values, [0.01, 0.04, 0.96, 0.99])
            assert a <= low <= b and c <= high <= d


def test_draws_do_not_depend_on_how_rows_are_dealt(spark, sf001):
    keys = np.arange(3000, dtype=np.int64) * 7919
    whole = draws(keys, 50)
    assert (whole[:, 5:9] == draws(keys[5:9], 50)).all() and whole.mean() == pytest.approx(1, abs=0.02) and whole.var() == pytest.approx(1, abs=0.03)


def test_no_rows_without_varying_labels(spark):
    rows = spark.createDataFrame([("a", 5.0), ("b", 5.0)], "key string, y double")
    for some in (rows, rows.limit(0)):
        assert lead_intervals(some, {"m": F.lit(1.0)}, "key", "y").collect() == []
