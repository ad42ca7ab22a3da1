import math

import duckdb
import pytest

from tests.oracle import assert_same, duck_rows
from viewlens.plans import approx, reports as rp
from viewlens.plans.sql_parts import CURRENT_DOCS_SQL, VIEWS, norm_label_sql

CASES = [
    (rp.views_by_label, rp.VIEWS_BY_LABEL_SQL),
    (rp.label_pair_counts, rp.LABEL_PAIR_COUNTS_SQL),
    (rp.channel_label_profile, rp.CHANNEL_LABEL_PROFILE_SQL),
    (rp.sentiment_distribution, rp.SENTIMENT_DISTRIBUTION_SQL),
    (rp.sentiment_group_comparison, rp.SENTIMENT_GROUP_COMPARISON_SQL),
    (rp.channel_engagement, rp.CHANNEL_ENGAGEMENT_SQL),
    (rp.top_videos_per_channel, rp.TOP_VIDEOS_PER_CHANNEL_SQL),
    (rp.views_by_category, rp.VIEWS_BY_CATEGORY_SQL),
    (rp.faces_vs_views, rp.FACES_VS_VIEWS_SQL),
    (rp.text_presence_vs_views, rp.TEXT_PRESENCE_VS_VIEWS_SQL),
    (rp.color_brightness_vs_views, rp.COLOR_BRIGHTNESS_VS_VIEWS_SQL),
    (rp.publish_weekday_views, rp.PUBLISH_WEEKDAY_VIEWS_SQL),
    (rp.sample_videos_for_review, rp.SAMPLE_VIDEOS_FOR_REVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_top_videos_plan_limits_before_shuffle(spark, sf001):
    plan = rp.top_videos_per_channel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_tolerance(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.channel_id: r for r in approx.approx_distinct_videos_per_channel(spark, tables).collect()}
    _, exact = duck_rows(tables, "SELECT snippet.channelId, count(DISTINCT id), count(*) FROM video_docs "
                                 "WHERE id IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for ch, n, docs in exact:
        r = got[ch]
        assert r.n_documents == docs
        assert abs(r.approx_videos - n) <= (1 if n < 20 else 0.05 * n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_rank_tolerance(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.channel_id: r for r in approx.approx_view_quantiles(spark, tables).collect()}
    _, rows = duck_rows(tables, f"SELECT snippet.channelId, list_sort(list({VIEWS})) FROM ({CURRENT_DOCS_SQL}) "
                                f"WHERE {VIEWS} IS NOT NULL GROUP BY 1")
    assert len(got) == len(rows)
    for ch, values in rows:
        n = len(values)
        r = got[ch]
        assert r.n_videos == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_labels(spark, request, which):
    tables = request.getfixturevalue(which)
    got = approx.approx_top_labels(spark, tables).collect()
    _, exact = duck_rows(tables, f"SELECT {norm_label_sql('l')} AS label, count(*) FROM "
                                 "(SELECT unnest(analysis.labels) AS l FROM video_docs) WHERE l IS NOT NULL "
                                 "GROUP BY 1 ORDER BY 2 DESC")
    total = sum(c for _, c in exact)
    counts = dict(exact)
    kth = exact[min(20, len(exact)) - 1][1]
    assert len(got) == min(20, len(exact))
    for r in got:
        assert abs(r.approx_count - counts[r.label]) <= 0.01 * total
        assert counts[r.label] >= kth - 0.02 * total
    names = {r.label for r in got}
    for label, c in exact:
        if c > kth + 0.02 * total:
            assert label in names
