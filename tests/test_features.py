import pytest

from tests.oracle import assert_same
from viewlens.plans import features as fx

CASES = [
    (fx.build_feature_table, fx.BUILD_FEATURE_TABLE_SQL),
    (fx.drop_missing, fx.DROP_MISSING_SQL),
    (fx.cast_counts, fx.CAST_COUNTS_SQL),
    (fx.select_statistics, fx.SELECT_STATISTICS_SQL),
    (fx.select_labels, fx.SELECT_LABELS_SQL),
    (fx.join_statistics_labels, fx.JOIN_STATISTICS_LABELS_SQL),
    (fx.sentiment_score, fx.SENTIMENT_SCORE_SQL),
    (fx.lexicon_hits, fx.LEXICON_HITS_SQL),
    (fx.engagement_ratios, fx.ENGAGEMENT_RATIOS_SQL),
    (fx.train_test_split, fx.TRAIN_TEST_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    n = assert_same(job(spark, tables), tables, sql)
    assert n > 0
