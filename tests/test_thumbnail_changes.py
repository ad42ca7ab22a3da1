import pytest

from tests.oracle import assert_same
from viewlens.plans.thumbnail_changes import THUMBNAIL_CHANGE_EFFECT_SQL, change_summary, thumbnail_change_effect


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert assert_same(thumbnail_change_effect(spark, tables), tables, THUMBNAIL_CHANGE_EFFECT_SQL)


def test_summary_tells_changes_apart(spark, sf001):
    rows = change_summary(thumbnail_change_effect(spark, sf001)).collect()
    assert {r.changed for r in rows} == {True, False}
