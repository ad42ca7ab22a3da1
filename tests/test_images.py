import pytest

from tests.oracle import assert_same
from viewlens.plans import images as im

CASES = [
    (im.latest_image_fetch, im.LATEST_IMAGE_FETCH_SQL),
    (im.fetch_failure_summary, im.FETCH_FAILURE_SUMMARY_SQL),
    (im.annotation_error_summary, im.ANNOTATION_ERROR_SUMMARY_SQL),
    (im.identical_image_groups, im.IDENTICAL_IMAGE_GROUPS_SQL),
    (im.label_frequency, im.LABEL_FREQUENCY_SQL),
    (im.label_lists, im.LABEL_LISTS_SQL),
    (im.ocr_text, im.OCR_TEXT_SQL),
    (im.face_counts, im.FACE_COUNTS_SQL),
    (im.top_colors, im.TOP_COLORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)
