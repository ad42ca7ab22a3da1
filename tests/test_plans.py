"""Physical-plan properties of the jobs that matter at scale."""

from viewlens.plans import features, reports
from viewlens.operators.latest import current_documents
from viewlens.sources.tables import read_video_docs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_is_one_scan_without_python_or_join(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_text(features.build_feature_table(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Join" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<_id:string,statistics:struct<viewCount:string,likeCount:string," \
           "commentCount:string>,analysis:struct<labels:array<string>>>" in plan


def test_join_of_statistics_and_labels_needs_no_shuffle(spark, sf001):
    plan = plan_text(features.join_statistics_labels(spark, sf001))
    assert "Join" not in plan and "Exchange" not in plan


def test_current_documents_aggregates_partially_before_the_shuffle(spark, sf001):
    cur = current_documents(read_video_docs(spark, sf001), "statistics")
    plan = plan_text(cur)
    assert plan.count("Aggregate") >= 2
    assert "PushedFilters: [IsNotNull(id)]" in plan


def test_report_reads_only_needed_leaves(spark, sf001):
    plan = plan_text(reports.faces_vs_views(spark, sf001))
    assert "snippet" not in plan.split("ReadSchema:")[1].split("\n")[0]
