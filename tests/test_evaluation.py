import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from tests.oracle import assert_same
from viewlens.plans import evaluation as ev

CASES = [
    (ev.regression_metrics, ev.REGRESSION_METRICS_SQL),
    (ev.best_model, ev.BEST_MODEL_SQL),
    (ev.sample_predictions, ev.SAMPLE_PREDICTIONS_SQL),
    (ev.input_example, ev.INPUT_EXAMPLE_SQL),
    (ev.feature_correlations, ev.FEATURE_CORRELATIONS_SQL),
    (ev.assemble_features, ev.ASSEMBLE_FEATURES_SQL),
    (ev.standardize_features, ev.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def test_metrics_worked_example(spark):
    df = spark.createDataFrame([("m", 10.0, 12.0), ("m", 20.0, 18.0), ("m", 30.0, 33.0), ("m", 40.0, 37.0)],
                               "model string, viewCount double, prediction double")
    r = ev.regression_metrics_of(df).first()
    assert r.rmse == pytest.approx(2.549510, abs=1e-6)
    assert r.mae == pytest.approx(2.5)
    assert r.r2 == pytest.approx(0.948, abs=1e-3)
    for metric in ("rmse", "mae", "r2"):
        want = RegressionEvaluator(labelCol="viewCount", metricName=metric).evaluate(df)
        assert getattr(r, metric) == pytest.approx(want)


def test_constant_labels_give_null_r2_and_no_winner(spark):
    import pyspark.sql.functions as F
    df = spark.createDataFrame([("a", 0, 5.0, 1.0), ("a", 0, 5.0, 2.0), ("b", 1, 5.0, 5.0), ("b", 1, 5.0, 5.0)],
                               "model string, order int, viewCount double, prediction double")
    m = ev.regression_metrics_of(df)
    assert all(r.r2 is None for r in m.collect())
    assert ev.pick_best(m.withColumn("order", F.lit(0)), F.col("order")).count() == 0


def test_ties_go_to_the_earlier_predictor(spark):
    import pyspark.sql.functions as F
    m = spark.createDataFrame([("b", 1, 0.5), ("a", 0, 0.5), ("c", 2, float("nan"))], "model string, order int, r2 double")
    assert ev.pick_best(m, F.col("order")).first().model == "a"


def test_standardize_small_cases(spark):
    df = spark.createDataFrame([("a", 1.0, 7.0), ("b", 2.0, 7.0), ("c", 3.0, 7.0)], "_id string, x double, y double")
    got = {r._id: (r.x, r.y) for r in ev.standardize(df, ("x", "y")).collect()}
    assert got == {"a": (-1.0, 0.0), "b": (0.0, 0.0), "c": (1.0, 0.0)}
    one = spark.createDataFrame([("a", 4.0)], "_id string, x double")
    assert ev.standardize(one, ("x",)).first().x == 0.0
