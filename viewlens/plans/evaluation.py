"""Deterministic evaluation steps: the split, fixed stand-in predictors, metrics,
feature vectors, standardisation and correlations.

Metrics are computed in one aggregation per predictor, grouped by model name,
instead of one pass per metric.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.plans.features import FEATURES, LABEL, feature_rows, with_split
from viewlens.plans.sql_parts import FEATURES_SQL
from viewlens.sources.tables import read_video_docs

# Fixed stand-in predictors of views, in their tie-breaking order.
STAND_INS = (("likes_x30", 30.0, "likeCount"), ("comments_x7500", 7500.0, "commentCount"), ("constant", 730000.0, None))


def regression_metrics_of(predictions: DataFrame, group="model", label: str = LABEL,
                          prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R-squared per ``group`` (a column name or list of names).

    R-squared is NULL when the label is constant.
    """
    groups = [group] if isinstance(group, str) else list(group)
    e = F.col(label) - F.col(prediction)
    agg = predictions.groupBy(*groups).agg(
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"), F.var_pop(label).alias("var")
    )
    return agg.select(
        *groups,
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"),
    )


def stand_in_predictions(rows: DataFrame) -> DataFrame:
    """Each row once per stand-in predictor: ``model``, ``order``, ``_id``, ``viewCount``, ``prediction``."""
    preds = [
        F.struct(
            F.lit(name).alias("model"),
            F.lit(i).alias("order"),
            (F.lit(factor) * F.col(col) if col else F.lit(factor)).cast("double").alias("prediction"),
        )
        for i, (name, factor, col) in enumerate(STAND_INS)
    ]
    return rows.select("_id", "viewCount", F.explode(F.array(*preds)).alias("p")).select(
        "p.model", "p.order", "_id", "viewCount", "p.prediction"
    )


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_split(read_video_docs(spark, tables_dir)).where("is_test")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_split(read_video_docs(spark, tables_dir)).where(~F.col("is_test"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R-squared of the fixed stand-in predictors on held-out rows."""
    return regression_metrics_of(stand_in_predictions(test_rows(spark, tables_dir)))


_STAND_IN_SQL = f"""
WITH t AS (SELECT * FROM ({FEATURES_SQL}) WHERE is_test),
p AS (
  SELECT 'likes_x30' AS model, 0 AS ord, _id, viewCount, 30.0 * likeCount AS prediction FROM t
  UNION ALL SELECT 'comments_x7500', 1, _id, viewCount, 7500.0 * commentCount FROM t
  UNION ALL SELECT 'constant', 2, _id, viewCount, 730000.0 FROM t
)
"""

REGRESSION_METRICS_SQL = _STAND_IN_SQL + """
, m AS (SELECT model, ord, avg((viewCount - prediction) ^ 2) AS mse, avg(abs(viewCount - prediction)) AS mae,
               var_pop(viewCount) AS v FROM p GROUP BY model, ord)
SELECT model, sqrt(mse) AS rmse, mae, CASE WHEN v > 0 THEN 1 - mse / v END AS r2 FROM m
"""


def pick_best(metrics: DataFrame, order: Column) -> DataFrame:
    """The row with the highest finite R-squared; ties to the lowest ``order``; none when no finite R-squared."""
    finite = metrics.where(F.col("r2").isNotNull() & ~F.isnan("r2") & (F.abs("r2") < F.lit(float("inf"))))
    return finite.orderBy(F.desc("r2"), order).limit(1)


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in predictor with the highest held-out R-squared."""
    preds = stand_in_predictions(test_rows(spark, tables_dir))
    metrics = regression_metrics_of(preds, group=["model", "order"])
    return pick_best(metrics, F.col("order")).select("model", "r2")


BEST_MODEL_SQL = _STAND_IN_SQL + """
, m AS (SELECT model, ord, avg((viewCount - prediction) ^ 2) AS mse, var_pop(viewCount) AS v FROM p GROUP BY 1, 2)
SELECT model, 1 - mse / v AS r2 FROM m WHERE v > 0 AND isfinite(1 - mse / v) ORDER BY r2 DESC, ord LIMIT 1
"""


def sample_predictions(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Each stand-in predictor on the ``n`` held-out rows with the smallest ``_id``."""
    first = test_rows(spark, tables_dir).orderBy("_id").limit(n)
    return stand_in_predictions(first).select("model", "_id", "viewCount", "prediction")


SAMPLE_PREDICTIONS_SQL = _STAND_IN_SQL + """
SELECT model, _id, viewCount, prediction FROM p WHERE _id IN (SELECT _id FROM t ORDER BY _id LIMIT 5)
"""


def input_example(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training feature row with the smallest ``_id``, without vectors."""
    rows = training_rows(spark, tables_dir)
    return rows.orderBy("_id").limit(1).select(*["_id", LABEL, "likeCount", "commentCount", "sentiment_score",
                                                  "like_view_ratio", "comment_view_ratio"])


INPUT_EXAMPLE_SQL = f"""
SELECT _id, viewCount, likeCount, commentCount, sentiment_score, like_view_ratio, comment_view_ratio
FROM ({FEATURES_SQL}) WHERE NOT is_test ORDER BY _id LIMIT 1
"""


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each model feature with views over all feature rows."""
    rows = feature_rows(read_video_docs(spark, tables_dir))
    aggs = [F.count("*").alias("n"), F.var_pop(LABEL).alias("v_label")]
    for f in FEATURES:
        aggs += [F.corr(f, LABEL).alias(f"r_{f}"), F.var_pop(f).alias(f"v_{f}")]
    one = rows.agg(*aggs)
    per = [
        F.struct(
            F.lit(f).alias("feature"),
            F.when((F.col(f"v_{f}") > 0) & (F.col("v_label") > 0), F.col(f"r_{f}")).alias("pearson_r"),
        )
        for f in FEATURES
    ]
    return one.select(F.explode(F.array(*per)).alias("x"), "n").select("x.feature", "x.pearson_r", "n")


FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CASE WHEN var_pop({f}) > 0 AND var_pop(viewCount) > 0 "
    f"THEN corr({f}, viewCount) END AS pearson_r, count(*) AS n FROM ({FEATURES_SQL})"
    for f in FEATURES
)


def assemble(rows: DataFrame, output: str = "features") -> DataFrame:
    """Rows with finite inputs only, plus the five inputs as one vector in their fixed order."""
    finite = rows
    for f in FEATURES:
        finite = finite.where(F.col(f).isNotNull() & ~F.isnan(f) & (F.abs(f) < F.lit(float("inf"))))
    return VectorAssembler(inputCols=list(FEATURES), outputCol=output, handleInvalid="skip").transform(finite)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature row, the five model inputs as one vector (array of doubles)."""
    rows = assemble(feature_rows(read_video_docs(spark, tables_dir)))
    return rows.select("_id", vector_to_array("features").alias("features"))


ASSEMBLE_FEATURES_SQL = f"""
SELECT _id, [sentiment_score, likeCount, commentCount, like_view_ratio, comment_view_ratio] AS features
FROM ({FEATURES_SQL})
"""


def standardize(rows: DataFrame, columns=FEATURES) -> DataFrame:
    """Each column as (x - mean) / sample standard deviation over ``rows``; 0.0 when that is 0 or undefined.

    The means and deviations come from one aggregation and are applied as
    constants, so scoring the rows is a projection with no join.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    stats = rows.agg(*aggs).first()
    out = []
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None or sd != sd or sd == 0:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return rows.select("_id", *out)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each of the five feature values standardised over all feature rows."""
    scaled = standardize(feature_rows(read_video_docs(spark, tables_dir)))
    return scaled.select("_id", F.array(*[F.col(f) for f in FEATURES]).alias("scaled"))


def _z_sql(f: str) -> str:
    return (f"CASE WHEN coalesce(stddev_samp({f}) OVER (), 0) = 0 THEN 0.0 "
            f"ELSE ({f} - avg({f}) OVER ()) / stddev_samp({f}) OVER () END")


STANDARDIZE_FEATURES_SQL = f"""
SELECT _id, [{', '.join(_z_sql(f) for f in FEATURES)}] AS scaled FROM ({FEATURES_SQL})
"""
