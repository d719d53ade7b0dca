"""Monitoring of deployed models from their prediction log.

The log (pred_id, sample_id, model_id, label, prediction, scored_at,
logged_at) may deliver a prediction twice under the same pred_id; every
report first keeps one row per pred_id.  Reports group by model, and a hot
model holding a large share of the log is handled by Spark's map-side partial
aggregation, so no task receives all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, delay_micros, utc_day
from fitloom.operators.positions import running_sums
from fitloom.sources.tables import read_table

CLASSIFIERS = ("failure_gbt_v7", "glyph_ovr_v1")
LATE_AFTER_MICROS = MICROS_PER_HOUR


def distinct_predictions(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns) if columns else ["pred_id", "model_id", "sample_id", "label", "prediction", "scored_at", "logged_at"]
    if "pred_id" not in cols:
        cols = ["pred_id"] + cols
    return read_table(spark, base, "prediction_log", cols).dropDuplicates(["pred_id"])


def _scored():
    return F.col("label").isNotNull() & F.col("prediction").isNotNull()


def accuracy_by_model(preds: DataFrame) -> DataFrame:
    """n_scored, n_skipped, accuracy and error per model."""
    scored = _scored()
    return preds.groupBy("model_id").agg(
        F.sum(scored.cast("long")).alias("n_scored"),
        F.sum((~scored).cast("long")).alias("n_skipped"),
        F.avg(F.when(scored, (F.col("prediction") == F.col("label")).cast("double"))).alias("accuracy"),
    ).withColumn("error", F.lit(1.0) - F.col("accuracy"))


def rmse_by_model(preds: DataFrame) -> DataFrame:
    """n_scored, root mean squared error and mean signed error per model."""
    diff = F.when(_scored(), F.col("prediction") - F.col("label"))
    return preds.groupBy("model_id").agg(
        F.count(diff).alias("n_scored"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        F.avg(diff).alias("bias"),
    )


def model_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and error of every deployed model over its labelled predictions."""
    preds = distinct_predictions(spark, base, ["model_id", "label", "prediction"])
    return accuracy_by_model(preds).select("model_id", "n_scored", "n_skipped", "accuracy", "error")


def model_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Root mean squared error and bias of every deployed model."""
    preds = distinct_predictions(spark, base, ["model_id", "label", "prediction"])
    return rmse_by_model(preds).select("model_id", "n_scored", "rmse", "bias")


def model_confusion_matrix(spark: SparkSession, base: str, models: Sequence[str] = CLASSIFIERS) -> DataFrame:
    """Prediction counts by (model, true class, predicted class)."""
    preds = distinct_predictions(spark, base, ["model_id", "label", "prediction"])
    preds = preds.where(F.col("model_id").isin(list(models)) & _scored())
    return preds.groupBy("model_id", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def model_class_recall(spark: SparkSession, base: str, models: Sequence[str] = CLASSIFIERS) -> DataFrame:
    """Recall and precision per model and class value."""
    preds = distinct_predictions(spark, base, ["model_id", "label", "prediction"])
    preds = preds.where(F.col("model_id").isin(list(models)) & _scored())
    correct = (F.col("label") == F.col("prediction")).cast("long")
    # Each prediction counts once for its true class and once for its predicted class.
    sides = preds.select(
        "model_id",
        F.explode(F.array(
            F.struct(F.col("label").alias("class_value"), F.lit(1).alias("t"), F.lit(0).alias("p"), correct.alias("c")),
            F.struct(F.col("prediction").alias("class_value"), F.lit(0).alias("t"), F.lit(1).alias("p"), F.lit(0).cast("long").alias("c")),
        )).alias("s"),
    ).select("model_id", "s.*")
    agg = sides.groupBy("model_id", "class_value").agg(
        F.sum("t").cast("long").alias("n_true"),
        F.sum("p").cast("long").alias("n_predicted"),
        F.sum("c").cast("long").alias("n_correct"),
    )
    return agg.select(
        "model_id", "class_value", "n_true", "n_predicted", "n_correct",
        F.when(F.col("n_true") > 0, F.col("n_correct") / F.col("n_true")).alias("recall"),
        F.when(F.col("n_predicted") > 0, F.col("n_correct") / F.col("n_predicted")).alias("precision"),
    )


def model_daily_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and rmse per model and UTC day of scoring."""
    preds = distinct_predictions(spark, base, ["model_id", "label", "prediction", "scored_at"])
    scored = _scored()
    diff = F.when(scored, F.col("prediction") - F.col("label"))
    return preds.groupBy("model_id", utc_day("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(scored.cast("long")).alias("n_scored"),
        F.avg(F.when(scored, (F.col("prediction") == F.col("label")).cast("double"))).alias("accuracy"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
    )


def error_quantiles_approx(spark: SparkSession, base: str, levels: Sequence[float] = (0.5, 0.9, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each model's absolute error.

    ``percentile_approx`` keeps a mergeable quantile summary per model, so the
    aggregation is partial on every partition; with ``accuracy`` 10,000 its
    rank error is at most n / 10,000, well inside one percent.
    """
    preds = distinct_predictions(spark, base, ["model_id", "label", "prediction"]).where(_scored())
    err = F.abs(F.col("prediction") - F.col("label"))
    qs = preds.groupBy("model_id").agg(
        F.percentile_approx(err, list(levels), accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    return qs.select(
        "model_id", "n",
        F.posexplode("values").alias("i", "value"),
    ).select(
        "model_id",
        F.element_at(F.array(*[F.lit(float(q)) for q in levels]), F.col("i") + 1).alias("q"),
        "value", "n",
    )


def rescored_samples(spark: SparkSession, base: str) -> DataFrame:
    """Samples a model scored more than once, and whether the scores agree."""
    preds = distinct_predictions(spark, base, ["model_id", "sample_id", "prediction", "scored_at"])
    out = preds.groupBy("model_id", "sample_id").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.count_distinct("prediction").alias("n_predictions"),
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
    ).where("n_scores > 1")
    return out.withColumn("agree", F.col("n_predictions") <= 1)


def prediction_late_report(spark: SparkSession, base: str) -> DataFrame:
    """Late arrivals (more than an hour after scoring) per model and arrival day."""
    preds = distinct_predictions(spark, base, ["model_id", "scored_at", "logged_at"])
    delay = delay_micros("logged_at", "scored_at")
    return preds.groupBy("model_id", utc_day("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((delay > LATE_AFTER_MICROS).cast("long")).alias("n_late"),
        F.max(delay).alias("_max_delay"),
    ).select(
        "model_id", "day", "n_rows", "n_late",
        (F.col("n_late") / F.col("n_rows")).alias("late_share"),
        F.floor(F.col("_max_delay") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"),
    )


def monthly_drift(preds: DataFrame) -> DataFrame:
    """How far each month's predictions lie from those of the model's first month.

    ``drift`` is the largest difference between the two cumulative
    distributions (the Kolmogorov-Smirnov distance).  Predictions that are not
    finite do not count.  Equal predictions are counted first; the running
    counts then spread over tasks, also those of a model with most of the log."""
    finite = F.col("prediction").isNotNull() & ~F.isnan("prediction") & (F.abs("prediction") < float("inf"))
    month = F.trunc(utc_day("scored_at"), "month")
    counts = preds.where(finite).groupBy("model_id", month.alias("month"), "prediction").agg(F.count(F.lit(1)).alias("n"))
    months = counts.groupBy("model_id", "month").agg(
        F.sum("n").alias("n_predictions"), (F.sum(F.col("prediction") * F.col("n")) / F.sum("n")).alias("mean_prediction"))
    starts = months.groupBy("model_id").agg(F.min(F.struct("month", "n_predictions")).alias("first"))
    months = months.join(starts, "model_id").select("*", F.col("first.month").alias("first_month"), F.col("first.n_predictions").alias("n_first"))
    own = counts.select("model_id", "month", "prediction", F.col("n").alias("now"), F.lit(0).cast("long").alias("then"))
    first = counts.withColumnRenamed("month", "first_month").join(months, ["model_id", "first_month"]).select(
        "model_id", "month", "prediction", F.lit(0).cast("long").alias("now"), F.col("n").alias("then"))
    steps = own.unionByName(first).groupBy("model_id", "month", "prediction").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    upto = running_sums(steps, ["model_id", "month"], ["prediction"], {"now_upto": "now", "then_upto": "then"})
    apart = F.abs(F.col("now_upto") / F.col("n_predictions") - F.col("then_upto") / F.col("n_first"))
    return upto.join(months, ["model_id", "month"]).groupBy("model_id", "month").agg(
        F.first("n_predictions").alias("n_predictions"), F.first("mean_prediction").alias("mean_prediction"), F.max(apart).alias("drift"))


def model_prediction_drift(spark: SparkSession, base: str) -> DataFrame:
    """Monthly drift of every deployed model's predictions; needs no true labels."""
    return monthly_drift(distinct_predictions(spark, base, ["model_id", "prediction", "scored_at"]))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the reports return; the tests compare the Spark jobs with them.
MODEL_ACCURACY_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log)
SELECT model_id,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS n_scored,
       count(*) FILTER (WHERE label IS NULL OR prediction IS NULL) AS n_skipped,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS accuracy,
       1 - avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS error
FROM p GROUP BY model_id
"""

MODEL_RMSE_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL),
     m AS (SELECT DISTINCT model_id FROM prediction_log)
SELECT m.model_id, count(p.pred_id) AS n_scored,
       sqrt(avg((p.prediction - p.label) * (p.prediction - p.label))) AS rmse,
       avg(p.prediction - p.label) AS bias
FROM m LEFT JOIN p ON p.model_id = m.model_id GROUP BY m.model_id
"""

MODEL_CONFUSION_MATRIX_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log)
SELECT model_id, label, prediction, count(*) AS n FROM p
WHERE model_id IN ('failure_gbt_v7', 'glyph_ovr_v1') AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY ALL
"""

MODEL_CLASS_RECALL_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log
           WHERE model_id IN ('failure_gbt_v7', 'glyph_ovr_v1') AND label IS NOT NULL AND prediction IS NOT NULL),
     c AS (SELECT model_id, label AS class_value FROM p UNION SELECT model_id, prediction FROM p),
     n AS (SELECT c.model_id, c.class_value,
                  count(*) FILTER (WHERE p.label = c.class_value) AS n_true,
                  count(*) FILTER (WHERE p.prediction = c.class_value) AS n_predicted,
                  count(*) FILTER (WHERE p.label = c.class_value AND p.prediction = c.class_value) AS n_correct
           FROM c JOIN p ON p.model_id = c.model_id GROUP BY c.model_id, c.class_value)
SELECT model_id, class_value, n_true, n_predicted, n_correct,
       CASE WHEN n_true > 0 THEN n_correct / n_true END AS recall,
       CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision
FROM n
"""

MODEL_DAILY_METRICS_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log)
SELECT model_id, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS n_scored,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS accuracy,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse
FROM p GROUP BY ALL
"""

RESCORED_SAMPLES_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log)
SELECT model_id, sample_id, count(*) AS n_scores, count(DISTINCT prediction) AS n_predictions,
       min(scored_at) AS first_scored_at, max(scored_at) AS last_scored_at,
       count(DISTINCT prediction) <= 1 AS agree
FROM p GROUP BY model_id, sample_id HAVING count(*) > 1
"""

PREDICTION_LATE_REPORT_SQL = """
WITH p AS (SELECT DISTINCT * FROM prediction_log),
     d AS (SELECT *, epoch_us(logged_at) - epoch_us(scored_at) AS delay FROM p)
SELECT model_id, CAST(logged_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 3600000000) AS n_late,
       count(*) FILTER (WHERE delay > 3600000000) / count(*) AS late_share,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL
"""

MODEL_PREDICTION_DRIFT_SQL = """
WITH p AS (SELECT model_id, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month, prediction AS x
           FROM (SELECT DISTINCT * FROM prediction_log) WHERE isfinite(prediction)),
     m AS (SELECT model_id, month, count(*) AS n_predictions, avg(x) AS mean_prediction,
                  min(month) OVER (PARTITION BY model_id) AS first_month FROM p GROUP BY model_id, month),
     s AS (SELECT model_id, month, x, 1 AS own, 0 AS first FROM p
           UNION ALL SELECT m.model_id, m.month, p.x, 0, 1 FROM m JOIN p ON p.model_id = m.model_id AND p.month = m.first_month),
     c AS (SELECT model_id, month, sum(own) OVER upto / sum(own) OVER whole - sum(first) OVER upto / sum(first) OVER whole AS apart
           FROM s WINDOW whole AS (PARTITION BY model_id, month), upto AS (PARTITION BY model_id, month ORDER BY x))
SELECT m.model_id, m.month, n_predictions, mean_prediction, max(abs(apart)) AS drift
FROM m JOIN c ON c.model_id = m.model_id AND c.month = m.month GROUP BY ALL
"""
