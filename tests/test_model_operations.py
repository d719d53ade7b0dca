"""Jobs around deployed models: alarm thresholds, reorder scores, labelling queue, classifier choice and refresh."""

import datetime as dt
import gc
import random
import weakref

import pytest
from pyspark.sql import functions as F
from fitloom.operators.positions import running_sums
from fitloom.plans import orders, predictions, svm_models


def test_running_sums(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 4 else None if i % 8 else "b", i, rng.randint(-5, 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, at long, v long").where("g is not null")
    got = {(r.g, r.at): r.total for r in running_sums(df, ["g"], ["at"], {"total": "v"}).collect()}
    assert got == {(g, at): sum(v for h, a, v in rows if h == g and a <= at) for g, at, _ in rows if g}


def test_drift_ignores_shifts_and_repeats(spark):
    # Made-up predictions: the second month moves half of the mass; nothing finite in the third.
    day = lambda month: dt.datetime(2025, month, 3, tzinfo=dt.timezone.utc)
    rows = [("m", 1.0, day(1)), ("m", 2.0, day(1)), ("m", 2.0, day(2)), ("m", 9.0, day(2)), ("m", float("nan"), day(3)), ("m", None, day(3))]
    drift = lambda rs: sorted((r.month.month, r.n_predictions, r.drift) for r in predictions.monthly_drift(
        spark.createDataFrame(rs, "model_id string, prediction double, scored_at timestamp")).collect())
    assert drift(rows) == [(1, 2, 0.0), (2, 2, 0.5)]
    assert drift([(m, p and p + 3, t) for m, p, t in rows]) == drift(rows)
    assert drift(rows * 2) == [(1, 4, 0.0), (2, 4, 0.5)]


def test_alarm_thresholds(spark, sf001):
    rows = [(1.0, 0.9), (0.0, 0.9), (1.0, 0.4), (0.0, 0.1)]
    table = lambda rs: sorted(tuple(r) for r in svm_models.alarm_thresholds(spark.createDataFrame(rs, "label double, p double")).collect())
    assert table(rows) == [(0.1, 4, 2, 0.5, 1.0), (0.4, 3, 2, 2 / 3, 1.0), (0.9, 2, 1, 0.5, 0.5)]
    assert table([(0.0, 0.2)]) == [(0.2, 1, 0, 0.0, None)]
    found = sorted(svm_models.svm_alarm_thresholds(spark, sf001).collect())
    report = svm_models.svm_gbt_classification(spark, sf001).first()
    assert found[0].n_alarms == report["n_test"] and found[0].recall == 1
    # Alarms above one half are the classifier's own decisions.
    alarms = next(r for r in found if r.threshold > 0.5)
    right = alarms.n_hits + (found[0].n_alarms - alarms.n_alarms) - (found[0].n_hits - alarms.n_hits)
    assert right / report["n_test"] == pytest.approx(report["accuracy"])


def test_order_histories(spark):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    rows = [(1, at(1), 5.0), (1, at(10), None), (1, at(20), 7.0), (2, at(15), 1.0), (3, at(12, 1), 2.0)]
    df = spark.createDataFrame(rows, "o_custkey long, o_orderdate timestamp_ntz, o_totalprice double")
    until = F.lit("2025-01-13").cast("timestamp_ntz")
    assert sorted(tuple(r) for r in orders.order_histories(df, until).collect()) == [(1, 2, 5.0, 3, 1), (3, 1, 2.0, 0, 0)]


def test_reorder_scores(spark, sf001):
    rows = orders.customer_reorder_scores(spark, sf001).collect()
    known = spark.read.parquet(f"{sf001}/orders.parquet").join(spark.read.parquet(f"{sf001}/customer.parquet"), F.expr("o_custkey = c_custkey"))
    assert len(rows) == known.where("o_orderdate is not null").select("c_custkey").distinct().count()
    recent = [r.days_since_last < 90 for r in rows]  # whoever ordered within 90 days was a reorder, or new
    assert abs(sum(r.p_reorder for r in rows) / len(rows) - sum(recent) / len(rows)) < 0.1
