"""Slot importance, label audit, the running best score, and the quality of models no other test fits."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from fitloom.plans import svm_models
from fitloom.plans.images import current_labelers
from fitloom.plans.svm_models import shuffled_slots


def test_shuffled_slots_keep_their_values(spark):
    rows = [(i, float(i), Vectors.dense([i, 7.0, i % 3])) for i in range(40)]
    test = spark.createDataFrame(rows, ["sample_id", "label", "features"])
    got = shuffled_slots(test, 1).select("sample_id", "slot", "label", vector_to_array("features").alias("v")).collect()
    assert len(got) == 120 and all(r.label == r.sample_id for r in got)
    for slot in range(3):
        own = {r.sample_id: r.v for r in got if r.slot == slot}
        assert sorted(v[slot] for v in own.values()) == sorted(r[2][slot] for r in rows)
        assert all(v[j] == rows[i][2][j] for i, v in own.items() for j in range(3) if j != slot)
    assert any(r.v[0] != r.sample_id for r in got if r.slot == 0)


def test_slot_importance(spark, sf001):
    rows = sorted(svm_models.svm_slot_importance(spark, sf001).collect(), key=lambda r: r["rank"])
    assert sorted(r["slot"] for r in rows) == list(range(40)) and [r["rank"] for r in rows] == list(range(1, 41))
    base = svm_models.svm_forest_regression(spark, sf001).first()["rmse"]
    assert all(r["base_rmse"] == pytest.approx(base) and r["importance"] == r["shuffled_rmse"] - r["base_rmse"] for r in rows)
    assert [r["importance"] for r in rows] == sorted((r["importance"] for r in rows), reverse=True)
    assert rows[0]["importance"] > 0


def test_labeler_of_the_current_digit(spark):
    events = spark.createDataFrame([(1, 5, 3, "ann", 1), (2, 5, None, "bo", 9), (3, 5, 4, "cy", 2), (4, 6, 11, "ann", 1)],
                                   "label_id long, image_id long, digit int, labeler string, labeled_at int")
    assert [tuple(r) for r in current_labelers(events).collect()] == [(5, "cy")]
