"""Model jobs: held-out quality floors at the largest test scale, tuning
structure, and the binary-label guard."""

import pytest

from fitloom.plans import svm_models, topic_models
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def sf01():
    return data_dir("sf0.1")


def test_forest_regression_beats_spread(spark, sf01):
    r = svm_models.svm_forest_regression(spark, sf01).first()
    assert r["n_train"] + r["n_test"] >= 1000
    assert abs(r["n_test"] / (r["n_train"] + r["n_test"]) - 0.3) < 0.02
    assert r["rmse"] < 0.9 * r["label_std"]


def test_topic_forest_beats_majority(spark, sf01):
    r = topic_models.topic_forest_classifier(spark, sf01).first()
    assert r["accuracy"] >= r["majority"] + 0.05


def test_linear_svc_rejects_multiclass(spark, sf001):
    with pytest.raises(ValueError, match="one-vs-rest"):
        svm_models.svm_linear_svc_binary(spark, sf001, dataset="glyph_strokes")


def test_holdout_tuning_has_one_best(spark, sf001):
    rows = svm_models.svm_forest_holdout_tuning(spark, sf001).collect()
    assert len(rows) == 8
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["test_rmse"] is not None
    assert best[0]["val_rmse"] == min(r["val_rmse"] for r in rows)
    assert all(r["test_rmse"] is None for r in rows if not r["is_best"])


def test_bayes_tuning_never_repeats(spark, sf001):
    rows = svm_models.svm_forest_bayes_tuning(spark, sf001, trials=8).collect()
    points = [(r["num_trees"], r["max_depth"], r["max_bins"]) for r in rows]
    assert len(points) == len(set(points)) == 8
    assert all(2 <= t <= 25 and 2 <= d <= 6 and 15 <= b <= 30 for t, d, b in points)
    assert sum(r["is_best"] for r in rows) == 1


def test_libsvm_round_trip_is_exact(spark, sf001):
    rows = svm_models.svm_libsvm_round_trip(spark, sf001).collect()
    assert rows and all(r["same"] for r in rows)
