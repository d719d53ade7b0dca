"""Model fitting, scoring and held-out evaluation with ``pyspark.ml``.

Training data is projected to (key, label, features) and cached before a fit,
because tree learners and iterative optimisers pass over it many times; the
cache is released when the caller's work is done.  Seeds are always passed
explicitly: PySpark's default seed comes from Python's string hash and may
differ between processes.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, LogisticRegression, OneVsRest, RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@contextmanager
def cached(*frames: DataFrame):
    """Cache the frames for the duration of a block."""
    for f in frames:
        f.persist()
    try:
        yield frames
    finally:
        for f in frames:
            f.unpersist()


def forest_regressor(seed: int = DEFAULT_SEED, num_trees: int = 20, max_depth: int = 5, max_bins: int = 32,
                     label: str = "label", features: str = "features") -> RandomForestRegressor:
    """Random forest regression; bootstrap on, a third of the slots per split."""
    return RandomForestRegressor(labelCol=label, featuresCol=features, numTrees=num_trees, maxDepth=max_depth,
                                 maxBins=max_bins, featureSubsetStrategy="onethird", bootstrap=True, seed=seed)


def forest_classifier(seed: int = DEFAULT_SEED, num_trees: int = 20, max_depth: int = 5, max_bins: int = 32,
                      impurity: str = "gini", subset: str = "sqrt", bootstrap: bool = True,
                      min_instances: int = 1, label: str = "label", features: str = "features") -> RandomForestClassifier:
    return RandomForestClassifier(labelCol=label, featuresCol=features, numTrees=num_trees, maxDepth=max_depth,
                                  maxBins=max_bins, impurity=impurity, featureSubsetStrategy=subset,
                                  bootstrap=bootstrap, minInstancesPerNode=min_instances, seed=seed)


def gbt_classifier(seed: int = DEFAULT_SEED, iterations: int = 10, label: str = "label",
                   features: str = "features") -> GBTClassifier:
    """Boosted trees: depth 5, step 0.1, logistic loss."""
    return GBTClassifier(labelCol=label, featuresCol=features, maxIter=iterations, maxDepth=5, stepSize=0.1,
                         lossType="logistic", seed=seed)


def gbt_regressor(seed: int = DEFAULT_SEED, iterations: int = 10, label: str = "label",
                  features: str = "features") -> GBTRegressor:
    """Boosted regression trees: depth 5, step 0.1, squared loss."""
    return GBTRegressor(labelCol=label, featuresCol=features, maxIter=iterations, maxDepth=5, stepSize=0.1,
                        lossType="squared", seed=seed)


def linear_svc(label: str = "label", features: str = "features") -> LinearSVC:
    """Linear SVM: 10 iterations, regularisation 0.1, with intercept."""
    return LinearSVC(labelCol=label, featuresCol=features, maxIter=10, regParam=0.1, fitIntercept=True)


def logistic(label: str = "label", features: str = "features") -> LogisticRegression:
    """Logistic regression: 10 iterations, tolerance 1e-6, intercept, no regularisation."""
    return LogisticRegression(labelCol=label, featuresCol=features, maxIter=10, tol=1e-6, fitIntercept=True,
                              regParam=0.0)


def one_vs_rest(binary: Estimator, parallelism: int = 4, label: str = "label",
                features: str = "features") -> OneVsRest:
    """One binary model per class; the class with the highest margin wins."""
    return OneVsRest(classifier=binary, labelCol=label, featuresCol=features, parallelism=parallelism)


def require_binary(df: DataFrame, label: str, hint: str) -> None:
    """Fail unless every label is 0 or 1."""
    bad = df.where(~F.col(label).isin(0.0, 1.0) | F.col(label).isNull()).select(label).limit(1).collect()
    if bad:
        raise ValueError(f"label {bad[0][0]!r} is not 0 or 1; {hint}")


def classification_report(scored: DataFrame, n_train: int | DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """One row: n_test, accuracy, error and majority (the most frequent test label's share)."""
    per_label = scored.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col(prediction) == F.col(label)).cast("long")).alias("hits"),
    )
    out = per_label.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_test"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority"),
    ).withColumn("error", F.lit(1.0) - F.col("accuracy"))
    return out.withColumn("n_train", F.lit(n_train).cast("bigint") if isinstance(n_train, int) else F.lit(None))


def regression_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n_test, rmse and the population standard deviation of the labels."""
    d = F.col(prediction) - F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.stddev_pop(label).alias("label_std"),
    )


def held_out_regression(train: DataFrame, test: DataFrame, estimator: Estimator) -> tuple[int, Row]:
    """Fit on ``train`` and predict ``test``: the training size and the ``regression_report`` row."""
    with cached(train, test):
        return train.count(), regression_report(estimator.fit(train).transform(test)).first()


def fit_pipeline(train: DataFrame, stages: list) -> PipelineModel:
    """Fit an ordered list of stages, some possibly fitted already, as one model."""
    return Pipeline(stages=stages).fit(train)
