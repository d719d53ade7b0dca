"""Models on LIBSVM datasets: boosted trees, forests, linear SVMs, a sweep
over all catalogued datasets, and forest tuning by holdout, k-fold and
model-guided search.

Samples are the valid parsed lines of a dataset with a sparse feature
vector.  They are written once below the shared folder and read back, so
that every fit and evaluation starts from storage rather than from the text
parse, and then cached for the duration of the fits.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitloom.functions.hashing import key_hash32
from fitloom.functions.vectors import dense_vector, vector_parts, vector_schema
from fitloom.operators import gp
from fitloom.operators import models as M
from fitloom.operators.positions import running_sums, with_position
from fitloom.operators.splits import nested_split, kfold, train_test, weighted_split
from fitloom.operators.tables import write_and_read, write_outputs
from fitloom.operators.tuning import (
    best_index, fold_tasks, rmse_of, score_candidates, trials_frame,
)
from fitloom.plans.trials import FOREST_GRID, distinct_trials, exact_mean, grid_points, top_candidates
from fitloom.session import run_folder
from fitloom.sources.libsvm import (
    read_catalog, read_libsvm, valid_samples, with_features, write_libsvm, write_libsvm_text,
)

SEED = 42


def training_samples(spark: SparkSession, base: str, datasets: list[str] | None = None) -> DataFrame:
    """sample_id, dataset, label, features of the valid samples, stored once."""
    samples = with_features(valid_samples(spark, base, datasets)).select("sample_id", "dataset", "label", "features")
    return write_and_read(samples, f"{run_folder(spark, 'training_samples')}/samples", vector_schema(samples))


def _indexers(samples: DataFrame):
    labels = StringIndexer(inputCol="label", outputCol="indexed_label", stringOrderType="frequencyDesc",
                           handleInvalid="error").fit(samples)
    slots = VectorIndexer(inputCol="features", outputCol="indexed_features", maxCategories=4).fit(samples)
    return labels, slots


def boosted_trees(indexed: DataFrame, train: DataFrame, seed: int) -> PipelineModel:
    """Boosted trees fitted on ``train``, with the label and slot indexes of
    ``indexed``, as one pipeline model: label index, slot index, booster."""
    labels, slots = _indexers(indexed)
    if len(labels.labels) > 2:
        raise ValueError(f"the samples have {len(labels.labels)} label values; boosted trees need two")
    return M.fit_pipeline(train, [labels, slots, M.gbt_classifier(seed, label="indexed_label",
                                                                  features="indexed_features")])


def fit_gbt_classification(spark: SparkSession, base: str, dataset: str, seed: int):
    """(fitted pipeline, train, test) of the boosted-tree classifier.

    Label and slot indexes are fitted on all samples of the dataset before the
    split, so no test value is unseen; the fitted indexers and the booster
    form one pipeline model."""
    samples = training_samples(spark, base, [dataset]).persist()
    train, test = train_test(samples, "sample_id", seed)
    return boosted_trees(samples, train, seed), train, test


def svm_gbt_classification(spark: SparkSession, base: str, dataset: str = "equipment_failure",
                           seed: int = SEED) -> DataFrame:
    """Held-out accuracy of boosted trees on a binary dataset."""
    model, train, test = fit_gbt_classification(spark, base, dataset, seed)
    scored = model.transform(test)
    report = M.classification_report(scored, train.count(), label="indexed_label")
    return report.select("n_train", "n_test", "accuracy", "error")


def _in_indexes(model: PipelineModel):
    """Whether a sample's label and all values in its categorical slots, absent
    ones being 0, occur in the indexes of ``model``."""
    labels, slots = model.stages[:2]
    known = {int(slot): [float(v) for v in values] for slot, values in slots.categoryMaps.items()}
    per_slot = F.array(*[F.array(*[F.lit(v) for v in known[i]]) if i in known else F.lit(None).cast("array<double>")
                         for i in range(slots.numFeatures)])
    checks = F.zip_with(vector_to_array("features"), per_slot, lambda v, s: s.isNull() | F.array_contains(s, v))
    return F.col("label").isin([float(text) for text in labels.labels]) & F.forall(checks, lambda ok: ok)


def svm_index_scope_comparison(spark: SparkSession, base: str, dataset: str = "equipment_failure",
                               seed: int = SEED) -> DataFrame:
    """Whether indexes fitted on all samples flatter the boosted trees.

    The same split is fitted twice: with label and slot indexes from all
    samples, and with those from the training part only.  Test samples with a
    label or categorical value that the indexes lack are counted as unseen and
    not scored."""
    samples = training_samples(spark, base, [dataset])
    train, test = train_test(samples, "sample_id", seed)
    rows = []
    with M.cached(samples, train, test):
        n_train, n_test = train.count(), test.count()
        for fit_on, indexed in (("all", samples), ("train", train)):
            model = boosted_trees(indexed, train, seed)
            scored = model.transform(test.where(_in_indexes(model)))
            r = M.classification_report(scored, n_train, label="indexed_label").first()
            rows.append((fit_on, n_train, n_test, len(model.stages[1].categoryMaps), n_test - r["n_test"], r["accuracy"]))
    return spark.createDataFrame(rows, "fit_on string, n_train bigint, n_test bigint, n_categorical int, "
                                       "n_unseen bigint, accuracy double")


def libsvm_folder_training(spark: SparkSession, base: str, path: str | None = None,
                           dataset: str = "equipment_failure", seed: int = SEED) -> DataFrame:
    """Held-out accuracy of boosted trees on any folder of LIBSVM files.

    Without ``path``, the valid samples of ``dataset`` are first written as such
    files.  Files carry no ids, so a sample's part follows from its content:
    the order of lines and their spread over files do not matter, and equal
    lines share a part."""
    if path is None:
        path = f"{run_folder(spark, 'libsvm_folder_training')}/files"
        write_libsvm_text(valid_samples(spark, base, [dataset]), path)
    samples = read_libsvm(spark, path)
    content = F.to_json(F.struct("label", vector_parts("features").alias("vector")))
    samples = samples.withColumn("content", F.md5(content))
    train, test = train_test(samples, "content", seed)
    with M.cached(samples, train, test):
        n_features = samples.select(vector_parts("features")["size"]).first()[0]
        n_train = train.count()
        r = M.classification_report(boosted_trees(samples, train, seed).transform(test), n_train,
                                    label="indexed_label").first()
    return spark.createDataFrame(
        [(n_train + r["n_test"], n_features, n_train, r["n_test"], r["accuracy"], r["error"], r["majority"])],
        "n_samples bigint, n_features int, n_train bigint, n_test bigint, accuracy double, error double, majority double")


def svm_score_preview(spark: SparkSession, base: str, dataset: str = "equipment_failure", seed: int = SEED,
                      limit: int | None = 5) -> DataFrame:
    """Held-out samples with their boosted-tree prediction, first ``limit`` by sample id."""
    model, _, test = fit_gbt_classification(spark, base, dataset, seed)
    scored = model.transform(test).select("sample_id", "label", "indexed_label", "prediction")
    if limit is not None:
        scored = scored.orderBy("sample_id").limit(limit)
    return scored


def alarm_thresholds(scored: DataFrame) -> DataFrame:
    """Alarms, hits, precision and recall at every distinct value of ``p``.

    An alarm is a row whose ``p`` is at least the threshold, a hit an alarm
    with label 1.  Recall is null when no row has label 1."""
    steps = scored.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("failures"))
    falling = steps.withColumn("from_top", -F.col("p"))
    upto = running_sums(falling, [], ["from_top"], {"n_alarms": "n", "n_hits": "failures"})
    failures = steps.agg(F.sum("failures")).first()[0]
    recall = F.col("n_hits") / F.lit(failures) if failures else F.lit(None).cast("double")
    return upto.select(F.col("p").alias("threshold"), "n_alarms", "n_hits", (F.col("n_hits") / F.col("n_alarms")).alias("precision"),
                       recall.alias("recall"))


def svm_alarm_thresholds(spark: SparkSession, base: str, dataset: str = "equipment_failure", seed: int = SEED) -> DataFrame:
    """Failures caught and false alarms raised by the boosted trees at every alarm threshold."""
    model, _, test = fit_gbt_classification(spark, base, dataset, seed)
    place = [float(text) for text in model.stages[0].labels].index(1.0)
    scored = model.transform(test).select("label", vector_to_array("probability")[place].alias("p"))
    return alarm_thresholds(write_outputs(spark, "svm_alarm_thresholds", {"scored": scored})["scored"])


def _regression(spark, base, dataset, seed, estimator) -> DataFrame:
    train, test = train_test(training_samples(spark, base, [dataset]), "sample_id", seed)
    n_train, row = M.held_out_regression(train, test, estimator)
    return spark.createDataFrame([(n_train, row["n_test"], row["rmse"], row["label_std"])],
                                 "n_train bigint, n_test bigint, rmse double, label_std double")


def svm_forest_regression(spark: SparkSession, base: str, dataset: str = "grid_load", seed: int = SEED) -> DataFrame:
    """Held-out rmse of a default regression forest."""
    return _regression(spark, base, dataset, seed, M.forest_regressor(seed))


def shuffled_slots(test: DataFrame, seed: int) -> DataFrame:
    """Each sample once for each slot, with the slot's value from another sample.

    Samples are put into a random order for each slot, and everyone takes the
    value of the next.  Columns: sample_id, slot, label, features."""
    dense = test.select("sample_id", vector_to_array("features").alias("values"))
    cells = dense.select("sample_id", F.posexplode("values").alias("slot", "value"))
    draw = key_hash32(F.concat_ws(":", "slot", "sample_id"), seed, "shuffle")
    placed = with_position(cells.withColumn("draw", draw), ["draw", "sample_id"], within=["slot"], total_col="total")
    dealt = placed.select("slot", ((F.col("pos") + 1) % F.col("total")).alias("pos"), F.col("value").alias("other"))
    changed = placed.join(dealt, ["slot", "pos"]).select("sample_id", "slot", "other")
    values = F.transform("values", lambda v, i: F.when(i == F.col("slot"), F.col("other")).otherwise(v))
    return changed.join(dense, "sample_id").join(test.select("sample_id", "label"), "sample_id").select(
        "sample_id", "slot", "label", dense_vector(values).alias("features"))


def svm_slot_importance(spark: SparkSession, base: str, dataset: str = "grid_load", seed: int = SEED) -> DataFrame:
    """How much the forest's test error rises when the values of one slot are shuffled.

    The forest is that of ``svm_forest_regression`` and is fitted once."""
    train, test = train_test(training_samples(spark, base, [dataset]), "sample_id", seed)
    squared = (F.col("prediction") - F.col("label")) ** 2
    with M.cached(train, test):
        model = M.forest_regressor(seed).fit(train)
        # Exact sums: a slot with one value leaves the error as it was, to the last bit.
        error = lambda scored, *by: scored.withColumn("squared", squared).groupBy(*by).agg(F.sqrt(exact_mean("squared")).alias("rmse"))
        before = error(model.transform(test)).first()["rmse"]
        after = error(model.transform(shuffled_slots(test, seed)), "slot")
        importance = F.col("rmse") - F.lit(before)
        found = after.select("slot", F.lit(before).alias("base_rmse"), F.col("rmse").alias("shuffled_rmse"), importance.alias("importance"))
        # One row for each slot of the vector, however many samples there are.
        rank = F.row_number().over(Window.orderBy(F.desc("importance"), "slot"))
        return write_outputs(spark, "svm_slot_importance", {"slots": found.withColumn("rank", rank)})["slots"]


def svm_gbt_regression(spark: SparkSession, base: str, dataset: str = "grid_load", iterations: int = 10,
                       seed: int = SEED) -> DataFrame:
    """Held-out rmse of boosted regression trees."""
    return _regression(spark, base, dataset, seed, M.gbt_regressor(seed, iterations))


def svm_linear_svc_binary(spark: SparkSession, base: str, dataset: str = "equipment_failure",
                          seed: int = SEED) -> DataFrame:
    """Held-out accuracy of a linear SVM on a 0/1-labelled dataset."""
    samples = training_samples(spark, base, [dataset])
    M.require_binary(samples, "label", "use the one-vs-rest linear SVM for more than two classes")
    train, test = train_test(samples, "sample_id", seed)
    with M.cached(train, test):
        model = M.linear_svc().fit(train)
        report = M.classification_report(model.transform(test), train.count()).first()
    return spark.createDataFrame(
        [(report["n_train"], report["n_test"], report["accuracy"], report["error"], report["majority"])],
        "n_train bigint, n_test bigint, accuracy double, error double, majority double")


def dataset_model_sweep(spark: SparkSession, base: str, seed: int = SEED, min_samples: int = 50,
                        parallelism: int = 4) -> DataFrame:
    """One default forest per catalogued dataset, fitted concurrently.

    Classification datasets get a forest classifier on indexed labels scored
    by accuracy (baseline: the test part's majority share); regression
    datasets a forest regressor scored by rmse (baseline: the test labels'
    population standard deviation).  Datasets with too few samples are
    written to a side table.
    """
    catalog = read_catalog(spark, base).select("dataset", "task")
    samples = training_samples(spark, base)
    counts = samples.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    # One row per catalogued dataset.
    plan = catalog.join(counts, "dataset", "left").fillna(0, ["n"]).collect()
    chosen = [r for r in plan if r["n"] >= min_samples]
    skipped = [(r["dataset"], r["task"], int(r["n"])) for r in plan if r["n"] < min_samples]

    def run(row):
        ds, task = row["dataset"], row["task"]
        # A fit passes over its samples many times; cached by themselves, no pass reads those of other datasets.
        part = samples.where(F.col("dataset") == ds)
        with M.cached(part):
            train, test = train_test(part, "sample_id", seed)
            if task == "regression":
                model = M.forest_regressor(seed).fit(train)
                rep = M.regression_report(model.transform(test)).first()
                return (ds, task, train.count(), rep["n_test"], "rmse", rep["rmse"], rep["label_std"])
            labels = StringIndexer(inputCol="label", outputCol="indexed_label", handleInvalid="error").fit(part)
            model = M.fit_pipeline(train, [labels, M.forest_classifier(seed, label="indexed_label")])
            rep = M.classification_report(model.transform(test), 0, label="indexed_label").first()
            return (ds, task, train.count(), rep["n_test"], "accuracy", rep["accuracy"], rep["majority"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, chosen))
    result = spark.createDataFrame(results, "dataset string, task string, n_train bigint, n_test bigint, "
                                            "metric string, value double, baseline double")
    side = spark.createDataFrame(skipped, "dataset string, task string, n_samples bigint")
    outs = write_outputs(spark, "dataset_model_sweep", {"results": result, "skipped": side})
    return outs["results"]


def _forest(params: dict, seed: int):
    return M.forest_regressor(seed, params["numTrees"], params["maxDepth"], params["maxBins"])


def _grid_rows(spark, grid, scores_col, scores, best, test_rmse):
    rows = [(p["numTrees"], p["maxDepth"], p["maxBins"], float(s), i == best, test_rmse if i == best else None)
            for i, (p, s) in enumerate(zip(grid, scores))]
    return spark.createDataFrame(rows, f"num_trees int, max_depth int, max_bins int, {scores_col} double, "
                                       "is_best boolean, test_rmse double")


def svm_forest_holdout_tuning(spark: SparkSession, base: str, dataset: str = "grid_load", seed: int = SEED,
                              parallelism: int = 4) -> DataFrame:
    """8-point forest grid scored on one 80/20 validation split of the training part."""
    samples = training_samples(spark, base, [dataset])
    train, test = train_test(samples, "sample_id", seed)
    parted = weighted_split(train, "sample_id", [0.8, 0.2], seed, salt="holdout", part_col="_v")
    fit_part, val_part = parted.where("_v = 0"), parted.where("_v = 1")
    grid = grid_points(FOREST_GRID)
    with M.cached(train, test, fit_part, val_part):
        scores = [s[0] for s in score_candidates(lambda p: _forest(p, seed), grid, [(fit_part, val_part)],
                                                 rmse_of, parallelism)]
        best = best_index(scores, higher_is_better=False)
        test_rmse = rmse_of(_forest(grid[best], seed).fit(train).transform(test))
    return _grid_rows(spark, grid, "val_rmse", scores, best, test_rmse)


def svm_forest_kfold_tuning(spark: SparkSession, base: str, dataset: str = "grid_load", seed: int = SEED,
                            k: int = 5, parallelism: int = 4) -> DataFrame:
    """8-point forest grid scored by mean rmse over k folds of the training part."""
    samples = training_samples(spark, base, [dataset])
    train, test = train_test(samples, "sample_id", seed)
    train = kfold(train, "sample_id", k, seed, salt="cv-fold")
    grid = grid_points(FOREST_GRID)
    with M.cached(train, test):
        per_fold = score_candidates(lambda p: _forest(p, seed), grid, fold_tasks(train, k), rmse_of, parallelism)
        means = [float(np.mean(s)) for s in per_fold]
        best = best_index(means, higher_is_better=False)
        test_rmse = rmse_of(_forest(grid[best], seed).fit(train).transform(test))
    return _grid_rows(spark, grid, "mean_rmse", means, best, test_rmse)


BAYES_BOUNDS = {"numTrees": (2, 25), "maxDepth": (2, 6), "maxBins": (15, 30)}


def svm_forest_bayes_tuning(spark: SparkSession, base: str, dataset: str = "grid_load", seed: int = 0,
                            trials: int = 20) -> DataFrame:
    """Sequential model-guided minimisation of a forest's validation rmse.

    Parts: 20% test, then 20% of the rest validation, 64% train, fixed for
    all trials.  Each trial's point comes from a Gaussian-process proposal
    over the scores of earlier trials; the best point is refitted on the
    train part only and scored on test.
    """
    samples = nested_split(training_samples(spark, base, [dataset]), "sample_id", seed)
    train = samples.where("part = 'train'")
    val = samples.where("part = 'validation'")
    test = samples.where("part = 'test'")
    names = list(BAYES_BOUNDS)
    space = gp.IntegerSpace([BAYES_BOUNDS[n] for n in names])
    rng = np.random.default_rng(seed)
    tried, scores = [], []
    with M.cached(train, val, test):
        for _ in range(trials):
            i = gp.propose(space, tried, scores, rng)
            params = {n: int(v) for n, v in zip(names, space.points[i])}
            scores.append(rmse_of(_forest(params, seed).fit(train).transform(val)))
            tried.append(i)
        best = best_index(scores, higher_is_better=False)
        best_params = {n: int(v) for n, v in zip(names, space.points[tried[best]])}
        test_rmse = rmse_of(_forest(best_params, seed).fit(train).transform(test))
    rows = []
    for t, (i, s) in enumerate(zip(tried, scores)):
        p = {n: int(v) for n, v in zip(names, space.points[i])}
        rows.append((t + 1, p["numTrees"], p["maxDepth"], p["maxBins"], float(s), t == best,
                     test_rmse if t == best else None))
    return spark.createDataFrame(rows, "trial int, num_trees int, max_depth int, max_bins int, val_rmse double, "
                                       "is_best boolean, test_rmse double")


def refit_best_from_log(spark: SparkSession, base: str, search: str = "forest_random_shared",
                        dataset: str = "grid_load", seed: int = SEED) -> DataFrame:
    """Refit the logged search's best forest on a dataset and report test rmse."""
    top = top_candidates(distinct_trials(spark, base).where(F.col("search_id") == search), 1).first()
    if top is None:
        raise ValueError(f"search {search} has no settled result")
    params = json.loads(top["params"])
    forest = M.forest_regressor(seed, int(params["numTrees"]), int(params["maxDepth"]), int(params["maxBins"]))
    samples = training_samples(spark, base, [dataset])
    train, test = train_test(samples, "sample_id", seed)
    with M.cached(train, test):
        n_train = train.count()
        rep = M.regression_report(forest.fit(train).transform(test)).first()
    return spark.createDataFrame(
        [(search, top["candidate"], top["params"], n_train, rep["n_test"], rep["rmse"], rep["label_std"])],
        "search_id string, candidate bigint, params string, n_train bigint, n_test bigint, test_rmse double, "
        "label_std double")


def svm_libsvm_round_trip(spark: SparkSession, base: str, dataset: str = "equipment_failure") -> DataFrame:
    """Write a dataset's valid samples as LIBSVM files with Spark's writer,
    read them back with Spark's LIBSVM reader, and compare per label value
    the sample count, non-zero entries and value sums of both sides.
    Explicit zeros do not survive the file format; vectors are equal with
    absent slots counting as 0."""
    samples = training_samples(spark, base, [dataset])
    width = samples.select(vector_parts("features")["size"].alias("w")).agg(F.max("w")).first()[0] or 0
    path = f"{run_folder(spark, 'svm_libsvm_round_trip')}/libsvm"
    write_libsvm(samples, path)
    back = read_libsvm(spark, path, num_features=width)

    def summary(df, side):
        p = vector_parts("features")
        return df.groupBy("label").agg(
            F.count(F.lit(1)).alias(f"n_{side}"),
            F.sum(F.size(F.filter(p["values"], lambda v: v != 0))).alias(f"nonzero_{side}"),
            F.sum(F.aggregate(p["values"], F.lit(0.0), lambda a, v: a + v)).alias(f"value_sum_{side}"),
        )

    joined = summary(samples, "written").join(summary(back, "read"), "label", "full")
    same = ((F.col("n_written") == F.col("n_read")) & (F.col("nonzero_written") == F.col("nonzero_read"))
            & (F.abs(F.col("value_sum_written") - F.col("value_sum_read")) <= 1e-9 * (F.abs(F.col("value_sum_written")) + 1)))
    return joined.select("label", "n_written", "n_read", "nonzero_written", "nonzero_read",
                         "value_sum_written", "value_sum_read", F.coalesce(same, F.lit(False)).alias("same"))
