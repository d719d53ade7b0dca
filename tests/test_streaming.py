"""Stream jobs resumed after a stop equal the batch results over all rows."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fitloom.plans import images
from fitloom.sources.libsvm import parsed_samples, valid_samples
from fitloom.sources.tables import read_table
from fitloom.streaming import jobs


def _deliver(spark, base, table, folder, parts, order):
    """Write ``table`` as ``parts`` delivery files in ``order`` below ``folder``."""
    df = read_table(spark, base, table).withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    files = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _land(src, landing):
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(landing, os.path.basename(src) + "-" + name))


def test_label_stream_resumes(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    files = _deliver(spark, odd, "image_labels", os.path.join(work, "deliveries"), 3, F.col("label_id"))
    landing, state = os.path.join(work, "landing"), os.path.join(work, "state")
    _land(files[0], landing)
    jobs.image_label_stream_upsert(spark, odd, source=landing, state=state, max_files=1)
    for f in files[1:]:
        _land(f, landing)
    got = jobs.image_label_stream_upsert(spark, odd, source=landing, state=state, max_files=1)
    events = images.distinct_label_events(spark, odd)
    want = images.current_labels(events).select("image_id", "digit", "labeled_at", "n_labels")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_prediction_stream_resumes(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    files = _deliver(spark, odd, "prediction_log", os.path.join(work, "deliveries"), 4, F.col("pred_id"))
    landing, state = os.path.join(work, "landing"), os.path.join(work, "state")
    _land(files[0], landing)
    _land(files[1], landing)
    jobs.prediction_stream_rmse(spark, odd, source=landing, state=state, max_files=1)
    _land(files[2], landing)
    _land(files[3], landing)
    got = jobs.prediction_stream_rmse(spark, odd, source=landing, state=state, max_files=1)
    log = read_table(spark, odd, "prediction_log").dropDuplicates(["pred_id"])
    ok = log.where("label is not null and prediction is not null").where(
        F.unix_micros("logged_at") - F.unix_micros("scored_at") <= 3_600_000_000)
    want = ok.groupBy("model_id", F.window("scored_at", "1 day").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_scored"))
    g = {(r["model_id"], r["window_start"]): r["n_scored"] for r in got.collect()}
    w = {(r["model_id"], r["window_start"]): r["n_scored"] for r in want.collect()}
    assert g == w


def test_trial_stream_best(spark, odd):
    work = tempfile.mkdtemp(prefix="stream-")
    files = _deliver(spark, odd, "trial_log", os.path.join(work, "deliveries"), 2, F.col("trial_id").desc())
    landing, state = os.path.join(work, "landing"), os.path.join(work, "state")
    _land(files[0], landing)
    jobs.trial_stream_best(spark, odd, source=landing, state=state)
    _land(files[1], landing)
    got = {r["search_id"]: (r["n_ok"], r["best_score"]) for r in
           jobs.trial_stream_best(spark, odd, source=landing, state=state).collect()}
    trials = read_table(spark, odd, "trial_log").dropDuplicates(["trial_id"]).where("status = 'ok'")
    want = trials.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("metric").alias("m"), F.min("score").alias("lo"), F.max("score").alias("hi"))
    for r in want.collect():
        assert got[r["search_id"]] == (r["n"], r["hi"] if r["m"] == "accuracy" else r["lo"])


def test_stream_scoring_matches_batch_preview(spark, sf001):
    from fitloom.plans import svm_models

    preview = svm_models.svm_score_preview(spark, sf001, limit=None).collect()
    labels = sorted({r["label"] for r in preview})
    streamed = {r["sample_id"]: r["predicted_label"] for r in jobs.svm_stream_scoring(spark, sf001).collect()}
    model, _, _ = svm_models.fit_gbt_classification(spark, sf001, "equipment_failure", 42)
    index_labels = [float(x) for x in model.stages[0].labels]
    assert preview and set(index_labels) >= set(labels)
    for r in preview:
        assert streamed[r["sample_id"]] == index_labels[int(r["prediction"])]


def _delivered_twice(spark, folder):
    """Made-up lines in two deliveries: the second repeats lines of the first under
    smaller and larger ids, with new, blank and broken ones between."""
    schema = "line_id bigint, dataset string, file_name string, line_no int, line string, loaded_at timestamp"
    text = {1: "1 1:0.5 3:2", 2: "0 2:1", 3: "# note", 4: "x 1:1", 5: "1", 6: "0 1:1 1:2"}
    first = [(10 + n, "pumps", "a", n, text[n], None) for n in (1, 2, 3, 4)]
    second = [(n, "pumps", "a", n, text[n], None) for n in (1, 4, 5)] + [(90 + n, "pumps", "a", n, text[n], None) for n in (2, 3, 6)]
    paths = []
    for name, rows in (("one", first), ("two", second)):
        paths.append(os.path.join(folder, name))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(paths[-1])
    spark.createDataFrame(first + second, schema).write.parquet(os.path.join(folder, "svm_lines.parquet"))
    spark.createDataFrame([("pumps", "binary", 3, 2, None)], "dataset string, task string, num_features int, num_classes int, "
                          "registered_at timestamp").write.parquet(os.path.join(folder, "svm_datasets.parquet"))
    return paths


def test_line_ingest_resumes_and_equals_the_batch_parse(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    one, two = _delivered_twice(spark, work)
    landing, state = os.path.join(work, "landing"), os.path.join(work, "state")
    _land(one, landing)
    before = jobs.svm_stream_ingest(spark, work, source=landing, state=state)
    assert {r["line_no"]: r["sample_id"] for r in before.collect()} == {1: 11, 2: 12, 4: 14}
    _land(two, landing)
    got = jobs.svm_stream_ingest(spark, work, source=landing, state=state)
    want = parsed_samples(spark, work).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert {r["line_no"]: r["sample_id"] for r in got.collect()} == {1: 1, 2: 12, 4: 4, 5: 5, 6: 96}


def test_line_scoring_resumes_and_scores_each_line_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    files = _deliver(spark, sf001, "svm_lines", os.path.join(work, "deliveries"), 2, F.col("line_id").desc())
    landing, state = os.path.join(work, "landing"), os.path.join(work, "state")
    _land(files[0], landing)
    jobs.svm_stream_scoring(spark, sf001, source=landing, state=state)
    _land(files[1], landing)
    got = jobs.svm_stream_scoring(spark, sf001, source=landing, state=state)
    want = valid_samples(spark, sf001, ["equipment_failure"]).select("sample_id", "label")
    assert sorted(map(tuple, got.select("sample_id", "label").collect())) == sorted(map(tuple, want.collect()))
    scores = spark.read.parquet(f"{state}/scores")
    assert scores.count() == scores.dropDuplicates(jobs.LINE_KEY).count() == got.count()
