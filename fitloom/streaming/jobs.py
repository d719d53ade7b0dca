"""The streaming jobs.

Each job reads its table as a file stream from ``source`` (a folder or a path
pattern where deliveries land), keeps its state under ``state`` (a folder in
the shared checkpoint area; pass the same folder again to resume), and
returns the current result table.  ``max_files`` bounds the files taken per
micro-batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.time import MICROS_PER_HOUR, delay_micros
from fitloom.functions.vectors import sparse_storage, vector_schema
from fitloom.plans.images import usable
from fitloom.plans.svm_models import fit_gbt_classification
from fitloom.session import run_folder
from fitloom.sources.libsvm import distinct_line_keys, is_skipped, parse_tokens, trimmed_line
from fitloom.sources.tables import read_table, stream_path, table_schema
from fitloom.streaming import changelog as log

LATE_AFTER_MICROS = MICROS_PER_HOUR


def _source(spark: SparkSession, base: str, table: str, source: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(table_schema(spark, base, table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source or stream_path(base, table))


def _state(spark: SparkSession, job: str, state: str | None) -> str:
    return state or run_folder(spark, job)


def _prediction_windows(spark, base, source, state, max_files, job, duration):
    events = _source(spark, base, "prediction_log", source, max_files).dropDuplicates(["pred_id"])
    late = delay_micros("logged_at", "scored_at") > LATE_AFTER_MICROS
    scored = F.col("label").isNotNull() & F.col("prediction").isNotNull()
    diff = F.when(scored, F.col("prediction") - F.col("label"))
    agg = events.groupBy("model_id", late.alias("late"), F.window("scored_at", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(scored.cast("long")).alias("n_scored"),
        F.sum((scored & (F.col("prediction") == F.col("label"))).cast("long")).alias("n_correct"),
        F.sum(diff * diff).alias("sum_sq"),
    ).select("model_id", "late", F.col("w.start").alias("window_start"), "n_rows", "n_scored", "n_correct", "sum_sq")
    root = _state(spark, job, state)
    table = f"{root}/windows"
    log.run(agg, f"{root}/_checkpoint", lambda df, bid: log.append_batch(df, table, bid), max_files=max_files)
    return root, log.current(spark, table, ["model_id", "late", "window_start"],
                             "model_id string, late boolean, window_start timestamp, n_rows bigint, "
                             "n_scored bigint, n_correct bigint, sum_sq double")


def prediction_stream_accuracy(spark: SparkSession, base: str, source: str | None = None,
                               state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly accuracy per model from the prediction stream; rows logged more
    than an hour after scoring are left out and counted per model in a side
    table beside the result."""
    root, windows = _prediction_windows(spark, base, source, state, max_files,
                                        "prediction_stream_accuracy", "1 hour")
    late = windows.where("late").groupBy("model_id").agg(F.sum("n_rows").alias("n_late"))
    late.write.parquet(f"{run_folder(spark, 'prediction_stream_accuracy')}/late_rows")
    on_time = windows.where("not late")
    return on_time.select(
        "model_id", "window_start", "n_rows", "n_scored", "n_correct",
        F.when(F.col("n_scored") > 0, F.col("n_correct") / F.col("n_scored")).alias("accuracy"))


def prediction_stream_rmse(spark: SparkSession, base: str, source: str | None = None,
                           state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily rmse per model from the prediction stream, late rows left out."""
    _, windows = _prediction_windows(spark, base, source, state, max_files, "prediction_stream_rmse", "1 day")
    on_time = windows.where("not late and n_scored > 0")
    return on_time.select("model_id", "window_start", "n_scored", "sum_sq",
                          F.sqrt(F.col("sum_sq") / F.col("n_scored")).alias("rmse"))


def image_label_stream_upsert(spark: SparkSession, base: str, source: str | None = None,
                              state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Current digit per image from the label-event stream: the latest usable
    event wins, whatever order and batches the events arrive in."""
    events = _source(spark, base, "image_labels", source, max_files).dropDuplicates(["label_id"])
    agg = events.groupBy("image_id").agg(
        F.max(F.when(usable(), F.struct("labeled_at", "label_id", "digit"))).alias("latest"),
        F.count(F.lit(1)).alias("n_labels"),
    )
    root = _state(spark, "image_label_stream_upsert", state)
    table = f"{root}/labels"
    log.run(agg, f"{root}/_checkpoint", lambda df, bid: log.append_batch(df, table, bid), max_files=max_files)
    cur = log.current(spark, table, ["image_id"])
    return cur.where(F.col("latest").isNotNull()).select(
        "image_id", F.col("latest.digit").cast("int").alias("digit"),
        F.col("latest.labeled_at").alias("labeled_at"), "n_labels")


def trial_stream_best(spark: SparkSession, base: str, source: str | None = None,
                      state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Best single settled trial of every search from the trial-log stream."""
    trials = _source(spark, base, "trial_log", source, max_files).dropDuplicates(["trial_id"])
    ok = trials.where(F.col("status") == "ok")
    # Ties go to the earliest finish (a missing finish time last), then the
    # smaller trial_id; an attempt without a score never holds the best.
    finished = F.coalesce(F.col("finished_at"), F.lit("9999-12-31 23:59:59").cast("timestamp"))
    tail = [finished.alias("finished"), F.col("trial_id"), F.col("candidate"), F.col("fold")]
    scored = F.col("score").isNotNull()
    agg = ok.groupBy("search_id").agg(
        F.min("metric").alias("metric"),
        F.count(F.lit(1)).alias("n_ok"),
        F.min(F.when(scored, F.struct(F.col("score").alias("key"), F.col("score"), *tail))).alias("lowest"),
        F.min(F.when(scored, F.struct((-F.col("score")).alias("key"), F.col("score"), *tail))).alias("highest"),
    )
    root = _state(spark, "trial_stream_best", state)
    table = f"{root}/best"
    log.run(agg, f"{root}/_checkpoint", lambda df, bid: log.append_batch(df, table, bid), max_files=max_files)
    cur = log.current(spark, table, ["search_id"])
    best = F.when(F.col("metric") == "accuracy", F.col("highest")).otherwise(F.col("lowest"))
    return cur.select("search_id", "metric", "n_ok", best.alias("b")).select(
        "search_id", "metric", "n_ok", F.col("b.score").alias("best_score"),
        F.col("b.trial_id").alias("best_trial_id"), F.col("b.candidate").alias("candidate"),
        F.col("b.fold").alias("fold"))


LINE_KEY = ["dataset", "file_name", "line_no"]
STREAM_PARSED = ("sample_id bigint, dataset string, file_name string, line_no int, valid boolean, error string, "
                 "label double, width int, indices array<int>, values array<double>")


def _parse_batch(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One parsed row per line key of a micro-batch; ``skipped`` marks blank lines and comments."""
    keyed = distinct_line_keys(lines).join(F.broadcast(catalog), "dataset", "left")
    return parse_tokens(keyed.withColumn("skipped", F.coalesce(is_skipped(trimmed_line()), F.lit(True))))


def _declared_widths(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "svm_datasets", ["dataset", "num_features"]).select(
        "dataset", F.col("num_features").cast("int").alias("num_features"))


def svm_stream_ingest(spark: SparkSession, base: str, source: str | None = None,
                      state: str | None = None, max_files: int | None = None) -> DataFrame:
    """Maintain the parsed sample table from the LIBSVM line stream.

    Every micro-batch is parsed by itself and appended; invalid lines also go
    to a quarantine table.  Of a line's copies the one with the smallest
    line_id counts, whenever it arrives, so the stream needs no state beside
    its progress, and replaying a batch changes nothing.
    """
    catalog = _declared_widths(spark, base)
    root = _state(spark, "svm_stream_ingest", state)

    def on_batch(df, bid):
        parsed = _parse_batch(df, catalog).withColumnRenamed("num_features", "width").drop("max_index")
        stored = log.append_batch(parsed, f"{root}/samples", bid)
        log.append_batch(stored.where("not valid and not skipped"), f"{root}/quarantine", bid)

    log.run(_source(spark, base, "svm_lines", source, max_files), f"{root}/_checkpoint", on_batch, mode="append")
    rows = log.all_rows(spark, f"{root}/samples", STREAM_PARSED + ", skipped boolean")
    others = [c for c in rows.columns if c not in [*LINE_KEY, "sample_id"]]
    first = rows.groupBy(*LINE_KEY).agg(F.min(F.struct("sample_id", *others)).alias("_first")).select(*LINE_KEY, "_first.*")
    return first.where("not skipped").select(*[c.split(" ")[0] for c in STREAM_PARSED.split(", ")])


def _saved_model(spark: SparkSession, base: str, dataset: str, seed: int, root: str) -> str:
    """The model that earlier runs with this state used, or one fitted and saved now.

    Its path is recorded after it is saved, so a run stopped in between leaves
    no half model to load."""
    record = f"{root}/model"
    row = log.all_rows(spark, record, "path string").agg(F.min("path")).first()
    if row[0] is None:
        path = f"{run_folder(spark, 'stream_model')}/model"
        fit_gbt_classification(spark, base, dataset, seed)[0].write().save(path)
        log.append_batch(spark.createDataFrame([(path,)], "path string"), record, 0)
        return path
    return row[0]


def svm_stream_scoring(spark: SparkSession, base: str, dataset: str = "equipment_failure", seed: int = 42,
                       model_path: str | None = None, source: str | None = None, state: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Score the dataset's LIBSVM line stream with a fitted boosted-tree model.

    Without ``model_path`` the model is fitted once, as in the batch job, and
    loaded again whenever the stream resumes.  Each line key is scored once,
    when its first copy arrives: copies carry the same text, and the stream's
    state holds only their keys.  A second, stateless stream follows the line
    ids, since a later copy can have the smallest.  A category that the model
    has not seen is scored as one that no split names.
    """
    root = _state(spark, "svm_stream_scoring", state)
    model = PipelineModel.load(model_path or _saved_model(spark, base, dataset, seed, root))
    labels, slots = model.stages[0].labels, model.stages[1]
    slots.set(slots.handleInvalid, "keep")
    catalog = _declared_widths(spark, base).where(F.col("dataset") == dataset)

    def lines():
        return _source(spark, base, "svm_lines", source, max_files).where(F.col("dataset") == dataset)

    def score(df, bid):
        width = F.coalesce("num_features", F.lit(slots.numFeatures))
        parsed = _parse_batch(df, catalog).where("not skipped").withColumn("features", sparse_storage(width, "indices", "values"))
        stored = log.append_batch(parsed, f"{root}/parsed", bid, vector_schema(parsed))
        predicted = F.element_at(F.array(*[F.lit(float(x)) for x in labels]), F.col("prediction").cast("int") + 1)
        scored = model.transform(stored.where("valid")).select(*LINE_KEY, "label", predicted.alias("predicted_label"))
        log.append_batch(scored, f"{root}/scores", bid)
        log.append_batch(stored.where("not valid").select(*LINE_KEY, "sample_id", "error"), f"{root}/quarantine", bid)

    def follow_ids(df, bid):
        log.append_batch(df.groupBy(*LINE_KEY).agg(F.min("line_id").alias("sample_id")), f"{root}/ids", bid)

    log.run(lines().dropDuplicates(LINE_KEY), f"{root}/_checkpoint", score, mode="append")
    log.run(lines().select(*LINE_KEY, "line_id"), f"{root}/_checkpoint_ids", follow_ids, mode="append")
    key = "dataset string, file_name string, line_no int"
    scores = log.all_rows(spark, f"{root}/scores", f"{key}, label double, predicted_label double")
    ids = log.all_rows(spark, f"{root}/ids", f"{key}, sample_id bigint")
    return scores.unionByName(ids, allowMissingColumns=True).groupBy(*LINE_KEY).agg(
        F.min("sample_id").alias("sample_id"), F.max("label").alias("label"),
        F.max("predicted_label").alias("predicted_label"),
    ).where("predicted_label is not null").select("sample_id", "label", "predicted_label")
