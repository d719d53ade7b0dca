"""LIBSVM datasets: parsing, profiling, indexing and slot statistics.

``svm_lines`` delivers LIBSVM text one line per row, with repeated deliveries
and reloads; ``svm_datasets`` catalogues each dataset's task and declared
width.  ``fitloom.sources.libsvm`` turns lines into one parsed sample per
line key; the jobs here report on those samples.  A slot's value is the
sample's stored value, or 0 when the slot is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.operators.features import frequency_index, label_text
from fitloom.operators.splits import kfold, nested_split, weighted_split
from fitloom.operators.tables import write_outputs
from fitloom.sources.libsvm import (
    distinct_line_keys, is_skipped, parse_lines, parsed_samples, read_catalog, read_lines, trimmed_line,
    valid_samples,
)
from fitloom.sources.tables import read_table

MAX_CATEGORIES = 4
# Quantiles read from a sketch (a power of two, so that small counts stay exact) and its inverse rank error.
SKETCH_STEPS, SKETCH_ACCURACY = 512, 1000


def svm_parse(spark: SparkSession, base: str) -> DataFrame:
    """Parse every dataset's lines; write the labelled samples and the
    quarantined lines as two tables; return all parsed rows."""
    parsed = parsed_samples(spark, base)
    outs = write_outputs(spark, "svm_parse", {
        "samples": parsed.where("valid"),
        "quarantine": parsed.where("not valid"),
    })
    return outs["samples"].unionByName(outs["quarantine"])


def svm_dataset_profile(spark: SparkSession, base: str) -> DataFrame:
    """Delivered, skipped, valid and invalid lines, files, labels and widths per dataset."""
    lines = read_lines(spark, base)
    catalog = read_catalog(spark, base)
    delivered = lines.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows_delivered"),
        F.count_distinct("file_name").alias("files"),
    )
    keys = distinct_line_keys(lines)
    per_key = keys.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(is_skipped(trimmed_line()).cast("long")).alias("skipped"),
    )
    parsed = parse_lines(lines, catalog, width_from_data=False)
    per_parse = parsed.groupBy("dataset").agg(
        F.sum(F.col("valid").cast("long")).alias("valid"),
        F.sum((~F.col("valid")).cast("long")).alias("invalid"),
        F.max(F.when(F.col("valid"), F.array_max("indices") + 1)).cast("int").alias("max_index"),
        F.count_distinct(F.when(F.col("valid"), F.col("label"))).alias("labels"),
        F.avg(F.when(F.col("valid"), F.size("indices"))).alias("mean_nnz"),
    )
    found = delivered.join(per_key, "dataset").join(per_parse, "dataset", "left").withColumn("has_lines", F.lit(True))
    cat = catalog.select("dataset", "task", F.col("num_features").cast("int").alias("num_features"),
                         F.lit(True).alias("in_catalogue"))
    out = found.join(cat, "dataset", "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "dataset",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["rows_delivered", "lines", "files", "skipped", "valid", "invalid"]],
        "task", "num_features", "max_index",
        F.coalesce(F.col("labels"), zero).alias("labels"),
        "mean_nnz",
        F.coalesce(F.col("in_catalogue"), F.lit(False)).alias("in_catalogue"),
        F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines"),
    )


def svm_file_loads(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries, reloads and conflicting copies per LIBSVM file."""
    lines = read_table(spark, base, "svm_lines", ["line_id", "dataset", "file_name", "line_no", "line", "loaded_at"])
    per_line = lines.groupBy("dataset", "file_name", "line_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_id").alias("ids"),
        (F.min(F.xxhash64("line")) != F.max(F.xxhash64("line"))).alias("h_differ"),
        (F.min("line") != F.max("line")).alias("t_differ"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    out = per_line.groupBy("dataset", "file_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("ids").alias("line_ids"),
        F.count(F.lit(1)).alias("lines"),
        F.max("ids").alias("max_copies"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
        F.sum((F.col("h_differ") | F.col("t_differ")).cast("long")).alias("conflicting_lines"),
    )
    return out.select("dataset", "file_name", "rows", "line_ids", "lines", "max_copies",
                      (F.col("max_copies") > 1).alias("reloaded"), "first_loaded", "last_loaded", "conflicting_lines")


def label_index(samples: DataFrame) -> DataFrame:
    """dataset, label, label_text, count, index by descending frequency, ties by label text."""
    counts = samples.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("label_text", label_text("label"))
    return frequency_index(counts, ["dataset"], "label", "label_text")


def svm_label_index(spark: SparkSession, base: str) -> DataFrame:
    """Label indexes of every classification dataset, fitted on all its samples."""
    catalog = read_catalog(spark, base).where(F.col("task").isin("binary", "multiclass"))
    samples = valid_samples(spark, base).join(catalog.select("dataset"), "dataset", "left_semi")
    return label_index(samples).select("dataset", "label", "label_text", "count", "index")


def slot_entries(samples: DataFrame) -> DataFrame:
    """dataset, sample_id, slot, value: one row per stored entry."""
    return samples.select("dataset", "sample_id", F.inline(F.arrays_zip(
        F.col("indices").alias("slot"), F.col("values").alias("value"))))


def sample_counts(samples: DataFrame) -> DataFrame:
    return samples.groupBy("dataset").agg(F.count(F.lit(1)).alias("n"), F.max("width").alias("width"))


def vector_index(samples: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Categorical slots and value codes per dataset (absent slots count as 0).

    Distinct values are counted per (dataset, slot) from the stored entries;
    a slot stored in fewer rows than the dataset holds also takes the value 0.
    Slots never stored take only 0.  Zero gets code 0, other values follow in
    ascending order.
    """
    n = sample_counts(samples)
    entries = slot_entries(samples).withColumn("value", F.col("value") + F.lit(0.0))
    values = entries.groupBy("dataset", "slot", "value").agg(F.count(F.lit(1)).alias("c"))
    per_slot = values.groupBy("dataset", "slot").agg(
        F.sum("c").alias("present"), F.count(F.lit(1)).alias("explicit_distinct"),
        F.max((F.col("value") == 0).cast("int")).alias("explicit_zero"),
    )
    slots = n.where("width > 0").select("dataset", "n", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("slot"))
    slots = slots.join(per_slot, ["dataset", "slot"], "left")
    implicit_zero = F.coalesce(F.col("present"), F.lit(0)) < F.col("n")
    n_distinct = F.coalesce(F.col("explicit_distinct"), F.lit(0)) + F.when(
        implicit_zero & (F.coalesce(F.col("explicit_zero"), F.lit(0)) == 0), 1).otherwise(0)
    slots = slots.withColumn("n_distinct", n_distinct.cast("bigint")).withColumn(
        "categorical", F.col("n_distinct") <= max_categories).withColumn("_zero", implicit_zero)
    cat = slots.where("categorical")
    cat_values = cat.join(values.select("dataset", "slot", "value"), ["dataset", "slot"], "left").select(
        "dataset", "slot", "n_distinct", "value")
    zeros = cat.where("_zero").select("dataset", "slot", "n_distinct", F.lit(0.0).alias("value"))
    all_values = cat_values.where(F.col("value").isNotNull()).unionByName(zeros).dropDuplicates(["dataset", "slot", "value"])
    # At most ``max_categories`` values per slot, so this window is small.
    w = Window.partitionBy("dataset", "slot").orderBy((F.col("value") != 0).cast("int"), F.col("value"))
    coded = all_values.withColumn("code", (F.row_number().over(w) - 1).cast("int")).withColumn("categorical", F.lit(True))
    cont = slots.where("not categorical").select(
        "dataset", "slot", "n_distinct", F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("int").alias("code"), F.lit(False).alias("categorical"))
    return coded.unionByName(cont).select("dataset", F.col("slot").cast("int").alias("slot"), "categorical",
                                          "n_distinct", "value", "code")


def svm_vector_index(spark: SparkSession, base: str, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Category codes of every slot with at most ``max_categories`` values."""
    return vector_index(valid_samples(spark, base), max_categories)


def svm_slot_stats(spark: SparkSession, base: str) -> DataFrame:
    """Presence, range, mean and spread of every stored slot, absent slots as 0."""
    samples = valid_samples(spark, base)
    n = sample_counts(samples)
    per = slot_entries(samples).groupBy("dataset", "slot").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.sum((F.col("value") != 0).cast("long")).alias("n_nonzero"),
        F.avg("value").alias("stored_mean"), F.var_pop("value").alias("stored_var"),
        F.min("value").alias("emin"), F.max("value").alias("emax"),
    ).join(n, "dataset")
    # Absent slots are zeros: the spread within the stored values, plus that between these and the zeros.
    share = F.col("n_present") / F.col("n")
    mean = share * F.col("stored_mean")
    var = share * (F.col("stored_var") + (1 - share) * F.col("stored_mean") * F.col("stored_mean"))
    zero = F.col("n_present") < F.col("n")
    return per.select(
        "dataset", F.col("slot").cast("int").alias("slot"), "n_present", "n_nonzero",
        mean.alias("mean"), F.sqrt(var).alias("stddev"),
        F.when(zero, F.least(F.col("emin"), F.lit(0.0))).otherwise(F.col("emin")).alias("min"),
        F.when(zero, F.greatest(F.col("emax"), F.lit(0.0))).otherwise(F.col("emax")).alias("max"),
    )


def bin_thresholds(samples: DataFrame, bins: int = 32) -> DataFrame:
    """dataset, slot, j, threshold: quantile thresholds of every continuous slot.

    Stored values go into two quantile sketches per slot, one for those below
    and one for those above zero, so no value is sorted or moved.  Zeros, most
    of them absent slots, are only counted.  A threshold's rank is off by less
    than 0.3% of the samples.
    """
    index = vector_index(samples).where("not categorical").select("dataset", "slot")
    n = sample_counts(samples).select("dataset", "n")
    entries = slot_entries(samples).join(index, ["dataset", "slot"], "left_semi")
    value, shares = F.col("value"), [k / SKETCH_STEPS for k in range(1, SKETCH_STEPS + 1)]
    sketch = lambda side: F.percentile_approx(F.when(side, value), shares, SKETCH_ACCURACY)
    # A slot that is never stored holds only zeros, so it is categorical.
    per_slot = entries.groupBy("dataset", "slot").agg(
        F.count_if(value < 0).alias("below"), F.count_if(value > 0).alias("above"),
        sketch(value < 0).alias("low"), sketch(value > 0).alias("high"))
    targets = per_slot.join(n, "dataset").select("*", F.explode(F.sequence(F.lit(1), F.lit(bins - 1))).alias("j"))
    rank = F.ceil(F.col("j") * F.col("n") / bins)
    zeros_end = F.col("n") - F.col("above")
    at = lambda values, r, count: F.element_at(values, F.greatest(F.lit(1), F.floor(r * SKETCH_STEPS / F.col(count))).cast("int"))
    threshold = (F.when(rank <= F.col("below"), at("low", rank, "below"))
                 .when(rank > zeros_end, at("high", rank - zeros_end, "above")).otherwise(0.0))
    return targets.select("dataset", F.col("slot").cast("int").alias("slot"), F.col("j").cast("int").alias("j"),
                          threshold.alias("threshold"))


def svm_bin_thresholds_approx(spark: SparkSession, base: str, bins: int = 32) -> DataFrame:
    """Quantile thresholds cutting every continuous slot into ``bins`` bins."""
    return bin_thresholds(valid_samples(spark, base), bins)


def vector_key(samples: DataFrame) -> DataFrame:
    """Add ``vkey``: the stored non-zero entries, so equal vectors (absent = 0,
    -0 = 0) have equal keys, and ``vhash`` its hash."""
    nz = F.filter(F.arrays_zip(F.col("indices").alias("i"), F.col("values").alias("v")), lambda e: e["v"] != 0)
    keyed = samples.withColumn("vkey", F.transform(nz, lambda e: F.struct(e["i"].alias("i"), (e["v"] + F.lit(0.0)).alias("v"))))
    return keyed.withColumn("vhash", F.xxhash64("vkey"))


def svm_distinct_vectors_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct feature vectors and labels per dataset (HyperLogLog++)."""
    keyed = vector_key(valid_samples(spark, base))
    return keyed.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.approx_count_distinct("vkey", rsd).cast("double").alias("approx_vectors"),
        F.approx_count_distinct("label", rsd).cast("double").alias("approx_labels"),
    )


def svm_conflicting_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of samples with equal vectors that disagree on the label."""
    keyed = vector_key(valid_samples(spark, base))
    groups = keyed.groupBy("dataset", "vhash", "vkey").agg(
        F.min("sample_id").alias("first_sample_id"),
        F.count(F.lit(1)).alias("n_samples"),
        F.sort_array(F.collect_set(F.col("label") + F.lit(0.0))).alias("labels"),
    ).withColumn("n_labels", F.size("labels").cast("bigint")).where("n_labels >= 2")
    return groups.select("dataset", "first_sample_id", "n_samples", "n_labels", "labels")


def dataset_samples(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    """Valid samples of one dataset; the dataset filter reaches the Parquet scan."""
    return valid_samples(spark, base, [dataset])


def svm_weighted_split(spark: SparkSession, base: str, dataset: str = "equipment_failure",
                       weights=(0.7, 0.3), seed: int = 42) -> DataFrame:
    """Part index of every valid sample of ``dataset`` for the given weights."""
    samples = dataset_samples(spark, base, dataset).select("sample_id")
    return weighted_split(samples, "sample_id", list(weights), seed)


def svm_nested_split(spark: SparkSession, base: str, dataset: str = "grid_load", seed: int = 42) -> DataFrame:
    """Train, validation and test parts of about 64, 16 and 20 percent."""
    samples = dataset_samples(spark, base, dataset).select("sample_id")
    return nested_split(samples, "sample_id", seed)


def kfold_assignment(spark: SparkSession, base: str, dataset: str = "grid_load", k: int = 5, seed: int = 42) -> DataFrame:
    """Cross-validation fold of every valid sample of ``dataset``."""
    samples = dataset_samples(spark, base, dataset).select("sample_id")
    return kfold(samples, "sample_id", k, seed)


# Reference SQL (DuckDB dialect): delivery statistics per LIBSVM file.
SVM_FILE_LOADS_SQL = """
WITH per_line AS (
    SELECT dataset, file_name, line_no, count(*) AS n, count(DISTINCT line_id) AS ids,
           count(DISTINCT line) > 1 AS differ, min(loaded_at) AS f, max(loaded_at) AS l
    FROM svm_lines GROUP BY ALL)
SELECT dataset, file_name, sum(n) AS rows, sum(ids) AS line_ids, count(*) AS lines, max(ids) AS max_copies,
       max(ids) > 1 AS reloaded, min(f) AS first_loaded, max(l) AS last_loaded,
       count(*) FILTER (WHERE differ) AS conflicting_lines
FROM per_line GROUP BY ALL
"""
