"""Scanned digit images and their annotator labels.

``image_pixels`` delivers 28 x 28 grey-level arrays, some missing, malformed
or out of range, some uploaded again under new ids; ``image_labels`` delivers
label events, some skipped, repeated, late or pointing at unknown images.
Validation keeps one row per image id; the label merge keeps one current
digit per image; their join is the labelled input of every digit model.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import reshape
from fitloom.functions.vectors import dense_vector, nonzero_storage
from fitloom.operators import blocks as blk
from fitloom.operators.positions import with_position
from fitloom.operators.splits import exact_split, stratified_folds
from fitloom.operators.tables import write_and_read, write_outputs
from fitloom.session import run_folder
from fitloom.sources.tables import read_table

BLOCK_SIZE = 1000
SIDE = 28


def distinct_images(spark: SparkSession, base: str) -> DataFrame:
    cols = ["image_id", "source", "width", "height", "pixels"]
    return read_table(spark, base, "image_pixels", cols).dropDuplicates(["image_id"])


def validate(images: DataFrame) -> DataFrame:
    """Add valid, reason, n_values, ink and dup_of to distinct images.

    The checked images are stored once, so no reader of the result removes
    copies or checks pixels again.  Identical uploads are found by the SHA-256 of their pixels,
    which no two different arrays are known to share, so only hashes are
    grouped.  Those that recur are stored too: Spark then knows their size and
    broadcasts them only while they are few.
    """
    px = F.col("pixels")
    in_range = F.coalesce(F.forall(px, lambda v: (v >= 0) & (v <= 255)), F.lit(False))  # a null value is no grey level
    reason = (F.when(px.isNull(), F.lit("missing"))
              .when(F.size(px) != F.col("width") * F.col("height"), F.lit("length"))
              .when(~in_range, F.lit("range")))
    checked = images.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    checked = checked.withColumn("n_values", F.when(px.isNotNull(), F.size(px)).cast("int")).withColumn(
        "ink", F.when(F.col("valid"), F.size(F.filter(px, lambda v: v != 0))).cast("int"))
    folder = run_folder(images.sparkSession, "validated_images")
    content = F.unhex(F.sha2(px.cast("string"), 256))
    checked = write_and_read(checked.withColumn("_content", content), f"{folder}/checked")
    firsts = checked.where("valid").groupBy("_content").agg(F.min("image_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    recurring = write_and_read(firsts.where("_n > 1").drop("_n"), f"{folder}/recurring")
    return checked.join(recurring, "_content", "left").withColumn(
        "dup_of", F.when(F.col("valid") & (F.col("_first") < F.col("image_id")), F.col("_first"))
    ).drop("_content", "_first")


def validated_images(spark: SparkSession, base: str) -> DataFrame:
    return validate(distinct_images(spark, base))


def valid_images(spark: SparkSession, base: str) -> DataFrame:
    """One row per valid image id: image_id, source, pixels, ink."""
    images = distinct_images(spark, base)
    px = F.col("pixels")
    ok = px.isNotNull() & (F.size(px) == F.col("width") * F.col("height")) & F.forall(
        px, lambda v: (v >= 0) & (v <= 255))
    return images.where(ok).select("image_id", "source", "pixels")


def image_validation(spark: SparkSession, base: str) -> DataFrame:
    """Validate images; write clean and quarantined images; return the report."""
    checked = validated_images(spark, base)
    report_cols = ["image_id", "valid", "reason", "n_values", "ink", "dup_of"]
    outs = write_outputs(spark, "image_validation", {
        "report": checked.select(*report_cols),
        "clean": checked.where("valid").select("image_id", "source", "width", "height", "pixels", "ink", "dup_of"),
        "quarantine": checked.where("not valid").select("image_id", "source", "width", "height", "pixels", "reason"),
    })
    return outs["report"]


def distinct_label_events(spark: SparkSession, base: str) -> DataFrame:
    cols = ["label_id", "image_id", "digit", "labeler", "labeled_at"]
    return read_table(spark, base, "image_labels", cols).dropDuplicates(["label_id"])


def usable(digit: str = "digit"):
    return F.col(digit).isNotNull() & (F.col(digit) >= 0) & (F.col(digit) <= 9)


def current_labels(events: DataFrame) -> DataFrame:
    """One row per image with a usable event: the latest usable digit (ties to
    the larger label_id), all its events and its distinct usable digits.
    Every aggregate is associative, so merging events in any order or batch
    split gives the same table."""
    latest = F.max(F.when(usable(), F.struct("labeled_at", "label_id", "digit"))).alias("_latest")
    agg = events.groupBy("image_id").agg(
        latest,
        F.count(F.lit(1)).alias("n_labels"),
        F.count_distinct(F.when(usable(), F.col("digit"))).alias("n_digits"),
    ).where(F.col("_latest").isNotNull())
    return agg.select(
        "image_id", F.col("_latest.digit").cast("int").alias("digit"),
        F.col("_latest.labeled_at").alias("labeled_at"),
        "n_labels", "n_digits", (F.col("n_digits") > 1).alias("conflict"),
    )


def current_labelers(events: DataFrame) -> DataFrame:
    """image_id and the ``labeler`` who gave its current digit."""
    latest = F.max(F.when(usable(), F.struct("labeled_at", "label_id", "labeler")))
    return events.groupBy("image_id").agg(latest.alias("_latest")).where("_latest is not null").select("image_id", "_latest.labeler")


def merge_labels(current: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert new label events into a current-label table keyed by image_id.

    ``current`` must carry image_id, digit, labeled_at, label_id, n_labels and
    digits (the set of usable digits); ``events`` are label events not seen
    before.  Returns the new table with the same columns.
    """
    new = events.groupBy("image_id").agg(
        F.max(F.when(usable(), F.struct("labeled_at", "label_id", "digit"))).alias("_latest"),
        F.count(F.lit(1)).alias("n_labels"),
        F.collect_set(F.when(usable(), F.col("digit").cast("int"))).alias("digits"),
    )
    old = current.select("image_id", F.struct("labeled_at", "label_id", "digit").alias("_latest"), "n_labels", "digits")
    both = old.unionByName(new.select("image_id", F.col("_latest").cast(old.schema["_latest"].dataType), "n_labels", "digits"))
    merged = both.groupBy("image_id").agg(
        F.max("_latest").alias("_latest"),
        F.sum("n_labels").alias("n_labels"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("digits")))).alias("digits"),
    )
    return merged.select(
        "image_id", F.col("_latest.digit").cast("int").alias("digit"),
        F.col("_latest.labeled_at").alias("labeled_at"), F.col("_latest.label_id").alias("label_id"),
        "n_labels", "digits",
    )


def label_upsert(spark: SparkSession, base: str, until_micros: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(current labels of known images, orphan events of unknown images), from
    the events up to and including ``until_micros`` since the epoch, if given."""
    events = distinct_label_events(spark, base)
    if until_micros is not None:
        events = events.where(F.unix_micros("labeled_at") <= until_micros)
    known = distinct_images(spark, base).select("image_id")
    kept = events.join(known, "image_id", "left_semi")
    orphans = events.join(known, "image_id", "left_anti")
    return current_labels(kept), orphans


def image_label_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge label events into the current-label table; set orphans aside."""
    current, orphans = label_upsert(spark, base)
    outs = write_outputs(spark, "image_label_upsert", {"current": current, "orphans": orphans})
    return outs["current"]


def labeled_vectors(spark: SparkSession, base: str, until_micros: int | None = None) -> DataFrame:
    """Valid images joined with their current digit, or that at ``until_micros``:
    id, label, features (784 doubles)."""
    current, _ = label_upsert(spark, base, until_micros)
    images = valid_images(spark, base)
    joined = images.join(current.select("image_id", "digit"), "image_id")
    return joined.select(
        F.col("image_id").alias("id"),
        # Labels are whole digits; truncation toward zero leaves them unchanged.
        F.col("digit").cast("long").cast("double").alias("label"),
        F.col("pixels").cast("array<double>").alias("features"),
    )


def digit_labeled_vectors(spark: SparkSession, base: str) -> DataFrame:
    return labeled_vectors(spark, base)


def digit_samples(spark: SparkSession, base: str, until_micros: int | None = None) -> DataFrame:
    """Labelled digit rows, with ``features`` as the storage of a sparse vector and ``content``, a hash of all pixels.

    Most pixels of a digit are blank, so this takes about a third of the memory
    of dense vectors.  Written and read back under ``vector_schema``, the
    features are a vector."""
    rows = labeled_vectors(spark, base, until_micros)
    # Type 1 and the values are what a dense vector is stored as, so this is its hash.
    content = F.xxhash64(F.lit(1).cast("tinyint"), "features")
    return rows.select("id", "label", nonzero_storage("features").alias("features"), content.alias("content"))


def image_blocks(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    return blk.pack(valid_images(spark, base), "image_id", ["image_id", "pixels"], block_size)


def image_block_pack(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Valid images in blocks of ``block_size`` consecutive image ids."""
    return image_blocks(spark, base, block_size)


def block_means(blocks: DataFrame) -> DataFrame:
    """block_id, n_rows and the mean image of every block, added up inside the block."""
    width = F.size(F.element_at("rows", 1)["pixels"])
    start = F.array_repeat(F.lit(0).cast("bigint"), width)
    total = F.aggregate("rows", start, lambda sums, row: F.zip_with(sums, row["pixels"], lambda a, b: a + b))
    return blocks.select("block_id", "n_rows", F.transform(total, lambda v: v / F.col("n_rows")).alias("mean_pixels"))


def digit_pixel_blocks_mean(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Mean image of every packed block of valid images."""
    return block_means(image_blocks(spark, base, block_size))


def zip_blocks(images: DataFrame, labels: DataFrame, block_size: int, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(blocks of matched ids with x and y, ids found on one side only).

    With ``strict``, an unmatched id makes the job fail when it runs.
    """
    x = images.select("image_id", F.col("pixels").alias("x"), F.lit(True).alias("_in_x"))
    y = labels.select("image_id", F.col("digit").alias("y"), F.lit(True).alias("_in_y"))
    both = x.join(y, "image_id", "full")
    side = F.when(F.col("_in_y").isNull(), F.lit("x")).when(F.col("_in_x").isNull(), F.lit("y"))
    if strict:
        side = F.when(side.isNotNull(), F.raise_error(F.concat(
            F.lit("image id "), F.col("image_id").cast("string"), F.lit(" is on one side only"))))
    tagged = both.withColumn("_side", side)
    unmatched = tagged.where(F.col("_side").isNotNull()).select("image_id", F.col("_side").alias("side"))
    matched = tagged.where(F.col("_side").isNull()).select("image_id", "x", "y")
    blocks = blk.pack(matched, "image_id", ["image_id", "x", "y"], block_size)
    return blocks, unmatched


def image_block_zip(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE, strict: bool = False) -> DataFrame:
    """Valid images and current digits aligned in the same blocks."""
    current, _ = label_upsert(spark, base)
    blocks, unmatched = zip_blocks(valid_images(spark, base), current, block_size, strict)
    outs = write_outputs(spark, "image_block_zip", {"blocks": blocks, "unmatched": unmatched})
    return outs["blocks"]


def image_block_shape(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Block count, rows, width range and element type of the packed images."""
    images = valid_images(spark, base)
    widths = images.select("image_id", F.size("pixels").alias("width"))
    element = images.schema["pixels"].dataType.elementType.simpleString()
    return blk.shape(blk.pack(widths, "image_id", ["width"], block_size), "width", element)


def image_block_counts(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Images per block, their total, and the expected number of valid images."""
    ids = valid_images(spark, base).select("image_id")
    counted = blk.counts(blk.pack(ids, "image_id", ["image_id"], block_size))
    expected = ids.agg(F.count(F.lit(1)).alias("expected_rows"))
    # ``expected`` is a one-row aggregate, joined on a constant key.
    return counted.withColumn("_k", F.lit(1)).join(
        F.broadcast(expected.withColumn("_k", F.lit(1))), "_k").drop("_k")


def image_block_slice(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE, start: int = 0, stop: int = 1) -> DataFrame:
    """Blocks start <= block_id < stop of the packed images."""
    return blk.select_blocks(image_blocks(spark, base, block_size), start, stop)


def image_block_unpack(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The packed images back as one row per image."""
    return blk.unpack(image_blocks(spark, base, block_size))


def image_tensor_reshape(spark: SparkSession, base: str, h: int = SIDE, w: int = SIDE) -> DataFrame:
    """Each valid image as an h x w matrix; fails on a wrong length."""
    images = valid_images(spark, base)
    return images.select("image_id", reshape(F.col("pixels"), h, w, "image").alias("matrix"))


def image_block_reshape(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE, h: int = SIDE, w: int = SIDE) -> DataFrame:
    """Every image of every block as an h x w matrix, block by block."""
    return blk.reshape_blocks(image_blocks(spark, base, block_size), "pixels", h, w)


def digit_block_reshape(spark: SparkSession, base: str, block_size: int = BLOCK_SIZE, start: int = 0, stop: int = 1) -> DataFrame:
    """Images of the selected blocks as 28 x 28 matrices, one row per image.

    The block shape report (block count, rows and width) is written beside
    the result.
    """
    positioned = with_position(valid_images(spark, base), ["image_id"])
    positioned = positioned.withColumn("block_id", F.floor(F.col("pos") / block_size).cast("bigint"))
    report = positioned.agg(
        F.count_distinct("block_id").alias("n_blocks"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.size("pixels")).cast("int").alias("min_width"),
        F.max(F.size("pixels")).cast("int").alias("max_width"),
    )
    chosen = positioned.where((F.col("block_id") >= start) & (F.col("block_id") < stop))
    result = chosen.select("block_id", "pos", "image_id", reshape(F.col("pixels"), SIDE, SIDE, "image").alias("matrix"))
    outs = write_outputs(spark, "digit_block_reshape", {"shape": report, "images": result})
    return outs["images"]


def digit_mean_images(spark: SparkSession, base: str) -> DataFrame:
    """Mean image and mean ink of every digit.

    ``Summarizer.mean`` is a vector aggregate with map-side partial results, so
    a digit holding most images still aggregates in parallel.
    """
    rows = labeled_vectors(spark, base)
    agg = rows.groupBy(F.col("label").cast("int").alias("digit")).agg(
        F.count(F.lit(1)).alias("n_images"),
        Summarizer.mean(dense_vector("features")).alias("_mean"),
        F.avg(F.size(F.filter("features", lambda v: v != 0))).alias("mean_ink"),
    )
    return agg.select("digit", "n_images", vector_to_array("_mean").alias("mean_pixels"), "mean_ink")


def pixel_slot_stats(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero count, mean, min and max of every pixel position over valid images."""
    images = valid_images(spark, base)
    stats = images.agg(
        Summarizer.metrics("mean", "min", "max", "numNonZeros").summary(dense_vector("pixels")).alias("s"),
        F.count(F.lit(1)).alias("n"),
    ).where("n > 0")
    cols = stats.select(
        vector_to_array("s.mean").alias("mean"), vector_to_array("s.min").alias("min"),
        vector_to_array("s.max").alias("max"), vector_to_array("s.numNonZeros").alias("nnz"),
    )
    z = cols.select(F.posexplode(F.arrays_zip("mean", "min", "max", "nnz")).alias("position", "z"))
    return z.select(
        F.col("position").cast("int").alias("position"),
        F.col("z.nnz").cast("bigint").alias("n_nonzero"),
        F.col("z.mean").alias("mean"),
        F.col("z.min").cast("smallint").alias("min"),
        F.col("z.max").cast("smallint").alias("max"),
        (F.col("z.min") == F.col("z.max")).alias("constant"),
    )


def image_duplicate_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Groups of valid images with identical pixels, and whether their digits agree."""
    images = valid_images(spark, base).select("image_id", "pixels", F.xxhash64("pixels").alias("_h"))
    current, _ = label_upsert(spark, base)
    labelled = images.join(current.select("image_id", "digit"), "image_id", "left")
    groups = labelled.groupBy("_h", "pixels").agg(
        F.min("image_id").alias("first_image_id"),
        F.count(F.lit(1)).alias("n_images"),
        F.sort_array(F.collect_list("image_id")).alias("image_ids"),
        F.sort_array(F.collect_set("digit")).alias("digits"),
    ).where("n_images >= 2")
    return groups.select("first_image_id", "n_images", "image_ids", "digits",
                         (F.size("digits") > 1).alias("conflict"))


def image_source_profile(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals, validation failures, labels, conflicts and duplicates per capture channel."""
    checked = validated_images(spark, base)
    current, _ = label_upsert(spark, base)
    joined = checked.join(current.select("image_id", F.lit(True).alias("_labelled"), "conflict"), "image_id", "left")
    valid = F.col("valid")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum(valid.cast("long")).alias("valid"),
        F.sum((F.col("reason") == "missing").cast("long")).alias("missing"),
        F.sum((F.col("reason") == "length").cast("long")).alias("bad_length"),
        F.sum((F.col("reason") == "range").cast("long")).alias("bad_range"),
        F.sum((valid & F.col("_labelled").isNotNull()).cast("long")).alias("labelled"),
        F.sum(F.coalesce(F.col("conflict"), F.lit(False)).cast("long")).alias("conflicts"),
        F.sum((valid & F.col("dup_of").isNotNull()).cast("long")).alias("duplicates"),
    ).select("source", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                          ["images", "valid", "missing", "bad_length", "bad_range", "labelled", "conflicts", "duplicates"]])


def digit_exact_split(spark: SparkSession, base: str, test_size: str = "0.33", seed: int = 42) -> DataFrame:
    """Exactly ceil(test_size x n) labelled digit samples flagged as test."""
    rows = labeled_vectors(spark, base).select("id")
    return exact_split(rows, "id", test_size, seed).select("id", "is_test")


def stratified_fold_assignment(spark: SparkSession, base: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Folds spreading every digit as evenly as possible."""
    rows = labeled_vectors(spark, base).select("id", "label")
    return stratified_folds(rows, "id", "label", k, seed).select("id", "label", "fold")


# Reference SQL (DuckDB dialect) for image validation and the label merge.
IMAGE_VALIDATION_SQL = """
WITH i AS (SELECT DISTINCT image_id, width, height, pixels FROM image_pixels),
     c AS (SELECT image_id, pixels,
                  CASE WHEN pixels IS NULL THEN 'missing'
                       WHEN len(pixels) <> width * height THEN 'length'
                       WHEN NOT list_bool_and(list_transform(pixels, lambda v: v BETWEEN 0 AND 255)) THEN 'range'
                  END AS reason
           FROM i),
     v AS (SELECT image_id, pixels, min(image_id) OVER (PARTITION BY pixels) AS first_id
           FROM c WHERE reason IS NULL)
SELECT c.image_id, c.reason IS NULL AS valid, c.reason, CAST(len(c.pixels) AS INTEGER) AS n_values,
       CASE WHEN c.reason IS NULL THEN len(list_filter(c.pixels, lambda x: x <> 0)) END AS ink,
       CASE WHEN v.first_id < c.image_id THEN v.first_id END AS dup_of
FROM c LEFT JOIN v ON v.image_id = c.image_id
"""

IMAGE_LABEL_UPSERT_SQL = """
WITH e AS (SELECT DISTINCT * FROM image_labels WHERE image_id IN (SELECT image_id FROM image_pixels)),
     u AS (SELECT * FROM e WHERE digit BETWEEN 0 AND 9),
     best AS (SELECT image_id, digit, labeled_at,
                     row_number() OVER (PARTITION BY image_id ORDER BY labeled_at DESC, label_id DESC) AS rn FROM u),
     n AS (SELECT image_id, count(*) AS n_labels FROM e GROUP BY image_id),
     d AS (SELECT image_id, count(DISTINCT digit) AS n_digits FROM u GROUP BY image_id)
SELECT best.image_id, best.digit, best.labeled_at, n.n_labels, d.n_digits, d.n_digits > 1 AS conflict
FROM best JOIN n USING (image_id) JOIN d USING (image_id) WHERE rn = 1
"""
