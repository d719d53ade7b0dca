"""Hand-computed cases of the parsing, statistics, ranking and tuning rules."""

import pytest
from pyspark.sql import functions as F

from fitloom.operators import blocks
from fitloom.operators.models import forest_classifier
from fitloom.operators.positions import with_position
from fitloom.plans.images import block_means, current_labels, merge_labels, validate
from fitloom.plans.svm import svm_slot_stats, vector_index
from fitloom.sources.libsvm import parse_lines
from fitloom.streaming import changelog


def parsed(spark, lines, width):
    rows = [(i, "d", "f", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, dataset string, file_name string, line_no int, line string")
    catalog = spark.createDataFrame([("d", width)], "dataset string, num_features int")
    return {r.line_no: r.error for r in parse_lines(df, catalog).collect()}


def test_huge_indices_and_line_breaks(spark):
    lines = ["1 99999999999:1", "1 99999999999999999999999:1", "1 1:2\n", "1 1:2\r 2:1", "1 1:2", "1 0:1"]
    assert parsed(spark, lines, 5) == {0: "width", 1: "width", 2: "value", 3: "value", 4: None, 5: "index"}
    assert parsed(spark, lines[:1] + lines[4:5], None) == {0: "width", 1: None}


def test_odd_tokens(spark):
    # Lines made up for the test: the first broken rule counts, whatever else is wrong.
    lines = {
        "1 3:x 2:1": "order", "1 2:1 2:1": "order", "1 2:x 0:1": "index", "1 :5": "index", "1 +1:5": "index", "1 1.5:5": "index",
        "1 1:2:3": "value", "1 1:": "value", "1 1:1e999": "value", "1 1:Infinity": "value", "1 1:1d": "value", "1 1:0x1p3": "value",
        "1 99999999999999999999:1 99999999999999999999:1": "order", "1e999 1:1": "label", "1d 1:1": "label", "1 1:2 \n": "value",
        "1 01:.5 2:5.": None, "-0 4:-.5E+1": None, None: None, "\t#1 1:1": None,
    }
    found = parsed(spark, list(lines), 5)
    assert found == {i: error for i, (line, error) in enumerate(lines.items()) if line and "#" not in line}


def test_each_token_is_read_once(spark):
    df = spark.createDataFrame([(1, "d", "f", 1, "1 1:2")], "line_id long, dataset string, file_name string, line_no int, line string")
    catalog = spark.createDataFrame([("d", 5)], "dataset string, num_features int")
    plan = parse_lines(df, catalog, width_from_data=False)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(") == 3  # the label, an index and a value


def test_null_groups_keep_their_rows(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, k int")
    assert sorted((r.k, r.pos) for r in with_position(df, ["k"], within=["g"]).collect()) == [(1, 0), (2, 1), (3, 0)]


def test_unreadable_changelog_is_an_error(spark, tmp_path):
    assert changelog.current(spark, f"{tmp_path}/none", ["k"], "k int").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"made-up bytes that are no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        changelog.current(spark, f"{tmp_path}/bad", ["k"], "k int").count()


def test_no_slots_without_width(spark):
    df = spark.createDataFrame([(1, "d", 0, [], [])], "sample_id long, dataset string, width int, indices array<int>, values array<double>")
    assert vector_index(df).count() == 0


def test_spread_of_large_values(spark, tmp_path):
    rows = [(i, "d", "f", i, f"1 1:{10**9 + i % 2} 2:4") for i in range(4)] + [(4, "d", "f", 4, "0 1:1000000000"), (5, "d", "f", 5, "0 1:1000000001")]
    spark.createDataFrame(rows, "line_id long, dataset string, file_name string, line_no int, line string").write.parquet(f"{tmp_path}/svm_lines.parquet")
    spark.createDataFrame([("d", "binary", 2, 2)], "dataset string, task string, num_features int, num_classes int").write.parquet(
        f"{tmp_path}/svm_datasets.parquet")
    stats = {r.slot: r for r in svm_slot_stats(spark, str(tmp_path)).collect()}
    assert stats[0].stddev == pytest.approx(0.5) and stats[1].stddev == pytest.approx((32 / 9) ** 0.5)


def test_null_pixel_is_out_of_range(spark):
    df = spark.createDataFrame([(1, "s", 1, 2, [None, 3]), (2, "s", 1, 2, [0, 3])], "image_id long, source string, width int, height int, pixels array<smallint>")
    assert {r.image_id: r.reason for r in validate(df).collect()} == {1: "range", 2: None}


def test_copies_of_images(spark):
    # Made-up images: 2, 5 and 7 are alike; 8 has their pixels but another size; 3 and 4 have none.
    rows = [(7, 1, 2, [1, 2]), (2, 1, 2, [1, 2]), (5, 2, 1, [1, 2]), (8, 3, 1, [1, 2]), (6, 1, 2, [12, 0]), (3, 1, 2, None), (4, 1, 2, None),
            (None, 1, 2, [1, 2]), (9, 1, 1, [12]), (1, 0, 0, [])]
    df = spark.createDataFrame(rows, "image_id long, width int, height int, pixels array<smallint>").withColumn("source", F.lit("s"))
    checked = validate(df)
    assert sorted(((r.image_id, r.dup_of) for r in checked.collect() if r.dup_of), key=str) == [(5, 2), (7, 2)]
    assert checked.count() == len(rows) and {r.image_id: r.reason for r in checked.collect()}[8] == "length"
    assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().executedPlan().toString()  # few copies move no pixels


def test_block_means(spark):
    images = spark.createDataFrame([(5, [0, 255]), (9, [1, 0]), (7, [3, 1])], "image_id long, pixels array<smallint>")

    def means(size):
        packed = blocks.pack(images, "image_id", ["image_id", "pixels"], size)
        return sorted((r.block_id, r.n_rows, r.mean_pixels) for r in block_means(packed).collect())

    assert means(2) == [(0, 2, [1.5, 128.0]), (1, 1, [1.0, 0.0])]
    assert means(1) == [(0, 1, [0.0, 255.0]), (1, 1, [3.0, 1.0]), (2, 1, [1.0, 0.0])]


def test_labels_merge_batch_by_batch(spark):
    # Made-up events: late, skipped, out of range and conflicting labels, in two deliveries.
    events = spark.createDataFrame(
        [(1, 5, 3, 10), (2, 5, 4, 20), (3, 6, None, 10), (4, 7, 11, 10), (5, 5, 8, 15), (6, 6, 2, 5), (7, 5, 3, 20), (8, 9, 1, 1)],
        "label_id long, image_id long, digit int, labeled_at int")
    table = spark.createDataFrame([], "image_id long, digit int, labeled_at int, label_id long, n_labels long, digits array<int>")
    for batch in ("label_id % 2 = 0", "label_id % 2 = 1"):
        table = merge_labels(table, events.where(batch))
    merged = {(r.image_id, r.digit, r.labeled_at, r.n_labels, len(r.digits)) for r in table.where("digit is not null").collect()}
    at_once = current_labels(events).collect()
    assert merged == {(r.image_id, r.digit, r.labeled_at, r.n_labels, r.n_digits) for r in at_once} and len(merged) == 3
