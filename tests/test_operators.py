"""Small hand-built cases for the parser, splits, blocks, hashing and indexes."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from fitloom.functions.arrays import reshape
from fitloom.functions.hashing import key_hash32, key_hash_sql
from fitloom.operators import blocks
from fitloom.operators.features import hash_terms, label_text, vector_counts
from fitloom.operators.positions import with_position
from fitloom.operators.splits import exact_split, kfold, nested_split, stratified_folds, weighted_split
from fitloom.plans.svm import label_index, vector_index
from fitloom.sources.libsvm import parse_lines

T0 = dt.datetime(2025, 1, 1)


def _lines(spark, rows, num_features=None):
    lines = spark.createDataFrame(
        [(i + 1, "ds", "f.svm", i + 1, text) for i, text in enumerate(rows)],
        "line_id bigint, dataset string, file_name string, line_no int, line string")
    catalog = spark.createDataFrame([("ds", num_features)], "dataset string, num_features int")
    return parse_lines(lines, catalog).orderBy("line_no").collect()


def test_parse_rules(spark):
    rows = _lines(spark, [
        "1 1:0.5 3:2", "# comment", "   ", "0 2:-1", "+1\t1:1e-05  2:0\r", "? 1:1", "1 0:1", "1 3:1 2:1",
        "1 1:nan", "1 1:x", "1 2", "1.0 7:1", "2.5",
    ], num_features=5)
    got = {r["line_no"]: (r["valid"], r["error"], r["label"], r["indices"], r["values"]) for r in rows}
    assert 2 not in got and 3 not in got
    assert got[1] == (True, None, 1.0, [0, 2], [0.5, 2.0])
    assert got[4] == (True, None, 0.0, [1], [-1.0])
    assert got[5] == (True, None, 1.0, [0, 1], [1e-05, 0.0])
    assert got[6][1] == "label"
    assert got[7][1] == "index"
    assert got[8][1] == "order"
    assert got[9][1] == "value"
    assert got[10][1] == "value"
    assert got[11][1] == "index"
    assert got[12][1] == "width"
    assert got[13] == (True, None, 2.5, [], [])
    assert {r["width"] for r in rows} == {5}


def test_parse_width_from_data_and_first_copy(spark):
    lines = spark.createDataFrame(
        [(10, "u", "a", 1, "1 4:1"), (3, "u", "a", 1, "1 4:1"), (5, "u", "a", 2, "0 9:2")],
        "line_id bigint, dataset string, file_name string, line_no int, line string")
    catalog = spark.createDataFrame([("u", None)], "dataset string, num_features int")
    rows = parse_lines(lines, catalog).orderBy("line_no").collect()
    assert [r["sample_id"] for r in rows] == [3, 5]
    assert {r["width"] for r in rows} == {9}


def test_key_hash_matches_duckdb(spark):
    ids = [1, 42, 987654321012, -5]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id bigint").select(
        key_hash32("id", 7, "split")).collect()]
    want = [duckdb.sql(f"SELECT {key_hash_sql(str(i), 7, 'split')}").fetchall()[0][0] for i in ids]
    assert got == want


def test_weighted_split_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "sample_id")
    a = weighted_split(df.repartition(2), "sample_id", [0.7, 0.3], 1).collect()
    b = weighted_split(df.repartition(7), "sample_id", [0.7, 0.3], 1).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r["part"] for r in a) / len(a)
    assert abs(share - 0.3) < 0.03


def test_nested_split_has_three_parts(spark):
    df = spark.range(2000).withColumnRenamed("id", "sample_id")
    parts = {r["part"]: r["count"] for r in nested_split(df, "sample_id", 0).groupBy("part").count().collect()}
    assert set(parts) == {"train", "validation", "test"}
    assert abs(parts["validation"] / 2000 - 0.16) < 0.04


def test_kfold_covers_every_fold(spark):
    df = spark.range(1000).withColumnRenamed("id", "sample_id")
    folds = {r["fold"] for r in kfold(df, "sample_id", 5, 3).collect()}
    assert folds == {0, 1, 2, 3, 4}


def test_exact_split_counts(spark):
    df = spark.range(10).withColumnRenamed("id", "id")
    flags = exact_split(df.repartition(3), "id", "0.33", 42).collect()
    assert sum(r["is_test"] for r in flags) == 4
    again = exact_split(df.repartition(5), "id", "0.33", 42).collect()
    assert sorted(r["id"] for r in flags if r["is_test"]) == sorted(r["id"] for r in again if r["is_test"])


def test_stratified_folds_balanced(spark):
    df = spark.createDataFrame([(i, float(i % 3 if i < 20 else 0)) for i in range(31)], "id bigint, label double")
    out = stratified_folds(df.repartition(4), "id", "label", 3, 9).collect()
    for label in {r["label"] for r in out}:
        sizes = [sum(1 for r in out if r["label"] == label and r["fold"] == f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)


def test_global_position_is_dense(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    got = sorted((r["k"], r["pos"]) for r in with_position(df.repartition(6), ["k"]).collect())
    assert [p for _, p in got] == list(range(1000))


def test_pack_unpack_round_trip(spark):
    df = spark.createDataFrame([(i * 3, [i, i + 1]) for i in range(10)], "image_id bigint, pixels array<smallint>")
    packed = blocks.pack(df, "image_id", ["image_id", "pixels"], 4).orderBy("block_id").collect()
    assert [r["n_rows"] for r in packed] == [4, 4, 2]
    back = blocks.unpack(blocks.pack(df, "image_id", ["image_id", "pixels"], 4)).orderBy("pos").collect()
    assert [(r["image_id"], r["pos"], r["block_id"]) for r in back] == [(i * 3, i, i // 4) for i in range(10)]


def test_reshape_and_wrong_length(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5, 6],)], "v array<int>")
    assert df.select(reshape(F.col("v"), 2, 3)).first()[0] == [[1, 2, 3], [4, 5, 6]]
    with pytest.raises(Exception):
        df.select(reshape(F.col("v"), 2, 2)).collect()


def test_hashing_known_buckets(spark):
    docs = spark.createDataFrame([(1, ["red", "red", "red", "fox", "owl", "owl"]),
                                  (2, ["A", "red", "kite", "flew", "flew", "by"]),
                                  (3, []), (4, ["x", None])], "doc_id bigint, terms array<string>")
    rows = vector_counts(hash_terms(docs, "terms", 16).select("doc_id", "tf"), "tf", "bucket", "count").collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], {})[r["bucket"]] = r["count"]
    assert by_doc[1] == {1: 1.0, 4: 3.0, 10: 2.0}
    assert by_doc[2] == {4: 3.0, 6: 1.0, 7: 1.0, 13: 1.0}
    assert 3 not in by_doc
    assert sum(by_doc[4].values()) == 1.0


def test_label_index_order(spark):
    df = spark.createDataFrame([("d", x) for x in [2.0, 10.0, 1.0, 1.0]], "dataset string, label double")
    rows = label_index(df).orderBy("index").collect()
    assert [r["label_text"] for r in rows] == ["1.0", "10.0", "2.0"]
    assert spark.createDataFrame([(0.5,), (-3.0,)], "label double").select(label_text()).collect()[0][0] == "0.5"


def test_vector_index_codes(spark):
    rows = [(i, "d", 3, [0, 1, 2], [float(a), float(b), float(c)])
            for i, (a, b, c) in enumerate(zip([-1, 0, 2, 3, 3], [5, 7, 9, 5, 5], [1, 2, 3, 4, 5]))]
    df = spark.createDataFrame(rows, "sample_id bigint, dataset string, width int, indices array<int>, "
                                     "values array<double>")
    out = vector_index(df).collect()
    slot0 = {r["value"]: r["code"] for r in out if r["slot"] == 0}
    slot1 = {r["value"]: r["code"] for r in out if r["slot"] == 1}
    assert slot0 == {0.0: 0, -1.0: 1, 2.0: 2, 3.0: 3}
    assert slot1 == {5.0: 0, 7.0: 1, 9.0: 2}
    assert [r["categorical"] for r in out if r["slot"] == 2] == [False]
