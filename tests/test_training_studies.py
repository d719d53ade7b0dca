"""Jobs that compare training set-ups: index scope, file folders, quarters,
growing training sets, even blocks and baskets."""

from fitloom.operators.blocks import pack_evenly
from fitloom.plans import orders, svm_models, topic_models


def test_index_scopes_share_a_split(spark, sf001):
    rows = {r["fit_on"]: r for r in svm_models.svm_index_scope_comparison(spark, sf001).collect()}
    every, train = rows["all"], rows["train"]
    assert (every["n_train"], every["n_test"]) == (train["n_train"], train["n_test"])
    assert every["n_unseen"] == 0 and train["n_categorical"] >= every["n_categorical"]
    assert every["accuracy"] == svm_models.svm_gbt_classification(spark, sf001).first()["accuracy"]


def test_folder_training_ignores_line_order(spark, tmp_path):
    # Made up for the test: the label follows the first slot; comments and blank lines are no samples.
    lines = [f"{i % 2} 1:{10 * (i % 2) + i % 5} 3:{i}" for i in range(300)]
    (tmp_path / "one").mkdir()
    (tmp_path / "two").mkdir()
    (tmp_path / "one" / "a.txt").write_text("\n".join(["# comment", "", *lines]) + "\n")
    (tmp_path / "two" / "a.txt").write_text("\n".join(lines[:100:-1]) + "\n")
    (tmp_path / "two" / "b.txt").write_text("\n".join(lines[:101]) + "\n")
    one, two = (svm_models.libsvm_folder_training(spark, "", path=str(tmp_path / d)).first() for d in ("one", "two"))
    assert one == two
    assert one["n_samples"] == 300 and one["n_features"] == 3 and one["accuracy"] == 1.0


def test_folder_training_writes_its_default_dataset(spark, sf001):
    r = svm_models.libsvm_folder_training(spark, sf001).first()
    assert r["n_samples"] == svm_models.training_samples(spark, sf001, ["equipment_failure"]).count()
    assert r["n_features"] == 24 and r["n_train"] + r["n_test"] == r["n_samples"]


def test_backtest_trains_on_all_earlier_quarters(spark, sf001):
    rows = topic_models.topic_quarterly_backtest(spark, sf001).orderBy("quarter_start").collect()
    assert len(rows) >= 4
    assert all(b["n_train"] == a["n_train"] + a["n_test"] for a, b in zip(rows, rows[1:]))
    assert rows[-1]["accuracy"] > rows[-1]["majority"]


def test_even_blocks_by_hand(spark):
    df = spark.createDataFrame([("a", i) for i in range(7)] + [("b", 9), ("b", 8), (None, 1)], "part string, id bigint")
    blocks = {(r["part"], r["block_id"]): [x["id"] for x in r["rows"]] for r in pack_evenly(df, "id", ["id"], 3, "part").collect()}
    assert blocks == {("a", 0): [0, 1, 2], ("a", 1): [3, 4], ("a", 2): [5, 6], ("b", 0): [8], ("b", 1): [9], (None, 0): [1]}


def test_even_blocks_do_not_gather_a_group(spark):
    df = spark.range(20).selectExpr("if(id < 15, 'a', 'b') as part", "id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pack_evenly(df, "id", ["id"], 3, "part")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_baskets_by_hand(spark):
    lines = spark.createDataFrame(
        [(1, 2.0, 10.0, 0.5, "A"), (1, 2.0, 10.0, 0.5, "A"), (1, 1.0, 4.0, 0.0, None), (2, None, 1.0, 0.1, "N")],
        "l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double, l_returnflag string")
    assert [tuple(r) for r in orders.order_baskets(lines).collect()] == [(1, 14.0, 3, 5.0, 0.5, 1)]


def test_forest_predicts_revenue(spark, sf001):
    r = orders.order_revenue_forest(spark, sf001).first()
    assert r["n_train"] + r["n_test"] == r["n_orders"] and r["rmse"] < 0.7 * r["label_std"]
