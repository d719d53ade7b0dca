"""Predicting an order's revenue from its basket, and whether customers order again."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators import models as M
from fitloom.operators.features import labeled_columns
from fitloom.operators.splits import train_test
from fitloom.operators.tables import write_and_read
from fitloom.session import run_folder
from fitloom.sources.tables import read_table

SEED = 42
BASKET = ["n_lines", "quantity", "largest_discount", "n_flags"]


def order_baskets(lines: DataFrame) -> DataFrame:
    """One row per order: its revenue and the columns in ``BASKET``.  Lines
    without a quantity, price or discount do not count."""
    return lines.dropna(subset=["l_quantity", "l_extendedprice", "l_discount"]).groupBy("l_orderkey").agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("l_quantity").alias("quantity"),
        F.max("l_discount").alias("largest_discount"),
        F.count_distinct("l_returnflag").alias("n_flags"),
    )


def order_revenue_forest(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Held-out rmse of a default forest that predicts revenue from the basket."""
    lines = read_table(spark, base, "lineitem",
                       ["l_orderkey", "l_quantity", "l_extendedprice", "l_discount", "l_returnflag"])
    baskets = write_and_read(order_baskets(lines), f"{run_folder(spark, 'order_revenue_forest')}/baskets")
    train, test = train_test(labeled_columns(baskets, "revenue", BASKET), "l_orderkey", seed)
    n_train, r = M.held_out_regression(train, test, M.forest_regressor(seed))
    return spark.createDataFrame([(n_train + r["n_test"], n_train, r["n_test"], r["rmse"], r["label_std"])],
                                 "n_orders bigint, n_train bigint, n_test bigint, rmse double, label_std double")


HISTORY = ["n_orders", "total_price", "days_since_last"]


def order_histories(orders: DataFrame, until: Column) -> DataFrame:
    """Each customer's orders up to and including ``until``: the columns in
    ``HISTORY``, and ``later``, the number of orders after it.  Customers
    without an order by then are left out."""
    past = F.col("o_orderdate") <= until
    return orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count_if(past).alias("n_orders"),
        F.sum(F.when(past, F.coalesce("o_totalprice", F.lit(0.0)))).alias("total_price"),
        F.extract(F.lit("DAY"), until - F.max(F.when(past, F.col("o_orderdate")))).cast("int").alias("days_since_last"),
        F.count_if(~past).alias("later"),
    ).where("n_orders > 0")


def customer_reorder_scores(spark: SparkSession, base: str, days: int = 90, seed: int = SEED) -> DataFrame:
    """How likely each customer is to order within ``days``.

    Boosted trees learn from the histories as they stood ``days`` before the
    latest order and from who ordered since, then score today's histories.
    A missing balance or market segment is a value of its own."""
    customers = read_table(spark, base, "customer", ["c_custkey", "c_acctbal", "c_mktsegment"]).select(
        "c_custkey", F.coalesce("c_acctbal", F.lit(0.0)).alias("balance"), F.col("c_acctbal").isNull().cast("double").alias("no_balance"),
        F.coalesce("c_mktsegment", F.lit("")).alias("segment"))
    orders = read_table(spark, base, "orders", ["o_custkey", "o_orderdate", "o_totalprice"]).where("o_orderdate is not null")
    orders = orders.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left_semi")
    # As text, since the column may lack a time zone, which a Python time would add.
    latest = orders.agg(F.max("o_orderdate").cast("string")).first()[0]
    now = F.lit(latest).cast(orders.schema["o_orderdate"].dataType)
    folder = run_folder(spark, "customer_reorder_scores")
    then, today = (
        write_and_read(order_histories(orders, until).join(customers, "c_custkey"), f"{folder}/{name}")
        for name, until in (("then", now - F.make_dt_interval(F.lit(days))), ("today", now)))
    train = then.withColumn("label", (F.col("later") > 0).cast("double"))
    segments = StringIndexer(inputCol="segment", outputCol="segment_index", stringOrderType="alphabetAsc").fit(customers)
    vectors = VectorAssembler(inputCols=[*HISTORY, "balance", "no_balance", "segment_index"], outputCol="features")
    with M.cached(train):
        model = M.fit_pipeline(train, [segments, vectors, M.gbt_classifier(seed)])
    return model.transform(today).select("c_custkey", *HISTORY, vector_to_array("probability")[1].alias("p_reorder"))
