"""Exact search against every score of every pair."""

import math

import numpy as np
from pyspark.sql import functions as F

from fitloom.llm import vector_search
from fitloom.llm.vector_search import nearest_embeddings, top_inner_products
from tests.conftest import data_dir


def brute(rows, asks, k=10):
    q = {}
    for i, v in rows:
        if v is not None and all(c is not None and math.isfinite(c) for c in v):
            q[i] = min(q.get(i, v), v)
    ints = {i: [math.floor(1024 * float(c)) for c in v] for i, v in q.items()}
    out = []
    for i in (i for i in ints if asks(i)):
        held = lambda s: max(-2**63, min(2**63 - 1, s))
        scores = sorted((-held(sum(a * b for a, b in zip(ints[i], v))), j) for j, v in ints.items()
                        if j != i and len(v) == len(ints[i]))
        out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect())


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 40)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(1)
    rows = [(i, [float(v) for v in rng.normal(size=9).round(1)]) for i in range(200)]
    rows += [(300, None), (301, [None] * 9), (302, [float("nan")] * 9), (303, [float("inf")] * 9), (304, []), (315, []), (305, [1.0]),
             (310, [2.0]), (306, rows[0][1]), (0, rows[0][1]), (5, rows[6][1]), (320, [1e12, 1e3]), (330, [-1e9, 1e9])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("clash"))
    assert result(top_inner_products(df, F.col("vec_id") % 5 == 0)) == brute(rows, lambda i: i % 5 == 0)
    assert result(top_inner_products(df.limit(0), F.lit(True))) == []


def test_delivered_embeddings(spark):
    base = data_dir("sf0.01")
    rows = [(r.vec_id, list(r.embedding)) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    assert result(nearest_embeddings(spark, base)) == brute(rows, lambda i: i % 100 == 0)
