"""Rankings against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from fitloom.llm import ranked_search
from fitloom.llm.ranked_search import documents_for_benchmark, rank_documents
from tests.conftest import data_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top=20):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = Counter(t for _, c in counts for t in c)
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    rows = []
    for item_id, text in items:
        asked = [(t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))) for t in terms(text)]
        found = []
        for doc_id, c in counts:
            if c:
                m = 75 + 25 * c.total() * n_docs // length
                score = sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, w in asked if t in c)
                found += [(-score, doc_id)] * (score > 0)
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_tables(spark, folder):
    base = data_dir(folder)
    docs, items = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain([(r.doc_id, r.text) for r in docs.collect()], {(r.item_id, r.text) for r in items.collect()})
    assert found(documents_for_benchmark(spark, base)) == want


@pytest.mark.parametrize("size", [20_000, 7])
def test_odd_texts(spark, monkeypatch, size):
    monkeypatch.setattr(ranked_search, "BLOCK", size)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 20 * size)
    monkeypatch.setattr(ranked_search, "FIRST", 2)
    rng = random.Random(3)
    some = [f"w{i}" for i in range(150)]
    # Made-up texts: nulls, no words, ties, one word in all documents, a long text, items of over 64 terms.
    texts = [None, "", " \n-", "É é_É\x00b", "w1 " * 50_000] + [
        " ".join(rng.choices(some, k=rng.randint(1, 60), weights=[150 / (i + 1) for i in range(150)])) + " All" for _ in range(200)]
    docs = [(i, t, 1, 1) for i, t in enumerate(texts)] + [(500 + i, texts[50], 1, 1) for i in range(40)] + [(7, texts[7], 1, 1)]
    items = [(1, "W1 w2, w2 w3"), (2, None), (3, " ".join(some)), (4, "nowhere"), (None, "É w9"), (1, "W1 w2, w2 w3"), (5, texts[50]), (6, "all")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, rank int, score int").repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert found(rank_documents(frame, asked)) == plain([d[:2] for d in docs], set(items))
    assert found(rank_documents(frame.limit(0), asked)) == [] == found(rank_documents(frame, asked.limit(0)))
