"""Overlaps against a comparison of every item with every place of every document."""

import itertools
import math
import random
import re

import pytest

from fitloom.llm.decontamination import MASKS, benchmark_overlaps, document_benchmark_overlaps, run_length
from tests.conftest import data_dir


def words(text):
    return [w for w in re.split(r"[\s!-/:-@\[-`{-~]+", (text or "").lower()) if w]


def overlaps(docs, items):
    found = set()
    for (d, text), (i, item) in itertools.product(docs, items):
        a, b = words(text), words(item)
        if not b:
            continue
        n = min(20, len(b))
        for start in range(-len(b) + 1, len(a)):
            same = [0 <= start + k < len(a) and a[start + k] == b[k] for k in range(len(b))]
            if sum(same) >= 0.8 * n and max(sum(same[k:k + n]) for k in range(len(b) - n + 1)) >= math.ceil(0.8 * n):
                found.add((d, i))
    return found


def test_masks_miss_nothing():
    for n in range(15, 21):
        allowed = n - math.ceil(0.8 * n)
        for lost in itertools.combinations(range(n), allowed):
            assert any(all(at + k not in lost for k in mask) for mask in MASKS for at in range(n - max(mask)))


def test_runs_miss_nothing():
    for n in range(1, 15):
        run = run_length(n)
        for lost in itertools.combinations(range(n), n - math.ceil(0.8 * n)):
            assert any(not set(range(at, at + run)) & set(lost) for at in range(0, n - run + 1, run))


def test_short_items(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(12)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(n, text(n)) for n in range(1, 15)]
    docs = [(k, text(rng.randint(0, 40))) for k in range(60)]
    for k in range(120):  # made-up copies with one or two other words
        own = items[k % 14][1].split()
        for _ in range(k % 3):
            own[rng.randrange(len(own))] = "other"
        docs.append((100 + k, f"Before {' '.join(own)} after"))
    got = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == overlaps(docs, items)


def test_replaced_words_and_odd_rows(spark):
    rng = random.Random(2)
    vocabulary = [f"wort{k}é" for k in range(300)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(text(n))) for i, n in enumerate([15, 20, 40, 60, 5, 3])] + [(6, None), (7, "")]
    docs = [(100, None), (101, ""), (102, " ".join(text(50_000)))]
    for k, (_, item) in itertools.product(range(6), enumerate(items[:5])):
        own = item[1].split()
        for at in rng.sample(range(len(own)), int(len(own) * k / 16) if len(own) >= 15 else 0):  # made-up corruption of the passage
            own[at] = "other"
        docs.append((len(docs) + 100, " ".join(text(30)) + ", " + " ".join(own).upper() + ". " + " ".join(text(30))))
    docs += [(200, items[3][1][:200]), (200, items[3][1][:200])]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(*i, 1) for i in items + items[:1]], "item_id long, text string, doc_id int")
    got = [(r.doc_id, r.item_id) for r in benchmark_overlaps(df, benchmark).collect()]
    assert len(got) == len(set(got)) and set(got) == overlaps([d for d in docs if d[0] != 102], items)
    assert benchmark_overlaps(df.limit(0), benchmark).count() == benchmark_overlaps(df, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_documents(spark, folder):
    base = data_dir(folder)
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    found = {(r.doc_id, r.item_id) for r in document_benchmark_overlaps(spark, base).collect()}
    docs = {r.doc_id: " ".join(words(r.text)) for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert {(d, i) for d, t in docs.items() for i, item in items if words(item) and f" {' '.join(words(item))} " in f" {t} "} <= found
    text = dict(items)
    assert found and all(overlaps([(d, docs[d])], [(i, text[i])]) for d, i in found)
