"""Both classifiers on documents they did not learn from, and on odd rows."""

import zlib

import numpy as np
import pytest

from fitloom.llm import toxicity
from fitloom.llm.labelled import training_documents
from fitloom.llm.quality import document_quality, fit_quality, fit_trees, score_quality, statistics
from fitloom.llm.toxicity import _Reader, document_toxicity, fit_net, fit_toxicity, score_toxicity
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, score int, label int"
# Made-up texts, one of them very long.
ODD = [(1, None, None, None, 1, 1), (2, "", "en", "a", 1, 1), (3, " \n ", "xx", "a", 1, 1), (4, "a " * 300_000, "en", "a", 1, 1),
       (4, "a " * 300_000, "en", "a", 1, 1), (5, "x" * 200_000, None, "a", 1, 1)]


@pytest.mark.parametrize("job,label", [(document_quality, "quality"), (document_toxicity, "toxic")])
def test_held_out_accuracy(spark, job, label):
    base = data_dir("sf0.1")
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = job(spark, base).collect()
    assert len(rows) == spark.read.parquet(f"{base}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    for value in (0, 1):
        own = [r.predicted == value for r in rows if r.held_out and truth.get(r.doc_id) == value]
        assert len(own) > 50 and np.mean(own) > 0.9  # some labels contradict their text


def test_odd_documents(spark):
    docs = spark.createDataFrame(ODD, DOCS)
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(1, 6)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    for fit, score in ((fit_quality, score_quality), (fit_toxicity, score_toxicity)):
        for known in (labels, labels.limit(0)):
            model = fit(docs, known)
            scores = score(docs, model).collect()
            assert sorted(r.doc_id for r in scores) == [1, 2, 3, 4, 4, 5]
            assert all(0 <= r.score <= 1 for r in scores)
            assert score(docs.limit(0), model).count() == 0


def test_flat_trees_find_an_interval():
    x = np.random.default_rng(0).uniform(size=(2000, 3))
    y = ((x[:, 1] > 0.3) & (x[:, 1] < 0.6)).astype(int)
    assert np.mean((fit_trees(x, y, np.ones(len(y))).score(x) > 0.5) == y) > 0.98
    assert np.isfinite(statistics("")).all()


def test_score_does_not_depend_on_steps(monkeypatch):
    rng = np.random.default_rng(3)
    # Made-up words; "vile" stands for toxic ones.
    texts = [" ".join(rng.choice([f"w{k}" for k in range(50)], rng.integers(0, 60))) for _ in range(80)]
    y = np.arange(80) % 2
    texts = [t + " vile ones" if label else t for t, label in zip(texts, y)]
    net = fit_net(texts, y)
    whole = _Reader(net).score(texts)
    assert np.mean((whole > 0.5) == y) > 0.95
    monkeypatch.setattr(toxicity, "_STEP", 16)
    monkeypatch.setattr(toxicity, "_WORDS", 10)
    assert np.allclose(_Reader(net).score(texts), whole)
    assert np.allclose([_Reader(net).score([t])[0] for t in texts], whole)


def test_net_against_plain_convolution():
    rng = np.random.default_rng(5)
    net = toxicity.TextNet(rng.normal(size=(toxicity.BUCKETS, toxicity.SIZE)), rng.normal(size=(toxicity.SIZE, toxicity._COLUMNS)),
                           rng.normal(size=toxicity.FILTERS * len(toxicity.WIDTHS)), 0.1)

    def plain(text):
        words = [net.table[toxicity.word_buckets(w)].mean(axis=0) for w in text.lower().split()]
        total, column = net.bias, 0
        for i, width in enumerate(toxicity.WIDTHS):
            for f in range(toxicity.FILTERS):
                at = [sum(words[p + k] @ net.filters[:, column + k * toxicity.FILTERS + f] for k in range(width) if p + k < len(words))
                      for p in range(len(words))]
                total += net.out[i * toxicity.FILTERS + f] * max([0, *at])
            column += width * toxicity.FILTERS
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    texts = ["", "one", "Two words", " ".join(rng.choice(["a", "b.", "Cé", "dd"], 40))]
    assert np.allclose(_Reader(net).score(texts), [plain(t) for t in texts], atol=1e-4)


def test_trees_against_walking_each():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 4))
    trees = fit_trees(x, (x[:, 0] * x[:, 1] > 0).astype(int), np.ones(300), trees=12, depth=3)

    def plain(row):
        total = trees.base
        for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(trees.score(x), [plain(row) for row in x])


def test_texts_of_any_length_are_drawn(spark):
    # Made-up documents: all toxic ones are long.
    docs = [(i, ("fine words here " * 3 if i % 2 else f"vile{i % 3} thing " * 4000), "en") for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, toxic int")
    drawn = training_documents(frame, labels, "toxic", 100, most_bytes=1_000_000).groupBy("label").count()
    size = len(docs[0][1])
    assert {r.label: r["count"] for r in drawn.collect()} == {0: 100, 1: -(-1_000_000 // size)}
    scores = {r.doc_id: r.score for r in score_toxicity(frame, fit_toxicity(frame, labels, 60)).collect()}
    assert all((s >= 0.5) == (i % 2 == 0) for i, s in scores.items())
