"""Document quality by gradient-boosted trees over text statistics.

Each text becomes a short row of statistics: shares of character classes, of
repeated words and lines, and mean lengths.  Trees are grown on histograms of
the binned statistics, then flattened into arrays, so that a whole batch of
documents walks down all trees by array indexing.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.labelled import is_held_out, training_documents
from fitloom.sources.tables import read_table

#: Documents of each class that the trees learn from.
PER_CLASS = 8000
_CLASSES = [range(65, 91), range(97, 123), range(48, 58), b" \t\r", b"\n", b".,;:", b"!?", b"\"'()-", b"#$%&*+/<=>@[\\]^_`{|}~", range(128, 256)]
_BYTE_CLASS = np.full(256, len(_CLASSES))
for _k, _bytes in enumerate(_CLASSES):
    _BYTE_CLASS[list(_bytes)] = _k


def statistics(text: str) -> list[float]:
    """The statistics of one text; all are finite, for an empty text too."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(_BYTE_CLASS, np.bincount(raw, minlength=256), len(_CLASSES) + 1) / max(1, len(raw))
    words, lines = text.split(), text.split("\n")
    seen = Counter(words)
    n = max(1, len(words))
    again = sum(map(str.__eq__, words, words[1:]))
    return [
        *shares[:-1], math.log1p(len(raw)), len(raw) / n, len(seen) / n, max(seen.values(), default=0) / n,
        again / n, len(set(lines)) / len(lines), n / len(lines),
    ]


@dataclass(frozen=True)
class Trees:
    """Binary trees as arrays, one row a tree: node i has children 2i+1 and
    2i+2; a leaf repeats its value in all nodes below it."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        trees = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(int(math.log2(self.feature.shape[1] + 1))):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        leaf = self.value[trees, node - self.feature.shape[1]]
        return 1 / (1 + np.exp(-np.clip(self.base + leaf.sum(axis=1), -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, penalty: float = 2.0) -> Trees:
    """Boost ``trees`` trees of ``depth`` levels on the logistic loss."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(cut, c, side="left") for cut, c in zip(cuts, x.T)], axis=1)
    inner, features = 2**depth - 1, x.shape[1]
    share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    base = math.log(share / (1 - share))
    raw = np.full(len(y), base)
    out = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    column = np.arange(features) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        grad, hess = weight * (y - p), weight * p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            for i in range(2**level - 1, 2 ** (level + 1) - 1):
                own = np.flatnonzero(node == i)
                cell = (binned[own] + column).ravel()
                g, h = (np.bincount(cell, np.repeat(v[own], features), features * bins).reshape(features, bins).cumsum(axis=1)
                        for v in (grad, hess))
                gain = g**2 / (h + penalty) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + penalty) - g[:, -1:] ** 2 / (h[:, -1:] + penalty)
                gain[(h < 1e-3) | (h[:, -1:] - h < 1e-3)] = 0
                f, b = np.unravel_index(int(gain.argmax()), gain.shape)
                right = np.zeros(len(own), bool)
                if gain[f, b] > 1e-9 and b < len(cuts[f]):
                    out.feature[t, i], out.threshold[t, i] = f, cuts[f][b]
                    right = binned[own, f] > b
                node[own] = 2 * i + 1 + right
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (grad, hess))
        out.value[t] = rate * g / (h + penalty)
        raw += out.value[t][leaf]
    return out


def _statistics_of(batches):
    for batch in batches:
        rows = [statistics(t.as_py()) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["label"]], ["x", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> Trees:
    """Learn ``labels.quality`` from at most ``per_class`` documents of each class.

    Only the statistics of the sample reach the driver.  Rows are weighted so
    that scores are probabilities at the labels' own class shares.  Without
    labelled documents every score is 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    shares = {r["quality"]: r["count"] for r in known.where("quality is not null").groupBy("quality").count().collect()}
    sample = training_documents(docs, labels, "quality", per_class).select("text", "label")
    rows = sample.mapInArrow(_statistics_of, "x array<double>, label int").toPandas()
    if rows.empty:
        return fit_trees(np.zeros((2, 1)), np.array([0, 1]), np.ones(2), trees=1)
    x, y = np.array(rows["x"].tolist()), rows["label"].to_numpy()
    drawn = np.bincount(y, minlength=2)
    weight = np.array([shares.get(c, 0) / max(1, drawn[c]) for c in (0, 1)])
    return fit_trees(x, y, weight[y] / weight[y].mean())


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher is better) of every whole text.

    A null text is scored as an empty one; repeated rows are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        width = int(shared.value.feature.max()) + 1
        for batch in batches:
            x = np.array([statistics(t.as_py() or "") for t in batch["text"]]).reshape(batch.num_rows, -1)
            scores = shared.value.score(x) if x.shape[1] >= width else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for every document, from trees fitted on the labelled ones."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    scored = score_quality(docs, fit_quality(docs, read_table(spark, base, "labels")))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
