"""Toxicity by a convolutional text classifier trained in numpy.

A word's embedding is the mean of hashed vectors of the word, its first bytes
and its last ones, so inflected forms of a word stay close.  Filters of three
widths slide over the whole text, the highest response of each filter is
kept, and a logistic unit turns these maxima into a score.  Thresholds for
acting on a score are calibrated for each language.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.labelled import is_held_out, training_documents
from fitloom.sources.tables import read_table

#: Documents of each class that the network learns from, and the bytes of text after which no more are drawn.
PER_CLASS, TRAINING_BYTES = 3000, 30_000_000
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 15, 16, 8, (1, 2, 3)
_PADS = max(WIDTHS) - 1
_COLUMNS = FILTERS * sum(WIDTHS)
#: Distinct words whose responses one task remembers, and text positions handled at a time.
_WORDS, _STEP = 200_000, 1 << 17
_MARKS = ".,;:!?\"'()[]{}<>#$%&*|/\\~^_=+-"


def word_buckets(word: str) -> list[int]:
    """The hashed vectors that make up a word's embedding."""
    raw = (word.strip(_MARKS) or word).encode("utf-8", "replace")
    return [h % BUCKETS for h in (
        zlib.crc32(raw), zlib.crc32(raw[-4:], 1), *(zlib.crc32(raw[:n], n) for n in range(3, 8)))]


@dataclass
class TextNet:
    """``table``: hashed vectors; ``filters``: one column for each filter and
    each word it spans; ``out`` and ``bias``: the logistic unit."""

    table: np.ndarray
    filters: np.ndarray
    out: np.ndarray
    bias: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, buckets: np.ndarray) -> np.ndarray:
        """What each word adds to each filter at each place in its span."""
        return self.table[buckets].mean(axis=1) @ self.filters

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -30, 30)))


def _slide(responses: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Filter outputs at every position but the last ``_PADS``."""
    n, parts, at = len(words) - _PADS, [], 0
    found = responses[words]
    for width in WIDTHS:
        parts.append(sum(found[k:k + n, at + k * FILTERS:at + (k + 1) * FILTERS] for k in range(width)))
        at += width * FILTERS
    return np.hstack(parts)


def pool(responses: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """The highest output of each filter over each whole text, 0 at least.

    ``texts`` hold word numbers; row 0 of ``responses`` is padding.  Texts are
    joined and taken in steps, so memory does not grow with a text's length.
    """
    pads = np.zeros(_PADS, np.int64)
    words = np.concatenate([x for t in texts for x in (t, pads)] + [pads])
    ends = np.cumsum([len(t) + _PADS for t in texts])
    best = np.zeros((len(texts), FILTERS * len(WIDTHS)))
    for at in range(0, len(words) - _PADS, _STEP):
        out = _slide(responses, words[at:at + _STEP + _PADS])
        out[words[at:at + len(out)] == 0] = 0  # from padding a filter would see into the next text
        first = int(np.searchsorted(ends, at, side="right"))
        starts = np.concatenate([[0], ends[first:][ends[first:] < at + len(out)] - at])
        own = np.arange(first, first + len(starts))
        best[own] = np.maximum(best[own], np.maximum.reduceat(out, starts, axis=0))
    return best


def fit_net(texts: list[str], y: np.ndarray, steps: int = 300, rate: float = 0.1, batch: int = 32, seed: int = 7) -> TextNet:
    """Train on whole texts with labels 0 and 1, half a batch from each.

    One component of each hashed vector starts as the log-odds of label 1
    among the texts that hold it; that points the filters at telling words,
    which a maximum over hundreds of words would seldom find by chance.
    """
    rng = np.random.default_rng(seed)
    number: dict[str, int] = {"": 0}
    docs = [np.array([number.setdefault(w, len(number)) for w in t.lower().split()], np.int64) for t in texts]
    buckets = np.array([word_buckets(w) for w in number])
    held = np.zeros((2, BUCKETS))
    for words, label in zip(docs, y):
        held[label, np.unique(buckets[words])] += 1
    odds = np.log((held[1] + 0.5) / (y.sum() + 1)) - np.log((held[0] + 0.5) / (len(y) - y.sum() + 1))
    table = rng.normal(0, 0.1, (BUCKETS, SIZE))
    table[:, 0] = np.where(held.sum(axis=0) >= 5, odds, 0) / 2
    filters = rng.normal(0, 0.1, (SIZE, _COLUMNS))
    filters[0] = np.abs(filters[0]) + 0.2
    net = TextNet(table, filters, np.full(FILTERS * len(WIDTHS), 0.1), -1.0)
    seen = [np.full(a.shape, 1e-6) for a in (net.table, net.filters, net.out)]  # Adagrad
    bias_seen = 1e-6
    spans = [(w, k, sum(WIDTHS[:i]) + k, i) for i, w in enumerate(WIDTHS) for k in range(w)]
    by_label = [np.flatnonzero(y == label) for label in (0, 1)]
    for _ in range(steps):
        own = np.concatenate([rng.choice(rows, batch // 2) for rows in by_label])
        used, inverse = np.unique(np.concatenate([[0], *(docs[i] for i in own)]), return_inverse=True)
        embedded = net.table[buckets[used]].mean(axis=1)
        embedded[0] = 0
        responses = embedded @ net.filters
        cuts = np.cumsum([1] + [len(docs[i]) for i in own])
        words = [np.concatenate([inverse[a:b], np.zeros(_PADS + 1, np.int64)]) for a, b in zip(cuts, cuts[1:])]
        slid = [_slide(responses, w) for w in words]
        top = np.stack([s.argmax(axis=0) for s in slid])
        pooled = np.stack([np.maximum(s.max(axis=0), 0) for s in slid])
        error = (net.score(pooled) - y[own]) / len(own)
        back = error[:, None] * net.out * (pooled > 0)
        grad_out, grad_bias = pooled.T @ error, error.sum()
        grad_filters, grad_embedded = np.zeros_like(net.filters), np.zeros_like(embedded)
        for _, k, column, i in spans:
            own_filters = slice(i * FILTERS, (i + 1) * FILTERS)
            word = np.stack([w[np.minimum(p + k, len(w) - 1)] for w, p in zip(words, top[:, own_filters])])
            columns = slice(column * FILTERS, (column + 1) * FILTERS)
            grad_filters[:, columns] = np.einsum("df,dfe->ef", back[:, own_filters], embedded[word])
            np.add.at(grad_embedded, word, back[:, own_filters, None] * net.filters[:, columns].T[None])
        grad_embedded[0] = 0
        moved = np.flatnonzero(np.abs(grad_embedded).sum(axis=1))
        rows, where = np.unique(buckets[used[moved]], return_inverse=True)
        grad_table = np.zeros((len(rows), SIZE))
        np.add.at(grad_table, where.reshape(len(moved), -1), grad_embedded[moved][:, None] / buckets.shape[1])
        seen[0][rows] += grad_table**2
        net.table[rows] -= rate * grad_table / np.sqrt(seen[0][rows])
        for value, total, grad in ((net.filters, seen[1], grad_filters), (net.out, seen[2], grad_out)):
            total += grad**2
            value -= 0.5 * rate * grad / np.sqrt(total)
        bias_seen += grad_bias**2
        net.bias -= 0.5 * rate * grad_bias / math.sqrt(bias_seen)
    return net


class _Reader:
    """Scores texts, working out the filter responses of each word once."""

    def __init__(self, net: TextNet):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.number, self.responses = {"": 0}, np.zeros((1024, _COLUMNS), np.float32)

    def words(self, text: str) -> np.ndarray:
        words = text.lower().split()
        new = list(set(words).difference(self.number))
        if new:
            first = len(self.number)
            if first + len(new) > len(self.responses):
                grown = np.zeros((2 * (first + len(new)), _COLUMNS), np.float32)
                grown[:first] = self.responses[:first]
                self.responses = grown
            self.responses[first:first + len(new)] = self.net.responses(np.array([word_buckets(w) for w in new]))
            self.number.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def score(self, texts: list[str]) -> np.ndarray:
        scores, held, size = [], [], 0
        for text in texts:
            held.append(self.words(text))
            size += len(held[-1])
            if size >= _STEP:
                scores.append(self.net.score(pool(self.responses, held)))
                held, size = [], 0
                if len(self.number) > _WORDS:
                    self.forget()
        if held:
            scores.append(self.net.score(pool(self.responses, held)))
        return np.concatenate(scores) if scores else np.zeros(0)


def _threshold(scores: np.ndarray, y: np.ndarray) -> float:
    """The middle of the scores between which both classes are told apart best."""
    steps = np.linspace(0.05, 0.95, 91)
    right = [np.mean(scores[y == 1] >= s) + np.mean(scores[y == 0] < s) for s in steps]
    return float(np.median(steps[np.isclose(right, max(right))]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, most_bytes: int = TRAINING_BYTES) -> TextNet:
    """Learn ``labels.toxic`` from at most ``per_class`` documents of each class.

    Fewer are drawn where their texts reach ``most_bytes`` first, which bounds
    what reaches the driver.  A fifth of them sets the threshold of each
    language with at least ten texts of either class; others use 0.5.
    Without both classes, as in an empty table, every score stays below 0.5.
    """
    rows = training_documents(docs, labels, "toxic", per_class, most_bytes).orderBy("doc_id").toPandas()
    y = rows["label"].to_numpy(np.int64)
    if len(set(y)) < 2:
        return TextNet(np.zeros((BUCKETS, SIZE)), np.zeros((SIZE, _COLUMNS)), np.zeros(FILTERS * len(WIDTHS)), -1.0)
    tried = np.arange(len(y)) % 5 == 0
    learned = rows["text"][~tried].tolist()
    net = fit_net(learned, y[~tried])
    texts, langs = rows["text"][tried].tolist(), rows["lang"][tried].to_numpy()
    middle = _threshold(_Reader(net).score(texts), y[tried])
    net.bias -= math.log(middle / (1 - middle))  # so that 0.5 parts the classes best over all languages
    scores = _Reader(net).score(texts)
    for lang in set(langs) - {None}:
        own = langs == lang
        if min(np.bincount(y[tried][own], minlength=2)) >= 10:
            net.thresholds[lang] = _threshold(scores[own], y[tried][own])
    return net


def _judge(batch: pa.RecordBatch, reader: _Reader) -> tuple[np.ndarray, np.ndarray]:
    """The scores of a batch, and which reach the threshold of their language."""
    scores = reader.score([t.as_py() or "" for t in batch["text"]])
    return scores, scores >= np.array([reader.net.thresholds.get(lang, 0.5) for lang in batch["lang"].to_pylist()])


def score_toxicity(docs: DataFrame, net: TextNet) -> DataFrame:
    """doc_id, ``score`` (0 to 1, higher is more toxic) and ``toxic`` of every whole text.

    The score depends on the text alone.  ``toxic`` compares it with the
    threshold of the document's language, 0.5 where that is unknown.  A null
    text is scored as an empty one; repeated rows are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches):
        reader = _Reader(shared.value)
        for batch in batches:
            scores, toxic = _judge(batch, reader)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array(toxic)], ["doc_id", "score", "toxic"])

    columns = docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"))
    return columns.mapInArrow(score, "doc_id long, score double, toxic boolean")


def drop_toxic(docs: DataFrame, net: TextNet) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_toxicity`` does not call toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def keep(batches):
        reader = _Reader(shared.value)
        for batch in batches:
            yield batch.filter(pa.array(~_judge(batch, reader)[1]))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, from a network fitted on the labelled ones."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, base, "labels")))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic"
    )
