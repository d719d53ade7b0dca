"""Ranked lexical search of whole corpora for a set of query texts.

Every document is scored against every query with integer BM25-like term
weights.  A task holds a block of documents and, for one query at a time,
gives each document the bit mask of the query's terms that it contains.
Documents with the same mask form a group, whose score is bounded by the best
that the block offers for each of its terms.  Groups are scored in the order
of these bounds until none that is left can reach the best documents found.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitloom.session import shared_root
from fitloom.sources.tables import read_table

TOP = 20
#: Bytes of query text that one pass over the documents serves; its terms are sent to every task.
QUERY_BYTES = 16_000_000
#: Documents that are searched together, and the share of all documents (one in so many) that sets the first floors.
BLOCK, FIRST = 20_000, 64
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_COUNTED = "doc_id long, n long, terms array<int>, times array<int>"
_FOUND = "query int, doc_id long, score long"


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and other characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(_LETTERS).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, number of words ``n``, and how often each term of ``vocabulary`` occurs."""

    def count(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = words(text or b"")
                times = Counter(map(vocabulary.get, found))
                times.pop(None, None)
                rows.append((doc_id, len(found), list(times), list(times.values())))
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)],
                                             ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).where("doc_id is not null").mapInArrow(count, _COUNTED)


class _Block:
    """Documents with the gain of each term they hold, by document and by term."""

    def __init__(self, table: pa.Table, size: int, documents: int, length: int):
        self.ids = table["doc_id"].to_numpy()
        terms, times = (table[c].combine_chunks() for c in ("terms", "times"))
        self.counts = np.diff(terms.offsets.to_numpy())
        self.starts = np.cumsum(self.counts) - self.counts
        self.terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        spread = 75 + 25 * table["n"].to_numpy() * documents // max(length, 1)
        owner = np.repeat(np.arange(len(self.ids)), self.counts)
        self.gain = 1_000_000_000 * times // (1000 * times + 12 * spread[owner])
        order = np.argsort(self.terms, kind="stable")
        self.holders, gains = owner[order], self.gain[order]
        self.edges = np.searchsorted(self.terms[order], np.arange(size + 1))
        held = np.flatnonzero(np.diff(self.edges))
        self.most = np.zeros(size, np.int64)
        if len(held):
            self.most[held] = np.maximum.reduceat(gains, self.edges[held])
        self.weights = np.zeros(size, np.int64)

    def groups(self, terms: np.ndarray, weights: np.ndarray):
        """Documents by falling bound, and that bound, which all documents with one mask share."""
        masks = np.zeros((max(1, -(-len(terms) // 64)), len(self.ids)), np.uint64)
        for j, t in enumerate(terms.tolist()):
            masks[j // 64, self.holders[self.edges[t]:self.edges[t + 1]]] |= np.uint64(1 << j % 64)
        matched = np.flatnonzero(masks.any(axis=0))
        group = np.zeros(len(matched), np.int64)
        for mask in masks:
            distinct, own = np.unique(mask[matched], return_inverse=True)
            _, first, group = np.unique(group * len(distinct) + own, return_index=True, return_inverse=True)
        if not len(matched):
            return matched, group
        shown = masks[:, matched[first]]
        bound = np.zeros(len(first), np.int64)
        for j, most in enumerate((weights * self.most[terms]).tolist()):
            bound += (shown[j // 64] >> np.uint64(j % 64) & np.uint64(1)).astype(np.int64) * most
        bound = bound[group]
        order = np.argsort(-bound, kind="stable")
        return matched[order], bound[order]

    def scores(self, chosen: np.ndarray) -> np.ndarray:
        counts = self.counts[chosen]
        ends = np.cumsum(counts)
        place = np.arange(ends[-1]) + np.repeat(self.starts[chosen] - ends + counts, counts)
        return np.add.reduceat(self.weights[self.terms[place]] * self.gain[place], ends - counts)

    def best(self, terms, weights, best: list[tuple[int, int]], floor: tuple[int, int], top: int) -> list[tuple[int, int]]:
        """``best``, pairs of negative score and doc_id, joined by this block's documents that are as good as ``floor``."""
        docs, bound = self.groups(terms, weights)
        self.weights[terms] = weights
        at, step = 0, 4 * top
        while at < len(docs) and bound[at] >= max(1, -floor[0]):
            chosen = docs[at:at + step]
            score = self.scores(chosen)
            good = score >= max(1, -floor[0])
            found = zip((-score[good]).tolist(), self.ids[chosen[good]].tolist())
            best = sorted([*best, *(pair for pair in found if pair <= floor)])[:top]
            floor = min(floor, best[-1]) if len(best) == top else floor
            at, step = at + step, 2 * step
        self.weights[terms] = 0
        return best


def _search(counted: DataFrame, queries, floors: dict[int, tuple[int, int]], size: int, documents: int, length: int, top: int) -> DataFrame:
    """The best documents of every task for each query: rows of query, doc_id and score."""

    def search(batches):
        best: dict[int, list[tuple[int, int]]] = {}

        def take(held):
            block = _Block(pa.Table.from_batches(held), size, documents, length)
            for query, (terms, weights) in enumerate(queries):
                own = best.get(query, [])
                floor = floors.get(query, (0, 0))
                floor = min(floor, own[-1]) if len(own) == top else floor
                best[query] = block.best(terms, weights, own, floor, top)

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK:
                take(held)
                held, rows = [], 0
        if rows:
            take(held)
        found = [(query, doc_id, -score) for query, own in best.items() for score, doc_id in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 3, (pa.int32(), pa.int64(), pa.int64()))],
                                         ["query", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return counted.mapInArrow(search, _FOUND).withColumn("rank", rank).where(F.col("rank") <= top)


def _ranked(docs: DataFrame, items: list, top: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    asked = [Counter(vocabulary.setdefault(w, len(vocabulary)) for w in words((r.text or "").encode())) for r in items]
    counted = term_counts(docs, vocabulary).checkpoint()
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.items()}
    queries = []
    for own in asked:
        terms = np.array([t for t in own if weight.get(t)], np.int64)
        queries.append((terms, np.array([own[t] * weight[t] for t in terms.tolist()], np.int64)))
    about = (queries, len(vocabulary), documents, length, top)

    def search(rows, floors):
        return _search(rows, about[0], floors, *about[1:])

    # A share of the documents gives each query a floor, so that tasks return few documents that others beat.
    first = search(counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0), {}).where(F.col("rank") == top)
    floors = {r.query: (-r.score, r.doc_id) for r in first.collect()}
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], "query int, item_id long")
    return search(counted, floors).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for the text of each item: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored.  A term weighs 1000 times the logarithm of its rarity, and a
    document gains less from each repetition and from being long.  Equal
    scores are ranked by doc_id.  Documents that share no weighty term with an
    item are not returned, so an item without words, or an empty table, has no
    rows.  A null text is empty; documents without an id take no part.
    Repeated documents are ranked each; repeated items count once, and items
    that share an id but not their text are ranked apart.
    """
    shared_root(docs.sparkSession)
    items = items.select(F.col("item_id").cast("long"), F.col("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // QUERY_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = None
    for k in range(passes):
        own = _ranked(docs, items.where(part == k).collect(), top)
        found = own if found is None else found.union(own)
    return found


def documents_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return rank_documents(read_table(spark, base, "documents", ["doc_id", "text"]), read_table(spark, base, "benchmark", ["item_id", "text"]))
