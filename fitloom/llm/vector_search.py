"""Exact top-k inner-product search over quantised embeddings.

Every vector is summarised at several resolutions by the mean and the
standard deviation of its segments.  For two vectors the segment statistics
bound their Euclidean distance from below,

    |q - x|^2  >=  sum over segments of  L * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2),

and a lower bound on the distance is an upper bound on the inner product,
since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``.  Coarse segments are compared
first; pairs that can no longer reach the k-th best known score are dropped,
finer segments follow, and exact scores are computed for the survivors only.

Queries and candidates meet in blocks of bounded size, so a task holds one
block of each however large the table is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.sources.tables import read_table

#: Rows of one candidate block and of one query block.
CANDIDATES, QUERIES = 4096, 1024
#: Segments of the coarse and the finer levels.
LEVELS = (4, 16)
#: Pairs whose vectors are gathered at a time.
_PAIRS = 1 << 16


def _block(table: pa.Table, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per vector length, the ids and quantised vectors; of rows that repeat
    an id, the one with the smallest vector."""
    ids = table["id"].to_numpy()
    by_length: dict[int, list[int]] = {}
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    out = {}
    seen: dict[int, tuple] = {}
    if len(np.unique(ids)) < len(ids):
        for i, key in enumerate(ids):
            row = (tuple(flat[starts[i]:starts[i + 1]]), i)
            seen[key] = min(seen.get(key, row), row)
    keep = sorted(i for _, i in seen.values()) if seen else range(len(ids))
    for i in keep:
        by_length.setdefault(int(lengths[i]), []).append(i)
    for length, rows in by_length.items():
        at = starts[rows][:, None] + np.arange(length)[None, :]
        out[length] = (ids[rows], np.floor(scale * flat[at]))
    return out


def _summary(x: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, each weighted by the root of the segment's
    length: distances between summaries are the lower bounds.  Vectors of
    length 0 have zeros."""
    if not x.shape[1]:
        return np.zeros((len(x), 2))
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    return np.hstack([np.stack([math.sqrt(p.shape[1]) * f(p, axis=1) for p in parts], axis=1) for f in (np.mean, np.std)])


def _dots(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    if not len(i):
        return np.zeros(0)
    return np.concatenate([np.einsum("ij,ij->i", a[i[s:s + _PAIRS]], b[j[s:s + _PAIRS]]) for s in range(0, len(i), _PAIRS)])


def _search(q_ids: np.ndarray, q: np.ndarray, x_ids: np.ndarray, x: np.ndarray, k: int) -> tuple:
    """The k best candidates of each query in one pair of blocks."""
    norms = np.linalg.norm(q, axis=1).max(initial=0) * np.linalg.norm(x, axis=1).max(initial=0)
    if norms >= 2**52:  # beyond exact doubles: whole numbers of any size, kept within 64 bits
        whole = np.array([[int(v) for v in row] for row in x], dtype=object).reshape(x.shape)
        scores = np.array([[int(v) for v in row] for row in q], dtype=object).reshape(q.shape) @ whole.T
        scores = np.clip(scores, -2**63, 2**63 - 1).astype(np.int64)
        i, j = np.nonzero(q_ids[:, None] != x_ids[None, :])
        score = scores[i, j]
    else:
        slack = 1e-9 * norms + 1e-6
        own = q_ids[:, None] == x_ids[None, :]
        bound = _summary(q, LEVELS[0]) @ _summary(x, LEVELS[0]).T
        bound[own] = -np.inf
        need = np.full(len(q), -np.inf)
        if x.shape[0] > k + 1:
            likely = np.argpartition(-bound, k - 1, axis=1)[:, :k]
            known = _dots(q, x, np.repeat(np.arange(len(q)), k), likely.ravel())
            need = known.reshape(len(q), k).min(axis=1)
        i, j = np.nonzero((bound >= need[:, None] - slack) & ~own)
        for segments in LEVELS[1:]:
            near = _dots(_summary(q, segments), _summary(x, segments), i, j) >= need[i] - slack
            i, j = i[near], j[near]
        score = np.rint(_dots(q, x, i, j)).astype(np.int64)
    order = np.lexsort((x_ids[j], ~score, i))  # ~score falls as score rises, without overflow
    i, j, score = i[order], j[order], score[order]
    first = np.searchsorted(i, i, side="left")
    best = np.arange(len(i)) - first < k
    return q_ids[i[best]], x_ids[j[best]], score[best]


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """For each query row, the ``k`` rows with the highest inner product.

    Components become ``floor(scale * x)`` and scores are exact integers,
    held within 64 bits.  Columns: query_id, rank (from 1), vec_id, score;
    ties go to the smaller id.  A row never matches its own id.  Vectors
    that are null or hold a null or non-finite component take no part, and
    vectors are compared with vectors of their own length only.  Of rows
    that repeat an id, the one with the smallest vector counts.  An empty
    table gives an empty result.
    """
    component = F.col(vector)
    usable = F.col(key).isNotNull() & component.isNotNull() & F.forall(
        component, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))
    )
    rows = vectors.where(usable).select(
        F.col(key).cast("long").alias("id"), component.cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    slots, groups = max(1, math.ceil(total / CANDIDATES)), max(1, math.ceil(asking / QUERIES))
    spread = F.xxhash64("id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "vector", F.pmod(spread, F.lit(slots)).cast("int").alias("slot"), every(groups).alias("group"))
    queries = rows.where("asks").select(
        "id", "vector", every(slots).alias("slot"), F.pmod(spread, F.lit(groups)).cast("int").alias("group")
    )

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if left.num_rows and right.num_rows:
            xs = _block(right, scale)
            found += [_search(*q, *xs[n], k) for n, q in _block(left, scale).items() if n in xs]
        return pa.table({name: np.concatenate(c) for name, c in zip(("query_id", "vec_id", "score"), zip(*found))})

    near = (
        queries.groupBy("slot", "group").cogroup(candidates.groupBy("slot", "group"))
        .applyInArrow(meet, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, for judging clusters by eye."""
    return top_inner_products(read_table(spark, base, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)
