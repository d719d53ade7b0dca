"""Near-duplicate documents by SimHash and a self-join of binary tries.

Fingerprints that differ in at most ``k`` bits agree on one of k+1 bit bands.
For each band the fingerprints are rotated so that the band comes first, and
stored as binary tries.  Spark deals out the sub-tries below each band value.
A task walks down pairs of nodes together, adds up the bits in which they
differ, and gives up a pair as soon as these exceed ``k``.  What it finds is
merged into local components at once, so a group of thousands of copies
leaves one link for each member and not one for each pair.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.components import connected_components
from fitloom.session import shared_root
from fitloom.sources.tables import read_table

SHINGLE_WORDS, MOST_BITS = 4, 4
#: A sub-trie with more fingerprints is split into pairs of deeper nodes.
SPLIT = 100_000
#: Node pairs with at most this many fingerprint pairs are compared outright.
_LEAF = 32
_STEP = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 for a text without words."""
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(parts) - words + 1)
    bounds = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in bounds], "<u8")
    ones = sum(np.unpackbits(hashes[at:at + _STEP].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for at in range(0, n, _STEP))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and SimHash ``fp`` (a signed long) of every whole text; null counts as empty."""

    def scan(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fp long")


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of a[i] and b[i]; every root is its component's smallest member."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (shorter := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = shorter


def join_tries(group: np.ndarray, side: np.ndarray, key: np.ndarray, k: int) -> np.ndarray:
    """Components of the keys within ``k`` bits of each other in each group.

    The arrays are sorted by group, side and key.  A group with one side is
    joined with itself, one with sides 0 and 1 across them.  Returns for
    every row the first row of its component.
    """
    n = len(key)
    parent = np.arange(n)
    if not n:
        return parent
    edge = np.flatnonzero((group[1:] != group[:-1]) | (side[1:] != side[:-1])) + 1
    lo, hi = np.concatenate([[0], edge]), np.concatenate([edge, [n]])
    pair = np.flatnonzero(group[lo[1:]] == group[lo[:-1]])
    alone = np.setdiff1d(np.arange(len(lo)), np.concatenate([pair, pair + 1]))
    left, right = np.concatenate([alone, pair]), np.concatenate([alone, pair + 1])
    nodes = np.stack([lo[left], hi[left], lo[right], hi[right], np.zeros(len(left), np.int64)])
    zeros: dict[int, np.ndarray] = {}

    def split(start, end, depth):
        if depth not in zeros:
            zeros[depth] = np.concatenate([[0], np.cumsum((key >> np.uint64(63 - depth)) & np.uint64(1) == 0)])
        return start + zeros[depth][end] - zeros[depth][start]

    stack = [(0, nodes[:, at:at + _STEP]) for at in range(0, nodes.shape[1], _STEP)]
    while stack:
        depth, (a0, a1, b0, b1, bits) = stack.pop()
        pairs = (a1 - a0) * (b1 - b0)
        small = (pairs <= _LEAF) | (depth == 64)
        _compare(parent, key, a0[small], b0[small], (b1 - b0)[small], pairs[small], k)
        a0, a1, b0, b1, bits = (x[~small] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            continue
        am, bm = split(a0, a1, depth), split(b0, b1, depth)
        other = a0 != b0  # a node paired with itself needs its mixed children once
        below = np.hstack([
            np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits]),
            np.stack([a0, am, bm, b1, bits + 1]), np.stack([am, a1, b0, bm, bits + 1])[:, other],
        ])
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= k)]
        stack += [(depth + 1, below[:, at:at + _STEP]) for at in range(0, below.shape[1], _STEP)]
    return parent


def _compare(parent, key, a0, b0, width, pairs, k) -> None:
    """Compare every key of one node with every key of the other, a bounded number at a time."""
    ends = np.cumsum(pairs)
    total = int(ends[-1]) if len(ends) else 0
    for at in range(0, total, 16 * _STEP):
        place = np.arange(at, min(total, at + 16 * _STEP))
        own = np.searchsorted(ends, place, side="right")
        within = place - (ends - pairs)[own]
        a, b = a0[own] + within // width[own], b0[own] + within % width[own]
        near = (np.bitwise_count(key[a] ^ key[b]) <= k) & (a != b)
        _merge(parent, a[near], b[near])


def near_links(distinct: DataFrame, k: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``k`` bits.

    ``distinct`` has a fingerprint ``fp`` and its document ``first`` in each
    row.  Following the links reaches the same documents as all pairs would.
    """
    edges = [round(64 * i / (k + 1)) for i in range(k + 2)]
    rotated = [
        F.struct(F.lit(i).alias("band"), (F.shiftleft("fp", at) if at == 0 else F.shiftleft("fp", at).bitwiseOR(
            F.shiftrightunsigned("fp", 64 - at))).alias("key"), F.lit(end - at).alias("wide"))
        for i, (at, end) in enumerate(zip(edges, edges[1:]))
    ]
    rows = distinct.select("first", F.inline(F.array(*rotated))).withColumn("value", F.expr("shiftrightunsigned(key, 64 - wide)"))
    # Deeper levels of a large sub-trie are paired by Spark: a fingerprint goes to every pair of nodes in reach.
    large = rows.groupBy("band", "value").count().where(F.col("count") > SPLIT).select(
        "band", "value", F.least(F.lit(12), F.ceil(F.log2(F.col("count") / SPLIT)) + 1).cast("int").alias("deeper"))
    placed = rows.join(large, ["band", "value"], "left").withColumn("deeper", F.coalesce("deeper", F.lit(0)))
    node = F.expr("cast(shiftrightunsigned(shiftleft(key, wide), 64 - deeper) as int)")
    flips = F.expr(f"filter(sequence(0, shiftleft(1, deeper) - 1), x -> bit_count(x) <= {k})")
    spread = placed.withColumns({"node": F.when(F.col("deeper") == 0, 0).otherwise(node), "flip": F.explode(flips)})
    other = F.col("node").bitwiseXOR(F.col("flip"))
    spread = spread.select(
        "first", "key", F.xxhash64("band", "value", F.least("node", other), "flip").alias("pair"), (F.col("node") > other).cast("int").alias("side"))

    def join(batches):
        columns = [[], [], [], []]
        for batch in batches:
            for held, name in zip(columns, ("pair", "side", "key", "first")):
                held.append(batch[name].to_numpy())
        if columns[0]:
            pair, side, key, first = map(np.concatenate, columns)
            key = key.view(np.uint64)
            order = np.lexsort((key, side, pair))
            pair, side, key, first = pair[order], side[order], key[order], first[order]
            root = join_tries(pair, side, key, k)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_pydict({"a": first[moved], "b": first[root[moved]]})

    return spread.repartition("pair").mapInArrow(join, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """doc_id, ``fp`` and ``component_id`` of every document.

    Documents are linked where their fingerprints differ in at most ``bits``
    bits; a component's id is its smallest doc_id.  Texts without words share
    the fingerprint 0.  Repeated rows are each returned.
    """
    shared_root(docs.sparkSession)
    hashed = fingerprints(docs, words).checkpoint()
    distinct = hashed.groupBy("fp").agg(F.min("doc_id").alias("first"))
    joined = connected_components(near_links(distinct, bits))
    groups = distinct.join(joined, distinct["first"] == joined["id"], "left").select(
        "fp", F.coalesce("component", "first").alias("component_id"))
    return hashed.join(groups, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
