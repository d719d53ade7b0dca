"""Cutting passages that already stand in an earlier document.

A byte goes if it lies in a ``WIDTH``-byte window that also starts in a
document with a smaller id.  Repeated windows are found by ordering suffixes
through their first ``WIDTH`` bytes only, most significant digit first, and
by leaving every suffix behind as soon as no other document shares its digits:

1. The first digit is a hash of the window's least 24-byte piece.  Nearby
   windows have the same one, so a text has few, and equal windows always
   agree on it.  Digits of one document alone end here.
2. The remaining windows are sent, as runs of text, to the task of their
   digit.  Runs that are equal as a whole are settled at once; the windows of
   the others are sorted by eight bytes a pass.  Equal groups are exactly the
   repeated windows.

Documents are dealt into buckets of bounded size, and each bucket sends equal
runs once, however many of its documents hold them.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.sources.tables import read_table

WIDTH = 50
_PIECE = 24
#: Bytes of text in a bucket, on average, and positions hashed at a time.
BUCKET_BYTES, _STEP = 4_000_000, 1 << 15
_MIX = np.uint64(0x9E3779B97F4A7C15)
_DIGITS = "part int, bucket int, digits binary"
_RUNS = "part int, bucket int, digits binary, docs binary, sizes binary, counts binary, starts binary, text binary"
_SPANS = "bucket int, starts binary, sizes binary"
_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def _first_digits(data: np.ndarray) -> np.ndarray:
    """The first digit (48 bits) of the window at each position of ``data``."""
    out = np.zeros(max(0, len(data) - WIDTH + 1), np.int64)
    for at in range(0, len(out), _STEP):
        hashes, size = data[at:at + _STEP + WIDTH - 1].astype(np.uint64) + np.uint64(1), 1
        eights = None
        while size < 16:
            hashes = hashes[:-size] * np.uint64(pow(int(_MIX), size, 2**64)) + hashes[size:]
            size *= 2
            eights = hashes if size == 8 else eights
        hashes = hashes[:-8] * np.uint64(pow(int(_MIX), 8, 2**64)) + eights[16:]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIX
        hashes ^= hashes >> np.uint64(29)
        span, size = WIDTH - _PIECE + 1, 1
        while 2 * size <= span:
            hashes = np.minimum(hashes[:-size], hashes[size:])
            size *= 2
        hashes = np.minimum(hashes[:len(hashes) - span + size], hashes[span - size:])
        out[at:at + len(hashes)] = ((hashes * _MIX) >> np.uint64(16)).astype(np.int64)
    return out


class _Bucket:
    """A bucket's documents in a fixed order, as one array of bytes."""

    def __init__(self, table: pa.Table):
        table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = table["doc_id"].to_numpy()
        texts = [(t.as_py() or "").encode("utf-8", "replace") for t in table["text"]]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.begins = np.cumsum(self.sizes) - self.sizes

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows with the same first digit: digit, row, first and last start."""
        digits = _first_digits(self.data)
        inside = np.zeros(len(digits) + 1, bool)
        fresh = np.zeros(len(digits) + 1, bool)
        for begin, size in zip(self.begins, self.sizes):
            if size >= WIDTH:
                inside[begin:begin + size - WIDTH + 1] = True
                fresh[begin] = True
        fresh[1:-1] |= digits[1:] != digits[:-1]
        ends = np.flatnonzero(inside[:-1] & (fresh[1:] | ~inside[1:]))
        starts = np.flatnonzero(inside & (fresh | ~np.concatenate([[False], inside[:-1]])))
        return digits[starts], np.searchsorted(self.begins, starts, side="right") - 1, starts, ends


def _pack(values: list[int] | np.ndarray) -> bytes:
    """Whole numbers as compressed differences, which are short for sorted ones."""
    return zstandard.compress(np.diff(np.asarray(values, np.int64), prepend=0).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int64).cumsum()


def _column(table: pa.Table, name: str) -> np.ndarray:
    """The numbers packed in a binary column, row after row."""
    return np.concatenate([np.zeros(0, np.int64), *map(_unpack, table[name].to_pylist())])


def _packed(groups: np.ndarray, values: np.ndarray) -> tuple[list[int], list[bytes]]:
    """``values`` sorted and packed for each group."""
    order = np.lexsort((values, groups))
    groups, values = groups[order], values[order]
    keys, at = np.unique(groups, return_index=True)
    return keys.tolist(), [_pack(part) for part in np.split(values, at[1:])] if len(keys) else []


def _table(ddl: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [c.split() for c in ddl.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns)})


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same places as disjoint spans in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.concatenate([[True], starts[1:] > ends[:-1]])[:len(starts)]
    first = np.flatnonzero(fresh)
    return starts[first], ends[np.append(first[1:], len(starts)) - 1] if len(first) else ends


def _sort_windows(runs: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each run, which of its windows another run of a smaller document has."""
    counts = np.array([len(r) - WIDTH + 1 for r in runs])
    data = np.frombuffer(b"".join(runs) + bytes(8), np.uint8)
    begins = np.cumsum([0, *(len(r) for r in runs)])[:-1]
    found = np.zeros(int(counts.sum()), bool)
    own = np.repeat(np.arange(len(runs)), counts)
    start = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[own]
    window, group, doc = np.arange(len(found)), np.zeros(len(found), np.int64), docs[own]
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    for at in [*range(0, WIDTH - 7, 8), WIDTH - 8]:
        digit = np.ascontiguousarray(words[start[window] + at]).view("<u8").ravel()
        order = np.lexsort((digit, group))
        window, group, digit = window[order], group[order], digit[order]
        edge = np.concatenate([[True], (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])])[:len(window)]
        group = np.cumsum(edge) - 1
        first = np.flatnonzero(edge)
        if not len(first):
            break
        least, most = (f.reduceat(doc[window], first) for f in (np.minimum, np.maximum))
        shared = (least < most)[group]
        window, group = window[shared], group[shared]
    if len(window):
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        least = np.repeat(np.minimum.reduceat(doc[window], first), np.diff([*first, len(window)]))
        found[window[least < doc[window]]] = True
    return np.split(found, np.cumsum(counts)[:-1])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document without the bytes of repeated windows.

    Columns: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept (the remaining bytes) and kept_sha256.  Windows are judged on the
    texts as given and never cross documents.  A null text is empty, texts
    under ``WIDTH`` bytes stay whole, and rows that repeat a doc_id do not
    count as earlier than each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))
    parts = max(1, buckets // 4)
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"), F.col("doc_id").cast("long"), "text")

    def digits_of(table: pa.Table) -> pa.Table:
        digits = np.unique(_Bucket(table).runs()[0])
        bucket = table["bucket"][0].as_py()
        return _table(_DIGITS, [(part, bucket, packed) for part, packed in zip(*_packed(digits % parts, digits))])

    def shared_digits(table: pa.Table) -> pa.Table:
        held = [_unpack(x) for x in table["digits"].to_pylist()]
        digits, bucket = np.concatenate(held), np.repeat(table["bucket"].to_numpy(), [len(x) for x in held])
        order = np.argsort(digits, kind="stable")
        digits, bucket = digits[order], bucket[order]
        same = digits[1:] == digits[:-1]
        shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        return _table(_DIGITS, [(0, *row) for row in zip(*_packed(bucket[shared], digits[shared]))])

    def open_runs(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return _table(_RUNS, [])
        bucket, held = left["bucket"][0].as_py(), _Bucket(left)
        digit, row, start, end = held.runs()
        abroad = np.isin(digit, _column(right, "digits"))
        order = np.lexsort((row, digit))
        edge = np.flatnonzero(np.concatenate([[True], np.diff(digit[order]) != 0])[:len(digit)])
        last = np.append(edge[1:], len(digit)) - 1 if len(edge) else edge
        near = np.zeros(len(digit), bool)
        near[order] = np.repeat(row[order][last] > row[order][edge], last - edge + 1)
        raw, kept = held.data.tobytes(), np.flatnonzero(abroad | near)
        groups: dict[bytes, list[tuple[int, int]]] = {}  # equal runs: document and start of each
        key: dict[bytes, int] = {}
        for doc, n, a, b in zip(held.ids[row[kept]].tolist(), digit[kept].tolist(), start[kept].tolist(), end[kept].tolist()):
            run = raw[a:b + WIDTH]
            groups.setdefault(run, []).append((doc, a))
            key[run] = n
        variants = Counter(key.values())
        away = set(digit[abroad].tolist())
        asked: dict[int, list] = {}
        settled = []
        for run in sorted(groups, key=key.__getitem__):
            own, n = groups[run], key[run]
            first = own[0][0]  # a bucket's documents are in order
            settled += [(a, a + len(run)) for doc, a in own if doc > first]
            if n in away or variants[n] > 1:
                asked.setdefault(n % parts, []).append((n, first, run, [a for doc, a in own if doc == first]))
        rows = []
        for part, runs in asked.items():
            digits, docs_of, texts_of, places = zip(*runs)
            rows.append((part, bucket, _pack(digits), _pack(docs_of), _pack([len(t) for t in texts_of]), _pack([len(p) for p in places]),
                         _pack([a for p in places for a in p]), zstandard.compress(b"".join(texts_of), 1)))
        if settled:
            starts, ends = _joined(*np.array(settled).T)
            rows.append((bucket % parts, bucket, None, None, _pack(ends - starts), None, _pack(starts), None))
        return _table(_RUNS, rows)

    def repeated_spans(table: pa.Table) -> pa.Table:
        spans: dict[int, list[tuple[int, int]]] = {}
        runs: dict[bytes, list[tuple[int, int, list[int]]]] = {}  # document, bucket and starts of each equal run
        key: dict[bytes, int] = {}
        for r in table.to_pylist():
            sizes, starts = _unpack(r["sizes"]).tolist(), _unpack(r["starts"]).tolist()
            if r["text"] is None:
                spans.setdefault(r["bucket"], []).extend((a, a + n) for a, n in zip(starts, sizes))
                continue
            text, at, place = zstandard.decompress(r["text"]), 0, 0
            for n, doc, size, count in zip(*(_unpack(r[c]).tolist() for c in ("digits", "docs", "sizes", "counts"))):
                run = text[at:at + size]
                runs.setdefault(run, []).append((doc, r["bucket"], starts[place:place + count]))
                key[run] = n
                at, place = at + size, place + count
        variants = Counter(key.values())
        unlike = [run for run in runs if variants[key[run]] > 1]
        for run, own in runs.items():
            first = min(own)[0]
            for doc, bucket, starts in own:
                if doc > first:
                    spans.setdefault(bucket, []).extend((a, a + len(run)) for a in starts)
        if unlike:
            firsts = np.array([min(runs[run])[0] for run in unlike])
            for run, first, found in zip(unlike, firsts.tolist(), _sort_windows(unlike, firsts)):
                if found.any():
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.view(np.int8), [0]]))).reshape(-1, 2).tolist()
                    for doc, bucket, starts in runs[run]:
                        if doc == first:
                            spans.setdefault(bucket, []).extend((at + a, at + b - 1 + WIDTH) for at in starts for a, b in edges)
        joined = {bucket: _joined(*np.array(own).T) for bucket, own in spans.items()}
        return _table(_SPANS, [(bucket, _pack(starts), _pack(ends - starts)) for bucket, (starts, ends) in joined.items()])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows:
            held = _Bucket(left)
            starts = _column(right, "starts")
            cover = np.bincount(starts, minlength=len(held.data) + 1)
            cover = cover - np.bincount(starts + _column(right, "sizes"), minlength=len(held.data) + 1)
            removed = np.cumsum(cover)[:-1] > 0
            for doc_id, begin, size in zip(held.ids.tolist(), held.begins.tolist(), held.sizes.tolist()):
                own = removed[begin:begin + size]
                kept = held.data[begin:begin + size][~own].tobytes()
                spans = int((own[1:] & ~own[:-1]).sum()) + int(own[:1].sum())
                out.append((doc_id, size, size - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
        return _table(_KEPT, out)

    by_bucket = texts.groupBy("bucket")
    digits = by_bucket.applyInArrow(digits_of, _DIGITS)
    shared = digits.groupBy("part").applyInArrow(shared_digits, _DIGITS)
    runs = by_bucket.cogroup(shared.groupBy("bucket")).applyInArrow(open_runs, _RUNS)
    spans = runs.groupBy("part").applyInArrow(repeated_spans, _SPANS)
    return by_bucket.cogroup(spans.groupBy("bucket")).applyInArrow(cut, _KEPT)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of the rest."""
    return cut_repeats(read_table(spark, base, "documents", ["doc_id", "text"])).drop("kept")
