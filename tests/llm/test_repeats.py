"""Removed bytes against the definition, window by window."""

import hashlib
import random

import pytest

from fitloom.llm import repeats
from fitloom.llm.repeats import cut_repeats, documents_without_repeats
from tests.conftest import data_dir


def plain(docs):
    first, out = {}, []
    raw = [(i, (t or "").encode()) for i, t in docs]
    for i, b in raw:
        for at in range(len(b) - 49):
            w = b[at:at + 50]
            first[w] = min(first.get(w, i), i)
    for i, b in raw:
        gone = bytearray(len(b))
        for at in range(len(b) - 49):
            if first[b[at:at + 50]] < i:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((i, len(b), len(b) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def result(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect())


@pytest.mark.parametrize("size", [300, 20_000])
def test_planted_passages(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", size)
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [text(n) for n in (40, 49, 50, 51, 70, 120, 300)]
    docs = [(i, text(rng.randint(0, 60)) + rng.choice(passages)[rng.randint(0, 20):] + text(rng.randint(0, 30)) + rng.choice(passages))
            for i in range(60)]
    docs += [(100 + i, "ab" * rng.randint(20, 80)) for i in range(8)] + [(200, docs[3][1]), (201, docs[3][1]), (201, docs[3][1])]
    docs += [(300, None), (301, ""), (302, "x" * 49), (303, "x" * 50), (304, "x" * 500), (305, "x" * 51 + "y")]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, bucket int")
    assert result(cut_repeats(df)) == plain(docs)
    assert result(cut_repeats(df.limit(0))) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_documents(spark, folder):
    base = data_dir(folder)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    assert result(documents_without_repeats(spark, base)) == plain(docs)
