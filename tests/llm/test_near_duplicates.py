"""Fingerprints and groups against a plain SimHash and all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from fitloom.llm import near_duplicates
from fitloom.llm.components import connected_components
from fitloom.llm.near_duplicates import document_near_duplicates, near_duplicate_groups, near_links
from tests.conftest import data_dir


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, bits=4):
    """Smallest id reachable over all pairs of (id, fingerprint)."""
    ids, keys = [i for i, _ in prints], np.array([f for _, f in prints], np.uint64)
    label = {i: i for i in ids}
    near = [[ids[j] for j in np.flatnonzero(np.bitwise_count(keys ^ x) <= bits)] for x in keys]
    changed = True
    while changed:
        changed = False
        for i, own in zip(ids, near):
            low = min(label[j] for j in own)
            if low < label[i]:
                label[i], changed = low, True
    return label


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_documents(spark, folder):
    base = data_dir(folder)
    docs = spark.read.parquet(f"{base}/documents.parquet").collect()
    prints = sorted({(r.doc_id, plain(r.text)) for r in docs})
    want = groups(prints)
    got = document_near_duplicates(spark, base).collect()
    assert len(got) == len(docs)
    assert sorted({(r.doc_id, int(r.fingerprint, 16)) for r in got}) == prints
    assert all(r.component_id == want[r.doc_id] for r in got)


@pytest.mark.parametrize("split", [100_000, 8])
def test_dense_and_chained_fingerprints(spark, monkeypatch, split):
    monkeypatch.setattr(near_duplicates, "SPLIT", split)
    rng = random.Random(5)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    centre, keys = rng.getrandbits(64), {0, 2**64 - 1, 1 << 63}
    keys |= {flip(centre, rng.randint(0, 6)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(100)}
    link = rng.getrandbits(64)
    for _ in range(30):
        link = flip(link, 4)
        keys.add(link)
    prints = list(enumerate(rng.sample(sorted(keys), len(keys))))
    rows = [(i, x - 2**64 if x >= 2**63 else x) for i, x in prints]
    links = near_links(spark.createDataFrame(rows, "first long, fp long"))
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i, _ in prints} == groups(prints)


def test_odd_texts(spark):
    # Made-up texts; the first two have no words.
    texts = [None, " \n", "a", "A", "one two three", "ONE\ttwo\x0bthree", "é\xa0b c d e", "word " * 200_000]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int, component_id int")
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert [got[i][0] for i in range(len(texts))] == [plain(t) for t in texts]
    assert [got[i][1] for i in range(6)] == [0, 0, 2, 2, 4, 4]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
