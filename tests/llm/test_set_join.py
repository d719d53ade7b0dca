"""Groups of similar documents against comparing all pairs."""

import random
import re

import pytest

from fitloom.llm import set_join
from fitloom.llm.set_join import document_set_join, similar_documents
from tests.conftest import data_dir


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plain(docs):
    """(doc_id, size of its set, smallest id reachable) by all pairs of sets that share a shingle."""
    sets, holders = {}, {}
    for doc_id, text in docs:
        sets.setdefault(shingles(text), set()).add(doc_id)
    root = {s: s for s in sets}

    def find(s):
        while root[s] != s:
            s = root[s]
        return s

    for own in sets:
        for other in {o for x in own for o in holders.get(x, ())}:
            if find(own) != find(other) and 100 * len(own & other) >= 90 * len(own | other):
                root[find(own)] = find(other)
        for x in own:
            holders.setdefault(x, []).append(own)
    least = {}
    for s, ids in sets.items():
        least[find(s)] = min(least.get(find(s), min(ids)), min(ids))
    return sorted((d, len(s := shingles(t)), least[find(s)] if s else d) for d, t in docs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_documents(spark, folder):
    base = data_dir(folder)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in document_set_join(spark, base).collect())
    assert got == plain(docs)
    assert len({c for *_, c in got}) < len({d for d, _ in docs})


@pytest.mark.parametrize("split", [4000, 12])
def test_groups_of_copies(spark, monkeypatch, split):
    monkeypatch.setattr(set_join, "SPLIT", split)
    if split < 100:
        for name, value in {"CENTRAL": 2, "SENT": 3000, "SAMPLE": 50, "TASK_BYTES": 20_000}.items():
            monkeypatch.setattr(set_join, name, value)
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(5000)}"
    # Made-up texts: null, no words, short ones, and groups whose copies differ from their first text or from each other.
    texts = [None, " \n", "a", "A", "a b", "a\tB", "one two three", "One two\x0bthree", "é\xa0b c d", "x " * 30_000]
    line = " ".join(word() for _ in range(30))
    for size, copies in ((150, 60), (80, 40), (400, 10), (12, 30)):
        first = [word() for _ in range(size)]
        texts.append(" ".join(first))
        for k in range(copies):
            own = (texts[-1].split() if k % 3 == 0 else first)[:size]  # every third continues a chain
            for _ in range(rng.randint(0, max(1, size // 40))):
                own = [*own]
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += [f"{line} {word()} {word()}" for _ in range(40)] + [" ".join(word() for _ in range(60)) for _ in range(60)]
    rng.shuffle(texts)
    docs = [(i, t) for i, t in enumerate(texts)]
    docs += docs[5:8]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, component_id int, set string").repartition(5)
    assert sorted(tuple(r) for r in similar_documents(frame).collect()) == plain(docs)
    assert similar_documents(frame.limit(0)).count() == 0


def test_joined_groups_need_no_second_search(spark, monkeypatch):
    searched = []
    search = set_join.connected_components
    monkeypatch.setattr(set_join, "connected_components", lambda links: searched.append(1) or search(links))
    # Made-up texts: two pairs of near copies, and one without a partner.
    texts = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 60), ("a", 61), ("b", 50), ("b", 51), ("c", 40))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.component_id for r in similar_documents(frame).collect()) == [0, 0, 2, 2, 4]
    assert len(searched) == 1
