"""Pieces match whole-text encoding, and sequences are full, gapless and complete."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fitloom.llm.packing import pack, packed_documents, plan_bins, tokenised_pieces, word_vocabulary
from tests.conftest import data_dir


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(word_vocabulary())
    out = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for k, at in enumerate(range(0, len(ids), capacity)):
            own = ids[at:at + capacity]
            out.append((doc_id, k, at, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
    return sorted(out)


def check_sequences(rows, capacity):
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for own in bins.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(bins)


def test_pieces_of_odd_texts(spark):
    # Made-up texts with unusual white space, marks and special words.
    texts = [None, "", " ", "Don't  STOP\x1c\x85it's a b\x0bc\x0cd", "e ́x ﬁ ΑΣ Σ", "<|endoftext|> a<|startoftext|>b",
             "word " * 500, "x" * 3000, "🙂👍🏽 naïve\r\n\tİstanbul", "a\x00b"]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int")
    pieces = tokenised_pieces(docs, word_vocabulary(), capacity=100)
    assert sorted(tuple(r) for r in pieces.collect()) == expected_pieces(rows, 100)
    packed = pack(pieces, 100).collect()
    assert sorted(tuple(r)[:5] for r in packed) == expected_pieces(rows, 100)
    check_sequences(packed, 100)
    assert pack(tokenised_pieces(docs.limit(0), word_vocabulary())).count() == 0


def test_smallest_is_exchanged_for_a_tighter_pair():
    slots = plan_bins({60: 1, 30: 1, 22: 1, 18: 1}, 100)
    assert sorted(slots[slots[:, 2] == 0][:, 0]) == [18, 22, 60]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_documents(spark, folder):
    base = data_dir(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    packed = packed_documents(spark, base).collect()
    want = expected_pieces(rows, 4096)
    assert sorted(tuple(r)[:5] for r in packed) == want
    assert check_sequences(packed, 4096) <= math.ceil(sum(r[3] for r in want) / 4096 * 1.01) + 1
