"""Packing tokenised documents into training sequences of fixed capacity.

Only lengths decide how documents fit together, so the packing is planned on
the histogram of lengths, which has at most ``capacity`` rows however many
documents there are.  Each bin is filled greedily with the longest pieces
that fit.  Then its smallest piece is exchanged for two unpacked pieces that
fill the widened gap more tightly, for as long as such a pair exists.  A bin
that can be made m times from the remaining lengths is planned once.  Spark
ranks the pieces of each length and looks up the bin and offset of each rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.positions import with_position
from fitloom.session import shared_root
from fitloom.sources.tables import read_table

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Distinct words whose ids a worker remembers, and bytes of text whose new words it learns together.
_WORDS, _TOGETHER = 1_000_000, 1_000_000
_BLANKS = bytes.maketrans(b"\n\t\r", b"   ")
#: Marks that the vocabulary always parts from a word before them.
_MARKS = b".,;:!?*%$#&"


class _Encoder:
    """Token ids as little-endian 32-bit bytes, word by word.

    The vocabulary folds case, drops white space and never joins what that
    separates, so a text's ids are those of its words in turn.  New words are
    encoded together: a word of letters ends with its only word-end token.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {b"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.asarray(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: set[bytes]) -> None:
        stems = {}
        for word in new:
            stem = word.rstrip(_MARKS)
            stems[word] = stem if stem.decode().isalpha() else word
        letters, others = [], []
        for part in {p for word, stem in stems.items() for p in (stem, word[len(stem):])}.difference(self.known):
            (letters if part.decode().isalpha() else others).append(part)
        if letters:
            ids = self._ids(b" ".join(letters).decode())
            cuts = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(cuts) == len(letters):
                raw = ids.tobytes()
                self.known.update((w, raw[4 * a:4 * b]) for w, a, b in zip(letters, [0, *cuts], cuts))
            else:
                others += letters
        self.known.update((w, self._ids(w.decode()).tobytes()) for w in others)
        self.known.update((w, self.known[stem] + self.known[w[len(stem):]]) for w, stem in stems.items() if stem != w)

    def __call__(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text in turn; new words of about ``_TOGETHER`` bytes of text are learned at once."""
        held, size = [], 0
        for text in texts:
            raw = text.encode()
            held.append(raw.translate(_BLANKS).lower().split(b" "))
            size += len(raw)
            if size >= _TOGETHER:
                yield from self._join(held)
                held, size = [], 0
        yield from self._join(held)

    def _join(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        words = set().union(*texts)
        if len(self.known) > _WORDS:
            self.known = {b"": b""}
        if new := words.difference(self.known):
            self._learn(new)
        for text in texts:
            yield b"".join(map(self.known.__getitem__, text))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """One for all tasks of a Python worker, which so learn a word once."""
    return _Encoder(definition)


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut where longer than ``capacity``.

    ``tokenizer`` is the path of a ``tokenizers`` definition that drops white
    space; the driver reads it.  Columns: doc_id, piece (from 0), start (the
    document's ids before the piece), length, and ids_crc32 over the piece's
    ids as unsigned little-endian 32-bit numbers.  A null or empty text has
    the end id alone.  Repeated rows give repeated pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        encode, end = _encoder(definition.value), np.uint32(end_id).astype("<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(t.as_py() or "" for t in batch["text"])):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(own) // 4, zlib.crc32(own)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    ``counts`` maps a length (1 to ``capacity``) to its number of pieces.
    Rows of the result: length, first rank, first bin, offset; rank r of a
    length is in bin ``first bin + r - first rank`` of the row with the
    greatest first rank not above r.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(capacity + 1)
    ranks, slots, bins = np.zeros(capacity + 1, np.int64), [], 0

    def longest_left() -> np.ndarray:
        """The longest unpacked piece of at most each length; 0 if there is none."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    fits = longest_left()
    while fits[capacity]:
        own, gap = [], capacity
        while gap and (longest := int(fits[gap])):
            left[longest] -= 1
            own.append(longest)
            gap -= longest
            if not left[longest]:
                fits = longest_left()
        while gap:
            smallest = own[-1]
            room = gap + smallest
            first = lengths[1:room][left[1:room] > 0]
            second = fits[np.minimum(room - first, first)]
            second = np.where((second == first) & (left[first] < 2), fits[first - 1], second)
            total = np.where(second > 0, first + second, 0)
            if not len(total) or total.max() <= smallest:
                break
            best = int(total.argmax())
            pair = [int(first[best]), int(second[best])]
            own.pop()
            left[smallest] += 1
            for x in pair:
                left[x] -= 1
            fits = longest_left()
            own = sorted(own + pair, reverse=True)
            gap = room - sum(pair)
        uses = {x: own.count(x) for x in own}
        more = min(int(left[x]) // n for x, n in uses.items())
        offset = 0
        for x in own:
            slots.append((x, ranks[x], bins, offset))
            ranks[x] += more + 1
            offset += x
        for x, n in uses.items():
            left[x] -= more * n
        fits = longest_left()
        bins += more + 1
    return np.array(slots, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    Every piece is placed once, sequences have no gaps, and none exceeds
    ``capacity``.  ``pieces`` has the columns of ``tokenised_pieces``; it is
    stored once in the shared folder, so that nothing is tokenised again.
    """
    shared_root(pieces.sparkSession)
    stored = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots = plan_bins(counts, capacity)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    plan = pieces.sparkSession.sparkContext.broadcast(slots)
    ranked = with_position(stored, ["doc_id", "piece"], "rank", within=["length"])

    def place(batches):
        starts = (plan.value[:, 0] << 48) + plan.value[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            at = np.searchsorted(starts, (batch["length"].to_numpy() << 48) + rank, side="right") - 1
            found = plan.value[at]
            columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return ranked.mapInArrow(place, PIECE + ", sequence_id long, offset long")


def word_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return pack(tokenised_pieces(docs, tokenizer or word_vocabulary()))
