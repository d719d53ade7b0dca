"""Repair of chat conversations whose turns do not alternate as training expects.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Turns can be kept, deleted, given another role
or inserted, each at a cost; the cheapest edits are found by dynamic
programming over the state that the repaired conversation has reached.
Costs run backward from the last turn.  Only every sqrt(n)-th vector of state
costs is stored; walking forward, each block between two of them is worked out
again and the tight edit with the smallest letter is taken, so a conversation
of n turns needs sqrt(n) vectors and a byte or two for each turn.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPACE = " \t\n\x0b\f\r"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
# What the repaired conversation ends with: nothing yet, its system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_SPOKEN = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_LETTERS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
# A turn's code: its role in the lowest two bits (0 for any other role), then its first fault.
_BLANK, _DUPLICATE, _CUT = 4, 8, 16

_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_REPAIRED = "conv_id long, step long, edit string, role string, text string"


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in range(3):
        costs = [min(costs[s], INSERT + costs[_SPOKEN[s]]) for s in range(4)]
    return tuple(costs)


_END = _with_inserts([0, inf, inf, 0])


def _edits(code: int, state: int):
    """The letter, cost and next state of everything that can be done with a turn."""
    yield "D", DELETE, state
    if code & (_BLANK | _DUPLICATE):
        return
    extra, role = TRUNCATED * bool(code & _CUT), code & 3
    if role and (state == _START if role == _SYSTEM else role == _SPOKEN[state]):
        yield "K", extra, role
    yield "R", REROLE + extra, _SPOKEN[state]


@lru_cache(maxsize=1 << 16)
def _relative(code: int, after: tuple[float, ...]) -> tuple[float, ...]:
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(code, s)) for s in range(4)])


def _before(code: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """The state costs before a turn, from those after it."""
    least = min(after)
    return tuple(x + least for x in _relative(code, tuple(x - least for x in after)))


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the smallest string of edits that has it."""
    n = len(codes)
    step = isqrt(n) + 1
    stored, costs = {n: _END}, _END
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % step == 0:
            stored[i] = costs
    letters, state = bytearray(), _START
    for start in range(0, max(n, 1), step):
        end = min(start + step, n)
        block = [stored[end]]
        for i in range(end - 1, start - 1, -1):
            block.append(_before(codes[i], block[-1]))
        block.reverse()
        for i in range(start, end + (end == n)):
            here = block[i - start]
            while True:
                options = [("I", INSERT, _SPOKEN[state], here)]
                if i < n:
                    options += [(*edit, block[i - start + 1]) for edit in _edits(codes[i], state)]
                elif here[state] == 0:
                    break
                letter, _, to, _ = min(o for o in options if o[1] + o[3][o[2]] == here[state])
                letters += letter.encode()
                state = to
                if letter != "I":
                    break
    return int(stored[0][_START]), letters.decode()


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
                        F.md5(text.cast("binary")).alias("digest"))


_ORDER = ["turn", "role", "digest"]  # ascending, so nulls come first


def diagnose_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken by ``turn``, nulls first, equal ones by role and text.  A
    null role or text counts as one space.  A turn counts under its first
    fault: ``blank`` (nothing but white space), ``duplicate`` (an earlier turn
    has its role and text; so have repeated rows) or ``truncated`` (it does
    not end in ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles must not follow each other.  ``audit``
    has one letter for each edit: Delete, Insert, Keep, Rerole.  No text is
    shuffled.  An empty table gives an empty result.
    """
    last = F.right(F.trim("text", F.lit(SPACE)), F.lit(1))
    light = _prepared(turns).select(
        "conv_id", "turn", "role", "digest",
        F.when(last == "", _BLANK).when(~last.isin(".", "!", "?"), _CUT).otherwise(0).alias("fault"),
    ).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    role = F.left("role", F.lit(1))
    code = F.when(role == "s", _SYSTEM).when(role == "u", _USER).when(role == "a", _ASSISTANT).otherwise(0)
    coded = light.withColumn("seen", seen).sortWithinPartitions("conv_id", *_ORDER, "seen").select(
        "conv_id", "turn", (code + F.when(F.col("seen") & (F.col("fault") != _BLANK), _DUPLICATE).otherwise(F.col("fault"))).alias("code"))

    def report(conv_id, codes, low, high, distinct):
        roles = bytes(c & 3 for c in codes)
        fine = sum(roles.count(bytes(pair)) for pair in ((_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)))
        counts = [sum(codes.count(r | fault) for r in range(4)) for fault in (_BLANK, _DUPLICATE, _CUT)]
        gaps = 0 if low is None else high - low + 1 - distinct
        return conv_id, gaps, *counts, len(codes) - 1 - fine, *cheapest_edits(bytes(codes))

    def diagnose(batches):
        names = [c.split()[0] for c in _REPORT.split(", ")]
        own, codes, low, high, distinct = None, bytearray(), None, None, 0
        for batch in batches:
            rows = []
            for conv_id, turn, code in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "code"))):
                if codes and conv_id != own:
                    rows.append(report(own, codes, low, high, distinct))
                    codes, low, high, distinct = bytearray(), None, None, 0
                own = conv_id
                codes.append(code)
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
            yield _batch(rows, names)
        if codes:
            yield _batch([report(own, codes, low, high, distinct)], names)

    return coded.mapInArrow(diagnose, _REPORT)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = {"edit": pa.string(), "role": pa.string(), "text": pa.string(), "audit": pa.string()}
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.int64())) for c, n in zip(columns, names)], names)


def repair_conversations(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, step (from 0), edit, role and text.

    ``diagnosed`` is what ``diagnose_conversations`` made of the same turns.
    Inserted turns have an empty text, for someone to fill in.  Each task
    reads its conversations as a stream, the edits first, so it holds no more
    than a batch of texts.
    """
    plan = diagnosed.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                            F.lit("").alias("digest"), "audit")
    both = _prepared(turns).withColumn("audit", F.lit(None).cast("string")).union(plan)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER).select(
        "conv_id", "role", "text", "audit")

    def repair(batches):
        names = [c.split()[0] for c in _REPAIRED.split(", ")]
        own, audit, at, step, state, rows = None, "", 0, 0, _START, []

        def say(letter, role=None, text=""):
            nonlocal step, state
            state = _LETTERS[role[0]] if letter == "K" else _SPOKEN[state]
            rows.append((own, step, letter, role if letter == "K" else _ROLES[state], text))
            step += 1

        def insert():
            nonlocal at
            while audit[at:at + 1] == "I":
                say("I")
                at += 1

        for batch in batches:
            for conv_id, role, text, edits in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if edits is not None:
                    insert()
                    own, audit, at, step, state = conv_id, edits, 0, 0, _START
                    continue
                insert()
                if audit[at] != "D":
                    say(audit[at], role, text)
                at += 1
            yield _batch(rows, names)
            rows.clear()
        insert()
        yield _batch(rows, names)

    return ordered.mapInArrow(repair, _REPAIRED)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, its turns written ``role:text`` on a line each."""

    def digest(batches):
        own, held, begun = None, None, False
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if begun and conv_id == own:
                    held.update(b"\n")
                else:
                    if begun:
                        rows.append((own, held.hexdigest()))
                    own, held, begun = conv_id, hashlib.sha256(), True
                held.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [(), ()], (pa.int64(), pa.string()))],
                                             ["conv_id", "sha256"])
        if begun:
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([own], pa.int64()), "sha256": [held.hexdigest()]})

    ordered = repaired.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(digest, "conv_id long, sha256 string")
