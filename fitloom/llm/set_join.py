"""Documents whose word shingles are nearly the same, by an exact set similarity join.

Shingles are ordered from rare to frequent.  A shingle that no other text has
can't be shared, so a set with more than a tenth of such shingles has no
partner and leaves early; most documents do.  The others meet in groups that
share one of their rarest shingles.  There the join skips what it need not
look at, as related sets tell much about each other:

* Index lists are sorted by how many shingles can still follow a position, so
  the rest of a list is skipped once too few can.
* A set's overlaps with all others are derived from those of a similar set,
  by counting only the shingles in which the two differ.
* Sets that are already linked, directly or not, are not compared again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitloom.llm.components import connected_components
from fitloom.session import shared_root
from fitloom.sources.tables import read_table

WORDS = 3
#: Sets are linked if their intersection has at least 9/10 of their union's size, so 9/19 of both sizes together.
PART, WHOLE = 9, 10
#: Bytes of text whose shingles one task counts, and shingles that a task sends at once.
TASK_BYTES, SENT = 16_000_000, 2_000_000
#: Sets that are joined in one group; larger groups are split, and each part also gets so many central sets.
SPLIT, CENTRAL = 4000, 500
#: Shingles in over a hundredth of so many documents bypass the count, which would bring all their documents together.
SAMPLE = 5000
_OFTEN = 2**31 - 1
_SENT = "place int, lot long, owners binary, shingles binary, held binary, sets binary, sizes binary"
_SETS = "set long, size int, rare int, near int, shingles array<long>"
_LINKS = "a long, b long"


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text; a shorter text is one shingle."""
    parts = text.lower().split()
    if not parts:
        return np.zeros(0, np.int64)
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    n = max(1, len(parts) - words + 1)
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(joined[a:b]) for a, b in zip(starts, ends[-n:].tolist())], np.uint64).view(np.int64))


def _key(held: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(held.tobytes()) - 2**63


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, number of distinct shingles, and a key that equal sets share; null for an empty set."""

    def scan(batches):
        for batch in batches:
            held = [shingles(t or b"") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, held), pa.int64()), pa.array([_key(h) if len(h) else None for h in held], pa.int64())],
                ["doc_id", "n_shingles", "set"])

    return _texts(docs).mapInArrow(scan, "doc_id long, n_shingles long, set long")


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts, and the end."""
    if not len(columns[0]):
        return np.zeros(1, np.int64)
    new = np.zeros(len(columns[0]) - 1, bool)
    for c in columns:
        new |= c[1:] != c[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(columns[0])]])


def _planes(values: np.ndarray) -> bytes:
    """Numbers by byte position, so that their leading zeros lie together and compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes | None, kind) -> np.ndarray:
    raw = np.frombuffer(planes or b"", np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def _sent(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int64(), *[pa.binary()] * 5)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types)],
                                      ["place", "lot", "owners", "shingles", "held", "sets", "sizes"])


def frequent_shingles(docs: DataFrame, total: int) -> np.ndarray:
    """Shingles in over a hundredth of about ``SAMPLE`` documents, drawn by a hash.

    They only decide the way that a shingle takes; the join finds the same links without them.
    """
    share = max(1, total // SAMPLE)

    def scan(batches):
        for batch in batches:
            held = [shingles(t or b"") for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"shingle": np.concatenate([np.zeros(0, np.int64), *held])})

    drawn = _texts(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)).mapInArrow(scan, "shingle long")
    often = drawn.groupBy("shingle").count().where(F.col("count") > max(20, min(total, SAMPLE) // 100))
    return np.sort(np.array([r.shingle for r in often.select("shingle").collect()], np.int64))


def sets_with_partners(docs: DataFrame) -> DataFrame:
    """The distinct sets that may have a partner, with their shared shingles.

    Columns: set, size, ``rare`` (shingles that no other set has), ``near``
    (how many shingles at the start of ``shingles`` a partner must meet one
    of) and ``shingles`` (those that other sets have, from rare to frequent).
    """
    total, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    tasks = 1 + size // TASK_BYTES
    places = np.uint64(4 * tasks)
    frequent = frequent_shingles(docs, total)

    def spread(batches):
        """Shingles go to the place of their hash, with the number of their set in its lot; the lot's sets go to its own place."""
        seen, keys, held, n = set(), [], [], 0

        def send():
            sets, sizes = np.array(keys, np.int64), np.array([len(h) for h in held], np.int64)
            lot = _key(sets)
            owner, shingle = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes), np.concatenate(held)
            often = np.isin(shingle, frequent) if len(frequent) else np.zeros(len(shingle), bool)
            yield _sent([(lot % int(places), lot, _planes(owner[often]), _planes(shingle[often]), None, sets.tobytes(), sizes.tobytes())])
            owner, shingle = owner[~often], shingle[~often].view(np.uint64)
            place = (shingle % places).astype(np.int32)
            order = np.argsort(place, kind="stable")
            owner, shingle, place = owner[order], shingle[order] // places, place[order]
            edges = _runs(place)
            yield _sent([(place[a], lot, _planes(owner[a:b]), _planes(shingle[a:b]), None, None, None)
                         for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())])

        for batch in batches:
            for text in batch["text"].to_pylist():
                own = shingles(text or b"")
                if len(own) and (key := _key(own)) not in seen:
                    seen.add(key)
                    keys.append(key)
                    held.append(own)
                    n += len(own)
                    if n >= SENT or len(keys) == 1 << 16:
                        yield from send()
                        keys, held, n = [], [], 0
        if n:
            yield from send()

    def count(batches):
        """Shingles that several sets have go back to their lots."""
        lots, owners, shared = [], [], []
        for batch in batches:
            rows = batch.to_pylist()
            yield _sent([tuple(r.values()) for r in rows if r["sets"] is not None])
            for r in rows:
                if r["sets"] is None:
                    lots.append(r["lot"])
                    owners.append(_values(r["owners"], np.uint16))
                    shared.append(_values(r["shingles"], np.uint64) * places + np.uint64(r["place"]))
        if not lots:
            return
        names, lot = np.unique(np.array(lots, np.int64), return_inverse=True)
        owner = np.repeat(lot << 16, [len(o) for o in owners]) | np.concatenate(owners)
        shingle = np.concatenate(shared).view(np.int64)
        order = np.lexsort((owner, shingle))
        order = order[_runs(owner[order], shingle[order])[:-1]]
        holders = np.diff(_runs(shingle[order]))
        holders = np.repeat(holders, holders)
        order, holders = order[holders > 1], np.minimum(holders[holders > 1], _OFTEN - 1).astype(np.int32)
        back = np.argsort(owner[order], kind="stable")
        owner, shingle, holders = owner[order][back], shingle[order][back], holders[back]
        edges = _runs(owner >> 16)
        for at in range(0, len(edges) - 1, 1000):
            yield _sent([(names[owner[a] >> 16] % int(places), names[owner[a] >> 16], _planes((owner[a:b] & 0xFFFF).astype(np.uint16)),
                          _planes(shingle[a:b]), _planes(holders[a:b]), None, None)
                         for a, b in zip(edges[at:at + 1000].tolist(), edges[at + 1:at + 1001].tolist())])

    def gather(batches):
        """Every lot puts its sets together again."""
        lots: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                lots.setdefault(row["lot"], []).append(row)
        for rows in lots.values():
            table = next(r for r in rows if r["sets"] is not None)
            key, size = (np.frombuffer(table[c], np.int64) for c in ("sets", "sizes"))
            owner, shingle = (np.concatenate([_values(r[c], t) for r in rows]) for c, t in (("owners", np.uint16), ("shingles", np.int64)))
            holders = np.concatenate([_values(r["held"], np.int32) if r["held"] is not None
                                      else np.full(len(r["owners"]) // 2, _OFTEN, np.int32) for r in rows])
            order = np.lexsort((shingle, holders, owner))
            order = order[_runs(owner[order], shingle[order])[:-1]]
            owner, shingle = owner[order], shingle[order]
            edges = _runs(owner)
            shared, own = np.diff(edges), owner[edges[:-1]]
            size, key = size[own], key[own]
            kept = WHOLE * shared >= PART * size
            shingle, shared, size, key = shingle[np.repeat(kept, shared)], shared[kept], size[kept], key[kept]
            rare = size - shared
            near = size - -(-PART * size // WHOLE) + 1 - rare
            ends = np.concatenate([[0], np.cumsum(shared)])
            for a in range(0, len(key), 1000):
                some, offsets = slice(a, a + 1000), ends[a:a + 1001]
                lists = pa.ListArray.from_arrays((offsets - offsets[0]).astype(np.int32), shingle[offsets[0]:offsets[-1]])
                columns = [pa.array(c[some], t) for c, t in ((key, pa.int64()), (size, pa.int32()), (rare, pa.int32()), (near, pa.int32()))]
                yield pa.RecordBatch.from_arrays([*columns, lists], ["set", "size", "rare", "near", "shingles"])

    sent = _texts(docs).mapInArrow(spread, _SENT)
    counted = sent.repartition(tasks, "place").mapInArrow(count, _SENT)
    # Copies in different lots come back more than once, with the same shingles in the same order.
    return counted.repartition(tasks, "place").mapInArrow(gather, _SETS).dropDuplicates(["set"])


class _Group:
    """Sets of one or more groups, sorted by group and then from few rare shingles to many."""

    def __init__(self, group, size, rare, near, ends, shingle, label):
        self.size, self.rare, self.near, self.ends = size, rare, near, ends
        n = len(size)
        self.edges = _runs(group)
        owner = np.repeat(np.arange(n), np.diff(ends))
        place = np.arange(len(shingle)) - ends[owner]
        order = np.lexsort((shingle, group[owner]))
        lists = _runs(group[owner][order], shingle[order])
        self.id = np.zeros(len(shingle), np.int64)  # one for each shingle of a group
        self.id[order] = np.repeat(np.arange(len(lists) - 1), np.diff(lists))
        self.lists, self.holders = lists, owner[order]
        # The index: sets by one of their first shingles, those first that most shingles can still follow.
        first = place < near[owner]
        reach = WHOLE * size[owner] - (PART + WHOLE) * (rare[owner] + place)
        index = np.flatnonzero(first)
        index = index[np.lexsort((-reach[index], self.id[index]))]
        self.index, self.reach = owner[index], -reach[index]
        self.blocks = np.searchsorted(self.id[index], np.arange(len(lists)))
        self.parent = label
        self.asked = np.zeros(n, bool)
        self.last = None

    def partners_possible(self, x: int) -> bool:
        """Whether a set that is not linked with x yet shares one of its first shingles and enough may follow."""
        size = int(self.size[x])
        for k, t in enumerate(self.id[self.ends[x]:self.ends[x] + self.near[x]].tolist()):
            a, b = self.blocks[t], self.blocks[t + 1]
            b = a + np.searchsorted(self.reach[a:b], -PART * size, side="right")  # the rest is skipped
            others = self.index[a:b]
            most = WHOLE * size - (PART + WHOLE) * (int(self.rare[x]) + k)
            if ((PART * self.size[others] <= most) & ~self.asked[others] & (self.parent[others] != self.parent[x])).any():
                return True
        return False

    def _count(self, ids: np.ndarray, start: int, n: int) -> np.ndarray:
        sizes = self.lists[ids + 1] - self.lists[ids]
        ends = np.cumsum(sizes)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.lists[ids] - ends + sizes, sizes)
        return np.bincount(self.holders[place] - start, minlength=n)

    def overlaps(self, x: int, start: int, end: int) -> np.ndarray:
        """How many shingles x shares with each set of its group, from the last such answer where that is similar."""
        own = np.sort(self.id[self.ends[x]:self.ends[x + 1]])
        counts = None
        if self.last and self.last[0] == start:
            _, before, answer = self.last
            lost, new = np.setdiff1d(before, own, assume_unique=True), np.setdiff1d(own, before, assume_unique=True)
            if len(lost) + len(new) < len(own) // 2:
                counts = answer - self._count(lost, start, end - start) + self._count(new, start, end - start)
        if counts is None:
            counts = self._count(own, start, end - start)
        self.last = start, own, counts
        return counts

    def ask(self, x: int, start: int, end: int) -> None:
        """Link x with all its partners."""
        self.asked[x] = True
        if self.partners_possible(x):
            own = slice(start, end)
            linked = (PART + WHOLE) * self.overlaps(x, start, end) >= PART * (self.size[own] + self.size[x])
            joined = np.unique(self.parent[own][linked])
            if len(joined) > 1:
                self.parent[own][np.isin(self.parent[own], joined)] = joined[0]

    def join(self) -> np.ndarray:
        """For every set a label that all sets linked with it share."""
        for start, end in zip(self.edges[:-1].tolist(), self.edges[1:].tolist()):
            if end - start == 1:
                continue
            known = set()
            for x in range(start, end):  # one set for each label, central ones first
                if self.parent[x] not in known:
                    self.ask(x, start, end)
                    known.add(self.parent[x])
            labels, of, counts = np.unique(self.parent[start:end], return_inverse=True, return_counts=True)
            if len(labels) > 1:  # all but the members of the largest
                for x in (start + np.flatnonzero(of != counts.argmax())).tolist():
                    if not self.asked[x]:
                        self.ask(x, start, end)
        return self.parent


def join_groups(groups: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between similar sets of each ``place``; sets with the same ``label`` count as linked already."""

    def join(batches):
        held, n = [], 0

        def links(tables):
            table = pa.concat_tables(tables).combine_chunks()
            place, size, rare, near, label, key = (table[c].to_numpy() for c in ("place", "size", "rare", "near", "label", "set"))
            lists = table["shingles"].combine_chunks()
            names, parent = np.unique(label, return_inverse=True)
            size, rare, near = (c.astype(np.int64) for c in (size, rare, near))
            ends = lists.offsets.to_numpy().astype(np.int64)
            found = _Group(place, size, rare, near, ends - ends[0], lists.flatten().to_numpy(), parent.copy()).join()
            order = np.lexsort((found, place))
            first = _runs(place[order], found[order])
            root = np.repeat(order[first[:-1]], np.diff(first))
            new = key[order] != key[root]
            return pa.RecordBatch.from_pydict({"a": key[order][new], "b": key[root][new]})

        for batch in batches:
            table = pa.Table.from_batches([batch])
            place = table["place"].to_numpy()
            held.append(table)
            n += len(batch["shingles"].flatten())
            if n >= SENT and len(edges := _runs(place)) > 2:
                last = int(edges[-2])
                yield links([*held[:-1], table.slice(0, last)])
                held = [table.slice(last)]
                n = len(batch["shingles"].slice(last).flatten())
        if n:
            yield links(held)

    columns = groups.select("place", "set", "label", "size", "rare", "near", "shingles")
    return columns.repartition("place").sortWithinPartitions("place", "rare", "set").mapInArrow(join, _LINKS)


def similar_sets(sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the sets of ``sets_with_partners`` that links connect.

    A component is named after one of its sets, which itself may be left out."""
    first = sets.select(F.col("set").alias("a"), F.explode(F.slice("shingles", F.lit(1), F.col("near"))).alias("shingle"))
    # All sets with the same first shingle hang on one of them; a set that meets no other is in no group.
    groups = connected_components(first.join(first.groupBy("shingle").agg(F.min("a").alias("b")), "shingle").select("a", "b"))
    groups = groups.withColumnRenamed("component", "group")
    placed = sets.join(groups, sets["set"] == groups["id"]).select("group", *sets.columns, F.col("set").alias("label"))
    large = groups.groupBy("group").count().where(F.col("count") > SPLIT)
    large = large.select("group", F.ceil(F.col("count") / SPLIT).cast("int").alias("parts")).checkpoint()
    if large.isEmpty():
        # Each group is joined in one place, where all links of a component lead to the same set.
        return join_groups(placed.withColumn("place", F.col("group"))).select(F.col("a").alias("id"), F.col("b").alias("component")).checkpoint()
    # A large group is joined part by part, each with the central sets of the whole ...
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    split = placed.join(large, "group")
    rank = F.row_number().over(Window.partitionBy("group").orderBy("rare", "set"))
    central = split.select("group", "set", "rare").withColumn("rank", rank).where(F.col("rank") <= CENTRAL).select("set", F.lit(True).alias("central"))
    spread = split.join(central, "set", "left").withColumn("part", F.explode(F.when(F.col("central"), every).otherwise(F.array(part))))
    small = placed.join(large, "group", "left_anti").withColumn("place", F.col("group"))
    links = join_groups(spread.withColumn("place", F.xxhash64("group", "part")).select(*small.columns).union(small)).checkpoint()
    # ... and then with all sets that this did not link with most of the group.
    names = connected_components(links)
    named = split.drop("label").join(names, split["set"] == names["id"], "left").withColumn("label", F.coalesce("component", "set")).drop("id", "component")
    most = named.groupBy("group", "label").count().groupBy("group").agg(F.max_by("label", F.struct("count", "label")).alias("most"))
    named = named.join(most, "group")
    rest = named.where("label <> most")
    chunks = rest.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / SPLIT).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64(F.lit(1), "set"), F.col("chunks")).cast("int")
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    blocks = named.join(chunks, "group").select("*", part.alias("part"), F.explode(all_chunks).alias("chunk"))
    others = rest.join(chunks, "group").select("*", F.explode(every).alias("part"), chunk.alias("chunk")).select(*blocks.columns)
    both = blocks.union(others).withColumn("place", F.xxhash64("group", "part", "chunk")).dropDuplicates(["place", "set"])
    return connected_components(links.union(join_groups(both)))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked where their sets of distinct three-word shingles
    have a Jaccard similarity of 0.9 or more; a component's id is the
    smallest doc_id that links lead to.  Only A-Z are lower-cased, and words
    end at ASCII white space.  A text of one or two words is one shingle.  A
    null text, or one without words, is linked with nothing.  Repeated rows
    are each returned, and other columns are ignored.  Shingles and sets are
    compared by 64-bit hashes.
    """
    shared_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    known = shingle_sets(docs).checkpoint()
    joined = similar_sets(sets_with_partners(docs).checkpoint())
    first = known.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
    grouped = first.join(joined, first["set"] == joined["id"], "left").select("set", "first", F.coalesce("component", "set").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "component").select("set", "component_id")
    return known.join(named, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_set_join(spark: SparkSession, base: str) -> DataFrame:
    """The group of documents with nearly the same shingles that each document belongs to."""
    return similar_documents(read_table(spark, base, "documents", ["doc_id", "text"]))
