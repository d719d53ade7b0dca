"""Dropping boilerplate lines by a template tree.

As in log parsing, a line is placed in a tree of fixed depth by its number of
words and its leading words.  In a leaf, fields that vary are generalised:
words that hold a digit always, and any other word that few documents have
in that place.  What stays is the line's template, and lines whose template
recurs across documents are dropped.

A line of one to three words, or one made mostly of words with digits, has too
little fixed text to be told by it, so its own text is its template.

Counting comes first and generalising second: exact repeats are settled by
one count, so only the rest of the lines in busy leaves is taken apart.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.session import shared_root
from fitloom.sources.tables import read_table

#: Leading words that place a line in the tree, words that a line needs to have fields, and
#: documents in which a template recurs.
DEPTH, LEAST_WORDS, DOCUMENTS = 3, 4, 3
#: Sets of templates and leaves up to this size are broadcast.
BROADCAST_KEYS = 500_000
#: Share of a template's words that must be fixed.
FIXED = 0.6
_NAMES, _TYPES = ("doc_id", "line", "template", "leaf", "content"), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string())


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """``key`` with the first document that has it, for keys of at least ``DOCUMENTS`` documents."""
    return (
        rows.select(key, "doc_id").distinct().groupBy(key)
        .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"))
        .where(F.col("documents") >= DOCUMENTS).select(key, "first")
    )


def _parsed(docs: DataFrame) -> DataFrame:
    """Every line with words: its place, the hashes of its template and its
    leaf, and its words with ``<*>`` for those with a digit.  A line of fewer
    than ``LEAST_WORDS`` words, or with a smaller share than ``FIXED`` of words
    without a digit, keeps them all and has a leaf of its own."""

    def parse(batches):
        digit = re.compile(r"\d")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for at, line in enumerate((text.as_py() or "").split("\n")):
                    words = line.split()
                    if not words:
                        continue
                    depth = len(words)
                    if len(words) >= LEAST_WORDS:
                        masked = ["<*>" if digit.search(w) else w for w in words] if digit.search(line) else words
                        if (len(words) - masked.count("<*>")) / len(words) >= FIXED:
                            words, depth = masked, DEPTH
                    content, leaf = " ".join(words), " ".join([str(len(words)), *words[:depth]])
                    rows.append((doc_id, at, _hash(content), _hash(leaf), content))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        parse, "doc_id long, line int, template long, leaf long, content string")


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _sized(keys: DataFrame) -> DataFrame:
    """A small set of keys is broadcast, so that the lines need no shuffle; a large one is joined as it is."""
    stored = keys.checkpoint()
    return F.broadcast(stored) if stored.count() <= BROADCAST_KEYS else stored


def recurring_lines(docs: DataFrame) -> DataFrame:
    """doc_id and ``line`` (from 0) of the lines whose template recurs.

    A template recurs if at least ``DOCUMENTS`` documents have it; its lines
    in the document with the smallest id are kept.  Lines without words are
    never dropped.
    """
    shared_root(docs.sparkSession)
    parsed = _parsed(docs)
    placed = parsed.select("doc_id", "line", "template", "leaf").checkpoint()
    repeated = _sized(_spread(placed, "template"))
    exact = placed.join(repeated, "template")

    busy = _sized(_spread(placed.join(repeated, "template", "left_anti"), "leaf").select("leaf"))
    fields = (
        parsed.join(busy, "leaf", "left_semi").join(repeated, "template", "left_anti")
        .select("doc_id", "line", "leaf", F.posexplode(F.split("content", " ")).alias("place", "word")).checkpoint()
    )
    common = fields.select("leaf", "place", "word", "doc_id").distinct().groupBy("leaf", "place", "word").count().where(
        F.col("count") >= DOCUMENTS)
    general = (
        fields.join(common, ["leaf", "place", "word"], "left")
        .withColumn("fixed", F.col("count").isNotNull() & (F.col("word") != "<*>"))
        .groupBy("doc_id", "line", "leaf")
        # a sum of hashes needs no order of the words, and no line in memory
        .agg(F.sum(F.when(F.col("fixed"), F.xxhash64("place", "word").cast("decimal(38,0)"))).alias("sum"), F.avg(F.col("fixed").cast("int")).alias("share"))
        .where(F.col("share") >= FIXED)
        .select("doc_id", "line", F.xxhash64("leaf", "sum").alias("template"))
    )
    general = general.join(_spread(general, "template"), "template")
    later = lambda df: df.where(F.col("doc_id") > F.col("first")).select("doc_id", "line")
    return later(exact).union(later(general))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with recurring lines cut from ``text``, and their number in ``dropped_lines``.

    All rows and other columns stay; a text can become empty, and a null text
    stays null.  Rows that repeat a doc_id lose the same line numbers.
    """
    dropped = recurring_lines(docs).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    parts = F.split("row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("lines"))
    text = F.array_join(F.transform(kept, lambda k: F.get("parts", k)), "\n")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"))
    found = rows.join(dropped.withColumnRenamed("doc_id", "_id"), "_id", "left").withColumn("parts", parts)
    cut = found.withColumn("left", F.when(F.col("lines").isNotNull(), text))
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("text", "dropped_lines")]
    changed = F.col("left").isNotNull()
    out = cut.select(*others, F.coalesce("left", "row.text").alias("text"), F.when(changed, F.size("lines")).otherwise(0).alias("dropped_lines"))
    return out.select(*[c for c in docs.columns if c != "dropped_lines"], "dropped_lines")


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, base, "documents", ["doc_id", "text"]))
