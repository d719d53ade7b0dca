"""Finding benchmark passages in training text by spaced seeds.

A seed looks at five words inside a window of five or six and ignores the
rest, so a passage is still found where single words were replaced.  Seeds
of all benchmark positions are joined with seeds of all document positions.
Around each hit the two texts are then laid side by side, and the hit counts
if in some stretch of up to ``WINDOW`` words at least ``SIMILARITY`` of them
agree in place.

With the two masks below, every stretch of 15 to 20 words that passes this
check holds at least one hit.  An item of fewer words is cut into one run more
than words may differ, so at least one run is whole wherever the item passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.session import shared_root
from fitloom.sources.tables import read_table

#: The word positions that each seed looks at.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
#: Items of fewer words are found by runs instead.
MASKED_WORDS = 15
WINDOW, SIMILARITY = 20, 0.8
#: Benchmark seeds and hits up to this many rows are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words, without white space and ASCII punctuation."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def run_length(words: int) -> int:
    """The length of the runs that an item of fewer than ``MASKED_WORDS`` words is cut into."""
    return words // (words - ceil(SIMILARITY * words) + 1)


def _seeds(texts: DataFrame, masks: Sequence[tuple[int, ...]], *keys: str) -> DataFrame:
    """A row with ``keys``, ``seed`` and word position ``at`` for each mask and position."""
    span = 1 + max(map(max, masks))
    ahead = [F.slice("words", k + 1, F.greatest(F.size("words") - k, F.lit(0))).alias(f"w{k}") for k in range(span)]
    rows = texts.select(*keys, F.posexplode(F.arrays_zip(*ahead)).alias("at", "w"))
    seeds = [
        F.when(F.col(f"w.w{max(mask)}").isNotNull(), F.xxhash64(F.lit(sum(1 << k for k in mask)), *(F.col(f"w.w{k}") for k in mask)))
        for mask in masks
    ]
    return rows.select(*keys, "at", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def _sized(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item that share a passage.

    Columns: doc_id, item_id, ``words`` (the length of the compared stretch),
    ``agreeing`` (its words that agree) and ``start`` (where the item would
    begin, in words of the document; negative if its beginning is cut off).
    The best place of each pair is returned.  Items of any length are found,
    those of up to four words only where all words agree.  Null or empty
    texts share nothing; repeated rows count once.
    """
    shared_root(docs.sparkSession)
    items = benchmark.where("text is not null").select("item_id", word_hashes(F.col("text")).alias("item")).distinct()
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    named = items.select("item_id", F.col("item").alias("words"), F.size("item").alias("n"))
    short: dict[int, list[int]] = {}
    for r in named.where((F.col("n") > 0) & (F.col("n") < MASKED_WORDS)).select("n").distinct().collect():
        short.setdefault(run_length(r.n), []).append(r.n)
    known = _seeds(named.where(F.col("n") >= MASKED_WORDS), MASKS, "item_id")
    for run, sizes in short.items():
        known = known.union(_seeds(named.where(F.col("n").isin(sizes)), [tuple(range(run))], "item_id").where(F.col("at") % run == 0))
    known = known.withColumnRenamed("at", "item_at").checkpoint()
    masks = [*MASKS, *(tuple(range(run)) for run in sorted(short))]
    hits = (
        _seeds(texts, masks, "doc_id").join(_sized(known), "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).distinct().checkpoint()
    )
    pairs = texts.join(_sized(hits), "doc_id").join(_sized(items), "item_id")
    size = F.size("item")
    agrees = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda k: F.coalesce(F.get("words", F.col("start") + k) == F.get("item", k), F.lit(False)).cast("int"),
    )
    window = F.least(size, F.lit(WINDOW))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), size - window + 1), lambda k: F.aggregate(F.slice("agrees", k, window), F.lit(0), lambda n, x: n + x)))
    found = (
        pairs.withColumn("agrees", agrees)
        .select("doc_id", "item_id", window.alias("words"), best.alias("agreeing"), "start")
        .where(F.col("agreeing") >= F.ceil(F.lit(SIMILARITY) * F.col("words")))
    )
    top = F.max(F.struct("agreeing", "words", "start")).alias("top")
    return found.groupBy("doc_id", "item_id").agg(top).select("doc_id", "item_id", "top.words", "top.agreeing", "top.start")


def document_benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and which items these are from."""
    return benchmark_overlaps(read_table(spark, base, "documents", ["doc_id", "text"]), read_table(spark, base, "benchmark"))
