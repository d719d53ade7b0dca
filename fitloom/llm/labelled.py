"""Labelled documents for training the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def is_held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_documents(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_bytes: int | None = None) -> DataFrame:
    """Up to ``per_class`` documents with each value, 0 and 1, of ``label``.

    They are drawn by a hash of the id from those not held out, so the sample
    does not depend on partitioning.  Rows without a label are left out.
    The ids of the sample, at most twice ``per_class``, are broadcast; the
    text of the other documents stays where it is.  With ``most_bytes``, no
    more are drawn once the texts of a class have reached that size; texts of
    any length can be drawn.  Columns: doc_id, text, lang and label.
    """
    known = labels.where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    drawn = [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    sample = drawn[0].union(drawn[1]).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang").join(F.broadcast(sample), "doc_id")
    if most_bytes is None:
        return rows
    earlier = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    size = F.coalesce(F.sum(F.octet_length("text")).over(earlier), F.lit(0))
    return rows.withColumn("earlier", size).where(F.col("earlier") < most_bytes).drop("earlier")
