"""From crawled documents to packed training sequences.

Five stages, each over everything the previous one kept: toxic documents go,
lines that recur across documents are cut, one document of each
near-duplicate group stays, documents with benchmark passages go, and the
rest is packed into sequences.  Every stage is stored before the next reads
it, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.decontamination import benchmark_overlaps
from fitloom.llm.lines import drop_recurring_lines
from fitloom.llm.near_duplicates import near_duplicate_groups
from fitloom.llm.packing import pack, tokenised_pieces, word_vocabulary
from fitloom.llm.toxicity import drop_toxic, fit_toxicity
from fitloom.operators.tables import write_and_read
from fitloom.session import run_folder
from fitloom.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur."""
    cut = drop_recurring_lines(docs).drop("dropped_lines")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    others = near_duplicate_groups(docs.select("doc_id", "text")).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = benchmark_overlaps(docs.select("doc_id", "text"), read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    return pack(tokenised_pieces(docs, word_vocabulary()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{folder}/{name.replace(' ', '_')}")
    return docs
