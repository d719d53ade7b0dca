"""Tokenised documents with a topic: de-duplication, vocabulary statistics and
hashed term-frequency features.

``token_docs`` (doc_id, corpus, terms, topic, posted_at) repeats rows under
the same doc_id and reposts documents under new ids.  Terms are compared
exactly as written: no case folding, trimming or Unicode normalisation.
Frequent terms are aggregated with map-side partial counts, so a term that
makes up a large share of all tokens never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.operators.features import frequency_index, hash_terms, non_null_terms, term_bucket, vector_counts
from fitloom.operators.tables import write_and_read
from fitloom.session import run_folder
from fitloom.sources.tables import read_table

HEAVY_SHARE = 0.001


def distinct_docs(spark: SparkSession, base: str, columns=("doc_id", "corpus", "terms", "topic", "posted_at")) -> DataFrame:
    cols = list(columns)
    if "doc_id" not in cols:
        cols = ["doc_id"] + cols
    return read_table(spark, base, "token_docs", cols).dropDuplicates(["doc_id"])


def with_first_posting(docs: DataFrame) -> DataFrame:
    """Add ``first_doc_id``, the first posting of a document's exact copies.

    Documents with element-by-element equal term lists form a group whose
    first posting (earliest posted_at, then smallest doc_id) is found by a
    partial aggregate on the list's hash and value.  A null list equals nothing.
    """
    with_h = docs.withColumn("_h", F.when(F.col("terms").isNotNull(), F.xxhash64("terms")))
    firsts = with_h.where(F.col("terms").isNotNull()).groupBy("_h", "terms").agg(
        F.min(F.struct("posted_at", "doc_id")).alias("_first"))
    joined = with_h.join(firsts, ["_h", "terms"], "left")
    return joined.select(*docs.columns, F.coalesce(F.col("_first.doc_id"), F.col("doc_id")).alias("first_doc_id"))


def dedupe(docs: DataFrame) -> DataFrame:
    """doc_id, topic, n_terms, first_doc_id, is_repost."""
    return with_first_posting(docs).select(
        "doc_id", "topic",
        F.when(F.col("terms").isNotNull(), F.size(non_null_terms())).cast("int").alias("n_terms"),
        "first_doc_id",
        (F.col("doc_id") != F.col("first_doc_id")).alias("is_repost"),
    )


def token_doc_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One row per document, tied to the first posting of its exact copies."""
    return dedupe(distinct_docs(spark, base, ["doc_id", "terms", "topic", "posted_at"]))


def topic_index(docs: DataFrame) -> DataFrame:
    """topic, count and index (0 for the most frequent; ties by topic text)."""
    counts = docs.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.col("count").desc(), F.col("topic").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("int"))


def topic_label_index(spark: SparkSession, base: str) -> DataFrame:
    return topic_index(distinct_docs(spark, base, ["doc_id", "topic"]))


def term_frequencies(docs: DataFrame) -> DataFrame:
    """topic, term, docs (documents containing the term), occurrences."""
    rows = docs.where(F.col("topic").isNotNull() & F.col("terms").isNotNull()).select(
        "doc_id", "topic", F.explode(non_null_terms()).alias("term"))
    per_doc = rows.groupBy("doc_id", "topic", "term").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("topic", "term").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n").alias("occurrences"))


def term_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    return term_frequencies(distinct_docs(spark, base, ["doc_id", "terms", "topic"]))


def topic_top_terms(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` terms of each topic found in the most documents.  Filtering
    on the rank lets Spark keep only ``k`` rows per topic in each partition
    before the final shuffle."""
    tf = term_document_frequency(spark, base)
    w = Window.partitionBy("topic").orderBy(F.col("docs").desc(), F.col("occurrences").desc(), F.col("term").asc())
    ranked = tf.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("topic", "rank", "term", "docs", "occurrences")


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """term and count over the non-null tokens of distinct documents."""
    docs = distinct_docs(spark, base, ["doc_id", "terms"])
    return docs.select(F.explode(non_null_terms()).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("count"))


def term_heavy_hitters_approx(spark: SparkSession, base: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Terms making up at least ``share`` of all tokens.

    Counts come from one aggregation with map-side partial counts; they are
    exact, which satisfies any stated error bound.  The token total is a
    one-row aggregate of the same counts, joined on a constant key.
    """
    counts = token_counts(spark, base)
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total")).withColumn("_k", F.lit(1))
    joined = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.where(F.col("count") >= F.lit(share) * F.col("total")).select(
        "term", F.col("count").alias("approx_count"), "total")


def hashed_counts(docs: DataFrame, num_features: int) -> DataFrame:
    """doc_id, bucket, count of hashed term frequencies."""
    hashed = hash_terms(docs.where(F.col("terms").isNotNull()).select("doc_id", "terms"), "terms", num_features, "tf")
    return vector_counts(hashed.select("doc_id", "tf"), "tf", "bucket", "count")


def term_hashing_counts(spark: SparkSession, base: str, num_features: int = 16) -> DataFrame:
    """Each document's tokens counted into ``num_features`` hashed buckets."""
    return hashed_counts(distinct_docs(spark, base, ["doc_id", "terms"]), num_features)


def hashed_bucket_collisions(spark: SparkSession, base: str, num_features: int = 1024) -> DataFrame:
    """Distinct terms and token occurrences per hashed bucket."""
    bucketed = term_bucket(token_counts(spark, base), "term", num_features)
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("count").alias("n_tokens"))


def tfidf_weights(counts: DataFrame) -> DataFrame:
    """Add ``weight`` to (doc_id, term, tf) rows: (1 + ln tf) x ln(N / df), scaled
    so that a document's weights form a vector of length one.  A document whose
    terms all occur everywhere has weights of 0.  The window holds one document's
    distinct terms."""
    frequencies = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    total = counts.agg(F.count_distinct("doc_id").alias("_docs")).withColumn("_k", F.lit(1))
    raw = (1 + F.log("tf")) * F.log(F.col("_docs") / F.col("_df"))
    weighted = counts.join(frequencies, "term").withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").withColumn("_raw", raw)
    length = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("doc_id")))
    return weighted.withColumn("_length", length).select(
        "doc_id", "term", "tf", F.when(F.col("_length") > 0, F.col("_raw") / F.col("_length")).otherwise(0.0).alias("weight"))


def document_tfidf_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each document's terms with their TF-IDF weight.  The term counts are
    stored once, as document frequencies and weights both start from them."""
    docs = distinct_docs(spark, base, ["doc_id", "terms"])
    counts = docs.select("doc_id", F.explode(non_null_terms()).alias("term")).groupBy("doc_id", "term").agg(
        F.count(F.lit(1)).alias("tf"))
    return tfidf_weights(write_and_read(counts, f"{run_folder(spark, 'document_tfidf_vectors')}/counts"))


DOCUMENT_TFIDF_SQL = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, terms FROM token_docs),
     t AS (SELECT doc_id, unnest(terms) AS term FROM d),
     c AS (SELECT doc_id, term, count(*) AS tf FROM t WHERE term IS NOT NULL GROUP BY doc_id, term),
     f AS (SELECT term, count(*) AS df FROM c GROUP BY term),
     r AS (SELECT doc_id, term, tf,
                  (1 + ln(tf)) * ln((SELECT count(DISTINCT doc_id) FROM c) / df) AS raw FROM c JOIN f USING (term))
SELECT doc_id, term, tf, coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)), 0), 0) AS weight FROM r
"""

# Reference SQL (DuckDB dialect) for per-topic term statistics.
TERM_DOCUMENT_FREQUENCY_SQL = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, topic, terms FROM token_docs
           WHERE topic IS NOT NULL AND terms IS NOT NULL),
     t AS (SELECT doc_id, topic, unnest(terms) AS term FROM d)
SELECT topic, term, count(DISTINCT doc_id) AS docs, count(*) AS occurrences
FROM t WHERE term IS NOT NULL GROUP BY topic, term
"""

TOPIC_LABEL_INDEX_SQL = """
WITH d AS (SELECT DISTINCT ON (doc_id) doc_id, topic FROM token_docs WHERE topic IS NOT NULL),
     c AS (SELECT topic, count(*) AS count FROM d GROUP BY topic)
SELECT topic, count, CAST(row_number() OVER (ORDER BY count DESC, topic) - 1 AS INTEGER) AS index FROM c
"""
