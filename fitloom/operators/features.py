"""Feature operators: label indexes, categorical slot detection and term hashing.

Indexes are small tables computed by aggregation (one row per label value or
per slot value), joined back to the data; they are never gathered on the
driver.  Hashing uses Spark's ``HashingTF`` (MurmurHash3 x86 32-bit, seed 42,
over UTF-8 bytes, non-negative remainder), which runs in the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.vectors import vector_parts


def frequency_index(df: DataFrame, group: list[str], value: str, text: str, index_col: str = "index") -> DataFrame:
    """Index values by descending count within ``group``, ties by ``text``
    ascending.  Input: one row per (group, value) with ``count`` and ``text``.
    The window runs over the count table, which has one row per distinct
    label value, not per sample."""
    w = Window.partitionBy(*group).orderBy(F.col("count").desc(), F.col(text).asc(), F.col(value).asc())
    return df.withColumn(index_col, (F.row_number().over(w) - 1).cast("int"))


def label_text(label: str = "label"):
    """A double label as text with a decimal point always shown: 1.0, 10.0, 0.5.

    Matches the string form used by ``StringIndexer`` on a double column for
    the usual label magnitudes."""
    c = F.col(label)
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, F.concat(F.format_string("%d", c.cast("long")), F.lit(".0"))).otherwise(c.cast("string"))


def labeled_columns(df: DataFrame, label: str, columns: list[str]) -> DataFrame:
    """Labelled vectors from ordinary numeric columns: ``columns`` become the
    slots of ``features``, in that order, and ``label`` the double ``label``."""
    return VectorAssembler(inputCols=columns, outputCol="features").transform(
        df.withColumn("label", F.col(label).cast("double")))


def non_null_terms(terms: str = "terms"):
    return F.filter(F.col(terms), lambda t: t.isNotNull())


def hash_terms(df: DataFrame, terms: str, num_features: int, out: str = "tf") -> DataFrame:
    """Add a sparse term-frequency vector of ``num_features`` hashed buckets.
    Null tokens are dropped first; every other token, the empty string
    included, is hashed as written."""
    tmp = f"_{out}_terms"
    hashed = HashingTF(numFeatures=num_features, inputCol=tmp, outputCol=out).transform(
        df.withColumn(tmp, non_null_terms(terms)))
    return hashed.drop(tmp)


def term_bucket(df: DataFrame, term: str, num_features: int, out: str = "bucket") -> DataFrame:
    """Add the hashed bucket of a single-token column."""
    tmp = f"_{out}_vec"
    one = df.withColumn("_one_term", F.array(F.col(term)))
    hashed = HashingTF(numFeatures=num_features, inputCol="_one_term", outputCol=tmp).transform(one)
    return hashed.withColumn(out, vector_parts(tmp)["indices"][0]).drop(tmp, "_one_term")


def vector_counts(df: DataFrame, vec: str, index_col: str, value_col: str) -> DataFrame:
    """One row per stored entry of a sparse vector column."""
    p = vector_parts(vec)
    return df.select("*", F.inline(F.arrays_zip(p["indices"].alias(index_col), p["values"].alias(value_col)))).drop(vec)
