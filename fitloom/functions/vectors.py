"""Building and taking apart ``pyspark.ml`` vectors inside the JVM.

Spark SQL has no expression that turns index and value arrays into a sparse
vector, but it reads one from storage: ``sparse_storage`` is the struct that a
vector is stored as, and ``vector_schema`` the schema under which a stored
struct is read back as a vector.  Dense arrays use ``array_to_vector``.
``vector_parts`` exposes a vector's storage without making it dense.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def sparse_storage(size: Column | str, indices: Column | str, values: Column | str) -> Column:
    """The storage struct of a sparse vector of ``size`` slots from 0-based ascending ``indices``."""
    parts = {"size": (size, "int"), "indices": (indices, "array<int>"), "values": (values, "array<double>")}
    columns = [(F.col(c) if isinstance(c, str) else c).cast(kind).alias(name) for name, (c, kind) in parts.items()]
    return F.struct(F.lit(0).cast("tinyint").alias("type"), *columns)


def nonzero_storage(values: Column | str) -> Column:
    """The storage struct of a sparse vector from an array of numbers, most of them zero."""
    c = F.col(values) if isinstance(values, str) else values
    indices = F.filter(F.transform(c, lambda v, i: F.when(v != 0, i)), lambda i: i.isNotNull())
    return sparse_storage(F.size(c), indices, F.filter(c, lambda v: v != 0))


def vector_schema(df: DataFrame, column: str = "features") -> StructType:
    """The schema of ``df`` with the storage struct in ``column`` declared as a vector."""
    return StructType([StructField(f.name, VectorUDT()) if f.name == column else f for f in df.schema])


def dense_vector(values: Column | str) -> Column:
    """A dense vector from an array of numbers, built in the JVM."""
    c = F.col(values) if isinstance(values, str) else values
    return array_to_vector(c.cast("array<double>"))


def vector_parts(vec: Column | str) -> Column:
    """The vector's storage struct: type (0 sparse, 1 dense), size, indices, values."""
    c = F.col(vec) if isinstance(vec, str) else vec
    return F.unwrap_udt(c)


def vector_entries(vec: Column | str) -> Column:
    """Array of (index, value) structs of the explicitly stored entries."""
    p = vector_parts(vec)
    return F.when(
        p["type"] == 0,
        F.arrays_zip(p["indices"].alias("index"), p["values"].alias("value")),
    ).otherwise(
        F.arrays_zip(F.sequence(F.lit(0), F.size(p["values"]) - 1).alias("index"), p["values"].alias("value"))
    )
