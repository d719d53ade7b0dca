"""Reading the delivered Parquet tables.

Each table is one Parquet file or folder named ``<name>.parquet`` below a
base folder.  Readers select only the columns a job needs so that the scan
prunes the rest, and filters written on the returned DataFrame are pushed to
the Parquet reader by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """A path pattern that a file stream source accepts for one table.

    A file stream source needs a folder or a pattern; the pattern matches the
    table file itself and any later delivery named ``<name>*.parquet``.
    """
    return f"{base.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    if columns:
        df = df.select(*columns)
    return df


def table_schema(spark: SparkSession, base: str, name: str):
    return spark.read.parquet(table_path(base, name)).schema
