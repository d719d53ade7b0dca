"""Writing job outputs.

Outputs go to fresh folders below the shared root, never over an existing
path, and are read back so that the returned DataFrame's lineage starts at
storage: a lost executor then costs a re-read, not a re-computation of the
whole job.  ``replace_table`` publishes a new version of a named table by
pointing the catalogue at the new folder; earlier versions stay on disk for
a retention job to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.session import run_folder


def write_and_read(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Store ``df`` in the new folder ``path`` and read it back, under ``schema`` if given."""
    df.write.parquet(path)
    reader = df.sparkSession.read
    return (reader.schema(schema) if schema else reader).parquet(path)


def write_outputs(spark: SparkSession, job: str, outputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each named output of one job run and return them read back."""
    folder = run_folder(spark, job)
    return {name: write_and_read(df, f"{folder}/{name}") for name, df in outputs.items()}


def replace_table(spark: SparkSession, name: str, df: DataFrame, job: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and make the catalogue
    entry point at it."""
    folder = f"{run_folder(spark, job or name)}/{name}"
    df.write.parquet(folder)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)
