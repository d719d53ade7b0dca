"""Changelog tables written from ``foreachBatch`` and read as current tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch_id"


def append_batch(df: DataFrame, table: str, batch_id: int, schema: StructType | None = None) -> DataFrame:
    """Append one micro-batch's rows, tagged with the batch id, and return them
    read back, so that what follows does not compute them again.  A replayed
    batch may return a row twice."""
    df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(BATCH).parquet(table)
    stored = _log(df.sparkSession, f"{table}/{BATCH}={batch_id}", schema or df.schema)
    return df.sparkSession.createDataFrame([], schema or df.schema) if stored is None else stored


def _log(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """The appended rows, or None before the first batch; other read errors are raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(table)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def current(spark: SparkSession, table: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The latest version of every key; repeated appends of a batch collapse."""
    log = _log(spark, table)
    if log is None:
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema)
    cols = [c for c in log.columns if c not in keys and c != BATCH]
    latest = log.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in cols])).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def all_rows(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Every appended row; those of a replayed batch may be there twice."""
    log = _log(spark, table)
    return spark.createDataFrame([], schema) if log is None else log.drop(BATCH)


def run(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
        mode: str = "update", available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and wait until it has
    processed everything available (or forever, for a continuous run)."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
