"""Blocked arrays: consecutive rows packed into blocks of bounded size.

A block holds at most ``block_size`` rows, so one block always fits in a task
however large the table is.  Positions come from a range-partitioned global
order (``with_position``), never from a single-partition window, and packing
is one shuffle keyed by block id.  Unpacking is a distributed ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import reshape
from fitloom.operators.positions import with_position


def pack(df: DataFrame, order: str, fields: Sequence[str], block_size: int, pos_col: str = "pos") -> DataFrame:
    """Blocks of ``block_size`` consecutive rows in ``order``.

    Returns block_id, n_rows and rows: an array of (pos, *fields) structs in
    position order.  ``order`` must be unique.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    positioned = with_position(df, [order], pos_col=pos_col)
    return pack_positioned(positioned, fields, block_size, pos_col)


def pack_positioned(positioned: DataFrame, fields: Sequence[str], block_size: int, pos_col: str = "pos") -> DataFrame:
    row = F.struct(F.col(pos_col).alias("pos"), *[F.col(f) for f in fields])
    blocks = positioned.groupBy(F.floor(F.col(pos_col) / block_size).cast("bigint").alias("block_id")).agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.sort_array(F.collect_list(row)).alias("rows"),
    )
    return blocks


def pack_evenly(df: DataFrame, order: str, fields: Sequence[str], num_blocks: int, within: str) -> DataFrame:
    """Each group of ``within`` in ``num_blocks`` blocks whose sizes differ by at most one row.

    Blocks grow with the group here, so ``num_blocks`` must grow with the data;
    ``pack`` bounds the block size instead.  Returns the group, block_id, n_rows
    and rows, as ``pack`` does.  A group of fewer rows than blocks gets one block
    for each row.  Groups should be few: their sizes are broadcast, so that rows
    move only once they are packed and no task gets more than a block.
    """
    if num_blocks < 1:
        raise ValueError("num_blocks must be positive")
    placed = with_position(df, [within, order])
    groups = placed.groupBy(F.col(within).alias("_group")).agg(F.min("pos").alias("_start"), F.count(F.lit(1)).alias("_group_rows"))
    placed = placed.join(F.broadcast(groups), F.col(within).eqNullSafe(F.col("_group"))).withColumn("pos", F.col("pos") - F.col("_start"))
    block = F.expr(f"(pos * {num_blocks}L) div _group_rows")
    return placed.groupBy(within, block.alias("block_id")).agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.sort_array(F.collect_list(F.struct("pos", *fields))).alias("rows"),
    )


def shape(blocks: DataFrame, width_field: str, element_type: str) -> DataFrame:
    """One row: block count, total rows, smallest and largest row width, element type.

    ``width_field`` holds each row's width, so the blocks need not carry the values themselves."""
    widths = F.transform("rows", lambda r: r[width_field])
    return blocks.agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.min(F.array_min(widths)).cast("int").alias("min_width"),
        F.max(F.array_max(widths)).cast("int").alias("max_width"),
    ).withColumn("element_type", F.lit(element_type))


def counts(blocks: DataFrame) -> DataFrame:
    """Rows per block with the total over all blocks on every row.  The total
    comes from a one-row aggregate joined on a constant key, so the block table
    is never gathered into one partition."""
    total = blocks.agg(F.sum("n_rows").cast("bigint").alias("total_rows")).withColumn("_k", F.lit(1))
    return blocks.select("block_id", F.col("n_rows").cast("bigint").alias("n_rows"), F.lit(1).alias("_k")).join(
        F.broadcast(total), "_k").drop("_k")


def select_blocks(blocks: DataFrame, start: int, stop: int) -> DataFrame:
    """Blocks with start <= block_id < stop, kept whole; a plain filter."""
    return blocks.where((F.col("block_id") >= start) & (F.col("block_id") < stop))


def unpack(blocks: DataFrame) -> DataFrame:
    """One row per packed element with its block id; the inverse of ``pack``."""
    return blocks.select("block_id", F.inline("rows"))


def reshape_blocks(blocks: DataFrame, field: str, h: int, w: int) -> DataFrame:
    """Reshape ``field`` of every row of every block to h x w, block by block."""
    return blocks.select(
        "block_id", "n_rows",
        F.transform("rows", lambda r: reshape(r[field], h, w, "image")).alias("matrices"),
    )
