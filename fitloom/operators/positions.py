"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order, numbered inside each
partition after a local sort, and shifted by the row count of all earlier
partitions.  The per-partition count table has one row per partition, so it
is bounded by the partition count and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.session import shared_root

_ROW_BITS = 33


def _fix(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder so that partition-derived columns
    keep their values in every branch that reads them, and a lost executor
    costs a re-read instead of a recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_position(
    df: DataFrame,
    order: Sequence[str],
    pos_col: str = "pos",
    within: Sequence[str] | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in ``order``.

    ``order`` must be a total order (ties would make positions depend on the
    run).  With ``within``, positions restart at 0 in each group of those
    columns; the groups are then placed first in the order.  With
    ``total_col``, the row count (of the group, with ``within``) is added.
    """
    within = list(within or [])
    keys = within + [c for c in order if c not in within]
    ranged = df.repartitionByRange(_parts(df), *keys).sortWithinPartitions(*keys)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_pos_mid", mid)
    tagged = _fix(tagged.withColumn("_pos_part", F.shiftright(F.col("_pos_mid"), _ROW_BITS)).withColumn(
        "_pos_row", F.col("_pos_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ))
    counts = tagged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    w = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pos_part",
        F.coalesce(F.sum("_pos_n").over(w), F.lit(0)).alias("_pos_off"),
        F.sum("_pos_n").over(Window.partitionBy()).alias("_pos_total"),
    )
    out = tagged.join(F.broadcast(offsets), "_pos_part").withColumn(
        pos_col, (F.col("_pos_off") + F.col("_pos_row")).cast("bigint")
    )
    if within:
        starts = out.groupBy(*within).agg(
            F.min(pos_col).alias("_pos_start"), F.count(F.lit(1)).alias("_pos_gn")
        )
        named = starts.select(*[F.col(c).alias(f"_pos_g{i}") for i, c in enumerate(within)], "_pos_start", "_pos_gn")
        same = [F.col(c).eqNullSafe(F.col(f"_pos_g{i}")) for i, c in enumerate(within)]  # null is a group of its own
        out = out.join(named, same).drop(*[f"_pos_g{i}" for i in range(len(within))]).withColumn(pos_col, F.col(pos_col) - F.col("_pos_start"))
        if total_col:
            out = out.withColumn(total_col, F.col("_pos_gn"))
    elif total_col:
        out = out.withColumn(total_col, F.col("_pos_total"))
    return out.drop("_pos_mid", "_pos_part", "_pos_row", "_pos_off", "_pos_total", "_pos_start", "_pos_gn")


def running_extreme(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    key: str | Column,
    out_col: str,
    before_col: str | None = None,
) -> DataFrame:
    """Running extreme of ``key`` (a value whose minimum is wanted) along
    ``order`` within ``group``, without a per-group window.

    Rows are range-partitioned on (group, order); inside each partition the
    running minimum is a window bounded by the partition, and the minimum of
    all earlier partitions of the same group comes from a table with one row
    per (group, partition).  ``out_col`` receives the ``value`` of the row
    holding the extreme up to and including the current row; ``before_col``,
    if given, the extreme key strictly before it.
    """
    keys = list(group) + list(order)
    k = F.col(key) if isinstance(key, str) else key
    ranged = df.withColumn("_rx_k", k).repartitionByRange(_parts(df), *keys).sortWithinPartitions(*keys)
    tagged = _fix(ranged.withColumn("_rx_part", F.spark_partition_id()))
    local = Window.partitionBy(*group, "_rx_part").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    # Rows without a key do not compete; min() skips the null pair.
    pair = F.when(F.col("_rx_k").isNotNull(), F.struct(F.col("_rx_k").alias("k"), F.col(value).alias("v")))
    tagged = tagged.withColumn("_rx_upto", F.min(pair).over(upto)).withColumn("_rx_before", F.min(pair).over(before))
    per_part = tagged.groupBy(*group, "_rx_part").agg(F.min(pair).alias("_rx_pmin"))
    prior = Window.partitionBy(*group).orderBy("_rx_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select(*group, "_rx_part", F.min("_rx_pmin").over(prior).alias("_rx_prefix"))
    out = tagged.join(prefix, list(group) + ["_rx_part"], "left")
    best = F.least(F.col("_rx_upto"), F.col("_rx_prefix"))
    out = out.withColumn(out_col, F.coalesce(best, F.col("_rx_upto"))["v"])
    if before_col:
        prev = F.least(F.col("_rx_before"), F.col("_rx_prefix"))
        out = out.withColumn(before_col, prev["k"])
    return out.drop("_rx_k", "_rx_part", "_rx_upto", "_rx_before", "_rx_prefix")


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str], sums: dict[str, str]) -> DataFrame:
    """Running totals along ``order`` within ``group``, without a per-group window.

    ``sums`` maps each new column to the column it adds up, from the start of
    the group up to and including the row.  ``order`` must have no ties within
    a group.  As with ``running_extreme``, a group may span many partitions:
    each adds the totals of the group's earlier partitions to its own.
    """
    keys = [*group, *order]
    tagged = _fix(df.repartitionByRange(_parts(df), *keys).withColumn("_rs_part", F.spark_partition_id()))
    totals = tagged.groupBy(*group, "_rs_part").agg(*[F.sum(c).alias(f"_rs_{name}") for name, c in sums.items()])
    earlier = Window.partitionBy(*group).orderBy("_rs_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_rs_part", *[F.coalesce(F.sum(f"_rs_{n}").over(earlier), F.lit(0)).alias(f"_rs_{n}") for n in sums])
    local = Window.partitionBy(*group, "_rs_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = tagged.withColumns({name: F.sum(c).over(local) for name, c in sums.items()})
    out = within.join(offsets, [*group, "_rs_part"])
    return out.withColumns({n: F.col(n) + F.col(f"_rs_{n}") for n in sums}).drop("_rs_part", *[f"_rs_{n}" for n in sums])
