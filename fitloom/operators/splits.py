"""Reproducible splits and fold assignments.

Every assignment is a function of the row key, the seed and a salt naming the
split level, so re-running, repartitioning or reordering the input never
moves a row.  Nested splits use a different salt per level; reusing one would
correlate the levels (a second 80/20 cut of the first 80% would be empty).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.hashing import key_hash32, key_unit
from fitloom.operators.positions import with_position


def _cumulative(weights: Sequence[float]) -> list[float]:
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    acc, out = 0.0, []
    for w in weights:
        acc += w
        out.append(acc / total)
    return out


def part_index(key: str, weights: Sequence[float], seed: int, salt: str = "split") -> Column:
    """0-based index of the weight whose share of the unit interval holds the key's hash."""
    cum = _cumulative(weights)
    u = key_unit(key, seed, salt)
    expr = None
    for i, c in enumerate(cum[:-1]):
        expr = (F.when(u < c, F.lit(i)) if expr is None else expr.when(u < c, F.lit(i)))
    last = F.lit(len(cum) - 1)
    return (expr.otherwise(last) if expr is not None else last).cast("int")


def weighted_split(df: DataFrame, key: str, weights: Sequence[float], seed: int,
                   salt: str = "split", part_col: str = "part") -> DataFrame:
    """Add ``part_col``: the index of the part a row falls in."""
    return df.withColumn(part_col, part_index(key, weights, seed, salt))


def train_test(df: DataFrame, key: str, seed: int, test_share: float = 0.3,
               salt: str = "split") -> tuple[DataFrame, DataFrame]:
    """The (train, test) pair of a two-way split; test takes ``test_share``."""
    parted = weighted_split(df, key, [1.0 - test_share, test_share], seed, salt, "_tt_part")
    return (parted.where("_tt_part = 0").drop("_tt_part"), parted.where("_tt_part = 1").drop("_tt_part"))


def nested_split(df: DataFrame, key: str, seed: int, test: float = 0.2, validation: float = 0.2,
                 part_col: str = "part") -> DataFrame:
    """Add ``part_col`` in train / validation / test by two independent cuts:
    ``test`` of all rows, then ``validation`` of the rest."""
    u_test = key_unit(key, seed, "nested-test")
    u_val = key_unit(key, seed, "nested-validation")
    return df.withColumn(
        part_col,
        F.when(u_test < test, F.lit("test")).when(u_val < validation, F.lit("validation")).otherwise(F.lit("train")),
    )


def kfold(df: DataFrame, key: str, k: int, seed: int, salt: str = "fold", fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col`` in 0..k-1 from the key's hash."""
    if k < 2:
        raise ValueError("k must be at least 2")
    return df.withColumn(fold_col, F.floor(key_unit(key, seed, salt) * k).cast("int"))


def exact_split(df: DataFrame, key: str, test_size: float | str | Decimal, seed: int,
                salt: str = "exact", flag_col: str = "is_test") -> DataFrame:
    """Flag exactly ceil(test_size x n) rows as test: those first in the order
    of (hash of key, key).  The cut-off is computed in exact decimals."""
    share = Decimal(str(test_size))
    if not (Decimal(0) <= share <= Decimal(1)):
        raise ValueError("test_size must lie in [0, 1]")
    ranked = with_position(
        df.withColumn("_x_h", key_hash32(key, seed, salt)), ["_x_h", key], pos_col="_x_pos", total_col="_x_n"
    )
    scale = max(0, -share.as_tuple().exponent)
    cut = F.ceil(F.col("_x_n").cast(f"decimal(20,0)") * F.lit(share).cast(f"decimal({scale + 2},{scale})"))
    return ranked.withColumn(flag_col, F.col("_x_pos") < cut).drop("_x_h", "_x_pos", "_x_n")


def exact_test_count(n: int, test_size: float | str | Decimal) -> int:
    """ceil(test_size x n) in exact decimals."""
    return int((Decimal(n) * Decimal(str(test_size))).to_integral_value(rounding=ROUND_CEILING))


def stratified_folds(df: DataFrame, key: str, label: str, k: int, seed: int,
                     salt: str = "stratified", fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col``: within each label, rows ordered by (hash, key) take
    folds 0, 1, ..., k-1, 0, ... so fold sizes differ by at most one and the
    smaller folds are the higher-numbered.  The rank within a label comes from
    a global range-partitioned position, never from a per-label window, so a
    label holding most rows does not land in one task."""
    ranked = with_position(
        df.withColumn("_s_h", key_hash32(key, seed, salt)), ["_s_h", key], pos_col="_s_rank", within=[label]
    )
    return ranked.withColumn(fold_col, (F.col("_s_rank") % k).cast("int")).drop("_s_h", "_s_rank")
