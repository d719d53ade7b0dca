"""Array reshaping expressions, evaluated in the JVM.

``reshape`` turns a flat row-major array into ``h`` rows of ``w`` elements and
raises an error for a row of any other length: ``slice`` alone would silently
return short rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reshape(flat: Column, h: int, w: int, what: str = "row") -> Column:
    """Row-major ``h`` x ``w`` matrix of ``flat``; fails on a wrong length."""
    if h < 1 or w < 1:
        raise ValueError("height and width must be positive")
    checked = F.when(
        F.size(flat) == F.lit(h * w), flat
    ).otherwise(
        F.raise_error(
            F.concat(F.lit(f"{what} has "), F.size(flat).cast("string"),
                     F.lit(f" values, expected {h} x {w} = {h * w}"))
        )
    )
    return F.transform(F.sequence(F.lit(0), F.lit(h - 1)), lambda r: F.slice(checked, r * w + 1, w))


def flatten_matrix(matrix: Column) -> Column:
    return F.flatten(matrix)
