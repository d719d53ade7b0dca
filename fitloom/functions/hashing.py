"""Deterministic key hashing for splits and folds.

A row's place in a split must depend only on its key, the seed and a salt
that names the split level, never on partitioning or row order.  The hash is
the first 32 bits of ``md5("<salt>:<seed>:<key>")`` read as an unsigned
integer; the same expression is available in DuckDB and most SQL engines,
which makes assignments checkable outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def key_hash32(key: Column | str, seed: int, salt: str) -> Column:
    """Unsigned 32-bit hash of ``salt:seed:key`` as a bigint in [0, 2^32)."""
    text = F.concat_ws(":", F.lit(str(salt)), F.lit(str(seed)), F.col(key) if isinstance(key, str) else key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def key_unit(key: Column | str, seed: int, salt: str) -> Column:
    """The hash of ``key_hash32`` scaled to the unit interval [0, 1)."""
    return key_hash32(key, seed, salt) / F.lit(TWO_POW_32)


def key_hash_sql(key_sql: str, seed: int, salt: str) -> str:
    """The same hash written as DuckDB SQL, for oracle queries in tests."""
    return (
        f"('0x' || substr(md5('{salt}:{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
    )
