"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id that a link names.

    ``links`` has long columns ``a`` and ``b``.  Each round hangs the greater
    neighbours of every id on its smallest neighbour, then the smaller ones,
    until all ids hang on the smallest of their component; chains shorten by
    half or more a round.  No task needs an id's neighbours in memory, and
    each round is kept in the shared folder, so a lost executor never repeats
    earlier rounds.
    """
    shared_root(links.sparkSession)
    # u > v throughout; links may repeat, but never grow in number
    down = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while True:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"), F.max("v").alias("last")).checkpoint()
        if least.where("m < u and last > m").isEmpty():  # every id hangs on the smallest of its component alone
            return least.select(F.col("u").alias("id"), F.col("m").alias("component"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = hung.union(least.select("u", F.col("m").alias("v"))).checkpoint()
