"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import publish


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie neighbours to the smallest node around: the larger neighbours of each node, or the others and itself."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = both.join(least, "a")
    if large:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return tied.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node with a link; ``links``: a, b.

    Stars alternate until each node hangs on the smallest of its component. No step gathers the
    neighbours of a node, and the number of steps grows with the logarithm of the longest path.
    """
    now = publish(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        now = publish(_star(_star(now, True), False), "links")
