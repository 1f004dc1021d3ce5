"""Numbering rows in order, within groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import publish


def ranked(rows: DataFrame, group: str, order: list[str], name: str, unique: bool = False) -> DataFrame:
    """Add ``rank``, each row's zero-based place within its ``group`` by ``order``, and ``group_rows``.

    Rows are dealt by ranges, so that a large group is sorted by many tasks. Only the number of rows that each
    task holds of each group is added up. Nulls stand first. Rows that tie get neighbouring ranks in any order;
    with ``unique``, only one of them stays. The sorted rows are written once under ``name``, so that a retried
    task can't deal them anew.
    """
    dealt = rows.repartitionByRange(group, *order)
    if unique:
        dealt = dealt.dropDuplicates([group, *order])
    dealt = dealt.sortWithinPartitions(group, *order)
    # The id holds the task in its upper bits and the row's place in that task in the lower 33.
    dealt = publish(dealt.withColumn("row_at", F.monotonically_increasing_id()), name).withColumn("dealt_to", F.shiftright("row_at", 33))
    parts = dealt.groupBy(group, "dealt_to").agg(F.min("row_at").alias("first_at"), F.count(F.lit(1)).alias("part_rows"))
    whole = Window.partitionBy(group)
    before = F.sum("part_rows").over(whole.orderBy("dealt_to")) - F.col("part_rows") - F.col("first_at")
    parts = parts.select(F.col(group).alias("part_group"), F.col("dealt_to").alias("part_no"), before.alias("shift"), F.sum("part_rows").over(whole).alias("group_rows"))
    placed = dealt.join(parts, (F.col("dealt_to") == F.col("part_no")) & F.col(group).eqNullSafe(F.col("part_group")))
    return placed.withColumn("rank", F.col("row_at") + F.col("shift")).drop("part_group", "part_no", "dealt_to", "row_at", "shift")
