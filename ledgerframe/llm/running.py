"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, keys: list[str], part: str, order: list[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows with the same ``keys``.

    Rows are ordered by ``part``, then by ``order``. Each (keys, part) is summed on its own and then
    shifted by the totals of the parts before it, so that no task sorts a whole group: the caller
    picks ``part`` so that one part holds some thousands of rows.
    """
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, part).agg(F.sum(value).alias("part_total"))
    upto = Window.partitionBy(*keys).orderBy(part)
    parts = parts.select(*keys, part, (F.sum("part_total").over(upto) - F.col("part_total")).alias("parts_before"))
    summed = rows.withColumn("rows_before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(parts, [*keys, part]).withColumn(name, F.col("parts_before") + F.col("rows_before")).drop("parts_before", "rows_before")
