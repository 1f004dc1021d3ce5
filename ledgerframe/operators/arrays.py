"""Ordered list operations on array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def concat_ordered(df: DataFrame, first: str, second: str, out: str = "players") -> DataFrame:
    """``first`` followed by ``second``, duplicates and NULL elements kept; a NULL list is empty."""
    empty = F.array().cast(df.schema[first].dataType)
    return df.withColumn(out, F.concat(F.coalesce(F.col(first), empty), F.coalesce(F.col(second), empty)))


def pick_positions(df: DataFrame, array: str, positions: list[int], prefix: str = "p") -> DataFrame:
    """Columns ``<prefix><n>`` holding the element at one-based position n.

    A position past the end gives NULL (``get`` does not raise in ANSI mode).
    """
    for p in positions:
        df = df.withColumn(f"{prefix}{p}", F.get(F.col(array), p - 1))
    return df


def explode_indexed(df: DataFrame, array: str, index: str = "idx", value: str = "name") -> DataFrame:
    """One row per element with its zero-based position; empty and NULL arrays give no rows."""
    others = [c for c in df.columns if c != array]
    return df.select(*others, F.posexplode(F.col(array)).alias(index, value))
