"""Declared table schemas: conforming loads, constraint reports and checked appends."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    max_length: int | None = None
    default: object = None
    too_long: str | None = None  # rejection label of an over-long value in append_rows


@dataclass(frozen=True)
class TableSpec:
    """A declared table: ordered columns and a one-column primary key."""

    key: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    def lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}


def load_table(df: DataFrame, spec: TableSpec, mapping: dict[str, str] | None = None) -> DataFrame:
    """Conform rows to a declared schema.

    ``mapping`` names the source column of each declared column. Declared columns
    that are omitted take their default (NULL if none); undeclared source columns
    are dropped. Values are cast to the declared types, not trimmed or cut.
    """
    mapping = mapping or {}
    cols: list[Column] = []
    for c in spec.columns:
        source = mapping.get(c.name, c.name if c.name in df.columns else None)
        value = F.col(source) if source is not None else F.lit(c.default)
        cols.append(value.cast(c.type).alias(c.name))
    return df.select(*cols)


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report (key, column_name, violation) for every broken constraint.

    null_key for each row without a key, duplicate_key once per key value held by
    more than one row, too_long once per row and column whose value has more
    characters than declared. The duplicate count is an aggregate with a map-side
    partial count, so a hot key costs no more than any other.
    """
    key = spec.key
    null_keys = df.where(F.col(key).isNull()).select(
        F.col(key), F.lit(key).alias("column_name"), F.lit("null_key").alias("violation")
    )
    dups = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .select(F.col(key), F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("violation"))
    )
    parts = [null_keys, dups]
    for name, limit in spec.lengths().items():
        parts.append(
            df.where(F.length(F.col(name)) > limit).select(
                F.col(key), F.lit(name).alias("column_name"), F.lit("too_long").alias("violation")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, with their number of rows."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(key, F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("violation"), "n")
    )


def append_rows(
    table: DataFrame,
    new: DataFrame,
    spec: TableSpec,
    order: str = "seq",
    row_id: str | None = None,
    materialize=None,
) -> tuple[DataFrame, DataFrame]:
    """Insert ``new`` rows into ``table`` under the declared constraints.

    A candidate is rejected with the first reason that applies: ``<column>_too_long``
    for each declared length in column order, ``duplicate_key`` when its key is
    already in the table, and ``duplicate_key`` when another remaining candidate
    of the same key has a lower ``order``. Returns (extended table with an
    ``appended`` flag, rejects with a ``violation`` column).

    The lowest order per key is an aggregate joined back on the key rather than
    a window, so one key with many candidates does not sort in a single task.
    ``materialize`` (a function from DataFrame to DataFrame, such as a snapshot
    writer) is applied to the classified candidates so that both outputs are
    read from one computation.
    """
    key = spec.key
    reason: Column | None = None
    for c in spec.columns:
        if c.max_length is None:
            continue
        cond = F.coalesce(F.length(F.col(c.name)) > c.max_length, F.lit(False))
        label = c.too_long or f"{c.name}_too_long"
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    cand = new.withColumn("_reason", reason if reason is not None else F.lit(None).cast("string"))
    existing = table.select(key).distinct().withColumn("_exists", F.lit(True))
    cand = cand.join(existing, on=key, how="left").withColumn(
        "_reason", F.coalesce(F.col("_reason"), F.when(F.col("_exists"), F.lit("duplicate_key")))
    )
    first = (
        cand.where(F.col("_reason").isNull()).groupBy(key).agg(F.min(order).alias("_first"))
    )
    cand = cand.join(first, on=key, how="left").withColumn(
        "_reason",
        F.coalesce(
            F.col("_reason"),
            F.when(F.col(order) != F.col("_first"), F.lit("duplicate_key")),
        ),
    )
    if materialize is not None:
        cand = materialize(cand)
    names = [c.name for c in spec.columns]
    accepted = cand.where(F.col("_reason").isNull()).select(
        *[F.col(n).cast(c.type).alias(n) for n, c in zip(names, spec.columns)]
    )
    extended = table.select(*names).withColumn("appended", F.lit(False)).unionByName(
        accepted.withColumn("appended", F.lit(True))
    )
    keep = [row_id] if row_id else []
    rejects = cand.where(F.col("_reason").isNotNull()).select(
        *keep, key, F.col("_reason").alias("violation")
    )
    return extended, rejects
