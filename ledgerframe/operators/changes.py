"""Merging a change feed of upserts and deletes into a keyed snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_changes(changes: DataFrame, key: str, order: str, values: list[str], op: str = "op") -> DataFrame:
    """The highest-``order`` change per key: (key, _seq, _deleted, values...).

    Exact redeliveries share their order value, so they collapse here without a
    separate de-duplication shuffle. ``max_by`` is a declarative aggregate with a
    map-side partial step, so a key with many changes is combined before the shuffle.
    """
    payload = F.struct(
        F.col(order).alias("_seq"),
        (F.lower(F.col(op)) == "delete").alias("_deleted"),
        *[F.col(v) for v in values],
    )
    return (
        changes.groupBy(key)
        .agg(F.max_by(payload, F.col(order)).alias("_c"))
        .select(key, "_c.*")
    )


def merge_latest(
    snapshot: DataFrame,
    latest: DataFrame,
    key: str,
    values: list[str],
    seq_col: str = "last_seq",
) -> DataFrame:
    """Merge the latest change per key into a snapshot that records the applied seq.

    ``snapshot`` has (key, values..., seq_col[, _deleted]); a NULL seq_col means
    the row was never changed. A change applies only when its seq is higher than
    the applied one, so merging the same or older changes again changes nothing.
    Deleted keys are dropped.
    """
    snap = snapshot
    if "_deleted" not in snap.columns:
        snap = snap.withColumn("_deleted", F.lit(False))
    s = snap.select(
        key, F.struct(*[F.col(v) for v in values], F.col(seq_col).alias("_seq"), "_deleted").alias("_s")
    )
    c = latest.select(key, F.struct(*[F.col(v) for v in values], "_seq", "_deleted").alias("_n"))
    j = s.join(c, on=key, how="full_outer")
    take_new = F.col("_n").isNotNull() & (
        F.col("_s").isNull() | F.col("_s._seq").isNull() | (F.col("_n._seq") > F.col("_s._seq"))
    )
    row = F.when(take_new, F.col("_n")).otherwise(F.col("_s"))
    out = j.select(key, row.alias("_r")).select(
        key, *[F.col(f"_r.{v}").alias(v) for v in values], F.col("_r._seq").alias(seq_col), F.col("_r._deleted").alias("_deleted")
    )
    return out.where(~F.col("_deleted")).drop("_deleted")


def merge_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    key: str,
    values: list[str],
    order: str = "seq",
    op: str = "op",
    seq_col: str = "last_seq",
) -> DataFrame:
    """Upsert a change feed into a snapshot: the highest-order change per key wins.

    Deletes (op compared case-insensitively) remove the key; upserts replace every
    value, NULLs included, and insert new keys; keys without changes keep their
    row with a NULL ``seq_col``. A delete of an unknown key does nothing.
    """
    latest = latest_changes(changes, key, order, values, op)
    base = snapshot.select(key, *values).withColumn(seq_col, F.lit(None).cast("bigint"))
    return merge_latest(base, latest, key, values, seq_col)


def change_history(table: DataFrame, changes: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Every applied change with the values before and after: (change_id, key, seq, effect, old_..., new_...).

    Changes run per key in ascending ``seq`` from the row of ``table``, which takes part as a change before all
    others, so table and feed meet in one shuffle instead of a join. Redelivered changes count once. A delete of
    an absent key applies nothing and gives no row.
    """
    row = F.struct(*values)
    fed = changes.select("change_id", key, "seq", F.when(F.lower("op") != "delete", row).alias("new"))
    start = table.select(F.lit(None).cast("bigint").alias("change_id"), key, F.lit(None).cast("bigint").alias("seq"), row.alias("new"))
    steps = fed.unionByName(start).repartition(key).dropDuplicates([key, "seq", "change_id"])
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first("seq"))
    steps = steps.withColumn("old", F.lag("new").over(in_order)).where("change_id IS NOT NULL AND (new IS NOT NULL OR old IS NOT NULL)")
    effect = F.when(F.col("new").isNull(), "delete").when(F.col("old").isNull(), "insert").otherwise("update")
    return steps.select(
        "change_id", key, "seq", effect.alias("effect"), *[F.col(side)[v].alias(f"{side}_{v}") for side in ("old", "new") for v in values]
    )
